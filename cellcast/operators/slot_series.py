"""The series of a cell's slot means over all days: gaps filled, and unusual stretches found.

Readings are first averaged per cell, day and slot. From then on a cell has at most one row per
slot of the calendar, however many readings the feed holds for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.clock import SLOT_MINUTES, SLOTS_PER_DAY

TOLERANCE = 1e-9


def slot_means(panel: DataFrame) -> DataFrame:
    """(geohash, day, time_bucket, n, mean_demand, at); ``at`` numbers slots across midnight."""
    means = panel.groupBy("geohash", "day", "time_bucket").agg(F.count("*").alias("n"), F.avg("demand").alias("mean_demand"))
    return means.withColumn("at", F.col("day") * SLOTS_PER_DAY + F.col("time_bucket"))


def gap_filled(panel: DataFrame) -> DataFrame:
    """Every slot of each cell from its first to its last reading, empty ones interpolated.

    ``n_readings`` counts a slot's readings and ``gap`` is 0 where there are any. An empty slot
    lies on the straight line between the nearest filled ones, ``gap`` slots being empty in a row.

    The next filled slot is looked up within the day. Only a day's last slot needs the first one
    of the cell's next day with readings, which comes from a table of one row per cell and day.
    """
    ahead = F.struct("at", F.col("mean_demand").alias("demand"))
    slots = slot_means(panel).withColumn("ahead", ahead)
    in_day = Window.partitionBy("geohash", "day").orderBy("time_bucket")
    slots = slots.withColumn("next", F.lead("ahead").over(in_day))
    days = slots.groupBy("geohash", "day").agg(F.min("ahead").alias("first"))
    days = days.select("geohash", "day", F.lead("first").over(Window.partitionBy("geohash").orderBy("day")).alias("next_day"))
    filled = slots.join(days, ["geohash", "day"]).withColumn("next", F.coalesce("next", "next_day"))
    steps = F.coalesce(F.col("next.at") - F.col("at"), F.lit(1))
    rows = filled.withColumn("steps", steps).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))

    start, end, is_read = F.col("mean_demand"), F.col("next.demand"), F.col("step") == 0
    line = start + (end - start) * F.col("step") / F.col("steps")
    between = F.greatest(F.least(start, end), F.least(F.greatest(start, end), line))  # despite rounding
    slot = F.col("at") + F.col("step")
    return rows.select(
        "geohash",
        F.floor(slot / SLOTS_PER_DAY).cast("int").alias("day"),
        (slot % SLOTS_PER_DAY).cast("int").alias("time_bucket"),
        F.when(is_read, start).otherwise(between).alias("demand"),
        F.when(is_read, F.col("n")).otherwise(0).alias("n_readings"),
        F.when(is_read, 0).otherwise(F.col("steps") - 1).cast("int").alias("gap"),
    )


def incidents(panel: DataFrame, spreads: float = 4.0, least: float = 0.05, min_days: int = 7, max_minutes: int = 60) -> DataFrame:
    """Stretches in which a cell's demand was far from usual for the time of day.

    Usual is the median of the slot's means over all days (``min_days`` at least), its spread the
    median distance from that. A slot is abnormal if it is further off than ``spreads`` times the
    spread and than ``least``. Abnormal slots of one direction form an incident while each starts
    within ``max_minutes`` of the one before, also across midnight.
    """
    # One row per day in each group of the first window, one per slot of the calendar in the second.
    same_slot = Window.partitionBy("geohash", "time_bucket")
    x = slot_means(panel).withColumns({"days": F.count("*").over(same_slot), "usual": F.median("mean_demand").over(same_slot)})
    x = x.where(F.col("days") >= min_days).withColumn("off", F.col("mean_demand") - F.col("usual"))
    x = x.withColumn("spread", F.median(F.abs("off")).over(same_slot))
    far = F.greatest(spreads * F.col("spread"), F.lit(least)) + TOLERANCE
    odd = x.where(F.abs("off") > far).withColumn("direction", F.when(F.col("off") > 0, "high").otherwise("low"))

    in_time = Window.partitionBy("geohash", "direction").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(in_time) > max_minutes // SLOT_MINUTES, F.lit(True))
    odd = odd.withColumn("starts", apart.cast("int")).withColumn("incident", F.sum("starts").over(in_time))
    found = odd.groupBy("geohash", "direction", "incident").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("n_slots"), F.max_by("off", F.abs("off")).alias("peak")
    )
    split = {"day": lambda at: F.floor(at / SLOTS_PER_DAY), "bucket": lambda at: at % SLOTS_PER_DAY}
    times = [part(F.col(edge)).cast("int").alias(f"{edge}_{name}") for edge in ("start", "end") for name, part in split.items()]
    return found.select("geohash", *times, "direction", "n_slots", "peak")
