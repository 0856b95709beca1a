"""Training rows that only know what had arrived when a forecast would have been made.

A reading has two times: the slot it measures, and its arrival. Features of a day's rows may
use the day before and the early slots of the day itself, and of those only what had arrived by
the cutoff. Each reading is therefore sent to the one or two days it can inform, and dropped
there if it came too late; everything else is an aggregate per cell and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.clock import FEED_EPOCH

CUTOFF_MINUTES = 135  # 02:15, when slots 0 to 8 of the day are over
EARLY_SLOTS = 9
LAST_REQUESTED_SLOT = 55
N_LAGS = 3


def forecast_time(day: Column, minutes: int = CUTOFF_MINUTES) -> Column:
    """When the forecast of ``day`` is made, as a timestamp; the same in any session time zone."""
    return F.to_timestamp(F.lit(f"{FEED_EPOCH}+00:00")) + F.make_dt_interval(day - 1, F.lit(0), F.lit(minutes))


def known_readings(panel: DataFrame) -> DataFrame:
    """Readings with ``for_day``, once for each day whose forecast could use them in time."""
    early = F.when(F.col("time_bucket") < EARLY_SLOTS, F.col("day"))
    days = F.array_compact(F.array(F.col("day") + 1, early))
    return panel.withColumn("for_day", F.explode(days)).where(F.col("received_at") <= forecast_time(F.col("for_day")))


def training_set(panel: DataFrame, first_day: int = 2, last_day: int = 48) -> DataFrame:
    """One row per reading of the requested slots of each day, as a forecast would have seen it.

    ``label`` is the reading's demand. ``prev_slot`` and ``prev_mean`` are the cell's mean demand
    on the day before, at the same slot and overall; ``lag_1`` to ``lag_3`` its latest readings by
    day, slot and row_id. All are null where nothing was known in time.
    """
    labels = panel.where(F.col("day").between(first_day, last_day) & F.col("time_bucket").between(EARLY_SLOTS, LAST_REQUESTED_SLOT))
    known = known_readings(panel).where(F.col("for_day").between(first_day, last_day))

    # Spark keeps the first rows of each group before it shuffles, so a busy cell sends few.
    latest = Window.partitionBy("geohash", "for_day").orderBy(F.desc("day"), F.desc("time_bucket"), F.desc("row_id"))
    last = known.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= N_LAGS)
    lags = last.groupBy("geohash", "for_day").agg(
        *(F.max(F.when(F.col("place") == k, F.col("demand"))).alias(f"lag_{k}") for k in range(1, N_LAGS + 1))
    )
    slots = known.where("day < for_day").groupBy("geohash", "for_day", "time_bucket").agg(F.sum("demand").alias("total"), F.count("*").alias("n"))
    days = slots.groupBy("geohash", "for_day").agg(
        (F.sum("total") / F.sum("n")).alias("prev_mean"),
        # at most one entry per slot of the day
        F.map_from_entries(F.collect_list(F.struct("time_bucket", F.col("total") / F.col("n")))).alias("by_slot"),
    )
    # A cell known today but not yesterday has lags only, so both sides of the join count.
    features = lags.join(days, ["geohash", "for_day"], "left").withColumnRenamed("for_day", "day")
    rows = labels.join(features, ["geohash", "day"], "left")
    return rows.select(
        "row_id", "geohash", "day", "time_bucket", F.col("demand").alias("label"),
        F.try_element_at("by_slot", F.col("time_bucket")).alias("prev_slot"), "prev_mean",
        *(f"lag_{k}" for k in range(1, N_LAGS + 1)),
    )
