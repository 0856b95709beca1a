"""History lookups per cell and slot, computed once on the dense cell x slot grid.

For every cell with history the grid holds its 96 slots. Offsets (slot -2..+2), the
centred rolling window (slot +-3) and the hour mean are window or join expressions over
that grid, whose window groups are exactly 96 rows per cell whatever the number of
readings. Rows (readings or requests) then pick their features with one equi-join on
(geohash, time_bucket), instead of one lookup per feature per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.clock import SLOTS_PER_DAY
from cellcast.operators.history import cell_bucket_mean, cell_hour_mean

OFFSET_COLUMNS = {-2: "d48_bm2", -1: "d48_bm1", 0: "d48_b0", 1: "d48_bp1", 2: "d48_bp2"}
GRID_FEATURES = [*OFFSET_COLUMNS.values(), "d48_w3m", "d48_w3s", "d48_hour"]


def slot_grid(cells: DataFrame) -> DataFrame:
    """Expand a table with a ``geohash`` column to one row per cell and slot 0..95."""
    return cells.withColumn("time_bucket", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))))


def history_grid(hist: DataFrame, window: int = 3) -> DataFrame:
    """(geohash, time_bucket, slot_mean, geo_mean, d48_bm2 .. d48_bp2, d48_w3m, d48_w3s, d48_hour).

    One row per history cell and slot. Offsets fall back to the cell mean when the target
    slot is empty or off the day (no wrap at midnight). The rolling mean and population std
    run over the slot means present in slot-3..slot+3 (each slot once), and fall back to the
    cell mean for both when the window is empty. The hour feature is the mean of the cell's
    readings in the slot's hour, else the cell mean.
    """
    cell_mean = hist.groupBy("geohash").agg(F.avg("demand").alias("geo_mean"))
    slots = cell_bucket_mean(hist).select("geohash", "time_bucket", F.col("mean_demand").alias("slot_mean"))
    hours = cell_hour_mean(hist).select("geohash", "hour", F.col("mean_demand").alias("_hour_mean"))
    grid = slot_grid(cell_mean).join(slots, ["geohash", "time_bucket"], "left")
    w = Window.partitionBy("geohash").orderBy("time_bucket")
    frame = w.rowsBetween(-window, window)
    cols = {}
    for off, name in OFFSET_COLUMNS.items():
        shifted = (
            F.col("slot_mean")
            if off == 0
            else (F.lead("slot_mean", off) if off > 0 else F.lag("slot_mean", -off)).over(w)
        )
        cols[name] = F.coalesce(shifted, F.col("geo_mean"))
    cols["d48_w3m"] = F.coalesce(F.avg("slot_mean").over(frame), F.col("geo_mean"))
    cols["d48_w3s"] = F.coalesce(F.stddev_pop("slot_mean").over(frame), F.col("geo_mean"))
    cols["hour"] = (F.col("time_bucket") / 4).cast("int")
    grid = grid.withColumns(cols)
    grid = grid.join(hours, ["geohash", "hour"], "left").withColumn(
        "d48_hour", F.coalesce("_hour_mean", "geo_mean")
    )
    return grid.select("geohash", "time_bucket", "slot_mean", "geo_mean", *GRID_FEATURES)


def attach_grid_features(rows: DataFrame, grid: DataFrame, features=GRID_FEATURES) -> DataFrame:
    """Left-join grid features to rows on (geohash, time_bucket).

    A cell without history gets 0; a row without a slot (unparseable clock) gets null.
    """
    picked = grid.select("geohash", "time_bucket", *features)
    joined = rows.join(picked, ["geohash", "time_bucket"], "left")
    has_slot = F.col("time_bucket").isNotNull()
    return joined.withColumns(
        {f: F.when(has_slot, F.coalesce(F.col(f), F.lit(0.0))) for f in features}
    )
