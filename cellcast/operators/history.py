"""Summaries of one history day: per cell and slot, per cell and hour, per cell, global.

Every summary is a single ``groupBy().agg()``, so Spark combines partial aggregates on the
map side before shuffling: a cell with a huge number of readings costs one partial row per
map task, not one task. Exact medians are the exception to plain aggregation: they count each
value first and rank the counts with ``operators.sequence``, so no group is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.operators.sequence import ordered_sequence

HISTORY_DAY = 48


def history_slice(panel: DataFrame, day: int = HISTORY_DAY) -> DataFrame:
    """Rows of the clean panel on the history day; the input of every history summary."""
    return panel.where(F.col("day") == day)


def exact_median(df: DataFrame, key: str | None, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for even counts).

    Nulls and NaNs are ignored. With ``key=None`` the median is taken over all rows and the
    result has one column, ``median``; otherwise columns ``key`` and ``median``.
    """
    k = key or "_all"
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    if key is None:
        vals = vals.withColumn("_all", F.lit(0))
    # One row per key and value: a value that half the rows share costs no more than a rare one.
    uses = vals.groupBy(k, F.col(value).alias("_v")).agg(F.count("*").cast("double").alias("_uses"))
    ranked = ordered_sequence(uses, k, ["_v"], value="_uses")
    counts = vals.groupBy(k).agg(F.count("*").alias("_n"))

    def value_at(place):
        return F.max(F.when((F.col("cum_before") < place) & (place <= F.col("cum_before") + F.col("_uses")), F.col("_v")))

    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    med = ranked.join(counts, k).groupBy(k).agg(((value_at(low) + value_at(high)) / 2).alias("median"))
    return med.drop("_all") if key is None else med


def cell_bucket_mean(hist: DataFrame) -> DataFrame:
    """(geohash, time_bucket, n, mean_demand): repeated readings of a slot all count."""
    return hist.groupBy("geohash", "time_bucket").agg(
        F.count("*").alias("n"), F.avg("demand").alias("mean_demand")
    )


def cell_hour_mean(hist: DataFrame) -> DataFrame:
    """(geohash, hour, n, mean_demand): a mean of readings, not of slot means."""
    return hist.groupBy("geohash", "hour").agg(
        F.count("*").alias("n"), F.avg("demand").alias("mean_demand")
    )


def cell_stats(hist: DataFrame) -> DataFrame:
    """(geohash, n, mean, std, max, min, median); std is the sample std (null for n = 1)."""
    basic = hist.groupBy("geohash").agg(
        F.count("*").alias("n"),
        F.avg("demand").alias("mean"),
        F.stddev_samp("demand").alias("std"),
        F.max("demand").alias("max"),
        F.min("demand").alias("min"),
    )
    med = exact_median(hist, "geohash", "demand")
    return basic.join(med, "geohash", "left")


def global_hour_mean(hist: DataFrame) -> DataFrame:
    """(hour, n, mean_demand) over all cells; at most 24 rows."""
    return hist.groupBy("hour").agg(F.count("*").alias("n"), F.avg("demand").alias("mean_demand"))


def global_bucket_mean(hist: DataFrame) -> DataFrame:
    """(time_bucket, n, mean_demand) over all cells; at most 96 rows."""
    return hist.groupBy("time_bucket").agg(
        F.count("*").alias("n"), F.avg("demand").alias("mean_demand")
    )


def global_baselines(hist: DataFrame) -> DataFrame:
    """One row: n_rows, mean_demand, median_temperature (exact; null without temperatures)."""
    base = hist.agg(F.count("*").alias("n_rows"), F.avg("demand").alias("mean_demand"))
    med = exact_median(hist, None, "temperature").withColumnRenamed("median", "median_temperature")
    # both sides are global aggregates of at most one row
    return base.join(F.broadcast(med), how="left")


def shrunk_cell_mean(hist: DataFrame, m: float = 10.0) -> DataFrame:
    """Empirical-Bayes mean per cell: (sum + m * parent) / (n + m), parent = overall mean."""
    parent = hist.agg(F.avg("demand").alias("_parent"))
    cells = hist.groupBy("geohash").agg(
        F.count("*").alias("n"), F.avg("demand").alias("raw_mean"), F.sum("demand").alias("_sum")
    )
    # parent is a global aggregate: exactly one row
    return cells.join(F.broadcast(parent)).select(
        "geohash",
        "n",
        "raw_mean",
        ((F.col("_sum") + m * F.col("_parent")) / (F.col("n") + m)).alias("shrunk_mean"),
    )
