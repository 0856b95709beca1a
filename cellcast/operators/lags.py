"""Training series of each cell: order, lags, warm-up rows, and frozen lags for requests.

The training series of a cell is its clean readings from the history day on, ordered by
(day, time_bucket, row_id). Lags count readings, not time: they skip empty slots and cross
from one day into the next. Position and lags come from the range-partitioned
``ordered_sequence`` (no per-cell task); the last three readings per cell use a top-k
window, which Spark limits on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.operators.sequence import ordered_sequence

SERIES_ORDER = ["day", "time_bucket", "row_id"]
N_LAGS = 3


def training_series(panel: DataFrame, history_day: int = 48) -> DataFrame:
    """Clean readings from the history day on."""
    return panel.where(F.col("day") >= history_day)


def series_with_lags(series: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Adds ``seq`` (1-based position in the cell's series) and ``lag_1``..``lag_n``."""
    out = ordered_sequence(series, "geohash", SERIES_ORDER, "demand", n_lags)
    return out.drop("cum_before").withColumn("seq", F.col("seq").cast("int"))


def drop_warmup_rows(with_lags: DataFrame) -> DataFrame:
    """Training rows: every reading except the first of its cell (the one without lag_1)."""
    return with_lags.where(F.col("seq") > 1)


def last_readings(series: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """(geohash, lag_1..lag_n): demand of the last n readings of each cell's series."""
    w = Window.partitionBy("geohash").orderBy(*[F.col(c).desc() for c in SERIES_ORDER])
    top = series.select("geohash", *SERIES_ORDER, "demand").withColumn(
        "_rn", F.row_number().over(w)
    ).where(F.col("_rn") <= n_lags)
    return top.groupBy("geohash").agg(
        *[F.max(F.when(F.col("_rn") == k, F.col("demand"))).alias(f"lag_{k}") for k in range(1, n_lags + 1)]
    )


def last_observed_lags(requests: DataFrame, series: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Requests with their cell's last n readings as lag_1..lag_n (0 when missing)."""
    last = last_readings(series, n_lags)
    joined = requests.join(last, "geohash", "left")
    return joined.withColumns(
        {f"lag_{k}": F.coalesce(F.col(f"lag_{k}"), F.lit(0.0)) for k in range(1, n_lags + 1)}
    )


def lag_difference(df: DataFrame) -> DataFrame:
    """diff_1 = lag_1 - lag_2 (null when either is null)."""
    return df.withColumn("diff_1", F.col("lag_1") - F.col("lag_2"))
