"""Jobs on each cell's training series: order, lags, warm-up, holdout split, encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators import lags as lg
from cellcast.operators.history import HISTORY_DAY
from cellcast.operators.sequence import ordered_sequence
from cellcast.plans.common import panel, requests, with_views

_SERIES_VIEW = """, T AS (SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY day, time_bucket, row_id) AS seq,
  lag(demand, 1) OVER (PARTITION BY geohash ORDER BY day, time_bucket, row_id) AS lag_1,
  lag(demand, 2) OVER (PARTITION BY geohash ORDER BY day, time_bucket, row_id) AS lag_2,
  lag(demand, 3) OVER (PARTITION BY geohash ORDER BY day, time_bucket, row_id) AS lag_3
  FROM P WHERE day >= 48)
"""


def series(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """Training series with seq and lag_1..lag_3 (range-partitioned, no per-cell task)."""
    return lg.series_with_lags(lg.training_series(panel(spark, data_dir), history_day))


def training_rows(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    return lg.drop_warmup_rows(series(spark, data_dir, history_day))


SERIES_ORDER_SQL = with_views(_SERIES_VIEW + "SELECT row_id, geohash, CAST(seq AS INTEGER) AS seq FROM T")


def series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of each training reading in its cell's (day, slot, row_id) order."""
    return series(spark, data_dir).select("row_id", "geohash", "seq")


LAG_FEATURES_SQL = with_views(_SERIES_VIEW + "SELECT row_id, lag_1, lag_2, lag_3 FROM T")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the previous one, two and three readings of the cell's series."""
    return series(spark, data_dir).select("row_id", "lag_1", "lag_2", "lag_3")


DROP_WARMUP_ROWS_SQL = with_views(_SERIES_VIEW + "SELECT row_id, geohash FROM T WHERE seq > 1")


def drop_warmup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training readings: all but the first reading of each cell's series."""
    return training_rows(spark, data_dir).select("row_id", "geohash")


TEMPORAL_HOLDOUT_SPLIT_SQL = with_views(
    _SERIES_VIEW
    + "SELECT row_id, day, CASE WHEN day = 48 THEN 'fit' ELSE 'hold' END AS split FROM T WHERE seq > 1"
)


def holdout_split(rows: DataFrame, history_day: int = HISTORY_DAY) -> DataFrame:
    return rows.withColumn(
        "split", F.when(F.col("day") == history_day, F.lit("fit")).otherwise(F.lit("hold"))
    )


def temporal_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the history day fit; rows of later days are the holdout."""
    return holdout_split(training_rows(spark, data_dir)).select("row_id", "day", "split")


_LAST_VIEW = """, TL AS (SELECT geohash, demand, row_number() OVER (PARTITION BY geohash
    ORDER BY day DESC, time_bucket DESC, row_id DESC) AS rn FROM P WHERE day >= 48),
L AS (SELECT geohash, max(demand) FILTER (WHERE rn = 1) AS l1, max(demand) FILTER (WHERE rn = 2) AS l2,
    max(demand) FILTER (WHERE rn = 3) AS l3 FROM TL WHERE rn <= 3 GROUP BY geohash)
"""

LAST_OBSERVED_LAGS_SQL = with_views(
    _LAST_VIEW
    + """SELECT R.row_id, coalesce(l1, 0) AS lag_1, coalesce(l2, 0) AS lag_2, coalesce(l3, 0) AS lag_3
FROM R LEFT JOIN L ON L.geohash = R.geohash"""
)


def request_lags(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    t = lg.training_series(panel(spark, data_dir), history_day)
    return lg.last_observed_lags(requests(spark, data_dir), t)


def last_observed_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's cell's last three training readings (0 when fewer), for all horizons."""
    return request_lags(spark, data_dir).select("row_id", "lag_1", "lag_2", "lag_3")


LAG_DIFFERENCE_SQL = with_views(
    _SERIES_VIEW
    + _LAST_VIEW
    + """SELECT row_id, 'train' AS kind, lag_1 - lag_2 AS diff_1 FROM T
UNION ALL
SELECT R.row_id, 'request', coalesce(l1, 0) - coalesce(l2, 0) FROM R LEFT JOIN L ON L.geohash = R.geohash"""
)


def lag_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """lag_1 - lag_2 for training readings (null when short) and for requests (zeros filled)."""
    train = lg.lag_difference(series(spark, data_dir)).select(
        "row_id", F.lit("train").alias("kind"), "diff_1"
    )
    req = lg.lag_difference(request_lags(spark, data_dir)).select(
        "row_id", F.lit("request").alias("kind"), "diff_1"
    )
    return train.unionByName(req)


ORDERED_TARGET_ENCODING_SQL = with_views(
    _SERIES_VIEW
    + """, TR AS (SELECT * FROM T WHERE seq > 1),
PR AS (SELECT avg(demand) AS prior FROM TR),
C AS (SELECT geohash, sum(demand) AS s, count(*) AS n FROM TR GROUP BY geohash)
SELECT row_id, 'train' AS kind,
  (coalesce(sum(demand) OVER (PARTITION BY geohash ORDER BY day, time_bucket, row_id
     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 * PR.prior)
  / (count(*) OVER (PARTITION BY geohash ORDER BY day, time_bucket, row_id
     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS te_cell
FROM TR, PR
UNION ALL
SELECT R.row_id, 'request', (coalesce(C.s, 0) + 1 * PR.prior) / (coalesce(C.n, 0) + 1)
FROM R LEFT JOIN C ON C.geohash = R.geohash, PR"""
)


def target_encode_cells(train: DataFrame, reqs: DataFrame, a: float = 1.0) -> DataFrame:
    """Leakage-safe cell encodings: (row_id, kind, te_cell).

    A training row sees only strictly earlier training rows of its cell:
    (sum + a * prior) / (count + a); a request sees all of them. The running sum comes from
    the range-partitioned ``ordered_sequence``, so a hot cell is spread over many tasks.
    """
    prior = train.agg(F.avg("demand").alias("_prior"))
    seq = ordered_sequence(
        train.select("row_id", "geohash", *lg.SERIES_ORDER[:2], "demand"),
        "geohash",
        lg.SERIES_ORDER,
        "demand",
    )
    # prior is a global aggregate of one row
    tr = seq.join(F.broadcast(prior), how="left").select(
        "row_id",
        F.lit("train").alias("kind"),
        ((F.col("cum_before") + a * F.col("_prior")) / (F.col("seq") - 1 + a)).alias("te_cell"),
    )
    totals = train.groupBy("geohash").agg(F.sum("demand").alias("_s"), F.count("*").alias("_n"))
    rq = (
        reqs.select("row_id", "geohash")
        .join(totals, "geohash", "left")
        .join(F.broadcast(prior), how="left")
        .select(
            "row_id",
            F.lit("request").alias("kind"),
            ((F.coalesce("_s", F.lit(0.0)) + a * F.col("_prior")) / (F.coalesce("_n", F.lit(0)) + a)).alias(
                "te_cell"
            ),
        )
    )
    return tr.unionByName(rq)


def ordered_target_encoding(spark: SparkSession, data_dir: str, a: float = 1.0) -> DataFrame:
    """Cell encoding from earlier training readings only (all of them for requests)."""
    train = training_rows(spark, data_dir)
    return target_encode_cells(train, requests(spark, data_dir), a)
