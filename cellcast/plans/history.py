"""Jobs on the whole history: training rows as known at the time, regular series, incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators.point_in_time import training_set
from cellcast.operators.slot_series import gap_filled, incidents
from cellcast.plans.common import narrow_panel, with_views
from cellcast.session import materialize, scratch_path

POINT_IN_TIME_TRAINING_SET_SQL = with_views(
    """, L AS (SELECT row_id, geohash, day, time_bucket, demand AS label FROM P
  WHERE day BETWEEN 2 AND 48 AND time_bucket BETWEEN 9 AND 55),
K AS (SELECT d, P.* FROM P, range(2, 49) t(d)
  WHERE (day = d - 1 OR (day = d AND time_bucket <= 8))
    AND received_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_days(CAST(d - 1 AS INTEGER)) + INTERVAL 135 MINUTE),
S AS (SELECT d AS day, geohash, time_bucket, avg(demand) AS prev_slot FROM K WHERE day < d GROUP BY ALL),
M AS (SELECT d AS day, geohash, avg(demand) AS prev_mean FROM K WHERE day < d GROUP BY ALL),
N AS (SELECT d AS day, geohash, demand,
  row_number() OVER (PARTITION BY d, geohash ORDER BY K.day DESC, time_bucket DESC, row_id DESC) AS k FROM K),
G AS (SELECT day, geohash, max(demand) FILTER (k = 1) AS lag_1, max(demand) FILTER (k = 2) AS lag_2,
  max(demand) FILTER (k = 3) AS lag_3 FROM N GROUP BY ALL)
SELECT row_id, geohash, day, time_bucket, label, prev_slot, prev_mean, lag_1, lag_2, lag_3
FROM L LEFT JOIN S USING (geohash, day, time_bucket) LEFT JOIN M USING (geohash, day) LEFT JOIN G USING (geohash, day)"""
)


def write_training_set(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the point-in-time training set as a table partitioned by day, and read it back."""
    # Labels, slot means and lags each read the readings, so they are cleaned and stored once.
    readings = materialize(narrow_panel(spark, data_dir, "received_at"))
    rows = training_set(readings)
    rows.write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past day replayed as a forecast day: labels with what was known at 02:15 that day."""
    return write_training_set(spark, data_dir, scratch_path(spark, "training-set"))


GAP_FILLED_PANEL_SQL = with_views(
    """, X AS (SELECT geohash, day * 96 + time_bucket AS t, count(*) AS n, avg(demand) AS x FROM P GROUP BY ALL),
E AS (SELECT geohash, min(t) AS a, max(t) AS b FROM X GROUP BY 1),
T AS (SELECT geohash, unnest(range(a, b + 1)) AS t FROM E),
F AS (SELECT T.geohash, T.t, n, x,
  last_value(CASE WHEN n > 0 THEN T.t END IGNORE NULLS) OVER back AS t0, last_value(x IGNORE NULLS) OVER back AS x0,
  first_value(CASE WHEN n > 0 THEN T.t END IGNORE NULLS) OVER ahead AS t1, first_value(x IGNORE NULLS) OVER ahead AS x1
  FROM T LEFT JOIN X USING (geohash, t)
  WINDOW back AS (PARTITION BY T.geohash ORDER BY T.t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    ahead AS (PARTITION BY T.geohash ORDER BY T.t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT geohash, CAST(t // 96 AS INTEGER) AS day, CAST(t % 96 AS INTEGER) AS time_bucket,
  CASE WHEN n > 0 THEN x ELSE x0 + (x1 - x0) * (t - t0) / (t1 - t0) END AS demand,
  coalesce(n, 0) AS n_readings, CAST(CASE WHEN n > 0 THEN 0 ELSE t1 - t0 - 1 END AS INTEGER) AS gap FROM F"""
)


def gap_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular series per cell: every slot from its first to its last reading, gaps filled."""
    return gap_filled(narrow_panel(spark, data_dir))


DEMAND_INCIDENTS_SQL = with_views(
    """, X AS (SELECT geohash, time_bucket, day * 96 + time_bucket AS t, avg(demand) AS x FROM P GROUP BY geohash, day, time_bucket),
U AS (SELECT *, median(x) OVER w AS usual, count(*) OVER w AS c FROM X WINDOW w AS (PARTITION BY geohash, time_bucket)),
S AS (SELECT *, x - usual AS off, median(abs(x - usual)) OVER (PARTITION BY geohash, time_bucket) AS spread FROM U WHERE c >= 7),
A AS (SELECT *, CASE WHEN off > 0 THEN 'high' ELSE 'low' END AS direction FROM S
  WHERE abs(off) > 4 * spread + 1e-9 AND abs(off) > 0.05 + 1e-9),
B AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 4 THEN 0 ELSE 1 END AS starts FROM A WINDOW w AS (PARTITION BY geohash, direction ORDER BY t)),
C AS (SELECT *, sum(starts) OVER (PARTITION BY geohash, direction ORDER BY t) AS k FROM B)
SELECT geohash, CAST(min(t) // 96 AS INTEGER) AS start_day, CAST(min(t) % 96 AS INTEGER) AS start_bucket,
  CAST(max(t) // 96 AS INTEGER) AS end_day, CAST(max(t) % 96 AS INTEGER) AS end_bucket,
  direction, count(*) AS n_slots, arg_max(off, abs(off)) AS peak
FROM C GROUP BY geohash, direction, k"""
)


def demand_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a cell's demand was far above or below usual for the time of day."""
    return incidents(narrow_panel(spark, data_dir))
