"""Shared inputs of the jobs and the reference SQL they are checked against.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the raw tables as
``<name>.parquet``. The SQL constants state the same results in plain SQL (DuckDB dialect)
over the raw tables; tests run them and compare. ``PANEL_SQL`` is the clean panel and
``REQUESTS_SQL`` the normalised requests, the common start of most statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.forecasting import needed_readings
from cellcast.operators.history import HISTORY_DAY, history_slice
from cellcast.operators.spatial import cell_universe
from cellcast.sources.observations import accepted_readings, load_panel, load_requests, read_table

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_CLOCK_RE = r"'^([0-9]+):([0-9]+)(:[0-9]+)?$'"


def _clock_parts(col: str) -> str:
    t = _TRIM.format(c=col)
    h = f"CASE WHEN regexp_matches({t}, {_CLOCK_RE}) THEN TRY_CAST(regexp_extract({t}, {_CLOCK_RE}, 1) AS INTEGER) END"
    m = f"CASE WHEN regexp_matches({t}, {_CLOCK_RE}) THEN TRY_CAST(regexp_extract({t}, {_CLOCK_RE}, 2) AS INTEGER) END"
    return f"{h} AS _h, {m} AS _m"


# Clean panel: accepted readings, one row per row_id (replays are exact copies).
PANEL_SQL = f"""
SELECT DISTINCT row_id,
       lower({_TRIM.format(c='geohash')}) AS geohash,
       day, _h AS hour, _m AS minute, 4 * _h + _m // 15 AS time_bucket, demand,
       road_type, lanes, large_vehicles, landmarks,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       weather_label, received_at
FROM (SELECT *, {_clock_parts('clock')} FROM observations)
WHERE _h BETWEEN 0 AND 23 AND _m BETWEEN 0 AND 59
  AND demand IS NOT NULL AND NOT isnan(demand) AND demand BETWEEN 0 AND 1
"""

# Requests with canonical geohash; hour/minute/time_bucket null for an invalid clock.
REQUESTS_SQL = f"""
SELECT row_id, lower({_TRIM.format(c='geohash')}) AS geohash, day,
       CASE WHEN _ok THEN _h END AS hour, CASE WHEN _ok THEN _m END AS minute,
       CASE WHEN _ok THEN 4 * _h + _m // 15 END AS time_bucket, _ok AS clock_valid,
       road_type, lanes, large_vehicles, landmarks,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       weather_label
FROM (SELECT *, coalesce(_h BETWEEN 0 AND 23 AND _m BETWEEN 0 AND 59, false) AS _ok
      FROM (SELECT *, {_clock_parts('clock')} FROM requests))
"""


def with_views(body: str, history_day: int = HISTORY_DAY) -> str:
    """Prefix a statement with the common views P (panel), H (history day) and R (requests)."""
    return (
        f"WITH P AS ({PANEL_SQL}),\n"
        f"H AS (SELECT * FROM P WHERE day = {history_day}),\n"
        f"R AS ({REQUESTS_SQL})\n{body}"
    )


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_panel(spark, data_dir)


def narrow_panel(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """The clean panel with cell, time and demand alone, and the columns in ``more``."""
    return load_panel(spark, data_dir, ["row_id", "geohash", "day", "time_bucket", "demand", *more])


def forecast_panel(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """The part of the clean panel that a forecast looks at.

    It is picked before replays are dropped, so the long history is read but never shuffled.
    """
    return needed_readings(accepted_readings(read_table(spark, data_dir, "observations")), history_day).distinct()


def map_cells(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """The cell universe of the readings and requests. Replays add no cell, so they may stay."""
    seen = accepted_readings(read_table(spark, data_dir, "observations"), ["geohash", "day"])
    return cell_universe(seen, requests(spark, data_dir), history_day)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_requests(spark, data_dir)


def history(spark: SparkSession, data_dir: str, day: int = HISTORY_DAY) -> DataFrame:
    return history_slice(load_panel(spark, data_dir), day)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def valid_requests(req: DataFrame) -> DataFrame:
    return req.where(F.col("clock_valid"))


def history_slice_of(panel_df: DataFrame, day: int = HISTORY_DAY) -> DataFrame:
    return history_slice(panel_df, day)
