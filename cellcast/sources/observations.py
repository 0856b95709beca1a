"""The observation feed and forecast requests: reading, validation and normalisation.

A reading is accepted when its clock parses (see ``functions.clock``) and its demand is a
number in [0, 1]. Accepted readings get a canonical geohash (trimmed, lower case), hour,
minute and slot; NaN temperatures become null; text attributes pass through untouched.
Replays are exact copies of an earlier reading (same ``row_id``) and are kept once.

The batch job writes the clean panel partitioned by ``day`` (so every history summary prunes
to the days it needs), writes rejected rows with a reason to a quarantine table, and reports
accepted, rejected and replayed counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.clock import normalize_cell, parse_clock

PANEL_COLUMNS = [
    "row_id",
    "geohash",
    "day",
    "hour",
    "minute",
    "time_bucket",
    "demand",
    "road_type",
    "lanes",
    "large_vehicles",
    "landmarks",
    "temperature",
    "weather_label",
    "received_at",
]

REQUEST_COLUMNS = [
    "row_id",
    "geohash",
    "day",
    "hour",
    "minute",
    "time_bucket",
    "clock_valid",
    "road_type",
    "lanes",
    "large_vehicles",
    "landmarks",
    "temperature",
    "weather_label",
]

OBSERVATION_SCHEMA = (
    "row_id BIGINT, geohash STRING, day INT, clock STRING, demand DOUBLE, road_type STRING, "
    "lanes INT, large_vehicles STRING, landmarks STRING, temperature DOUBLE, "
    "weather_label STRING, received_at TIMESTAMP"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _nan_to_null(c):
    return F.when(~F.isnan(c), c)


def classify_readings(raw: DataFrame) -> DataFrame:
    """Parse and validate raw readings; adds ``reject_reason`` (null when accepted)."""
    clock = parse_clock(F.col("clock"))
    demand = F.col("demand")
    reason = (
        F.when(~clock["valid"], F.lit("bad_clock"))
        .when(demand.isNull(), F.lit("missing_demand"))
        .when(F.isnan(demand), F.lit("nan_demand"))
        .when((demand < 0) | (demand > 1), F.lit("demand_out_of_range"))
    )
    return raw.withColumns(
        {
            "geohash": normalize_cell(F.col("geohash")),
            "hour": clock["hour"],
            "minute": clock["minute"],
            "time_bucket": clock["time_bucket"],
            "temperature": _nan_to_null(F.col("temperature")),
            "reject_reason": reason,
        }
    )


def accepted_readings(raw: DataFrame, columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """Accepted readings with their replays, for jobs whose result does not depend on copies."""
    accepted = classify_readings(raw).where(F.col("reject_reason").isNull())
    return accepted.select("row_id", *(c for c in columns if c != "row_id"))


def clean_panel(raw: DataFrame, columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """The clean labelled panel: one row per accepted ``row_id``.

    ``columns`` are those that the caller reads; only they and ``row_id`` are scanned and shuffled.

    Replays are exact copies of their original (every column equal), so a hash
    ``distinct`` keeps one per ``row_id`` independently of order. (``dropDuplicates(["row_id"])``
    would let Catalyst prune unread columns, but its ``first`` values over strings force a
    sort-based aggregate, which measured two to three times slower than the hash distinct.)
    """
    return without_replays(accepted_readings(raw, columns))


def without_replays(readings: DataFrame) -> DataFrame:
    """Each reading once.

    Rows are dealt out by ``row_id`` before they are compared. Without that, every task would
    first gather the distinct rows of its piece of the input, nearly all of them, in memory.
    """
    return readings.repartition("row_id").distinct()


def load_panel(spark: SparkSession, data_dir: str, columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """Clean panel built from the raw ``observations`` table in ``data_dir``."""
    return clean_panel(read_table(spark, data_dir, "observations"), columns)


def normalize_requests(raw: DataFrame) -> DataFrame:
    """Requests with canonical geohash and parsed clock; a bad clock leaves nulls."""
    clock = parse_clock(F.col("clock"))
    return raw.withColumns(
        {
            "geohash": normalize_cell(F.col("geohash")),
            "hour": clock["hour"],
            "minute": clock["minute"],
            "time_bucket": clock["time_bucket"],
            "clock_valid": clock["valid"],
            "temperature": _nan_to_null(F.col("temperature")),
        }
    ).select(*REQUEST_COLUMNS)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_requests(read_table(spark, data_dir, "requests"))


def ingest_observations_job(
    spark: SparkSession,
    source: DataFrame,
    panel_path: str,
    quarantine_path: str,
) -> dict[str, int]:
    """Validate ``source``, write the clean panel and the quarantine, and return counts.

    The panel is written partitioned by ``day``; the quarantine keeps every rejected input
    row with its ``reject_reason``. Counts: ``accepted`` distinct accepted row_ids,
    ``rejected`` rejected input rows, ``replayed`` accepted input rows that repeat a row_id.
    """
    checked = classify_readings(source)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    rejected.write.mode("overwrite").parquet(quarantine_path)
    accepted = checked.where(F.col("reject_reason").isNull()).select(*PANEL_COLUMNS)
    without_replays(accepted).write.mode("overwrite").partitionBy("day").parquet(panel_path)
    counts = checked.agg(
        F.count_if(F.col("reject_reason").isNull()).alias("accepted_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    ).first()
    written = spark.read.parquet(panel_path).count()
    return {
        "accepted": int(written),
        "rejected": int(counts["rejected"]),
        "replayed": int(counts["accepted_rows"]) - int(written),
    }
