"""Streaming jobs run to completion over the feed table in a data folder.

Each job starts the Structured Streaming query with an available-now trigger over the
``observations`` deliveries in ``data_dir``, waits until everything available has been
consumed, and returns the resulting table. Outputs and checkpoints go to a fresh folder
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.plans.common import with_views
from cellcast.session import scratch_path
from cellcast.streaming import feed

STREAM_INGEST_OBSERVATIONS_SQL = with_views("SELECT * FROM P")


def stream_ingest_observations(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Clean panel built by the streaming ingest (same rows as the batch ingest)."""
    base = scratch_path(spark, "stream-ingest")
    q = feed.start_panel_ingest(
        feed.observation_stream(spark, data_dir, files_per_batch=files_per_batch),
        f"{base}/panel",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    q.awaitTermination()
    return feed.read_panel(spark, f"{base}/panel")


UPSERT_SLOT_MEANS_SQL = with_views(
    """SELECT geohash, day, time_bucket, count(*) AS n_readings, avg(demand) AS mean_demand,
  max(received_at) AS last_received_at FROM P GROUP BY 1, 2, 3"""
)


def upsert_slot_means(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-slot reading counts, mean demand and latest arrival, merged batch by batch."""
    base = scratch_path(spark, "slot-table")
    q = feed.start_slot_upsert(
        feed.observation_stream(spark, data_dir, files_per_batch=files_per_batch),
        f"{base}/table",
        f"{base}/checkpoint",
    )
    q.awaitTermination()
    return feed.slot_means(feed.read_slot_table(spark, f"{base}/table"))


ON_TIME_SLOT_MEANS_SQL = with_views(
    """SELECT geohash, day, time_bucket, count(*) AS n, avg(demand) AS mean_demand FROM P
WHERE received_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_days(day - 1)
  + to_minutes((time_bucket + 1) * 15) + INTERVAL 6 HOUR
GROUP BY 1, 2, 3"""
)


def on_time_slot_means(
    spark: SparkSession, data_dir: str, lateness: str = "6 hours", files_per_batch: int | None = None
) -> DataFrame:
    """Per-slot means counting readings that arrive within ``lateness`` of the slot end."""
    base = scratch_path(spark, "on-time")
    q = feed.start_on_time_means(
        feed.observation_stream(spark, data_dir, files_per_batch=files_per_batch),
        f"{base}/table",
        f"{base}/final",
        f"{base}/checkpoint",
        lateness,
    )
    q.awaitTermination()
    return feed.on_time_means(feed.read_slot_table(spark, f"{base}/table"))
