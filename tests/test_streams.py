"""Streaming jobs: same result as the batch computation, across batches and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellcast.plans import streams as st
from cellcast.streaming import feed
from tests.compare import assert_same, duck


@pytest.mark.parametrize(
    "job,sql,keys",
    [
        (st.stream_ingest_observations, st.STREAM_INGEST_OBSERVATIONS_SQL, ["row_id"]),
        (st.upsert_slot_means, st.UPSERT_SLOT_MEANS_SQL, ["geohash", "day", "time_bucket"]),
        (st.on_time_slot_means, st.ON_TIME_SLOT_MEANS_SQL, ["geohash", "day", "time_bucket"]),
    ],
    ids=["stream_ingest_observations", "upsert_slot_means", "on_time_slot_means"],
)
def test_single_batch_matches_sql(spark, odd_dir, job, sql, keys):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql), keys)


@pytest.fixture(scope="module")
def split_feed(spark, odd_dir):
    """The odd feed cut into arrival-ordered deliveries, replays spread over files."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{odd_dir}/observations.parquet")
    edges = raw.select(F.percentile_approx("received_at", [0.2, 0.4, 0.6, 0.8])).first()[0]
    bounds = [None, *edges, None]
    for i in range(len(bounds) - 1):
        part = raw
        if bounds[i] is not None:
            part = part.where(F.col("received_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("received_at") < F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{out}/stage-{i}")
        src = [f for f in os.listdir(f"{out}/stage-{i}") if f.endswith(".parquet")][0]
        os.rename(f"{out}/stage-{i}/{src}", f"{out}/observations-{i:02d}.parquet")
        os.utime(f"{out}/observations-{i:02d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return out


def test_restarts_do_not_lose_or_double(spark, odd_dir, split_feed):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(3):
        # each run takes one delivery per batch and stops when the available files are done
        q = feed.start_slot_upsert(
            feed.observation_stream(spark, split_feed, files_per_batch=2), f"{base}/table", f"{base}/ckpt"
        )
        q.awaitTermination()
    got = feed.slot_means(feed.read_slot_table(spark, f"{base}/table"))
    assert_same(got, duck(odd_dir, st.UPSERT_SLOT_MEANS_SQL), ["geohash", "day", "time_bucket"])

    q = feed.start_panel_ingest(
        feed.observation_stream(spark, split_feed, files_per_batch=1),
        f"{base}/panel", f"{base}/quarantine", f"{base}/ckpt2",
    )
    q.awaitTermination()
    assert_same(feed.read_panel(spark, f"{base}/panel"), duck(odd_dir, st.STREAM_INGEST_OBSERVATIONS_SQL), ["row_id"])


def test_folder_tables_and_slots_emitted_once(spark, split_feed):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{base}/in")
    os.mkdir(f"{base}/in/observations.parquet")
    for k, name in enumerate(sorted(f for f in os.listdir(split_feed) if f.endswith(".parquet"))):
        os.link(f"{split_feed}/{name}", f"{base}/in/observations.parquet/part-{k}.parquet")
    stream = feed.observation_stream(spark, f"{base}/in", files_per_batch=1)
    feed.start_on_time_means(stream, f"{base}/table", f"{base}/final", f"{base}/ckpt").awaitTermination()
    final = spark.read.parquet(f"{base}/final")
    assert final.select("batch_id").distinct().count() > 1
    assert final.count() == final.select(*feed.SLOT_KEYS).distinct().count() > 0
