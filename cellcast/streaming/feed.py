"""Structured Streaming over the observation feed: clean panel, slot table, on-time means.

The feed is read as a file stream (one file per delivery, in arrival order). Every reading
is validated like the batch ingest, and replays are removed by ``row_id``. By default every id
is remembered, so no reading is lost however late its file arrives; the state grows by one id
per reading. A feed that surely arrives in order can pass a ``delay``: ids older than that are
forgotten, and so are readings that arrive later still.

Sinks run in ``foreachBatch`` and are idempotent per batch id, so a batch re-run after a
failure or restart overwrites its own output instead of appending twice; the checkpoint
folder holds offsets and de-duplication state, so a restart resumes exactly where it
stopped.

The slot table is kept as versions partitioned by day: a batch rewrites only the days it
touches (new version folder) and records them in a small manifest, so late readings merge
into their existing slots without rewriting the whole table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellcast.functions.clock import slot_end
from cellcast.sources.observations import OBSERVATION_SCHEMA, PANEL_COLUMNS, classify_readings

SLOT_KEYS = ["geohash", "day", "time_bucket"]


def observation_stream(
    spark: SparkSession, source_dir: str, pattern: str = "observations*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Streaming DataFrame over the feed's parquet deliveries in ``source_dir``."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In the path, the pattern may name files or whole folders of part files.
    return reader.parquet(f"{source_dir}/{pattern}")


def deduplicated(stream: DataFrame, delay: str | None = None) -> DataFrame:
    """Validated readings (with ``reject_reason``), replays removed across batches."""
    checked = classify_readings(stream)
    if delay is None:
        return checked.dropDuplicates(["row_id"])
    return checked.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["row_id"])


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# --- clean panel ---------------------------------------------------------------------------


def start_panel_ingest(
    stream: DataFrame,
    panel_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    delay: str | None = None,
) -> StreamingQuery:
    """Stream accepted readings into the panel (partitioned by day) and rejected ones into
    the quarantine, each batch under its own ``batch_id=`` folder (overwritten on re-run)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = batch.where(F.col("reject_reason").isNull()).select(*PANEL_COLUMNS)
        ok.write.mode("overwrite").partitionBy("day").parquet(f"{panel_path}/batch_id={batch_id}")
        bad = batch.where(F.col("reject_reason").isNotNull())
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        batch.unpersist()

    return _start(deduplicated(stream, delay), sink, checkpoint, available_now)


def read_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """The streamed panel, in the clean panel's columns."""
    return spark.read.schema(
        "row_id BIGINT, geohash STRING, hour INT, minute INT, time_bucket INT, demand DOUBLE, "
        "road_type STRING, lanes INT, large_vehicles STRING, landmarks STRING, temperature DOUBLE, "
        "weather_label STRING, received_at TIMESTAMP, batch_id BIGINT, day INT"
    ).parquet(panel_path).select(*PANEL_COLUMNS)


def _read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one before its first batch; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# --- slot table ----------------------------------------------------------------------------


def _manifest(spark: SparkSession, table_path: str) -> DataFrame:
    return _read_written(spark, f"{table_path}/_manifest", "day INT, version BIGINT, batch_id BIGINT")


def read_slot_table(spark: SparkSession, table_path: str, before_batch: int | None = None) -> DataFrame:
    """Current slot table (or its state before ``before_batch``): latest version per day."""
    man = _manifest(spark, table_path)
    if before_batch is not None:
        man = man.where(F.col("batch_id") < before_batch)
    latest = man.groupBy("day").agg(F.max("version").alias("version"))
    data = spark.read.schema(
        "geohash STRING, time_bucket INT, n_readings BIGINT, sum_demand DOUBLE, n_late BIGINT, "
        "last_received_at TIMESTAMP, version BIGINT, day INT"
    ).parquet(table_path) if latest.limit(1).count() else None
    if data is None:
        return spark.createDataFrame(
            [],
            "geohash STRING, day INT, time_bucket INT, n_readings BIGINT, sum_demand DOUBLE, "
            "n_late BIGINT, last_received_at TIMESTAMP",
        )
    # the manifest has one row per (day, version): small, and bounded by days x batches
    current = data.join(F.broadcast(latest), ["day", "version"])
    return current.select("geohash", "day", "time_bucket", "n_readings", "sum_demand", "n_late", "last_received_at")


def merge_slot_batch(spark: SparkSession, updates: DataFrame, table_path: str, batch_id: int) -> None:
    """Merge per-slot partial sums of one batch into the slot table.

    ``updates``: geohash, day, time_bucket, n_readings, sum_demand, n_late, last_received_at.
    Touched days are rewritten as version ``batch_id`` from the versions that precede the
    batch, so re-running a batch yields the same version.
    """
    updates = updates.persist()
    days = [r["day"] for r in updates.select("day").distinct().collect()]  # days touched by one batch
    if days:
        old = read_slot_table(spark, table_path, before_batch=batch_id).where(F.col("day").isin(days))
        o = old.select(*SLOT_KEYS, *[F.col(c).alias("o_" + c) for c in ("n_readings", "sum_demand", "n_late", "last_received_at")])
        merged = o.join(updates, SLOT_KEYS, "full").select(
            *SLOT_KEYS,
            (F.coalesce("o_n_readings", F.lit(0)) + F.coalesce("n_readings", F.lit(0))).alias("n_readings"),
            (F.coalesce("o_sum_demand", F.lit(0.0)) + F.coalesce("sum_demand", F.lit(0.0))).alias("sum_demand"),
            (F.coalesce("o_n_late", F.lit(0)) + F.coalesce("n_late", F.lit(0))).alias("n_late"),
            F.greatest("o_last_received_at", "last_received_at").alias("last_received_at"),
        )
        merged.write.mode("overwrite").partitionBy("day").parquet(f"{table_path}/version={batch_id}")
        man = spark.createDataFrame([(d, batch_id, batch_id) for d in days], "day INT, version BIGINT, batch_id BIGINT")
        man.write.mode("overwrite").parquet(f"{table_path}/_manifest/batch={batch_id}")
    updates.unpersist()


def _slot_updates(batch: DataFrame, counted=None) -> DataFrame:
    ok = batch.where(F.col("reject_reason").isNull())
    c = F.lit(True) if counted is None else counted
    return ok.groupBy(*SLOT_KEYS).agg(
        F.count_if(c).alias("n_readings"),
        F.sum(F.when(c, F.col("demand"))).alias("sum_demand"),
        F.count_if(~c).alias("n_late"),
        F.max(F.when(c, F.col("received_at"))).alias("last_received_at"),
    )


def start_slot_upsert(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, delay: str | None = None
) -> StreamingQuery:
    """Stream the feed into the per-slot table (count, demand sum, latest arrival)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_slot_batch(batch.sparkSession, _slot_updates(batch), table_path, batch_id)

    return _start(deduplicated(stream, delay), sink, checkpoint, available_now)


def slot_means(table: DataFrame) -> DataFrame:
    """(geohash, day, time_bucket, n_readings, mean_demand, last_received_at) of a slot table."""
    return table.where(F.col("n_readings") > 0).select(
        *SLOT_KEYS,
        "n_readings",
        (F.col("sum_demand") / F.col("n_readings")).alias("mean_demand"),
        "last_received_at",
    )


# --- on-time slot means --------------------------------------------------------------------


def start_on_time_means(
    stream: DataFrame,
    table_path: str,
    final_path: str,
    checkpoint: str,
    lateness: str = "6 hours",
    available_now: bool = True,
    delay: str | None = None,
) -> StreamingQuery:
    """Per-slot means counting only readings received within ``lateness`` of the slot end.

    Readings past the bound are counted as too late. After each batch, slots whose bound
    has passed (relative to the newest arrival seen) are emitted to ``final_path`` once.
    """
    bound = F.expr(f"INTERVAL {lateness}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = F.col("received_at") <= slot_end(F.col("day"), F.col("time_bucket")) + bound
        merge_slot_batch(spark, _slot_updates(batch, counted), table_path, batch_id)
        newest = batch.agg(F.max("received_at")).first()[0]
        if newest is not None:
            table = read_slot_table(spark, table_path)
            done = table.where(
                (slot_end(F.col("day"), F.col("time_bucket")) + bound < F.lit(newest)) & (F.col("n_readings") > 0)
            )
            emitted = _read_written(spark, final_path, "geohash STRING, day INT, time_bucket INT, batch_id BIGINT")
            done = done.join(emitted.where(F.col("batch_id") < batch_id), SLOT_KEYS, "left_anti")
            done.write.mode("overwrite").parquet(f"{final_path}/batch_id={batch_id}")

    return _start(deduplicated(stream, delay), sink, checkpoint, available_now)


def on_time_means(table: DataFrame) -> DataFrame:
    """(geohash, day, time_bucket, n, mean_demand) over slots with a counted reading."""
    return table.where(F.col("n_readings") > 0).select(
        *SLOT_KEYS, F.col("n_readings").alias("n"), (F.col("sum_demand") / F.col("n_readings")).alias("mean_demand")
    )
