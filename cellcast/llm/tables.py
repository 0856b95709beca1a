"""Shared steps of the corpus operators: intermediate tables, ASCII lower case, key filters."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.session import scratch_path

KEY_BUCKETS = 1 << 20
ARROW_BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder under the checkpoint folder and read it back.

    While it is written, Python steps get batches of ``ARROW_BATCH_BYTES``, or a single longer
    row: both the executor and its Python workers hold a batch outside the heap.
    """
    path = scratch_path(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_SETTING)
    conf.set(_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z alone. Plain ASCII texts take the quick built-in function."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def key_bucket(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)).cast("int")


def bucket_filter(keys: DataFrame, *key: Column) -> DataFrame:
    """The hash buckets that ``keys`` fall in, as ``_bucket``: at most ``KEY_BUCKETS`` integers.

    The bound holds for any number of keys, so the result can be broadcast to sort out, before
    a shuffle, rows that surely have no partner. Rows of a shared bucket still need the join.
    """
    return F.broadcast(keys.select(key_bucket(*key).alias("_bucket")).distinct())


def apart(per_key: DataFrame) -> DataFrame:
    """Detach an aggregate from its key's partitioning before it is joined back to its rows.

    The join then shuffles both sides itself, and adaptive execution can split a key that
    holds a large part of the rows over many tasks.
    """
    return per_key.hint("rebalance")


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def without_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows whose id is not in ``ids`` (same column name); rows with a null id stay.

    Rows in a hash bucket without any of the ids pass at once, so only few texts are shuffled.
    """
    hit = bucket_filter(ids, F.col(id_col)).withColumn("_near", F.lit(True))
    marked = docs.withColumn("_bucket", key_bucket(F.col(id_col))).join(hit, "_bucket", "left")
    clean = marked.where("_near is null").select(*docs.columns)
    return clean.unionAll(marked.where("_near").join(ids.select(id_col), id_col, "left_anti").select(*docs.columns))
