"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.tables import apart, ascii_lower, bucket_filter, key_bucket, stored


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256, all_digests: bool = False
) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z; the largest id of a group stays.

    Each step looks only at rows that the step before could not tell apart: byte lengths that
    occur twice, then (length, prefix hash) pairs that occur twice, then SHA-256 of the whole
    text. Survivors reach the next scan as a broadcast set of hash buckets of bounded size; a
    row that shares a bucket by chance is hashed in vain and found to be alone.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``digest``. ``digest`` is null where a text was told apart before its full hash;
    ``all_digests`` fills it for callers that store digests.

    * A null text equals an empty one. An empty table gives an empty result.
    * Repeated rows count towards their group and share one outcome, as they share the id.
    * Rows with a null id give way to any row with an id; among themselves all are kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).alias("length"))
    lengths = rows.groupBy("length").count().where("count > 1")
    same_length = rows.withColumn("_bucket", key_bucket(F.col("length"))).join(bucket_filter(lengths, F.col("length")), "_bucket")
    prefix = F.xxhash64(ascii_lower(F.substring("text", 1, prefix_chars)))
    starts = same_length.groupBy("length", prefix.alias("prefix")).count().where("count > 1")
    alike = bucket_filter(starts, F.col("length"), F.col("prefix")).withColumn("alike", F.lit(True))

    full = F.sha2(ascii_lower(F.col("text")), 256)
    hashed = rows.withColumn("_bucket", key_bucket(F.col("length"), prefix)).join(alike, "_bucket", "left")
    hashed = stored(
        hashed.select("id", "alike", (full if all_digests else F.when(F.col("alike"), full)).alias("digest")), "digests"
    )
    groups = hashed.where("alike").groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    joined = hashed.join(apart(groups.where("group_size > 1")), "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "digest",
    )
