"""Mixing sources to target weights with hash thresholds instead of sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.llm.tables import apart, stored, word_count

LEVEL_BITS = 10
LEVELS = 6


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Share all words of ``sizes(source, size)`` among the sources by weight.

    Sources take the weights in code point order, a null source last. No source gets more
    than ``max_repeats`` times its size; what it would get beyond that is shared again. In
    order of size per weight, a source is capped if the level left to it reaches its cap; all
    others get the level of the first that is not. The windows here see one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place, F.lit(len(weights))) + 1)
    table = by_source.withColumn("weight", weight).withColumn("cap", (max_repeats * F.col("source_size")).cast("double"))
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", left / heavy).withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everyone)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(level * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
) -> DataFrame:
    """Choose how often each document is used so that sources meet their target word counts.

    A source is used whole as often as its target allows. The rest comes from the documents
    whose id hash is below a threshold: a histogram of words by hash bucket shows in which
    bucket the threshold lies, and only that bucket is split again, until one hash value is
    left. That document gives only as many words as are still missing. Nothing is sorted, and
    the choice depends on ids and sizes alone, so reruns agree.

    Returns one row per input row: the id, ``size`` (words), ``source_size``, ``target`` of
    its source and ``taken``, the words that the mix takes, repeats counted.

    * A null or empty text has size 0. A null source is a source of its own.
    * Rows with equal ids, null ones too, share a hash and are taken to the same extent.
    """
    used_bits = LEVEL_BITS * LEVELS
    digits = F.xxhash64(F.col(id_col)).bitwiseAND(F.lit((1 << used_bits) - 1))
    sizes = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), digits.alias("hash")),
        "sizes",
    ).withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_repeats))).otherwise(0)
    plan = source_targets(sizes, weights, max_repeats).withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))).drop("source")
    plan = stored(plan.withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("below", F.lit(0).cast("bigint")), "plan")

    for level in range(1, LEVELS + 1):
        shift = used_bits - level * LEVEL_BITS
        bucket = F.shiftright("hash", shift)
        inside = sizes.where("size > 0").groupBy("key", bucket.alias("bucket")) if level == 1 else (
            sizes.where("size > 0")
            .join(plan.select("key", "below"), "key")
            .where(F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("below", shift + LEVEL_BITS))
            .groupBy("key", bucket.alias("bucket"))
        )
        words = inside.agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        edge = words.withColumn("upto", upto).join(plan.select("key", "need"), "key").where("upto > need")
        edge = edge.groupBy("key").agg(F.min(F.struct("bucket", "upto", "words", "docs")).alias("edge"))
        plan = plan.drop("words", "docs").join(edge, "key", "left").select(
            "key", "source_size", "target", "whole",
            F.coalesce(F.col("need") - (F.col("edge.upto") - F.col("edge.words")), F.lit(0.0)).alias("need"),
            F.coalesce(F.shiftleft(F.col("edge.bucket"), shift), "below").alias("below"),
            F.coalesce("edge.words", F.lit(0)).alias("words"),
            F.coalesce("edge.docs", F.lit(0)).alias("docs"),
        )
        plan = stored(plan, "plan")
        if level == LEVELS or (plan.agg(F.max("docs")).first()[0] or 0) <= 1:
            break
    # What is left of each threshold's bucket is one document, or rows with one hash: they give
    # the share of their words that is still missing.
    part = F.when(F.col("words") > 0, F.least(F.col("need") / F.col("words"), F.lit(1.0))).otherwise(0.0)
    plan = plan.select("key", "source_size", "target", "whole", F.shiftright("below", shift).alias("edge"), part.alias("part"))
    place = F.shiftright("hash", shift)
    more = F.when(place < F.col("edge"), 1.0).when(place == F.col("edge"), F.col("part")).otherwise(0.0)
    taken = F.least(F.col("whole") * F.col("size") + F.round(more * F.col("size")).cast("bigint"), max_repeats * F.col("size"))
    return sizes.join(apart(plan), "key").select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))
