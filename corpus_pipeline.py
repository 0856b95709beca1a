"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and returns the
documents that go on; ``run`` stores what a stage returns and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.decontamination import leaked_items
from cellcast.llm.line_runs import drop_repeated_lines
from cellcast.llm.mixing import mix_sources
from cellcast.llm.ngram_join import near_duplicates
from cellcast.llm.tables import stored, without_ids, word_count
from cellcast.llm.toxicity import fit_toxicity, score_toxicity

MAX_TOXICITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score ``MAX_TOXICITY`` or more.

    If the labels teach nothing, because there are none for these documents, all of them stay.
    """
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    if not len(model.features):
        return docs
    return score_toxicity(docs, model).where(F.col("score") < MAX_TOXICITY).select(*docs.columns)


def drop_seen_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line runs of earlier documents, and documents of which nothing else is left.

    ``n_chars``, if there is such a column, follows the text. Documents without an id stay as they are.
    """
    found = drop_repeated_lines(docs)
    found = found.where((F.col("removed_lines") == 0) | (word_count(F.col("text")) > 0))
    if "n_chars" in docs.columns:
        length = F.when(F.col("removed_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", length)
    return found.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows with the same id and text one stays. Documents without an id are never dropped.
    """
    groups = stored(near_duplicates(docs), "duplicate-groups")
    kept = without_ids(docs, "doc_id", groups.where("component_id <> doc_id"))
    twice = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if twice.isEmpty():
        return kept
    copies = kept.join(twice.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without_ids(kept, "doc_id", twice).unionByName(copies)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Documents without an id stay."""
    leaks = leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without_ids(docs, "doc_id", stored(leaks.select("doc_id").distinct(), "leaks"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their shares; ``copy`` counts from 0.

    A document of which the mix takes a part counts whole if that part is at least half. Rows with
    equal ids, null ones too, are repeated alike. An input column ``copy`` is replaced.
    """
    copies = F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies")
    used = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("_id")).agg(copies).where("_copies > 0")
    docs = docs.drop("copy")
    rows = docs.join(used, F.col("doc_id").eqNullSafe(F.col("_id")))
    return rows.select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_seen_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
