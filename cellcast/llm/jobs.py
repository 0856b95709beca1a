"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.decontamination import leaked_items
from cellcast.llm.exact_dedup import exact_duplicates
from cellcast.llm.language_model import score_texts
from cellcast.llm.line_runs import drop_repeated_lines
from cellcast.llm.mixing import mix_sources
from cellcast.llm.ngram_join import near_duplicates
from cellcast.llm.private_data import KINDS, sanitise, span_count, span_names
from cellcast.llm.ranked_search import ranked_search
from cellcast.llm.secrets import scan_secrets
from cellcast.llm.token_counts import count_tokens
from cellcast.llm.toxicity import fit_toxicity, score_toxicity
from cellcast.llm.warc import assemble_captures, capture_index, read_records, write_captures
from cellcast.session import scratch_path


EXACT_DUPLICATE_GROUPS_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""

_TERMS = r"""regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"""

BENCHMARK_SEARCH_SQL = f"""
WITH d AS (SELECT doc_id, {_TERMS} AS terms FROM documents),
c AS (SELECT count(*) AS docs, sum(len(terms))::BIGINT AS total FROM d WHERE len(terms) > 0),
t AS (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM d),
f AS (SELECT doc_id, n, term, count(*) AS tf FROM t GROUP BY ALL),
w AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM f, c GROUP BY term, docs),
q AS (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark),
s AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total))))::BIGINT AS score
      FROM q JOIN f USING (term) JOIN w USING (term), c GROUP BY ALL)
SELECT item_id, row_number() OVER best AS rank, doc_id, score FROM s WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each text stays, with the digest of every text."""
    found = exact_duplicates(_table(spark, data_dir, "documents"), all_digests=True)
    return found.withColumnRenamed("digest", "text_sha256")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used in a mix with source weights 1, 2, 3."""
    return mix_sources(_table(spark, data_dir, "documents"))


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without line runs of 50 or more words that an earlier document has."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out rows."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the aligned stretch."""
    return leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def capture_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its captures."""
    path = scratch_path(spark, "archive")
    write_captures(_table(spark, data_dir, "pages"), path)
    return capture_index(assemble_captures(read_records(spark, path, with_payload=False)))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = sanitise(_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda x: x["kind"] < 4)
    counts = [span_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_names(known), 256).alias("base_sha256"), span_names(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; one in seven, by id hash, is not learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_lengths(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    return count_tokens(_table(spark, data_dir, "documents")).withColumn("over_limit", F.col("n_tokens") > limit)
