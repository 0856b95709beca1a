"""The best documents for every query text, by a word-weighting score in whole numbers.

The corpus is read once into shards: for each word of the queries, which documents hold it and
how often. A shard is searched for all queries. For one query, the short lists are summed term
by term into one accumulator per document; these sums then act as a single list, with the
highest sum as its bound. That list and the long ones are searched document by document, a block
at a time: lists whose bounds together can't lift a document into the best so far name no
candidates, and are only looked up for the candidates of the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.llm.tables import stored
from cellcast.llm.words import ALPHANUMERIC, small_batches, word_hashes

SHARD_DOCS = 1 << 16
SHARD_POSTINGS = 2_000_000
SHORT_SHARE = 32  # a list is short if under one in so many documents of the shard is in it
BLOCK_DOCS = 1 << 13

_SHARD = pa.schema([
    ("n_docs", pa.int64()), ("n_words", pa.int64()), ("terms", pa.list_(pa.int32())), ("found", pa.list_(pa.int64())),
    ("ids", pa.binary()), ("sizes", pa.binary()), ("docs", pa.binary()), ("often", pa.binary()),
])
_SHARD_DDL = "n_docs bigint, n_words bigint, terms array<int>, found array<bigint>, ids binary, sizes binary, docs binary, often binary"


@dataclass
class Queries:
    """Query texts as numbers of terms, with how often each term occurs in the query."""

    ids: list
    hashes: np.ndarray  # of all terms, sorted; a term's number is its place
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _queries(ids: list, texts: pa.Array) -> Queries:
    words = [hashes[a:b] for _, at, hashes in word_hashes(texts, in_word=ALPHANUMERIC) for a, b in zip(at[:-1], at[1:], strict=True)]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
    counted = [np.unique(np.searchsorted(known, w), return_counts=True) for w in words]
    return Queries(ids, known, [t for t, _ in counted], [n for _, n in counted])


def _shards(wanted) -> Callable:
    """Cut a partition into shards of bounded size: documents, and the lists of wanted terms."""

    def shard(ids: list, sizes: list, keys: list, often: list) -> pa.RecordBatch:
        sizes, keys, often = np.concatenate(sizes), np.concatenate(keys), np.concatenate(often)
        order = np.argsort(keys)
        keys, often = keys[order], often[order]
        terms, found = np.unique(keys // SHARD_DOCS, return_counts=True)
        packed = (np.concatenate(ids), sizes, (keys % SHARD_DOCS).astype(np.uint16), often.astype(np.min_scalar_type(often.max(initial=0))))
        row = (len(sizes), int(sizes.sum()), terms.astype(np.int32), found, *(x.tobytes() for x in packed))
        return pa.record_batch([pa.array([x], f.type) for x, f in zip(row, _SHARD, strict=True)], schema=_SHARD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value.hashes
        parts, n_docs, n_postings = ([], [], [], []), 0, 0
        for batch in small_batches(batches, 1):
            all_ids = batch.column(0).to_numpy()
            for first, at, words in word_hashes(batch.column(1), in_word=ALPHANUMERIC):
                for start in range(0, len(at) - 1, SHARD_DOCS):
                    bounds = at[start : start + SHARD_DOCS + 1]
                    sizes = np.diff(bounds)
                    filled = sizes > 0
                    if n_docs and (n_docs + filled.sum() > SHARD_DOCS or n_postings > SHARD_POSTINGS):
                        yield shard(*parts)
                        parts, n_docs, n_postings = ([], [], [], []), 0, 0
                    mine = words[bounds[0] : bounds[-1]]
                    place = np.minimum(np.searchsorted(known, mine), len(known) - 1)
                    hit = known[place] == mine
                    doc = np.repeat(n_docs + np.arange(filled.sum()), sizes[filled])
                    keys, often = np.unique(place[hit] * SHARD_DOCS + doc[hit], return_counts=True)
                    ids = all_ids[first + start : first + start + len(sizes)][filled]
                    for part, x in zip(parts, (ids, sizes[filled], keys, often), strict=True):
                        part.append(x)
                    n_docs, n_postings = n_docs + len(ids), n_postings + len(keys)
        if n_docs:
            yield shard(*parts)

    return run


class _Shard:
    """The lists of a shard, with what each entry adds to a document's score per unit of weight."""

    def __init__(self, row: dict, n_docs: int, n_words: int, n_terms: int) -> None:
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.docs = np.frombuffer(row["docs"], np.uint16).astype(np.int64)
        width = len(row["often"]) // max(1, len(self.docs))
        often = np.frombuffer(row["often"], f"u{max(1, width)}").astype(np.int64)
        length = 25 + 75 * np.frombuffer(row["sizes"], np.int64) * n_docs // n_words
        self.gain = 1_000_000_000 * often // (1000 * often + 8 * length[self.docs])
        self.begin, self.end, self.most = (np.zeros(n_terms, np.int64) for _ in range(3))
        ends = np.cumsum(row["found"], dtype=np.int64)
        self.end[row["terms"]] = ends
        self.begin[row["terms"]] = ends - row["found"]
        if len(ends):
            self.most[row["terms"]] = np.maximum.reduceat(self.gain, ends - row["found"])

    def lists(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(bound, documents, gains) of the lists to search: the short ones summed, the long ones."""
        size = self.end[terms] - self.begin[terms]
        short = size * SHORT_SHARE < len(self.ids)
        spans = [(slice(self.begin[t], self.end[t]), w) for t, w in zip(terms[short & (size > 0)], weights[short & (size > 0)], strict=True)]
        out = []
        if spans:
            docs = np.concatenate([self.docs[s] for s, _ in spans])
            order = np.argsort(docs, kind="stable")
            starts = np.flatnonzero(np.diff(docs[order], prepend=-1))
            sums = np.add.reduceat(np.concatenate([self.gain[s] * w for s, w in spans])[order], starts)
            out.append((int(sums.max()), docs[order][starts], sums))
        for t, w in zip(terms[~short], weights[~short], strict=True):
            at = slice(self.begin[t], self.end[t])
            out.append((int(self.most[t] * w), self.docs[at], self.gain[at] * w))
        return sorted((x for x in out if x[0] > 0), key=lambda x: x[0])


def _search(shard: _Shard, lists: list, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shard's documents into the ``best`` (scores, ids) so far."""
    reach = np.cumsum([0, *(bound for bound, _, _ in lists)])  # what the first k lists can add
    edges = np.arange(0, len(shard.ids) + BLOCK_DOCS, BLOCK_DOCS)
    cuts = [np.searchsorted(docs, edges) for _, docs, _ in lists]
    for b, low in enumerate(edges[:-1]):
        least = best[0][-1] if len(best[0]) == top else 1
        aside = int(np.searchsorted(reach, least)) - 1  # these lists alone can't reach ``least``
        if aside >= len(lists):
            continue
        total = np.zeros(BLOCK_DOCS, np.int64)
        for (_, docs, gains), cut in zip(lists[aside:], cuts[aside:], strict=True):
            at = slice(cut[b], cut[b + 1])
            total[docs[at] - low] += gains[at]
        found = np.flatnonzero(total)
        for k in range(aside - 1, -1, -1):
            found = found[total[found] + reach[k + 1] >= least]
            docs, gains = (x[cuts[k][b] : cuts[k][b + 1]] for x in lists[k][1:])
            if len(docs) and len(found):
                place = np.minimum(np.searchsorted(docs, found + low), len(docs) - 1)
                total[found] += np.where(docs[place] == found + low, gains[place], 0)
        found = found[total[found] >= least]
        if len(found):
            scores, ids = np.concatenate([best[0], total[found]]), np.concatenate([best[1], shard.ids[found + low]])
            order = np.lexsort((ids, -scores))[:top]
            best = scores[order], ids[order]
    return best


def _search_all(wanted, weights: np.ndarray, n_docs: int, n_words: int, top: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = wanted.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries.ids)
        for batch in batches:
            for k in range(batch.num_rows):
                shard = _Shard({c: batch.column(c)[k].as_py() for c in _SHARD.names}, n_docs, n_words, len(queries.hashes))
                for q, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats, strict=True)):
                    best[q] = _search(shard, shard.lists(terms, weights[terms] * repeats), best[q], top)
        found = [(q, i, s) for q, (scores, ids) in enumerate(best) for s, i in zip(scores.tolist(), ids.tolist(), strict=True)]
        yield pa.record_batch([pa.array([x[c] for x in found], pa.int64()) for c in range(3)], names=["query", "id", "score"])

    return run


def _rank(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark = docs.sparkSession
    # One block of queries; its size is bounded by the caller, not by the corpus.
    wanted = spark.sparkContext.broadcast(queries)
    shards = stored(docs.mapInArrow(_shards(wanted), _SHARD_DDL), "search-shards")
    n_docs, n_words = shards.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holders = shards.select(F.explode(F.arrays_zip("terms", "found")).alias("x")).groupBy("x.terms").agg(F.sum("x.found").alias("found"))
    weights = np.zeros(len(queries.hashes), np.int64)
    for term, found in holders.collect():  # one row per term of the queries at most
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found + 1)))
    found = stored(shards.mapInArrow(_search_all(wanted, weights, n_docs, n_words, top), "query bigint, id bigint, score bigint"), "search-hits")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query bigint, item_id bigint")
    return found.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(names), "query").select("item_id", "rank", "id", "score")


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    top: int = 10,
    block_queries: int = 20_000,
) -> DataFrame:
    """Find the ``top`` documents for each row of ``queries`` (``item_id``, ``text``).

    Terms are runs of letters and digits, where every character outside ASCII counts as a letter
    and A-Z as a-z. A document scores for every term of the query, repeats included: more if few
    documents hold the term, if it occurs often in this one, and if this one is short. All
    numbers are whole, so that scores are the same wherever and in whatever order they are added.

    Returns one row per query and document: ``item_id``, ``rank`` (from 1), the document's id and
    ``score``. Equal scores are ranked by id; documents that score 0 are left out.

    * Null and empty texts, of documents or queries, have no terms and are never found nor find.
    * Documents without an id are left out. Rows that share an id are separate documents, and
      queries that share an ``item_id`` separate queries.
    * Other columns are ignored; an empty table gives an empty result.

    Queries are sent to the executors in blocks of ``block_queries``; each block reads the corpus
    once. Ids are integers.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    asked = queries.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    blocks = max(1, math.ceil(asked.count() / block_queries))
    found = []
    for k in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        texts = pa.array(part["text"].to_pylist(), pa.string())
        wanted = _queries(part["item_id"].to_pylist(), texts)
        if len(wanted.hashes):
            found.append(_rank(rows, wanted, top))
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item_id bigint, rank int, id bigint, score bigint")]
    return reduce(DataFrame.unionAll, found).withColumnRenamed("id", id_col)
