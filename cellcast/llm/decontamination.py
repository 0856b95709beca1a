"""Benchmark decontamination: shared rare n-gram seeds, then Smith-Waterman alignment.

An item's seeds are its pairs of neighbouring words. In an alignment with ``m`` matched words
and ``e`` edits, at least ``m - e - 1`` pairs survive. For the lowest accepted score this bound is
about a third of the item, whichever words were replaced or left out. An item can therefore do
without its pairs that are most frequent in the corpus, up to half the bound, and a stretch of
text with fewer of the others than the rest of the bound needs no alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.words import shingles, word_hashes

SEED_WORDS = 2
SHORT_WORDS = 4  # shorter items are only found as whole texts
_MATCH, _MISS, _GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman over words: the best local score and the end of its stretch of passage."""
    row = np.zeros(len(passage) + 1, np.int64)
    step = np.arange(len(passage) + 1) * -_GAP
    best, end = 0, 0
    for word in item:
        new = np.maximum(row + _GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, _MATCH, _MISS))
        row = np.maximum.accumulate(new + step) - step  # gaps along the passage
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _compare(words: np.ndarray, hits: np.ndarray, item: np.ndarray, need: int, min_score: float) -> tuple[float, int, int]:
    """Align the item with each stretch of the text that holds enough seeds; the best share wins.

    A score is at most the share of the item's words that the stretch has, so stretches with
    less than ``min_score`` of them need no alignment.
    """
    best = (0.0, 0, 0)
    for near in np.split(hits, np.flatnonzero(np.diff(hits) > len(item)) + 1):
        low = max(0, int(near[0]) - len(item))
        part = words[low : int(near[-1]) + SEED_WORDS + len(item)]
        if len(near) < need or np.isin(item, part).mean() < min_score:
            continue
        score, end = align(item, part)
        if score > best[0] * _MATCH * len(item):
            _, back = align(item[::-1], part[:end][::-1])
            best = (score / (_MATCH * len(item)), low + end - back, low + end)
    return best


def _seeds(words: np.ndarray) -> np.ndarray:
    """A short text is one seed, which no pair of words in a longer one equals."""
    if len(words) < SHORT_WORDS:
        return ~shingles(words, SHORT_WORDS)
    return shingles(words, SEED_WORDS)


class _Index(NamedTuple):
    """The seeds in order; those of place k belong to ``owners[bounds[k]:bounds[k + 1]]``."""

    seeds: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    need: np.ndarray
    ids: list[int]
    items: list[np.ndarray]


def _find(seeds: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in the text, place among the sorted seeds) of every seed found."""
    if not len(seeds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(seeds, found), len(seeds) - 1)
    at = np.flatnonzero(seeds[place] == found)
    return at, place[at]


def _seed_counts(docs: DataFrame, seeds: np.ndarray) -> np.ndarray:
    """How many texts hold each seed. Tasks return sums, at most one row per seed."""
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for _, bounds, words in word_hashes(batch.column(0)):
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    uses[np.unique(_find(shared.value, _seeds(words[a:b]))[1])] += 1
        used = np.flatnonzero(uses)
        yield pa.record_batch([pa.array(used), pa.array(uses[used])], names=["seed", "uses"])

    table = docs.select("text").mapInArrow(count, "seed bigint, uses bigint").groupBy("seed").agg(F.sum("uses").alias("uses")).toPandas()
    out = np.zeros(len(seeds), np.int64)
    out[table["seed"].to_numpy(np.int64)] = table["uses"].to_numpy(np.int64)
    return out


def _index(docs: DataFrame, items: dict[int, np.ndarray], min_score: float) -> _Index:
    """Leave each item its rarest seeds, and tell how many of them a copy surely has."""
    ids = sorted(items)
    found = [_seeds(items[k]) for k in ids]
    seeds = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    uses = _seed_counts(docs, seeds) if len(seeds) else seeds
    pairs, need = [np.zeros((0, 2), np.int64)], []
    for k, mine in enumerate(found):
        place, times = np.unique(np.searchsorted(seeds, mine), return_counts=True)
        sure = max(1, math.ceil(len(items[ids[k]]) * (4 * min_score - 1) / 3 - 1))
        order = np.argsort(-uses[place], kind="stable")
        spared = np.cumsum(times[order])
        drop = int(np.searchsorted(spared, sure // 2, side="right"))
        need.append(sure - int(spared[drop - 1] if drop else 0))
        kept = place[order[drop:]]
        pairs.append(np.stack([kept, np.full(len(kept), k)], axis=1))
    table = np.concatenate(pairs)
    table = table[np.argsort(table[:, 0], kind="stable")]
    used, begin = np.unique(table[:, 0], return_index=True)
    return _Index(seeds[used], np.append(begin, len(table)), table[:, 1], np.array(need, np.int64), ids, [items[k] for k in ids])


def _find_leaks(docs: DataFrame, items: dict[int, np.ndarray], min_score: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(_index(docs, items, min_score))
    names = ["id", "item_id", "score", "first_word", "end_word"]

    def candidates(words: np.ndarray, index: _Index) -> Iterator[tuple[int, np.ndarray]]:
        """Each item with enough seeds in the text, and their positions."""
        at, place = _find(index.seeds, _seeds(words))
        owned = np.diff(index.bounds)[place]
        first = np.repeat(index.bounds[place] - np.cumsum(owned) + owned, owned)
        owner = index.owners[first + np.arange(len(first))]
        order = np.argsort(owner, kind="stable")
        at, (mine, begin, count) = np.repeat(at, owned)[order], np.unique(owner[order], return_index=True, return_counts=True)
        for k in np.flatnonzero(count >= index.need[mine]):
            yield int(mine[k]), at[begin[k] : begin[k] + count[k]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            ids, out = batch.column(0), []
            for first, bounds, hashes in word_hashes(batch.column(1)):
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    for k, at in candidates(hashes[a:b], index):
                        score, start, end = _compare(hashes[a:b], at, index.items[k], int(index.need[k]), min_score)
                        if score >= min_score:
                            out.append((ids[first + i].as_py(), index.ids[k], score, start, end))
            types = (ids.type, pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array([x[c] for x in out], t) for c, t in enumerate(types)], names=names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(compare, f"id {kind}, item_id bigint, score double, first_word bigint, end_word bigint")


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_score: float = 0.5,
    block_items: int = 20_000,
) -> DataFrame:
    """Find texts that hold a benchmark item (``item_id``, ``text``), copied, edited or in part.

    A first pass over the texts counts the items' word pairs; a second aligns each item wherever
    enough of its rarer pairs are close together. Copies with words replaced or left out are
    never missed; one with added words is, if they part nearly all of its pairs.

    Returns one row for each text and item whose alignment reaches ``min_score`` of a full match:
    the id, ``item_id``, ``score`` (0 to 1), and ``first_word`` and ``end_word`` (exclusive) of
    the stretch.

    The benchmark is sent to the executors in blocks of ``block_items`` items.

    * Null and empty texts and items match nothing; items of under four words match only a text
      that is the same words and no others. Items without an id are left out.
    * Items that share an id are aligned as one text, in order of their words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    test = benchmark.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("bigint").alias("item_id"))
    test = test.agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    blocks = max(1, math.ceil(test.count() / block_items))
    found = []
    for k in range(blocks):
        part = test.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow().combine_chunks()
        ids, texts = part["item_id"].to_pylist(), pa.array(part["text"].to_pylist(), pa.string())
        items = {ids[first + i]: words[a:b] for first, bounds, words in word_hashes(texts) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a}
        found.append(_find_leaks(rows, items, min_score))
    return reduce(DataFrame.unionAll, found).withColumnRenamed("id", id_col)
