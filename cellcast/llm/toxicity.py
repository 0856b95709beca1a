"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams and skip-grams."""

from __future__ import annotations

import mmap
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.words import mix, small_batches, word_hashes

_PAIR, _SKIP = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


STEM_BYTES = (4, 5, 6)  # inflected forms share these beginnings


class Fit(NamedTuple):
    """Settings of the fit. ``max_rows`` bounds the labelled texts that one task learns from."""

    max_rows: int = 20_000
    bits: int = 20
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 1.0


class Weights(NamedTuple):
    """The non-zero weights by feature number, and the intercept."""

    features: np.ndarray
    values: np.ndarray
    intercept: float


def text_features(words: np.ndarray, stems: list[np.ndarray], bits: int) -> np.ndarray:
    """Feature numbers of a text's words and stems, word pairs, and pairs around one word."""
    mask = np.uint64((1 << bits) - 1)
    found = [mix(words), *(mix(stem ^ np.uint64(k + 1)) for k, stem in enumerate(stems))]
    if len(words) > 1:
        found.append(mix(words[:-1] * _PAIR + words[1:]))
    if len(words) > 2:
        found.append(mix(words[:-2] * _SKIP + words[2:]))
    return (np.concatenate(found) & mask).astype(np.int64)


def _features(texts: pa.Array, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, feature numbers) of every text."""
    for (first, bounds, words), *cut in zip(word_hashes(texts), *(word_hashes(texts, k) for k in STEM_BYTES), strict=True):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            yield first + i, text_features(words[a:b], [stem[a:b] for _, _, stem in cut], bits)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _ftrl(examples: list[tuple[np.ndarray, int]], fit: Fit) -> Weights:
    """One weight per coordinate with its own rate; those under the L1 bound stay zero."""
    size = (1 << fit.bits) + 1
    z, n = np.zeros(size), np.zeros(size)
    rng = np.random.default_rng(0)

    def weights(at):
        shrunk = np.sign(z[at]) * fit.l1 - z[at]
        return np.where(np.abs(z[at]) <= fit.l1, 0.0, shrunk / ((fit.beta + np.sqrt(n[at])) / fit.alpha + fit.l2))

    for _ in range(fit.epochs):
        for k in rng.permutation(len(examples)):
            at, label = examples[k]
            w = weights(at)
            slope = _sigmoid(w.sum()) - label
            root = np.sqrt(n[at])
            n[at] += slope * slope
            z[at] += slope - (np.sqrt(n[at]) - root) / fit.alpha * w
    w = weights(np.arange(size))
    used = np.flatnonzero(w[:-1])
    return Weights(used, w[used], float(w[-1]))


def _kept_apart(parts: list[np.ndarray]) -> list[np.ndarray]:
    """The same arrays in memory of their own, which the system gets back when they are dropped.

    A Python worker outlives its task and would otherwise keep the examples' memory.
    """
    bounds = np.cumsum([0, *(len(p) for p in parts)])
    whole = np.frombuffer(mmap.mmap(-1, 4 * max(1, int(bounds[-1]))), np.int32)
    for part, a in zip(parts, bounds[:-1], strict=True):
        whole[a : a + len(part)] = part
    return [whole[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _train(fit: Fit) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in small_batches(batches, 2, 2 << 20):
            keys, labels = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = [np.append(np.unique(f), 1 << fit.bits).astype(np.int32) for _, f in _features(batch.column(2), fit.bits)]
            rows += zip(keys, labels, _kept_apart(found), strict=True)
        if rows:
            rows.sort(key=lambda r: (r[0], r[1]))  # the order of arrival may differ between runs
            model = _ftrl([(found, label) for _, label, found in rows], fit)
            features = np.append(model.features, -1)
            yield pa.record_batch([pa.array(features), pa.array(np.append(model.values, model.intercept))], names=["feature", "weight"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", fit: Fit | None = None) -> Weights:
    """Learn from at most ``fit.max_rows`` labelled texts, those with the lowest id hashes.

    Rows without label or id are left out; several labels of one id count as their largest.
    Without any labelled text the model is empty and every score is one half.
    """
    fit = fit or Fit()
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
    known = known.agg(F.max(F.col(label_col).cast("int")).alias("_label"))
    sample = known.withColumn("_key", F.xxhash64("_id")).orderBy("_key", "_id").limit(fit.max_rows)
    texts = docs.join(F.broadcast(sample), F.col(id_col) == F.col("_id")).select("_key", "_label", F.col(text_col).alias("_text"))
    table = texts.repartition(1).mapInArrow(_train(fit), "feature bigint, weight double").toPandas()
    inner = table["feature"] >= 0
    return Weights(table["feature"][inner].to_numpy(np.int64), table["weight"][inner].to_numpy(float), float(table["weight"][~inner].sum()))


def score_toxicity(docs: DataFrame, model: Weights, text_col: str = "text", bits: int = Fit().bits) -> DataFrame:
    """Add ``score``, 0 to 1, for the whole text; an input column of that name is replaced.

    A null text scores as an empty one. The score depends on nothing but the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(1 << bits, np.float32)
        weight[shared.value.features] = shared.value.values
        for batch in batches:
            total = np.full(batch.num_rows, shared.value.intercept)
            for row, found in _features(batch.column(batch.schema.get_field_index(text_col)), bits):
                total[row] += weight[np.unique(found[weight[found] != 0])].sum()
            yield pa.record_batch([*batch.columns, pa.array(_sigmoid(total))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
