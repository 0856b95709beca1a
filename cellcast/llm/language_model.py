"""Log-probabilities of whole documents under a unigram and a recurrent word model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm import recurrent
from cellcast.llm.tables import stored
from cellcast.llm.words import signed, small_batches, word_hashes

END = np.uint64(0x5DEECE66D1234567)  # stands for the end of a text, counted as a token
HEAD_WORDS = 1 << 20
SEGMENT = 3 * recurrent.WINDOW


class Vocabulary(NamedTuple):
    """The frequent words with their counts, most frequent first, and totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def symbol_counts(self) -> np.ndarray:
        """Counts of the model's symbols; symbol 0 stands for all words without their own."""
        own = self.counts[: recurrent.SYMBOLS - 1]
        return np.r_[self.tokens - own.sum(), own, np.zeros(recurrent.SYMBOLS - 1 - len(own))]


class _Lookup:
    """Place of each frequent word in the vocabulary, or -1. A slot holds one word, the most
    frequent of those that fall in it; the others are looked up in the counts table."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.uint64(0))
        self.slot = np.full(2 * HEAD_WORDS, len(words), np.int32)
        self.slot[(words[::-1] % np.uint64(len(self.slot))).astype(np.int64)] = np.arange(len(words))[::-1]

    def __call__(self, words: np.ndarray) -> np.ndarray:
        at = self.slot[(words % np.uint64(len(self.slot))).astype(np.int64)]
        return np.where((self.words[at] == words) & (at < len(self.words) - 1), at, -1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each text closed by END, and the bounds of the texts."""
    parts, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, bounds, words in word_hashes(texts):
        parts.append(np.insert(words, bounds[1:], END))
        lengths.append(np.diff(bounds) + 1)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 0):
        words, times = np.unique(_tokens(batch.column(0))[0], return_counts=True)
        yield pa.record_batch([pa.array(signed(words)), pa.array(times)], names=["word", "times"])


def count_words(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Counts of every word of the ``text`` column, and the vocabulary of its frequent words.

    A frequent word is at least one in ``HEAD_WORDS`` tokens, so there are no more than that.
    """
    counts = texts.select("text").mapInArrow(_count, "word bigint, times bigint").groupBy("word")
    counts = stored(counts.agg(F.sum("times").alias("times")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    head = counts.where(F.col("times") * HEAD_WORDS >= tokens).toPandas()
    words, times = head["word"].to_numpy(np.int64).view(np.uint64), head["times"].to_numpy(np.int64)
    order = np.lexsort((words, -times))
    return counts, Vocabulary(words[order], times[order], tokens, distinct)


def _encode(vocabulary) -> Callable:
    """The model's symbols of some megabytes of texts a row, with the bounds of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(vocabulary.value.words[: recurrent.SYMBOLS - 1])
        for batch in small_batches(batches, 0):
            words, bounds = _tokens(batch.column(0))
            row = (lookup(words) + 1).astype(np.uint16).tobytes(), bounds.tobytes()
            yield pa.record_batch([pa.array([x], pa.binary()) for x in row], names=["symbols", "bounds"])

    return run


def _segments(bounds: np.ndarray, symbols: np.ndarray, every: int, turn: int) -> np.ndarray:
    """(start, end) of one stretch in ``every`` of each text; the next turn takes the next ones."""
    out = [np.zeros((0, 2), np.int64)]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        varied = int(symbols[a]) ^ int(b - a)
        first = a + SEGMENT * ((varied + turn) % every)
        start = np.arange(first, b, SEGMENT * every)
        out.append(np.stack([start, np.minimum(start + SEGMENT, b)], axis=1))
    return np.concatenate(out)


def _learn(start, every: int, turn: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params, squares = ({k: v.copy() for k, v in part.items()} for part in start.value)
        seen = 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                symbols, bounds = (np.frombuffer(x.as_buffer(), t) for x, t in zip(row, (np.uint16, np.int64), strict=True))
                cuts = _segments(bounds, symbols, every, turn)
                if len(cuts):
                    mine = np.concatenate([symbols[a:b] for a, b in cuts]).astype(np.int64)
                    recurrent.learn(params, squares, mine, np.r_[0, np.cumsum(cuts[:, 1] - cuts[:, 0])])
                    seen += len(mine)
        if seen:
            yield _sums({(kind, k): (float(seen), seen * v.astype(np.float64)) for kind, part in enumerate((params, squares)) for k, v in part.items()})

    return run


def _sums(found: dict[tuple[int, str], tuple[float, np.ndarray]]) -> pa.RecordBatch:
    columns = [k for k, _ in found], [name for _, name in found], [w for w, _ in found.values()], [v.tobytes() for _, v in found.values()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.float64(), pa.binary()), strict=True)], names=["kind", "part", "weight", "total"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sum per weight matrix, however many rows a task gets."""
    found = {}
    for batch in batches:
        for kind, part, weight, total in zip(*batch.columns, strict=True):
            key = kind.as_py(), part.as_py()
            before = found.get(key, (0.0, 0.0))
            found[key] = before[0] + weight.as_py(), before[1] + np.frombuffer(total.as_buffer())
    if found:
        yield _sums(found)


def fit_recurrent(texts: DataFrame, vocabulary: Vocabulary, every: int = 1, rounds: int = 4) -> recurrent.Params:
    """Fit the model on the ``text`` column in ``rounds``: in each, every task goes on from the
    common weights with its share of the texts, and the results are averaged by the tokens seen.

    Each token is learnt from in one of the rounds, in stretches of a few windows side by side.
    A larger ``every`` is quicker: it takes one stretch in so many of each text.
    """
    context = texts.sparkSession.sparkContext
    words = context.broadcast(vocabulary)
    encoded = stored(texts.select("text").mapInArrow(_encode(words), "symbols binary, bounds binary"), "symbols")
    params = recurrent.initial(vocabulary.symbol_counts())
    squares = {k: np.zeros_like(v) for k, v in params.items()}
    schema = "kind int, part string, weight double, total binary"
    for turn in range(rounds):
        start = context.broadcast((params, squares))
        found = stored(encoded.mapInArrow(_learn(start, every * rounds, turn), schema), "weights")
        some = found.repartition(F.spark_partition_id() % 64).mapInArrow(_add_up, schema)
        for r in some.repartition(1).mapInArrow(_add_up, schema).collect():  # one row per weight matrix
            mean = np.frombuffer(r.total) / r.weight
            (params, squares)[r.kind][r.part] = mean.astype(np.float32).reshape(recurrent.PARTS[r.part])
        start.destroy()
    return params


def _score(vocabulary, params) -> Callable:
    names = ["key", "id", "n_tokens", "n_known", "base", "score", "word", "times"]
    types = [pa.int64(), None, pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        lookup, model = _Lookup(known.words), params.value
        logs = np.append(np.log10(known.counts + 1.0), 0.0)
        key = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, 1, 16 << 20):
            ids = batch.column(0)
            types[1] = ids.type
            words, bounds = _tokens(batch.column(1))
            text = np.repeat(np.arange(len(ids)), np.diff(bounds))
            at = lookup(words)
            symbols = np.where((at >= 0) & (at < recurrent.SYMBOLS - 1), at + 1, 0)
            add = lambda values: np.bincount(text, values, len(ids))
            n_tokens, seen, rare = np.diff(bounds), add(at >= 0), add(symbols == 0)
            rest = known.symbol_counts()[0] + max(0, known.distinct - recurrent.SYMBOLS + 1) + 1
            base = add(logs[at]) - n_tokens * np.log10(known.tokens + known.distinct + 1)
            score = recurrent.log_likelihood(model, symbols, bounds) / np.log(10) + add(np.where(symbols == 0, logs[at], 0)) - rare * np.log10(rest)
            keys = key + np.arange(len(ids))
            key += len(ids)
            none = lambda n, cols: [pa.nulls(n, types[c]) for c in cols]
            yield pa.record_batch([pa.array(keys), ids, pa.array(n_tokens), pa.array(seen.astype(np.int64)), pa.array(base), pa.array(score), *none(len(ids), (6, 7))], names=names)
            far = np.flatnonzero(at < 0)
            far = far[np.lexsort((words[far], text[far]))]
            first = np.flatnonzero(np.r_[True, (np.diff(text[far]) != 0) | (words[far][1:] != words[far][:-1])][: len(far)])
            times = np.diff(np.r_[first, len(far)])
            far = far[first]
            yield pa.record_batch([pa.array(keys[text[far]]), *none(len(far), range(1, 6)), pa.array(signed(words[far])), pa.array(times)], names=names)

    return run


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", every: int = 1) -> DataFrame:
    """Score every whole text by two models that learn from the rows where ``learn_from`` holds.

    Tokens are the words, A-Z as a-z, and one end. ``base_score`` is the unigram model with one
    added to each count; ``score`` the recurrent one, which spells out its frequent words and
    shares what it gives to all others by their counts. Both are log10 probabilities.

    Returns one row per input row: the id, ``n_tokens``, ``n_known`` (tokens whose word was
    learnt), ``train_tokens``, ``base_score`` and ``score``. Null and empty texts have one
    token, the end. Null and repeated ids change nothing; rows where ``learn_from`` is null are
    not learnt from. Without any text to learn from, all words are equally unknown.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = docs.where(learn_from).select(F.col(text_col).alias("text"))
    counts, vocabulary = count_words(texts)
    context = docs.sparkSession.sparkContext
    model = context.broadcast(fit_recurrent(texts, vocabulary, every))
    schema = f"key bigint, id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base double, score double, word bigint, times bigint"
    scored = stored(rows.mapInArrow(_score(context.broadcast(vocabulary), model), schema), "scores")
    # Words beyond the frequent ones meet their counts here.
    rare = scored.where("word is not null").select("key", "word", F.col("times").alias("uses")).join(counts, "word")
    rare = rare.groupBy("key").agg(F.sum("uses").alias("more"), F.sum(F.col("uses") * F.log10(F.col("times") + 1)).alias("logs"))
    more = F.coalesce("logs", F.lit(0.0))
    return scored.where("word is null").join(rare, "key", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
