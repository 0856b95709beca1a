"""Unigram scores against plain counting; the recurrent model as a probability over symbols."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cellcast.llm import recurrent
from cellcast.llm.language_model import _segments, score_texts


def test_scores_of_odd_texts(spark):
    texts = [None, "", "The the THE cat", "a cat\x0bsat \n on É é", "unseen words only", "the cat " * 300]
    rows = [(k, t, k != 4, "x") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean, score string")
    found = {r.doc_id: r for r in score_texts(df, F.col("learn")).collect()}
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(w for k, ws in enumerate(words) if k != 4 for w in ws)
    total = sum(counts.values())
    for k, ws in enumerate(words):
        r = found[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert math.isfinite(r.score) and r.score < 0
    assert score_texts(df.limit(0), F.col("learn")).collect() == []


def test_probabilities_add_up_and_learning_helps():
    params = recurrent.initial(np.ones(recurrent.SYMBOLS))
    before = np.array([3, 70, 5])
    every = np.concatenate([[*before, s] for s in range(recurrent.SYMBOLS)])
    total = recurrent.log_likelihood(params, every, np.arange(0, len(every) + 1, 4))
    start = recurrent.log_likelihood(params, before, np.array([0, 3]))
    assert math.isclose(np.exp(total - start).sum(), 1, rel_tol=1e-3)

    cycle = np.tile([1, 40, 2, 300], 500)
    bounds = np.arange(0, 2001, 100)
    untrained = recurrent.log_likelihood(params, cycle, bounds).sum()
    squares = {k: np.zeros_like(v) for k, v in params.items()}
    for _ in range(10):
        recurrent.learn(params, squares, cycle, bounds)
    assert recurrent.log_likelihood(params, cycle, bounds).sum() > 0.5 * untrained


def test_all_turns_take_every_token_once():
    bounds = np.array([0, 1, 62, 62 + 1000])
    symbols = np.arange(bounds[-1]) % 7
    cuts = np.concatenate([_segments(bounds, symbols, 4, turn) for turn in range(4)])
    taken = np.concatenate([np.arange(a, b) for a, b in cuts])
    assert sorted(taken) == list(range(bounds[-1]))
