"""Toxicity on held-out texts, benchmark leaks in edited copies, and archive round trips.

The texts are invented word salad; ``grobnik`` and ``fluxo`` stand in for abuse.
"""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa

from cellcast.llm.decontamination import align, leaked_items
from cellcast.llm.toxicity import Fit, fit_toxicity, score_toxicity
from cellcast.llm.warc import assemble_captures, capture_index, read_records, write_captures
from cellcast.llm.words import word_hashes
from cellcast.session import scratch_path

RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdefgh", k=6)) for _ in range(300)]


def salad(n):
    return RNG.choices(WORDS, k=n)


def test_toxicity_of_unseen_texts(spark):
    rows = []
    for k in range(600):
        words = salad(40)
        if k % 3 == 0:
            words[RNG.randrange(40)] = RNG.choice(["grobnik", "Fluxo"])
        rows.append((k, " ".join(words), int(k % 3 == 0), "x"))
    df = spark.createDataFrame([*rows, (600, None, None, "x"), (None, "", 1, "x")], "doc_id bigint, text string, toxic int, score string")
    model = fit_toxicity(df, df.where("doc_id < 400").select("doc_id", "toxic"), fit=Fit(l1=2.0))
    scored = score_toxicity(df, model).where("doc_id >= 400").collect()
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
    empty = fit_toxicity(df, df.limit(0).select("doc_id", "toxic"))
    assert {r.score for r in score_toxicity(df.limit(3), empty).collect()} == {0.5}


def test_edited_copies_of_items_are_found(spark):
    items = [(k, " ".join(salad(40))) for k in range(5)] + [(None, "a b c d e"), (9, None), (10, "two words")]
    edited = items[1][1].split()
    edited[7:8] = ["new", "words"]
    del edited[20]
    texts = [None, "", " ".join(salad(500)), f"{' '.join(salad(90))}\n{items[0][1].upper()} end", " ".join(salad(30) + edited + salad(30)), "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    test = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in leaked_items(docs, test, block_items=3).collect()}
    assert set(found) == {(3, 0), (4, 1), (5, 10)}
    assert (found[3, 0].first_word, found[3, 0].end_word, found[3, 0].score) == (90, 130, 1.0)
    assert leaked_items(docs, test.limit(0)).collect() == [] == leaked_items(docs.limit(0), test).collect()


def test_copies_with_every_fifth_word_replaced_are_found(spark):
    item = salad(40)
    edited = [w if k % 5 < 4 else f"new{k}" for k, w in enumerate(item)]
    texts = [salad(50) + edited + salad(50) for _ in range(6)]
    test = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    for more in ([], [item]):  # alone, and beside an exact copy
        docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts + more)], "doc_id bigint, text string")
        found = {r.doc_id: round(r.score, 2) for r in leaked_items(docs, test).collect()}
        assert found == {k: 0.71 for k in range(6)} | {6: 1.0 for _ in more}


def test_copies_without_a_run_of_four_words_are_found(spark):
    item = salad(40)
    texts = [salad(50) + [w if k % n < n - 1 else f"new{k}" for k, w in enumerate(item)] + salad(50) for n in (3, 4)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate([*texts, salad(140)])], "doc_id bigint, text string")
    test = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert {r.doc_id for r in leaked_items(docs, test).collect()} == {0, 1}


def test_edited_copies_against_full_alignment(spark):
    items = [salad(n) for n in (6, 15, 40, 80)]
    texts = []
    for k in range(400):
        edits = RNG.uniform(0, 0.45)
        copy = []
        for word in items[k % 4]:
            kind = RNG.choice("rdi") if RNG.random() < edits else ""  # replaced, left out, one added
            copy += {"": [word], "r": salad(1), "d": [], "i": [word, *salad(1)]}[kind]
        texts.append(" ".join(salad(30) + copy + salad(30)))
    hashed = [[w[a:b] for _, at, w in word_hashes(pa.array(rows)) for a, b in zip(at[:-1], at[1:], strict=True)] for rows in (texts, [" ".join(i) for i in items])]
    scores = {(d, i): align(item, words)[0] / (2 * len(item)) for d, words in enumerate(hashed[0]) for i, item in enumerate(hashed[1])}
    expected = {pair for pair, score in scores.items() if score >= 0.5}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    test = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.score for r in leaked_items(docs, test).collect()}
    assert all(np.isclose(score, scores[pair]) for pair, score in found.items())
    assert len(expected) > 200 and found.keys() <= expected and len(found) >= 0.97 * len(expected)


def test_archive_round_trip(spark):
    tricky = "É\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "x" * 100
    pages = [(1, "http://a/ b\r\n", tricky), (2, None, tricky), (3, "http://c", None), (4, "http://c", "short"), (5, "http://d", "short"), (6, "http://a", tricky)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    path = scratch_path(spark, "archive")
    write_captures(df, path)
    captures = assemble_captures(read_records(spark, path))
    assert {r.payload.decode() for r in captures.select("response.payload").collect() if r.payload is not None} == {tricky, "", "short"}
    assert captures.where("request is null or response is null or metadata is null").count() == 0
    digest = {p[0]: sha256((p[2] or "").encode()).hexdigest() for p in pages}
    expected = {(i, len((t or "").encode()), digest[i], "revisit" if i in (2, 6) else "response", 1 if i in (2, 6) else None) for i, _, t in pages}
    assert {tuple(r) for r in capture_index(captures).collect()} == expected
