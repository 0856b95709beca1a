"""The n-gram join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from cellcast.llm import ngram_join
from cellcast.llm.ngram_join import near_duplicates

SCHEMA = "doc_id bigint, text string, row string, size string, tile int"


def brute_force(rows, percent=80):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    low = {}
    for (doc_id, _), r in zip(rows, root, strict=True):
        low[r] = min(low.get(r, doc_id), doc_id)
    return sorted((d, len(s), low[r]) for (d, _), s, r in zip(rows, sets, root, strict=True))


def made_up_rows(seed=3):
    """Invented word salad: copies, edits, chains of edits, short, empty and repeated texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 12)))
    texts = [None, "", " \t\n", "one", "One ", "two words", "a b c d e", "a b c d e f"]
    line = " ".join(word() for _ in range(12))
    for _ in range(12):
        words = [word() for _ in range(rng.randint(5, 120))]
        texts += [" ".join(words), " ".join(words).upper() + "\n", " ".join(words) + " " + line]
        for _ in range(14):
            words = list(words)
            words[rng.randrange(len(words))] = word()
            texts.append(" É ".join(words[:1]) + " " + "  ".join(words[1:]))
    rng.shuffle(texts)
    return [(1000 - 3 * i, t) for i, t in enumerate(texts)]


def run(spark, rows):
    df = spark.createDataFrame([(i, t, "x", None, 1) for i, t in rows], SCHEMA)
    return sorted(tuple(r) for r in near_duplicates(df).collect())


def test_equals_brute_force(spark):
    rows = made_up_rows()
    assert run(spark, rows) == brute_force(rows)


def test_blocks_and_tiles_do_not_change_the_result(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", 900)
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 3)
    rows = made_up_rows(5)
    assert run(spark, rows) == brute_force(rows)


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert run(spark, []) == []
    text = "the same seven words in each row"
    df = spark.createDataFrame([(4, text), (4, text), (None, text), (9, text), (None, "alone")], "doc_id bigint, text string")
    found = [tuple(r) for r in near_duplicates(df).collect()]
    assert sorted(found, key=str) == [(4, 3, 4), (4, 3, 4), (9, 3, 4), (None, 1, None), (None, 3, 4)]
