"""Removal of repeated line runs against a search through all runs of all texts."""

from __future__ import annotations

import random
import re

from cellcast.llm.line_runs import drop_repeated_lines


def brute_force(rows, min_words):
    """Delete every line of a shortest long-enough run that an earlier place already has."""
    count = lambda line: len(re.findall(r"[^\x20\x09-\x0D]+", line))
    runs, out = [], {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        lines = [(at, line) for at, line in enumerate(text.split("\n")) if count(line)]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                words = [count(line) for _, line in lines[a : b + 1]]
                if sum(words) >= min_words and min(sum(words[1:]), sum(words[:-1])) < min_words:
                    runs.append((tuple(line for _, line in lines[a : b + 1]), (doc_id, a), [at for at, _ in lines[a : b + 1]]))
    first = {}
    for run, place, _ in runs:
        first[run] = min(first.get(run, place), place)
    gone = {}
    for run, place, lines in runs:
        if place > first[run]:
            gone.setdefault(place[0], set()).update(lines)
    for doc_id, text in rows:
        out[doc_id] = "\n".join(x for at, x in enumerate(text.split("\n")) if at not in gone.get(doc_id, ()))
    return out


def made_up_rows(seed):
    """Invented texts of few different lines, so that runs repeat within and between them."""
    rng = random.Random(seed)
    pool = [" ".join(rng.choices(["ka", "lo", "mi", "É"], k=rng.randint(1, 7))) for _ in range(14)] + ["", " ", "\t"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 25))) for _ in range(40)]
    texts += ["\n".join([texts[k][: rng.randint(0, 40)], texts[k], texts[k + 1]]) for k in range(12)] + texts[:5]
    return list(enumerate(texts, 100))


def test_equals_brute_force(spark):
    rows = made_up_rows(1)
    for min_words in (9, 20):
        df = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id bigint, text string, lines int")
        found = drop_repeated_lines(df, min_words=min_words)
        assert found.columns == ["doc_id", "text", "lines", "removed_lines"]
        assert {r.doc_id: r.text for r in found.collect()} == brute_force(rows, min_words)


def test_odd_rows_come_back(spark):
    long = " ".join(f"word{k}" for k in range(60))
    rows = [(1, None), (2, ""), (3, "\n\n"), (None, long), (4, long), (4, long), (5, f"own line\n{long}\n\nend"), (6, long)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, None, 0), (2, "", 0), (3, "\n\n", 0), (None, long, 0), (4, long, 0), (4, long, 0), (5, "own line\n\nend", 1), (6, "", 1)], key=str
    )
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
