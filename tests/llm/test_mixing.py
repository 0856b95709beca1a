"""Source targets by repeated resharing, and the words that the mix takes to meet them."""

from __future__ import annotations

import pytest

from cellcast.llm.mixing import mix_sources


def targets_by_rounds(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, stop sources at their limit, share the excess again until none is over."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-9 and free:
        share = left / sum(weight[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += share * weight[s]
            if target[s] > most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


@pytest.mark.parametrize("big", ["a", "é", None])
def test_targets_and_taken_words(spark, big):
    lengths = {"a": [3, 0, 7], "b": [1], "é": [5, 5, 5], "z": [2] * 40, None: [9, 11]}
    lengths[big] = lengths[big] + [13] * 60
    rows, doc_id = [], 0
    for source, sizes in lengths.items():
        for n in sizes:
            rows.append((doc_id, source, " w" * n if n else None, "x"))
            doc_id += 1
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size string")
    found = mix_sources(df).collect()
    assert len(found) == len(rows)
    expected = targets_by_rounds({s: sum(x) for s, x in lengths.items()})
    source_of, taken = {r[0]: r[1] for r in rows}, {}
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sum(lengths[source]) and r.target == pytest.approx(expected[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] = taken.get(source, 0) + r.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in lengths)
    assert sorted(map(tuple, mix_sources(df.repartition(3)).collect())) == sorted(map(tuple, found))


def test_empty_and_wordless_tables(spark):
    schema = "doc_id bigint, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    found = mix_sources(spark.createDataFrame([(1, "a", None), (None, None, " ")], schema)).collect()
    assert [(r.size, r.target, r.taken) for r in found] == [(0, 0.0, 0)] * 2
