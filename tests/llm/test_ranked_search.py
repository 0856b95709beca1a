"""Ranked search against its definition in SQL. The texts are invented."""

from __future__ import annotations

import random

import pytest

from cellcast.llm import ranked_search as search_module
from cellcast.llm.jobs import BENCHMARK_SEARCH_SQL
from cellcast.llm.ranked_search import ranked_search
from tests.compare import duck


def made_up(seed):
    """Word salad with a few very frequent words, repeated texts, ties and empty rows."""
    rng = random.Random(seed)
    words = ["the", "OF", "été", "a1", *(f"w{k}" for k in range(150))]
    weights = [60, 40, 20, 10, *[1] * 150]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(700)]
    return [None, "", "...", *texts, *texts[:30]], [None, "", "w1 W1 the", "nowhere", *texts[40:60], *(f"w{k} the of" for k in range(20))]


@pytest.mark.parametrize("small", [False, True])
def test_equals_sql(spark, tmp_path, monkeypatch, small):
    texts, items = made_up(4)
    docs = spark.createDataFrame([(900 - k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, score string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    benchmark.toPandas().to_parquet(tmp_path / "benchmark.parquet")
    expected = sorted(duck(str(tmp_path), BENCHMARK_SEARCH_SQL).itertuples(index=False, name=None))
    found = ranked_search(docs.repartition(3), benchmark, block_queries=17 if small else 1000)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_shards_and_blocks_do_not_change_the_best(monkeypatch):
    import numpy as np
    import pyarrow as pa

    class Sent:
        def __init__(self, value):
            self.value = value

    texts, items = made_up(5)
    queries = search_module._queries(list(range(len(items))), pa.array(items, pa.string()))
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())], names=["id", "text"])
    weights = np.arange(len(queries.hashes)) % 7 * 100
    results = []
    for sizes in [(1 << 16, 2_000_000, 32, 1 << 13), (64, 500, 4, 16), (300, 10**6, 2, 7)]:
        for name, size in zip(("SHARD_DOCS", "SHARD_POSTINGS", "SHORT_SHARE", "BLOCK_DOCS"), sizes, strict=True):
            monkeypatch.setattr(search_module, name, size)
        shards = list(search_module._shards(Sent(queries))(iter([batch])))
        n_docs, n_words = (sum(s.column(c)[0].as_py() for s in shards) for c in (0, 1))
        run = search_module._search_all(Sent(queries), weights, n_docs, n_words, 10)
        results.append([x.to_pylist() for x in run(iter(shards))])
    assert results[0] == results[1] == results[2]
    assert len(results[0][0]) > 300


def test_empty_tables_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red"), (2, "dog")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "fox"), (7, "fox"), (None, "dog")], "item_id bigint, text string")
    found = [tuple(r)[:3] for r in ranked_search(docs, items).collect()]
    assert sorted(found, key=str) == [(7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1), (None, 1, 2)]
    assert ranked_search(docs.limit(0), items).collect() == [] == ranked_search(docs, items.limit(0)).collect()
