"""The stages of the corpus pipeline on odd rows. Texts are invented; ``grobnik`` stands in for abuse."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id bigint, text string, source string, copies int, copy string"
RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefgh", k=5)) for _ in range(400)]


def salad(n=60):
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with one benchmark item and labels that call texts with ``grobnik`` toxic."""
    item = salad(40)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), item


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 5, "old") for i, t, s in rows], SCHEMA)


def kept(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_toxic_documents_go_and_without_labels_all_stay(spark, tables):
    rows = [(k, salad() + (" grobnik " if k % 2 else " ") + salad(), "a") for k in range(400)]
    docs = documents(spark, [*rows, (None, "grobnik grobnik", "a"), (500, None, None)])
    left = {i for i, _ in kept(cp.drop_toxic(spark, docs, tables[0]))}
    assert None not in left and len([i for i in left if i % 2]) < 10 and len([i for i in left if i % 2 == 0]) > 190
    unknown = docs.where("doc_id >= 300")
    assert kept(cp.drop_toxic(spark, unknown, tables[0])) == kept(unknown)


def test_seen_lines_go_with_and_without_a_length_column(spark, tables):
    line = salad()
    docs = documents(spark, [(1, f"{line}\none", "a"), (2, f"{line}\ntwo", "a"), (3, line, "a"), (None, line, "a"), (4, None, "a")])
    expected = sorted([(1, f"{line}\none"), (2, "two"), (None, line), (4, None)], key=str)
    assert kept(cp.drop_seen_lines(spark, docs, tables[0])) == expected
    sized = cp.drop_seen_lines(spark, docs.selectExpr("*", "cast(length(text) as bigint) n_chars"), tables[0])
    assert kept(sized) == expected and sized.where("n_chars <> length(text)").isEmpty()


def test_one_of_each_group_stays_once(spark, tables):
    text, other = salad(), salad()
    rows = [(4, text, "a"), (4, text, "a"), (7, f"{text} more", "a"), (None, text, "a"), (5, other, "a"), (6, "", "a")]
    found = cp.drop_near_duplicates(spark, documents(spark, rows), tables[0])
    assert kept(found) == sorted([(4, text), (None, text), (5, other), (6, "")], key=str)


def test_documents_with_a_benchmark_item_go(spark, tables):
    data_dir, item = tables
    rows = [(1, f"{salad()} {item} {salad()}", "a"), (2, salad(), "a"), (None, item, "a"), (3, None, "a")]
    assert {i for i, _ in kept(cp.drop_leaks(spark, documents(spark, rows), data_dir))} == {2, 3, None}


def test_mixing_keeps_rows_with_null_or_equal_ids(spark, tables):
    rows = [(None, salad(), "a"), (None, salad(), "a"), (1, salad(), "a"), (1, salad(), "a"), (2, "", "a")]
    found = cp.mix(spark, documents(spark, rows), tables[0])
    assert found.columns == ["doc_id", "text", "source", "copies", "copy"]
    assert kept(found) == sorted([(i, t) for i, t, _ in rows[:4]], key=str)
    assert {(r["copies"], r["copy"]) for r in found.collect()} == {(5, 0)}


def test_empty_table(spark, tables):
    empty = documents(spark, [])
    for _, stage in cp.STAGES:
        assert stage(spark, empty, tables[0]).collect() == []
