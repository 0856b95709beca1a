"""Exact duplicates against the same grouping written in SQL."""

from __future__ import annotations

from cellcast.llm.exact_dedup import exact_duplicates
from cellcast.llm.jobs import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.compare import assert_same, duck


def test_equals_sql(spark, odd_dir):
    expected = duck(odd_dir, EXACT_DUPLICATE_GROUPS_SQL)
    assert_same(exact_duplicate_groups(spark, odd_dir), expected, ["doc_id"])


def test_odd_rows(spark):
    same = "x" * 300
    rows = [(1, None), (2, ""), (3, same + "A"), (4, same + "a"), (5, same + "b"), (6, "É"), (7, "é"), (None, "É"), (8, "z"), (8, "Z"), (None, "q"), (None, "Q")]
    found = exact_duplicates(spark.createDataFrame([(*r, "c") for r in rows], "doc_id bigint, text string, digest string"))
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()), key=str)
    assert got == sorted(
        [(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 2, True), (None, 6, 2, False),
         (7, 7, 1, True), (8, 8, 2, True), (8, 8, 2, True), (None, None, 2, True), (None, None, 2, True)], key=str
    )
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
