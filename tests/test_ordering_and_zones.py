"""Positions of a hot key without exchange reuse, long geohashes, session zones, odd numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellcast.functions.clock import slot_end
from cellcast.functions.geohash import with_grid_index
from cellcast.operators.sequence import ordered_sequence
from cellcast.operators.spatial import cell_coordinates


def test_positions_do_not_rest_on_exchange_reuse(spark):
    hot = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), F.col("id") % 50))
    rows = spark.range(200_000).select(hot.alias("cell"), (F.xxhash64("id") % 1000).alias("t"), "id")
    expected = F.row_number().over(Window.partitionBy("cell").orderBy("t", "id"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = ordered_sequence(rows, "cell", ["t", "id"], num_partitions=16)
        wrong = found.withColumn("expected", expected).where("seq <> expected")
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_positions_survive_coalesce_and_union(spark):
    cell = F.concat(F.lit("c"), F.col("id") % 7)
    rows = spark.range(20_000).select(cell.alias("cell"), (F.xxhash64("id") % 100).alias("t"), "id", (F.col("id") % 10).cast("double").alias("x"))
    by_time = Window.partitionBy("cell").orderBy("t", "id")
    expected = rows.select("id", F.row_number().over(by_time).alias("place"), F.lag("x").over(by_time).alias("earlier"))
    found = ordered_sequence(rows, "cell", ["t", "id"], value="x", n_lags=1, num_partitions=8).select("id", "seq", "lag_1")
    other = spark.range(500).select((-1 - F.col("id")).alias("id"), F.lit(0).cast("long").alias("seq"), F.lit(0.0).alias("lag_1"))
    for moved in (found.coalesce(2), other.unionAll(found).where("id >= 0")):
        right = moved.join(expected, "id").where("seq = place and lag_1 <=> earlier")
        assert right.count() == 20_000


def test_long_cells_have_a_place_on_the_grid(spark):
    cells = spark.createDataFrame([("w7zzzzzzzzzz0",), ("w7zzzzzzzzzz1",)], "geohash string")
    a, b = with_grid_index(cells).orderBy("geohash").collect()
    assert a.valid_cell and b.valid_cell
    assert max(abs(a.ix - b.ix), abs(a.iy - b.iy)) == 1


def test_cells_of_any_length_have_a_centre(spark):
    cells = ["w7zzzz", "w7zzzz" + "0" * 18, "w7zzzz" + "0" * 40, "w7zzzz" + "0" * 40 + "a", "w7zzza", ""]
    found = {r.geohash: r for r in cell_coordinates(spark.createDataFrame([(c,) for c in cells], "geohash string")).collect()}
    assert (found[cells[2]].lat, found[cells[2]].lon) == pytest.approx((found[cells[1]].lat, found[cells[1]].lon), abs=1e-12)
    assert found[cells[2]].lat == pytest.approx(found[cells[0]].lat, abs=0.01) and found[cells[0]].lat != 0
    assert [(found[c].lat, found[c].lon) for c in cells[3:]] == [(0, 0)] * 3
    assert [found[c].valid_cell for c in cells] == [True, True, False, False, False, False]


def test_slot_end_is_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        end = spark.range(1).select(F.unix_seconds(slot_end(F.lit(2), F.lit(0)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert end == 1735689600 + 86400 + 900
