"""Jobs over the long history read the columns and rows that they need, once, with the same results."""

import threading
from dataclasses import fields

import pytest
from pyspark.sql import functions as F

from cellcast.operators import features as ft
from cellcast.operators.forecasting import needed_readings
from cellcast.plans import common
from cellcast.plans import summaries as sm


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job, unread", [(sm.day_of_week, "row_id"), (sm.late_arrival_report, "road_type"), (sm.approx_cell_quantiles, "road_type")])
def test_unused_columns_are_not_compared(spark, small_dir, job, unread):
    aggregates = [line for line in plan(job(spark, small_dir)).splitlines() if "Aggregate" in line]
    assert aggregates and not any(unread in line for line in aggregates)


def test_cell_dimension_reads_the_feed_once(spark, small_dir):
    assert plan(sm.cell_dimension(spark, small_dir)).count("Relation") == 1


def test_approximate_quantiles_keep_their_rank_error(spark, small_dir):
    found = sm.approx_cell_quantiles(spark, small_dir)
    ranks = common.panel(spark, small_dir).join(found, "geohash").groupBy("geohash", "n").agg(
        *(F.count_if(F.col("demand") < F.col(q)).alias(f"{q}_low") for q in ("q50", "q90")),
        *(F.count_if(F.col("demand") <= F.col(q)).alias(f"{q}_high") for q in ("q50", "q90")),
    )
    for r in ranks.collect():
        for q, share in (("q50", 0.5), ("q90", 0.9)):
            assert r[f"{q}_low"] - 1 - r.n / 1000 <= share * r.n <= r[f"{q}_high"] + 1 + r.n / 1000


def test_forecast_panel_holds_the_needed_readings(spark, small_dir):
    got, panel = common.forecast_panel(spark, small_dir), common.panel(spark, small_dir)
    recent = F.col("day") >= common.HISTORY_DAY
    assert sorted(map(repr, got.where(recent).collect())) == sorted(map(repr, panel.where(recent).select(got.columns).collect()))
    cells = lambda df: sorted(r.geohash for r in df.select("geohash").distinct().collect())
    assert cells(got) == cells(panel)
    assert got.count() == needed_readings(panel).count()


def test_readings_are_dealt_out_before_they_are_compared(spark, small_dir):
    steps = common.panel(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert steps.count("Exchange") == 1
    assert "Aggregate" in steps and "Aggregate" not in steps[steps.index("Exchange"):]


def test_the_long_history_is_neither_sorted_nor_shuffled(spark):
    days = F.when(F.col("id") % 5 == 0, 48).otherwise(F.col("id") % 40).cast("int")
    rows = spark.range(1000).select(F.col("id").alias("row_id"), F.concat(F.lit("c"), F.col("id") % 10).alias("geohash"), days.alias("day"), F.lit("Street").alias("road_type"))
    rows = rows.unionByName(rows)
    got = needed_readings(rows)
    assert got.where("day = 48").count() == 400
    assert sorted(map(tuple, got.where("day < 48").collect())) == [(i, f"c{i}", i, "Street") for i in (1, 2, 3, 4, 6, 7, 8, 9)]
    joins = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_feature_tables_are_written_at_the_same_time(monkeypatch):
    """Each write waits until all of them have begun."""
    names = [f.name for f in fields(ft.HistorySummaries)]
    begun = threading.Barrier(len(names), timeout=10)
    monkeypatch.setattr(ft, "materialize", lambda name: begun.wait() is not None and f"{name} written")
    written = ft.materialized(ft.HistorySummaries(*names))
    assert written == ft.HistorySummaries(*(f"{name} written" for name in names))
