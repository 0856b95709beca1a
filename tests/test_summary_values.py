"""Hand-worked values: medians, cluster and kernel means, the tree count, upload ingest."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cellcast.operators.history import exact_median
from cellcast.operators.spatial import cluster_mean, spatial_kernel_prior


def test_median_with_one_value_in_half_the_rows(spark):
    value = F.when(F.col("id") % 2 == 0, F.lit(20.5)).otherwise((F.col("id") % 997).cast("double"))
    rows = spark.range(40_000).select((F.col("id") % 3).cast("string").alias("cell"), value.alias("v"))
    exact = {r.cell: r.m for r in rows.groupBy("cell").agg(F.median("v").alias("m")).collect()}
    assert {r.cell: r.median for r in exact_median(rows, "cell", "v").collect()} == exact
    assert exact_median(rows, None, "v").first()[0] == rows.agg(F.median("v")).first()[0]


def test_median_of_even_odd_null_and_nan_values(spark):
    rows = [("a", 1.0), ("a", 4.0), ("a", None), ("b", 3.0), ("b", 3.0), ("b", 9.0), ("c", math.nan), ("d", 2.0)]
    found = exact_median(spark.createDataFrame(rows, "cell string, v double"), "cell", "v")
    assert {r.cell: r.median for r in found.collect()} == {"a": 2.5, "b": 3.0, "d": 2.0}
    assert exact_median(spark.createDataFrame([], "cell string, v double"), "cell", "v").count() == 0


def test_cluster_mean_weighs_readings_not_cells(spark):
    hist = spark.createDataFrame([("a", 0.1), ("a", 0.1), ("a", 0.1), ("b", 0.5), ("c", 0.9)], "geohash string, demand double")
    clusters = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "geohash string, cluster int")
    found = {r.cluster: (r.n_rows, r.cl_mean) for r in cluster_mean(hist, clusters).collect()}
    assert found == {0: (4, pytest.approx(0.2)), 1: (1, pytest.approx(0.9))}


def test_kernel_mean_of_two_touching_cells(spark):
    coords = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 0.01)], "geohash string, lat double, lon double")
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "geohash string, neighbour string")
    prior = spark.createDataFrame([("a", 3, 0.2), ("b", 3, 0.8), ("b", 4, 0.6)], "geohash string, time_bucket int, p double")
    found = {(r.geohash, r.time_bucket): (r.n_cells, r.smoothed) for r in spatial_kernel_prior(prior, edges, coords).collect()}
    weight = math.exp(-((6371 * math.radians(0.01)) ** 2) / 2)
    assert found[("a", 3)] == (2, pytest.approx((0.2 + weight * 0.8) / (1 + weight), rel=1e-4))
    assert found[("a", 4)] == found[("b", 4)] == (1, pytest.approx(0.6))
