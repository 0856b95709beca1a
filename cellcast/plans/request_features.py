"""Jobs giving each forecast request its features, one family at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions import encoding as enc
from cellcast.operators import features as ft
from cellcast.operators import history as hs
from cellcast.operators import seasonal as ss
from cellcast.operators import spatial as sp
from cellcast.plans.common import history_slice_of, panel, requests, with_views

# --- row-level encodings -------------------------------------------------------------------

DAYPART_FLAGS_SQL = with_views(
    """SELECT row_id,
       CAST((hour BETWEEN 7 AND 9) OR (hour BETWEEN 17 AND 19) AS INTEGER) AS is_peak,
       CAST(hour >= 22 OR hour <= 5 AS INTEGER) AS is_night,
       CAST(hour BETWEEN 11 AND 13 AS INTEGER) AS is_lunch
FROM R"""
)


def daypart_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak, night and lunch flags of each request's hour."""
    r = requests(spark, data_dir)
    return r.select("row_id", *[v.alias(k) for k, v in enc.daypart_flags(F.col("hour")).items()])


CYCLIC_HARMONICS_SQL = with_views(
    """SELECT row_id, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * 1 * time_bucket / 96) AS bkt_sin_1, cos(2 * pi() * 1 * time_bucket / 96) AS bkt_cos_1,
       sin(2 * pi() * 2 * time_bucket / 96) AS bkt_sin_2, cos(2 * pi() * 2 * time_bucket / 96) AS bkt_cos_2,
       sin(2 * pi() * 3 * time_bucket / 96) AS bkt_sin_3, cos(2 * pi() * 3 * time_bucket / 96) AS bkt_cos_3
FROM R"""
)


def cyclic_harmonics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine/cosine encodings of each request's hour and slot."""
    r = requests(spark, data_dir)
    harm = enc.cyclic_harmonics(F.col("hour"), F.col("time_bucket"))
    return r.select("row_id", *[v.alias(k) for k, v in harm.items()])


ORDINAL_ENCODE_SQL = with_views(
    """SELECT row_id,
       CAST(CASE road_type WHEN 'Residential' THEN 0 WHEN 'Street' THEN 1 WHEN 'Highway' THEN 2 ELSE -1 END AS INTEGER) AS road_code,
       CAST(CASE weather_label WHEN 'Sunny' THEN 0 WHEN 'Rainy' THEN 1 WHEN 'Foggy' THEN 2 WHEN 'Snowy' THEN 3 ELSE -1 END AS INTEGER) AS weather_code
FROM R"""
)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed integer codes of road type and weather (-1 for anything else)."""
    r = requests(spark, data_dir)
    return r.select(
        "row_id",
        enc.ordinal_code(F.col("road_type"), enc.ROAD_CODES).alias("road_code"),
        enc.ordinal_code(F.col("weather_label"), enc.WEATHER_CODES).alias("weather_code"),
    )


BINARY_FLAGS_SQL = with_views(
    """SELECT row_id, CAST(coalesce(large_vehicles = 'Allowed', false) AS INTEGER) AS large,
       CAST(coalesce(landmarks = 'Yes', false) AS INTEGER) AS landmark FROM R"""
)


def binary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-match flags for large vehicles allowed and landmark present."""
    r = requests(spark, data_dir)
    return r.select(
        "row_id",
        enc.binary_flag(F.col("large_vehicles"), enc.LARGE_VEHICLES_TOKEN).alias("large"),
        enc.binary_flag(F.col("landmarks"), enc.LANDMARK_TOKEN).alias("landmark"),
    )


MEDIAN_IMPUTE_SQL = with_views(
    "SELECT row_id, coalesce(temperature, (SELECT median(temperature) FROM H)) AS temp FROM R"
)


def median_impute(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """Request temperature, or the exact history-day median when missing."""
    hist = history_slice_of(panel(spark, data_dir), day)
    med = hs.global_baselines(hist).select("median_temperature")
    return ft.attribute_features(requests(spark, data_dir), med).select("row_id", "temp")


# --- history lookups -------------------------------------------------------------------------

_LOOKUP_VIEWS = """, CB AS (SELECT geohash, time_bucket, avg(demand) AS m FROM H GROUP BY 1, 2),
CM AS (SELECT geohash, avg(demand) AS gm FROM H GROUP BY 1),
CH AS (SELECT geohash, hour, avg(demand) AS hm FROM H GROUP BY 1, 2)
"""


def _offset_sql() -> str:
    names = {-2: "d48_bm2", -1: "d48_bm1", 0: "d48_b0", 1: "d48_bp1", 2: "d48_bp2"}
    cols = ",\n       ".join(
        f"CASE WHEN R.time_bucket IS NOT NULL THEN coalesce(o{i}.m, CM.gm, 0) END AS {n}"
        for i, n in zip(range(5), names.values())
    )
    joins = "\n".join(
        f"LEFT JOIN CB o{i} ON o{i}.geohash = R.geohash AND o{i}.time_bucket = R.time_bucket + ({off})"
        for i, off in zip(range(5), names)
    )
    return f"SELECT R.row_id,\n       {cols}\nFROM R LEFT JOIN CM ON CM.geohash = R.geohash\n{joins}"


SEASONAL_OFFSET_LOOKUP_SQL = with_views(_LOOKUP_VIEWS + _offset_sql())


def _grid_lookup(spark: SparkSession, data_dir: str, features, day: int) -> DataFrame:
    hist = history_slice_of(panel(spark, data_dir), day)
    grid = ss.history_grid(hist)
    return ss.attach_grid_features(requests(spark, data_dir), grid, features).select("row_id", *features)


def seasonal_offset_lookup(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """History demand of the request's cell at its slot and two slots either side."""
    return _grid_lookup(spark, data_dir, list(ss.OFFSET_COLUMNS.values()), day)


SEASONAL_HOUR_LOOKUP_SQL = with_views(
    _LOOKUP_VIEWS
    + """SELECT R.row_id, CASE WHEN R.time_bucket IS NOT NULL THEN coalesce(CH.hm, CM.gm, 0) END AS d48_hour
FROM R LEFT JOIN CM ON CM.geohash = R.geohash
LEFT JOIN CH ON CH.geohash = R.geohash AND CH.hour = R.hour"""
)


def seasonal_hour_lookup(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """History mean of the request's cell in the request's hour."""
    return _grid_lookup(spark, data_dir, ["d48_hour"], day)


CENTERED_ROLLING_STATS_SQL = with_views(
    _LOOKUP_VIEWS
    + """SELECT R.row_id,
       CASE WHEN R.time_bucket IS NOT NULL THEN coalesce(avg(CB.m), any_value(CM.gm), 0) END AS d48_w3m,
       CASE WHEN R.time_bucket IS NOT NULL THEN coalesce(stddev_pop(CB.m), any_value(CM.gm), 0) END AS d48_w3s
FROM R LEFT JOIN CM ON CM.geohash = R.geohash
LEFT JOIN CB ON CB.geohash = R.geohash AND CB.time_bucket BETWEEN R.time_bucket - 3 AND R.time_bucket + 3
GROUP BY R.row_id, R.time_bucket"""
)


def centered_rolling_stats(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """Mean and population std of the cell's slot means within three slots of the request."""
    return _grid_lookup(spark, data_dir, ["d48_w3m", "d48_w3s"], day)


AGGREGATE_COLUMNS = [
    "geo_mean", "geo_std", "geo_max", "geo_min", "geo_med", "hour_glob", "bkt_glob", "cl_mean", "nbr_mean",
]


def attach_aggregates(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """Cell statistics and the hour, slot, cluster (geohash prefix) and neighbour means."""
    p = panel(spark, data_dir)
    r = requests(spark, data_dir)
    hist = history_slice_of(p, day)
    universe = sp.cell_universe(p, r, day)
    stats = hs.cell_stats(hist)
    coords = sp.cell_coordinates(universe)
    nbr = sp.neighbour_mean(universe, sp.cell_adjacency(coords), stats.select("geohash", "mean"))
    clm = sp.cluster_mean(hist).select(F.col("cluster").alias("_ck"), "cl_mean")
    hour_glob = hs.global_hour_mean(hist).select("hour", F.col("mean_demand").alias("hour_glob"))
    bkt_glob = hs.global_bucket_mean(hist).select("time_bucket", F.col("mean_demand").alias("bkt_glob"))
    out = (
        r.withColumn("_ck", sp.prefix_cluster(F.col("geohash")))
        .join(stats, "geohash", "left")
        .join(nbr.select("geohash", "nbr_mean"), "geohash", "left")
        .join(clm, "_ck", "left")
        .join(F.broadcast(hour_glob), "hour", "left")
        .join(F.broadcast(bkt_glob), "time_bucket", "left")
    )
    has_slot = F.col("time_bucket").isNotNull()
    zero = F.lit(0.0)
    return out.select(
        "row_id",
        F.coalesce("mean", zero).alias("geo_mean"),
        F.coalesce("std", zero).alias("geo_std"),
        F.coalesce("max", zero).alias("geo_max"),
        F.coalesce("min", zero).alias("geo_min"),
        F.coalesce("median", zero).alias("geo_med"),
        F.when(has_slot, F.coalesce("hour_glob", zero)).alias("hour_glob"),
        F.when(has_slot, F.coalesce("bkt_glob", zero)).alias("bkt_glob"),
        F.coalesce("cl_mean", zero).alias("cl_mean"),
        F.coalesce("nbr_mean", zero).alias("nbr_mean"),
    )


INTERACTION_FEATURES_SQL = with_views(
    _LOOKUP_VIEWS
    + """SELECT R.row_id,
       coalesce(R.temperature, (SELECT median(temperature) FROM H))
         * CASE R.weather_label WHEN 'Sunny' THEN 0 WHEN 'Rainy' THEN 1 WHEN 'Foggy' THEN 2 WHEN 'Snowy' THEN 3 ELSE -1 END AS temp_weather,
       CAST(R.lanes * CASE R.road_type WHEN 'Residential' THEN 0 WHEN 'Street' THEN 1 WHEN 'Highway' THEN 2 ELSE -1 END AS DOUBLE) AS lanes_road,
       CASE WHEN R.time_bucket IS NOT NULL THEN coalesce(CB.m, CM.gm, 0)
         * CAST((R.hour BETWEEN 7 AND 9) OR (R.hour BETWEEN 17 AND 19) AS INTEGER) END AS d48b0_peak,
       CASE WHEN R.time_bucket IS NOT NULL THEN coalesce(CB.m, CM.gm, 0) / (coalesce(CM.gm, 0) + 1e-9) END AS d48b0_vs_geo
FROM R LEFT JOIN CM ON CM.geohash = R.geohash
LEFT JOIN CB ON CB.geohash = R.geohash AND CB.time_bucket = R.time_bucket"""
)


def interaction_features(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """temp x weather, lanes x road, same-slot demand x peak and relative to the cell mean."""
    p = panel(spark, data_dir)
    hist = history_slice_of(p, day)
    r = requests(spark, data_dir)
    med = hs.global_baselines(hist).select("median_temperature")
    rows = ft.time_features(ft.attribute_features(r, med))
    rows = ss.attach_grid_features(rows, ss.history_grid(hist), ["d48_b0"])
    cm = hist.groupBy("geohash").agg(F.avg("demand").alias("geo_mean"))
    rows = rows.join(cm, "geohash", "left").withColumn("geo_mean", F.coalesce("geo_mean", F.lit(0.0)))
    out = ft.interaction_features(rows)
    return out.select("row_id", "temp_weather", "lanes_road", "d48b0_peak", "d48b0_vs_geo")

