"""The forecast's feature set: one set of history summaries applied to any rows.

``fit_summaries`` computes every history-derived table once (per cell, per cell and slot,
per hour, per slot, per cluster) and ``apply_summaries`` attaches them to rows, which may
be training readings or forecast requests alike. Each table is keyed by cell, cell and
slot, hour or slot, so attaching is a handful of many-to-one left joins that preserve the
row count; the hour and slot tables (at most 24 and 96 rows) are broadcast, the per-cell
tables grow with the map and are left to adaptive execution.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions import encoding as enc
from cellcast.operators import history as hs
from cellcast.operators import profile as pf
from cellcast.operators import seasonal as ss
from cellcast.operators import spatial as sp
from cellcast.session import materialize

# The 54 model features, in model order.
FEATURES = [
    "lat", "lon", "cluster", "hour", "minute", "time_bucket", "dow",
    "is_peak", "is_night", "is_lunch", "hour_sin", "hour_cos", "bkt_sin", "bkt_cos",
    "road", "lanes", "large", "landmark", "weather", "temp",
    "d48_bm2", "d48_bm1", "d48_b0", "d48_bp1", "d48_bp2", "d48_w3m", "d48_w3s", "d48_hour",
    "geo_mean", "geo_std", "geo_max", "geo_min", "geo_med", "hour_glob", "bkt_glob",
    "cl_mean", "nbr_mean", "temp_weather", "lanes_road", "d48b0_peak", "d48b0_vs_geo",
    "bkt_sin2", "bkt_cos2", "bkt_sin3", "bkt_cos3",
    "prof0", "prof_m1", "prof_p1", "prof_m2", "prof_p2",
    "lag_1", "lag_2", "lag_3", "diff_1",
]
LAG_FEATURES = ["lag_1", "lag_2", "lag_3", "diff_1"]
NON_LAG_FEATURES = [f for f in FEATURES if f not in LAG_FEATURES]
# Same-slot features that contain a history row's own label when applied to that row.
SAME_SLOT_FEATURES = ["d48_b0", "d48b0_vs_geo"]


def time_features(rows: DataFrame) -> DataFrame:
    """dow, day-part flags and cyclic harmonics from day, hour and time_bucket."""
    h, b = F.col("hour"), F.col("time_bucket")
    harm = enc.cyclic_harmonics(h, b)
    return rows.withColumns(
        {
            "dow": enc.day_of_week(F.col("day")),
            **enc.daypart_flags(h),
            "hour_sin": harm["hour_sin"],
            "hour_cos": harm["hour_cos"],
            "bkt_sin": harm["bkt_sin_1"],
            "bkt_cos": harm["bkt_cos_1"],
            "bkt_sin2": harm["bkt_sin_2"],
            "bkt_cos2": harm["bkt_cos_2"],
            "bkt_sin3": harm["bkt_sin_3"],
            "bkt_cos3": harm["bkt_cos_3"],
        }
    )


def attribute_features(rows: DataFrame, median_temp: DataFrame) -> DataFrame:
    """road/weather codes, binary flags and temperature imputed with the history median.

    ``median_temp`` is a one-row table with column ``median_temperature``.
    """
    coded = rows.withColumns(
        {
            "road": enc.ordinal_code(F.col("road_type"), enc.ROAD_CODES),
            "weather": enc.ordinal_code(F.col("weather_label"), enc.WEATHER_CODES),
            "large": enc.binary_flag(F.col("large_vehicles"), enc.LARGE_VEHICLES_TOKEN),
            "landmark": enc.binary_flag(F.col("landmarks"), enc.LANDMARK_TOKEN),
        }
    )
    # median_temp is a global aggregate of one row
    coded = coded.join(F.broadcast(median_temp.select("median_temperature")), how="left")
    t = F.col("temperature")
    temp = F.when(t.isNotNull() & ~F.isnan(t), t).otherwise(F.col("median_temperature"))
    return coded.withColumn("temp", temp).drop("median_temperature")


def interaction_features(rows: DataFrame) -> DataFrame:
    """temp x weather, lanes x road, same-slot x peak, same-slot relative to the cell mean."""
    return rows.withColumns(
        {
            "temp_weather": F.col("temp") * F.col("weather"),
            "lanes_road": (F.col("lanes") * F.col("road")).cast("double"),
            "d48b0_peak": F.col("d48_b0") * F.col("is_peak"),
            "d48b0_vs_geo": F.col("d48_b0") / (F.col("geo_mean") + 1e-9),
        }
    )


@dataclass
class HistorySummaries:
    """Every history-derived table the features need, computed once."""

    grid: DataFrame  # per history cell and slot: offsets, rolling stats, hour mean
    cells: DataFrame  # per universe cell: lat, lon, cluster, geo_*, cl_mean, nbr_mean
    hour_glob: DataFrame  # per hour
    bkt_glob: DataFrame  # per slot
    profiles: DataFrame  # per universe cell and slot: prof_m2 .. prof_p2
    median_temp: DataFrame  # one row
    glob: DataFrame  # one row: mean history demand


def fit_summaries(
    panel: DataFrame,
    requests: DataFrame,
    history_day: int = hs.HISTORY_DAY,
    rank: int = pf.RANK,
    clusters: DataFrame | None = None,
) -> HistorySummaries:
    """Summarise the history day once, for training rows and requests alike.

    ``clusters`` maps geohash -> cluster (e.g. from ``spatial.spatial_clusters``); without
    it the 5-character geohash prefix serves as the cluster.
    """
    hist = hs.history_slice(panel, history_day)
    universe = sp.cell_universe(panel, requests, history_day)
    coords = sp.cell_coordinates(universe)
    stats = hs.cell_stats(hist)
    edges = sp.cell_adjacency(coords)
    nbr = sp.neighbour_mean(universe, edges, stats.select("geohash", "mean"))
    if clusters is None:
        cl = universe.select(
            "geohash",
            sp.prefix_cluster(F.col("geohash")).alias("_cl_key"),
            F.lit(0).alias("cluster"),
        )
    else:
        cl = clusters.select("geohash", F.col("cluster").alias("_cl_key"), "cluster")
    cl_mean = sp.cluster_mean(hist, cl.select("geohash", F.col("_cl_key").alias("cluster")))
    cl_mean = cl_mean.select(F.col("cluster").alias("_cl_key"), "cl_mean")
    cells = (
        coords.select("geohash", "lat", "lon")
        .join(cl, "geohash", "left")
        .join(stats, "geohash", "left")
        .join(cl_mean, "_cl_key", "left")
        .join(nbr.select("geohash", "nbr_mean"), "geohash", "left")
        .select(
            "geohash",
            "lat",
            "lon",
            F.coalesce("cluster", F.lit(0)).alias("cluster"),
            F.coalesce("mean", F.lit(0.0)).alias("geo_mean"),
            F.coalesce("std", F.lit(0.0)).alias("geo_std"),
            F.coalesce("max", F.lit(0.0)).alias("geo_max"),
            F.coalesce("min", F.lit(0.0)).alias("geo_min"),
            F.coalesce("median", F.lit(0.0)).alias("geo_med"),
            F.coalesce("cl_mean", F.lit(0.0)).alias("cl_mean"),
            F.coalesce("nbr_mean", F.lit(0.0)).alias("nbr_mean"),
        )
    )
    centred = pf.center_curves(pf.dense_curves(universe, hist), hist)
    profile = pf.low_rank_profile(centred, rank)
    return HistorySummaries(
        grid=ss.history_grid(hist),
        cells=cells,
        hour_glob=hs.global_hour_mean(hist).select("hour", F.col("mean_demand").alias("hour_glob")),
        bkt_glob=hs.global_bucket_mean(hist).select(
            "time_bucket", F.col("mean_demand").alias("bkt_glob")
        ),
        profiles=pf.profile_grid(profile, hist),
        median_temp=hs.global_baselines(hist).select("median_temperature"),
        glob=hist.agg(F.avg("demand").alias("glob_mean")),
    )


def materialized(s: HistorySummaries) -> HistorySummaries:
    """The same summaries written to the checkpoint folder once, so that every consumer
    reads the small tables instead of re-running the history plan.

    No table needs another, so they are written by concurrent jobs."""
    names = [f.name for f in fields(s)]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return HistorySummaries(**dict(zip(names, pool.map(lambda name: materialize(getattr(s, name)), names))))


def apply_summaries(rows: DataFrame, s: HistorySummaries) -> DataFrame:
    """Attach the 50 non-lag features to rows with geohash, day, hour, minute, time_bucket
    and the raw attributes. The row count is preserved."""
    out = time_features(rows)
    out = attribute_features(out, s.median_temp)
    out = ss.attach_grid_features(out, s.grid)
    out = out.join(s.cells, "geohash", "left")
    out = out.join(F.broadcast(s.hour_glob), "hour", "left").join(
        F.broadcast(s.bkt_glob), "time_bucket", "left"
    )
    has_slot = F.col("time_bucket").isNotNull()
    out = out.withColumns(
        {
            "hour_glob": F.when(has_slot, F.coalesce("hour_glob", F.lit(0.0))),
            "bkt_glob": F.when(has_slot, F.coalesce("bkt_glob", F.lit(0.0))),
            "cluster": F.coalesce("cluster", F.lit(0)),
        }
    )
    out = interaction_features(out)
    out = out.join(s.profiles, ["geohash", "time_bucket"], "left")
    return out
