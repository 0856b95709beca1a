"""Low-rank daily profile per cell: dense curves, centring, truncated SVD, lookups.

The centred matrix M has one row per cell and 96 columns. Its best rank-k approximation is
M V_k V_k^T, where V_k are the top-k eigenvectors of the 96 x 96 Gram matrix M^T M. The Gram
matrix is summed in Spark (each partition adds the outer products of its rows with NumPy
and emits one 96 x 96 partial; the partials are summed by a tiny aggregate), so only 9,216
numbers reach the driver whatever the number of cells. The projection V_k V_k^T goes back
to the executors as a 73 KB closure and is applied per Arrow batch of cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.functions.clock import SLOTS_PER_DAY
from cellcast.operators.seasonal import slot_grid

RANK = 8
PROFILE_OFFSETS = {-2: "prof_m2", -1: "prof_m1", 0: "prof0", 1: "prof_p1", 2: "prof_p2"}


def dense_curves(universe: DataFrame, hist: DataFrame) -> DataFrame:
    """(geohash, time_bucket, slot_mean): 96 rows per universe cell, null where empty."""
    slots = hist.groupBy("geohash", "time_bucket").agg(F.avg("demand").alias("slot_mean"))
    return slot_grid(universe.select("geohash")).join(slots, ["geohash", "time_bucket"], "left")


def center_curves(curves: DataFrame, hist: DataFrame) -> DataFrame:
    """(geohash, time_bucket, base_level, centred).

    base_level is the mean of the cell's slot means, or the mean of all history rows for a
    cell without history; centred is slot_mean - base_level, 0 in gaps.
    """
    glob = hist.agg(F.avg("demand").alias("_glob"))
    base = curves.groupBy("geohash").agg(F.avg("slot_mean").alias("_base"))
    # glob is a global aggregate: one row
    base = base.join(F.broadcast(glob), how="left").select(
        "geohash", F.coalesce("_base", "_glob").alias("base_level")
    )
    out = curves.join(base, "geohash")
    return out.select(
        "geohash",
        "time_bucket",
        "base_level",
        F.coalesce(F.col("slot_mean") - F.col("base_level"), F.lit(0.0)).alias("centred"),
    )


def curve_rows(centred: DataFrame) -> DataFrame:
    """(geohash, base_level, curve array<double>[96]): one row per cell, slots in order."""
    rows = centred.groupBy("geohash").agg(
        F.first("base_level").alias("base_level"),
        F.sort_array(F.collect_list(F.struct("time_bucket", "centred"))).alias("_pts"),
    )
    return rows.select("geohash", "base_level", F.transform("_pts", lambda p: p["centred"]).alias("curve"))


def _partial_gram(batches):
    g = np.zeros((SLOTS_PER_DAY, SLOTS_PER_DAY))
    for pdf in batches:
        if len(pdf):
            a = np.stack(pdf["curve"].to_numpy())
            g += a.T @ a
    yield pd.DataFrame({"idx": np.arange(SLOTS_PER_DAY * SLOTS_PER_DAY, dtype=np.int32), "v": g.ravel()})


def gram_matrix(curves: DataFrame) -> np.ndarray:
    """M^T M as a 96 x 96 NumPy array: per-partition partial sums, then one small aggregate."""
    partials = curves.select("curve").mapInPandas(_partial_gram, "idx int, v double")
    summed = partials.groupBy("idx").agg(F.sum("v").alias("v")).toPandas()
    g = np.zeros(SLOTS_PER_DAY * SLOTS_PER_DAY)
    g[summed["idx"].to_numpy()] = summed["v"].to_numpy()
    return g.reshape(SLOTS_PER_DAY, SLOTS_PER_DAY)


def projection(gram: np.ndarray, rank: int) -> np.ndarray:
    """V_k V_k^T for the top-``rank`` eigenvectors of the Gram matrix (capped at 96)."""
    k = max(0, min(rank, gram.shape[0]))
    vals, vecs = np.linalg.eigh((gram + gram.T) / 2)
    top = vecs[:, np.argsort(vals)[::-1][:k]]
    return top @ top.T


def project_curves(curves: DataFrame, projections: dict[int, np.ndarray]) -> DataFrame:
    """(geohash, rank, time_bucket, profile) for each rank in ``projections``."""
    ranks = sorted(projections)
    mats = {r: projections[r] for r in ranks}

    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            a = np.stack(pdf["curve"].to_numpy())
            base = pdf["base_level"].to_numpy()[:, None]
            n = len(pdf)
            for r in ranks:
                prof = a @ mats[r] + base
                yield pd.DataFrame(
                    {
                        "geohash": np.repeat(pdf["geohash"].to_numpy(), SLOTS_PER_DAY),
                        "rank": np.int32(r),
                        "time_bucket": np.tile(np.arange(SLOTS_PER_DAY, dtype=np.int32), n),
                        "profile": prof.ravel(),
                    }
                )

    schema = T.StructType(
        [
            T.StructField("geohash", T.StringType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("time_bucket", T.IntegerType()),
            T.StructField("profile", T.DoubleType()),
        ]
    )
    return curves.mapInPandas(run, schema)


def low_rank_profiles(centred: DataFrame, ranks: list[int]) -> DataFrame:
    """(geohash, rank, time_bucket, profile): the rank-k reconstruction plus base level."""
    curves = curve_rows(centred)
    gram = gram_matrix(curves)
    return project_curves(curves, {r: projection(gram, r) for r in ranks})


def low_rank_profile(centred: DataFrame, rank: int = RANK) -> DataFrame:
    """(geohash, time_bucket, profile) at one rank."""
    return low_rank_profiles(centred, [rank]).drop("rank")


def profile_grid(profile: DataFrame, hist: DataFrame) -> DataFrame:
    """(geohash, time_bucket, prof_m2 .. prof_p2) on the profile grid.

    Off the grid (before slot 0 or after slot 95) the value is the cell's mean over history
    rows, or the mean of all history rows for a cell without history.
    """
    cell_mean = hist.groupBy("geohash").agg(F.avg("demand").alias("_cm"))
    glob = hist.agg(F.avg("demand").alias("_glob"))
    p = profile.join(cell_mean, "geohash", "left").join(F.broadcast(glob), how="left")
    fallback = F.coalesce("_cm", "_glob")
    w = Window.partitionBy("geohash").orderBy("time_bucket")
    cols = {}
    for off, name in PROFILE_OFFSETS.items():
        if off == 0:
            cols[name] = F.col("profile")
        else:
            shifted = (F.lead("profile", off) if off > 0 else F.lag("profile", -off)).over(w)
            cols[name] = F.coalesce(shifted, fallback)
    return p.withColumns(cols).select("geohash", "time_bucket", *PROFILE_OFFSETS.values())
