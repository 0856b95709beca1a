"""Cell dimension and spatial operators: universe, coordinates, clusters, adjacency, smoothing.

All of these work on the table of distinct cells (or cell x slot), whose size grows with
the map, not with the number of readings. The universe is a distinct union: a shuffle on
``geohash`` after a map-side distinct, so a hot cell contributes one row per map task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions import geohash as gh
from cellcast.operators.components import connected_components
from cellcast.session import materialize

N_CLUSTERS = 40
KMEANS_STARTS = 10
KMEANS_SEED = 42
CELLS_PER_TASK = 50_000


def cell_universe(panel: DataFrame, requests: DataFrame, history_day: int = 48) -> DataFrame:
    """(geohash, in_history, in_requests): every cell seen in the panel or the requests."""
    obs = panel.groupBy("geohash").agg(
        F.max((F.col("day") == history_day).cast("int")).alias("_h"),
    )
    req = requests.select("geohash").distinct().withColumn("_r", F.lit(1))
    both = obs.join(req, "geohash", "full")
    return both.select(
        "geohash",
        F.coalesce(F.col("_h") == 1, F.lit(False)).alias("in_history"),
        F.col("_r").isNotNull().alias("in_requests"),
    )


def cell_coordinates(cells: DataFrame) -> DataFrame:
    """(geohash, lat, lon, ix, iy, xbits, ybits, valid_cell) for each distinct cell.

    lat/lon are the centre of the cell's geohash rectangle; a cell with a character outside
    the base-32 alphabet gets (0, 0) and no grid index. Cells too long for a grid index have a
    centre, which their first characters give as exactly as a double can hold it.
    """
    head, tail = F.substring("geohash", 1, gh.MAX_LENGTH), F.expr(f"substring(geohash, {gh.MAX_LENGTH + 1})")
    idx = gh.with_grid_index(cells.select("geohash", head.alias("head")), "head")
    known = F.col("valid_cell") & (F.translate(tail, gh.BASE32, "") == "")
    idx = idx.withColumns({"known": known, "valid_cell": known & (F.length("geohash") <= gh.MAX_LENGTH)})
    return idx.select(
        "geohash",
        F.when(F.col("known"), gh.centre_lat(F.col("iy"), F.col("ybits")))
        .otherwise(0.0)
        .alias("lat"),
        F.when(F.col("known"), gh.centre_lon(F.col("ix"), F.col("xbits")))
        .otherwise(0.0)
        .alias("lon"),
        "ix",
        "iy",
        "xbits",
        "ybits",
        "valid_cell",
    )


def cell_adjacency(coords: DataFrame) -> DataFrame:
    """(geohash, neighbour): other universe cells whose rectangle touches the cell's.

    Each cell proposes its 8 surrounding grid positions (longitude wraps around the globe,
    latitude stops at the poles); an equi-join on (length, ix, iy) keeps those that exist.
    """
    valid = coords.where("valid_cell").select(
        "geohash", F.length("geohash").alias("len"), "ix", "iy", "xbits", "ybits"
    )
    offsets = F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            if (dx, dy) != (0, 0)
        ]
    )
    probes = valid.select("geohash", "len", "ix", "iy", "xbits", "ybits", F.explode(offsets).alias("o"))
    probes = probes.select(
        "geohash",
        "len",
        F.pmod(F.col("ix") + F.col("o.dx"), F.pow(F.lit(2), F.col("xbits")).cast("long")).alias("nx"),
        (F.col("iy") + F.col("o.dy")).alias("ny"),
        "ybits",
    ).where((F.col("ny") >= 0) & (F.col("ny") < F.pow(F.lit(2), F.col("ybits")).cast("long")))
    targets = valid.select(
        F.col("geohash").alias("neighbour"),
        F.col("len").alias("t_len"),
        F.col("ix").alias("t_ix"),
        F.col("iy").alias("t_iy"),
    )
    edges = probes.join(
        targets,
        (probes.len == targets.t_len) & (probes.nx == targets.t_ix) & (probes.ny == targets.t_iy),
    )
    return edges.where(F.col("geohash") != F.col("neighbour")).select("geohash", "neighbour").distinct()


def neighbour_mean(universe: DataFrame, edges: DataFrame, cell_means: DataFrame) -> DataFrame:
    """(geohash, n_neighbours, nbr_mean): unweighted mean of the neighbours' history means.

    ``cell_means`` is (geohash, mean). A neighbour without history counts as 0; a cell
    without neighbours takes its own mean (0 without history).
    """
    nb = edges.join(
        cell_means.select(F.col("geohash").alias("neighbour"), F.col("mean").alias("_nm")),
        "neighbour",
        "left",
    )
    agg = nb.groupBy("geohash").agg(
        F.count("*").alias("n_neighbours"), F.avg(F.coalesce("_nm", F.lit(0.0))).alias("_avg")
    )
    out = universe.select("geohash").join(agg, "geohash", "left").join(cell_means, "geohash", "left")
    return out.select(
        "geohash",
        F.coalesce("n_neighbours", F.lit(0)).cast("int").alias("n_neighbours"),
        F.coalesce(F.col("_avg"), F.col("mean"), F.lit(0.0)).alias("nbr_mean"),
    )


def prefix_cluster(cell, length: int = 5):
    """Stand-in cluster id of a cell: its geohash prefix (a coarser grid square)."""
    return F.substring(cell, 1, length)


def cluster_mean(hist: DataFrame, clusters: DataFrame | None = None) -> DataFrame:
    """(cluster, n_rows, cl_mean): mean over all history rows of a cluster.

    ``clusters`` maps geohash -> cluster; without it the 5-character prefix is the cluster.
    Rows, not cells, are averaged, so cells with many readings weigh more.
    """
    if clusters is None:
        keyed = hist.withColumn("cluster", prefix_cluster(F.col("geohash")))
        return keyed.groupBy("cluster").agg(F.count("*").alias("n_rows"), F.avg("demand").alias("cl_mean"))
    # Summed per cell before the join, so that a busy cell is one row of it.
    cells = hist.groupBy("geohash").agg(
        F.count("*").alias("n"), F.count("demand").alias("filled"), F.sum("demand").alias("total")
    )
    return cells.join(clusters.select("geohash", "cluster"), "geohash").groupBy("cluster").agg(
        F.sum("n").alias("n_rows"), F.try_divide(F.sum("total"), F.sum("filled")).alias("cl_mean")
    )


def spatial_clusters(
    coords: DataFrame,
    k: int = N_CLUSTERS,
    starts: int = KMEANS_STARTS,
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """(geohash, cluster, centroid_lat, centroid_lon): k-means on cell centres in degrees.

    k is capped at the number of distinct points. MLlib k-means runs ``starts`` times with
    seeds seed, seed+1, ...; the lowest total squared distance wins. Lloyd iterations run to
    convergence (tol 0), so each cell's centroid is its nearest. Centroids are recomputed as
    member means and clusters are numbered by ascending (centroid_lat, centroid_lon).
    """
    # one row per cell; written once so the starts do not each re-run the universe plan
    pts = materialize(coords.select("geohash", "lat", "lon"))
    n_points = pts.select("lat", "lon").distinct().count()
    # Each task reports to the driver in every iteration, so there are no more than the cells need.
    pts = pts.coalesce(max(1, -(-pts.count() // CELLS_PER_TASK)))
    k_eff = max(1, min(k, n_points))
    feats = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
    if k_eff == 1:
        assigned = pts.withColumn("_c", F.lit(0))
    else:
        # the starts are independent fits, submitted as concurrent jobs
        def fit(i):
            model = KMeans(k=k_eff, seed=seed + i, maxIter=300, tol=0.0).fit(feats)
            return model.summary.trainingCost, i, model

        with ThreadPoolExecutor(max_workers=min(starts, 8)) as pool:
            best = min(pool.map(fit, range(starts)), key=lambda r: (r[0], r[1]))
        assigned = best[2].transform(feats).select(
            "geohash", "lat", "lon", F.col("prediction").alias("_c")
        )
    cents = assigned.groupBy("_c").agg(
        F.avg("lat").alias("centroid_lat"), F.avg("lon").alias("centroid_lon")
    )
    # at most k rows: number the clusters by centroid position
    order = Window.orderBy("centroid_lat", "centroid_lon", "_c")
    numbered = cents.withColumn("cluster", (F.row_number().over(order) - 1).cast("int"))
    return assigned.join(F.broadcast(numbered), "_c").select(
        "geohash", "cluster", "centroid_lat", "centroid_lon"
    )


def spatial_kernel_prior(
    slot_prior: DataFrame,
    edges: DataFrame,
    coords: DataFrame,
    bandwidth_km: float = 1.0,
) -> DataFrame:
    """(geohash, time_bucket, n_cells, smoothed): Gaussian-weighted mean over a cell and its
    touching cells of a per-slot prior ``slot_prior`` (geohash, time_bucket, p).

    Weights are exp(-d^2 / (2 h^2)) with d the great-circle distance between cell centres
    (0 for the cell itself). Only cells that have a prior at the slot take part.
    """
    c = coords.select("geohash", "lat", "lon")
    selfs = c.select("geohash", F.col("geohash").alias("neighbour"))
    pairs = edges.select("geohash", "neighbour").unionByName(selfs)
    pairs = (
        pairs.join(c, "geohash")
        .join(
            c.select(
                F.col("geohash").alias("neighbour"), F.col("lat").alias("nlat"), F.col("lon").alias("nlon")
            ),
            "neighbour",
        )
        .select(
            "geohash",
            "neighbour",
            F.when(F.col("geohash") == F.col("neighbour"), F.lit(0.0))
            .otherwise(gh.haversine_km(F.col("lat"), F.col("lon"), F.col("nlat"), F.col("nlon")))
            .alias("d"),
        )
        .withColumn("w", F.exp(-F.col("d") * F.col("d") / (2.0 * bandwidth_km * bandwidth_km)))
    )
    pri = slot_prior.select(F.col("geohash").alias("neighbour"), "time_bucket", "p")
    terms = pairs.join(pri, "neighbour")
    return terms.groupBy("geohash", "time_bucket").agg(
        F.count("*").cast("int").alias("n_cells"),
        (F.sum(F.col("w") * F.col("p")) / F.sum("w")).alias("smoothed"),
    )


def cluster_profile(slot_means: DataFrame, clusters: DataFrame) -> DataFrame:
    """(cluster, time_bucket, n_cells, mean_demand): the mean daily curve of each cluster.

    ``slot_means`` holds one history mean per (geohash, time_bucket) and ``clusters`` maps
    geohash -> cluster. Each cell with a reading at a slot weighs once, however many
    readings it has, so a busy cell does not dominate its cluster's template; slots where
    no cell of the cluster has a reading have no row. The input is already one row per
    cell and slot, so the grouping is bounded by cells x 96 whatever the feed's skew.
    """
    j = slot_means.select("geohash", "time_bucket", "mean_demand").join(
        clusters.select("geohash", "cluster"), "geohash"
    )
    return j.groupBy("cluster", "time_bucket").agg(
        F.count("*").cast("int").alias("n_cells"), F.avg("mean_demand").alias("mean_demand")
    )


def congested_cells(predictions: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(run_id, time_bucket, geohash, p): cells whose mean predicted demand reaches ``threshold``.

    ``predictions`` has one row per usable prediction: run_id, time_bucket, geohash, demand.
    """
    p = predictions.groupBy("run_id", "time_bucket", "geohash").agg(F.avg("demand").alias("p"))
    return p.where(F.col("p") >= threshold - 1e-9)


def touching_zones(congested: DataFrame) -> DataFrame:
    """Add ``zone`` to congested cells: the smallest cell of those linked by touching cells.

    Only cells congested in the same run and slot are linked. A lone cell is its own zone.
    """
    where = ["run_id", "time_bucket"]
    touching = cell_adjacency(cell_coordinates(congested.select("geohash").distinct())).where("geohash < neighbour")
    cells = congested.select(*where, "geohash")
    links = cells.join(touching, "geohash").join(cells.withColumnRenamed("geohash", "neighbour"), [*where, "neighbour"])
    roots = connected_components(links.select(*where, F.col("geohash").alias("a"), F.col("neighbour").alias("b")), within=where)
    found = congested.join(roots.withColumnRenamed("node", "geohash"), [*where, "geohash"], "left")
    return found.withColumn("zone", F.coalesce("root", "geohash")).drop("root")
