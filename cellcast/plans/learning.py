"""Forecast jobs: features, the tree-count probe, each ensemble member, the blended forecast.

Fitting is the expensive part, so within one Spark application the materialised frames,
the chosen tree count and each member's predictions are kept per data folder and reused
by the jobs that need them (the forecast reuses the members' fits).
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.encoding import clip01
from cellcast.operators import features as ft
from cellcast.operators import forecasting as fc
from cellcast.operators import lags as lg
from cellcast.operators import learners as ln
from cellcast.operators import spatial as sp
from cellcast.operators.history import HISTORY_DAY
from cellcast.operators.profile import RANK
from cellcast.plans.common import forecast_panel, requests, table
from cellcast.plans.evaluation import BLEND_WEIGHTS, SIX_MEMBER_WEIGHTS, score_runs
from cellcast.plans.profile import truth_table
from cellcast.plans.series import target_encode_cells
from cellcast.session import materialize, scratch_path

_MEMO: dict = {}
_LOCKS: dict = {}
_GUARD = threading.Lock()


def _key(spark: SparkSession, what: str, data_dir: str, *parts):
    """Names a result by the state of its input files, so changed data are fitted anew.

    The files are listed, not read. Each counts once, so that no two changes cancel out.
    """
    state = []
    for name in ("observations", "requests"):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir.rstrip('/')}/{name}.parquet")
        each = F.xxhash64("path", "modificationTime", "length")
        state.append(tuple(files.agg(F.bit_xor(each), F.count("*"), F.sum("length")).first()))
    return (spark.sparkContext.applicationId, what, data_dir, *state, *parts)


def _memo(key, build):
    """Value of ``build()`` computed once per key, also when several threads ask at once."""
    with _GUARD:
        lock = _LOCKS.setdefault(key, threading.Lock())
    with lock:
        if key not in _MEMO:
            _MEMO[key] = build()
    return _MEMO[key]


def readings(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """The readings that a forecast looks at, written once per app: all features come from them."""
    return _memo(_key(spark, "readings", data_dir, history_day), lambda: materialize(forecast_panel(spark, data_dir, history_day)))


def clusters(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """(geohash, cluster) of every universe cell by k-means on the cell centres, written
    once per app; the forecast's ``cluster`` feature and cluster means use it."""

    def build():
        universe = sp.cell_universe(readings(spark, data_dir, history_day), requests(spark, data_dir), history_day)
        km = sp.spatial_clusters(sp.cell_coordinates(universe))
        return materialize(km.select("geohash", "cluster"))

    return _memo(_key(spark, "clusters", data_dir, history_day), build)


def frames(
    spark: SparkSession,
    data_dir: str,
    history_day: int = HISTORY_DAY,
    rank: int = RANK,
    features: tuple[str, ...] | None = None,
    with_encoding: bool = False,
) -> fc.ForecastFrames:
    """Materialised training and request frames for ``data_dir`` (built once per app).

    Frames with fewer ``features``, or with the cell encoding as one more, are made from the full ones.
    """
    def build():
        if features:
            return fc.cut_frames(frames(spark, data_dir, history_day, rank, None, with_encoding), [*features, *(["te_cell"] if with_encoding else [])])
        p = readings(spark, data_dir, history_day)
        r = requests(spark, data_dir)
        if with_encoding:
            enc = target_encode_cells(lg.drop_warmup_rows(lg.series_with_lags(lg.training_series(p, history_day))), r)
            return fc.extended_frames(frames(spark, data_dir, history_day, rank), "te_cell", enc)
        return fc.build_frames(p, r, history_day, rank, clusters=clusters(spark, data_dir, history_day))

    return _memo(_key(spark, "frames", data_dir, history_day, rank, features, with_encoding), build)


def tree_count(
    spark: SparkSession,
    data_dir: str,
    history_day: int = HISTORY_DAY,
    rank: int = RANK,
    features: tuple[str, ...] | None = None,
) -> dict:
    """Tree count chosen on a fit-on-history-day, score-on-next-day probe (at least 120)."""
    def build():
        fr = frames(spark, data_dir, history_day, rank, features)
        fit, hold = fc.holdout_parts(fr.train, history_day)
        return ln.select_tree_count(fit, hold)

    return _memo(_key(spark, "trees", data_dir, history_day, rank, features), build)


# --- features ------------------------------------------------------------------------------


def build_features(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """Training readings and requests with the same 50 named non-lag features."""
    p = readings(spark, data_dir, history_day)
    r = requests(spark, data_dir)
    train, reqs = fc.build_rows(p, r, history_day, clusters=clusters(spark, data_dir, history_day))
    cols = ["row_id", "kind", "geohash", "day", *ft.NON_LAG_FEATURES]
    return train.withColumn("kind", F.lit("train")).select(*cols).unionByName(
        reqs.withColumn("kind", F.lit("request")).select(*cols)
    )


def feature_matrix(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """The 54 features of every training row and request as 32-bit floats in model order;
    null, NaN and infinite values are 0."""
    p = readings(spark, data_dir, history_day)
    r = requests(spark, data_dir)
    train, reqs = fc.build_rows(p, r, history_day, clusters=clusters(spark, data_dir, history_day))
    cols = {f: F.col(f).cast("float") for f in ft.FEATURES}
    t = ln.feature_columns(train, ft.FEATURES).withColumns(cols).withColumn("kind", F.lit("train"))
    q = ln.feature_columns(reqs, ft.FEATURES).withColumns(cols).withColumn("kind", F.lit("request"))
    return t.select("row_id", "kind", *ft.FEATURES).unionByName(q.select("row_id", "kind", *ft.FEATURES))


def select_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best boosting round on the holdout, the count used (>= 120), and the rounds fitted."""
    t = tree_count(spark, data_dir)
    return spark.createDataFrame(
        [(t["best_iteration"], t["n_trees"], t["rounds_fitted"])],
        "best_iteration INT, n_trees INT, rounds_fitted INT",
    )


# --- members -------------------------------------------------------------------------------


def member_predictions(
    spark: SparkSession,
    data_dir: str,
    name: str,
    history_day: int = HISTORY_DAY,
    rank: int = RANK,
    features: tuple[str, ...] | None = None,
) -> DataFrame:
    """(row_id, prof0, correction) of one member, fitted once per app and data folder.

    Members with their own tree budget (histogram booster, forest) do not wait for the
    tree-count probe.
    """

    def build():
        fr = frames(spark, data_dir, history_day, rank, features, with_encoding=name == "categorical_gbt")
        tuned = ln.MEMBERS[name].tuned_trees
        n = tree_count(spark, data_dir, history_day, rank, features)["n_trees"] if tuned else ln.DEFAULT_TREES
        models = ln.fit_member(name, fr.train, n)
        pred = ln.predict_member(models, fr.requests.select("row_id", "prof0", "features"))
        return materialize(pred.select("row_id", "prof0", "correction"))

    return _memo(_key(spark, "member", data_dir, name, history_day, rank, features), build)


def _member_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return member_predictions(spark, data_dir, name).select("row_id", "correction")

    job.__name__ = name
    job.__doc__ = f"Residual correction per request predicted by the {name.replace('_', ' ')} member."
    return job


seed_averaged_gbt = _member_job("seed_averaged_gbt")
subsampled_gbt = _member_job("subsampled_gbt")
fixed_depth_gbt = _member_job("fixed_depth_gbt")
histogram_gbt = _member_job("histogram_gbt")
randomized_forest = _member_job("randomized_forest")
categorical_gbt = _member_job("categorical_gbt")


def recency_weighted_fit(
    spark: SparkSession, data_dir: str, weight: float = 3.0, history_day: int = HISTORY_DAY
) -> DataFrame:
    """Subsampled booster whose rows after the history day weigh ``weight`` (0 drops them)."""
    fr = frames(spark, data_dir, history_day)
    n = tree_count(spark, data_dir, history_day)["n_trees"]
    w = F.when(F.col("day") > history_day, F.lit(float(weight))).otherwise(F.lit(1.0))
    train = fr.train.withColumn("_w", w).where(F.col("_w") > 0)
    models = ln.fit_member("subsampled_gbt", train, n, weight="_w")
    return ln.predict_member(models, fr.requests.select("row_id", "features")).select("row_id", "correction")


NO_SAME_SLOT = tuple(f for f in ft.FEATURES if f not in ft.SAME_SLOT_FEATURES)


# --- forecast ------------------------------------------------------------------------------


def forecast_predictions(
    spark: SparkSession,
    data_dir: str,
    history_day: int = HISTORY_DAY,
    members: tuple[str, ...] = tuple(ln.BLEND_MEMBERS),
    weights: tuple[float, ...] = BLEND_WEIGHTS,
    rank: int = RANK,
    features: tuple[str, ...] | None = None,
) -> DataFrame:
    """(row_id, demand): profile + blended member corrections, clipped to [0, 1].

    ``rank`` is that of the profile; ``features`` (default: all) are what the members see, for
    example ``NO_SAME_SLOT``.

    The members are fitted concurrently: the frames are built once, then every member's
    fit is submitted from its own driver thread, so the untuned members and the tree-count
    probe overlap and the tuned members follow as soon as the count is known.
    """
    frames(spark, data_dir, history_day, rank, features, with_encoding="categorical_gbt" in members)
    frames(spark, data_dir, history_day, rank, features)
    with ThreadPoolExecutor(max_workers=len(members)) as pool:
        fitted = list(pool.map(lambda name: member_predictions(spark, data_dir, name, history_day, rank, features), members))
    out = None
    for name, pred in zip(members, fitted):
        m = pred.withColumnRenamed("correction", name)
        out = m if out is None else out.join(m.drop("prof0"), "row_id")
    return fc.blend_forecast(out, list(members), weights)


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted demand for every request with a parseable clock."""
    return forecast_predictions(spark, data_dir)


def run_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    history_day: int = HISTORY_DAY,
    rank: int = RANK,
    weights: tuple[float, ...] = BLEND_WEIGHTS,
    six_members: bool = False,
    features: tuple[str, ...] | None = None,
) -> dict:
    """Batch entry point: forecast, write predictions (parquet keyed by row_id), the
    submission file and the list of requests left out for an unparseable clock."""
    from cellcast.plans.evaluation import read_submission, write_submission_file

    members = tuple(ln.BLEND_MEMBERS) + (("categorical_gbt",) if six_members else ())
    if six_members and weights == BLEND_WEIGHTS:
        weights = SIX_MEMBER_WEIGHTS
    fr = frames(spark, data_dir, history_day, rank, features)
    preds = forecast_predictions(spark, data_dir, history_day, members, weights, rank, features)
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    fr.left_out.write.mode("overwrite").parquet(f"{out_dir}/left_out")
    written = spark.read.parquet(f"{out_dir}/predictions").withColumn("run_id", F.lit("forecast"))
    paths = write_submission_file(written, table(spark, data_dir, "requests"), out_dir)
    return {
        "predictions": f"{out_dir}/predictions",
        "left_out": f"{out_dir}/left_out",
        "n_left_out": fr.left_out.count(),
        "n_predictions": read_submission(spark, paths["submission"]).count(),
        **paths,
    }


# --- choosing rank and features on a holdout ---------------------------------------------------

CANDIDATE_RANKS = (3, 8, 16)
CANDIDATE_FEATURES = {"full": None, "no_same_slot": NO_SAME_SLOT}


# A shallow forest grows all its trees at once, so trying a candidate takes a few jobs.
PROBE = ln.MemberSpec("forest", dict(numTrees=60, featureSubsetStrategy="0.6", minInstancesPerNode=20, bootstrap=False, maxDepth=7))


def holdout_error(fit: DataFrame, hold: DataFrame) -> tuple[int, float | None]:
    """(rows, root mean squared error) of profile plus correction on ``hold``, learnt from ``fit``."""
    if fit.isEmpty():
        predicted = hold.withColumn("correction", F.lit(0.0))
    else:
        predicted = ln.predict_member(ln.fit_member("probe", fit, 0, spec=PROBE), hold)
    error = F.col("demand") - clip01(F.col("prof0") + F.col("correction"))
    return tuple(predicted.agg(F.count("*"), F.sqrt(F.avg(error * error))).first())


def run_forecast_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    ranks: tuple[int, ...] = CANDIDATE_RANKS,
    history_day: int = HISTORY_DAY,
    members: tuple[str, ...] = tuple(ln.BLEND_MEMBERS),
    weights: tuple[float, ...] = BLEND_WEIGHTS,
) -> DataFrame:
    """Score every profile rank and feature set on a holdout, and forecast with the best.

    A candidate learns from the history day alone, whose curves also give its profile, and is
    scored on the readings of the day after. Returns one row per candidate. Ties go to the lower
    rank, then to the full feature set; measured demand is never read. Writes
    ``<out_dir>/predictions`` (row_id, demand), the forecast made with the choice.
    """
    names = list(CANDIDATE_FEATURES)

    def tried(rank: int) -> list[tuple]:
        fr = frames(spark, data_dir, history_day, rank)
        cut = {name: fc.with_features(fr.train, fr.features, list(feats or fr.features)) for name, feats in CANDIDATE_FEATURES.items()}
        return [(rank, name, *holdout_error(*fc.holdout_parts(train, history_day))) for name, train in cut.items()]

    # the ranks are independent, so their features and fits are submitted as concurrent jobs
    with ThreadPoolExecutor(max_workers=len(ranks)) as pool:
        scored = [c for found in pool.map(tried, sorted(ranks)) for c in found]
    best = min(scored, key=lambda c: (c[3] is None, c[3], c[0], names.index(c[1])))
    chosen = forecast_predictions(spark, data_dir, history_day, members, weights, best[0], CANDIDATE_FEATURES[best[1]])
    chosen.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return spark.createDataFrame([(*c, c is best) for c in scored], "rank int, feature_set string, n_hold bigint, rmse double, chosen boolean")


def select_forecast_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rank and feature set chosen without the answers, on the early window of the day."""
    return run_forecast_selection(spark, data_dir, scratch_path(spark, "selection"))


# --- ablation -------------------------------------------------------------------------------

ABLATION_SETS = {
    "all": ft.FEATURES,
    "no_same_slot": list(NO_SAME_SLOT),
    "no_lags": [f for f in ft.FEATURES if f not in ft.LAG_FEATURES],
    "no_profile": [f for f in ft.FEATURES if not f.startswith("prof")],
}


def feature_ablation(
    spark: SparkSession, data_dir: str, member: str = "subsampled_gbt", history_day: int = HISTORY_DAY
) -> DataFrame:
    """Refit one member on reduced feature sets; score prof0 + correction against actuals."""
    truth = truth_table(table(spark, data_dir, "actuals"))
    reqs = requests(spark, data_dir)
    n = tree_count(spark, data_dir, history_day)["n_trees"]
    fr = frames(spark, data_dir, history_day)
    rows = []
    # the sets are independent fits, submitted as concurrent jobs
    with ThreadPoolExecutor(max_workers=len(ABLATION_SETS)) as pool:
        fits = list(pool.map(lambda feats: ln.fit_member(member, fc.with_features(fr.train, fr.features, feats), n), ABLATION_SETS.values()))
    for models, (set_name, feats) in zip(fits, ABLATION_SETS.items()):
        pred = ln.predict_member(models, fc.with_features(fr.requests.select("row_id", "prof0", "features"), fr.features, feats))
        pred = fc.blend_forecast(pred, ["correction"], [1.0]).withColumn("run_id", F.lit(set_name))
        scored = score_runs(pred, reqs, truth).select(
            F.lit(set_name).alias("feature_set"), F.lit(len(feats)).alias("n_features"), "n_matched", "score"
        )
        rows.append(scored)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out

