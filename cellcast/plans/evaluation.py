"""Scoring, validation and adjustment jobs over forecasts, actuals and the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.encoding import clip01
from cellcast.functions.metrics import pearson, r2_from, score_aggregates, score_from
from cellcast.operators import seasonal as ss
from cellcast.operators.history import HISTORY_DAY, history_slice
from cellcast.plans.common import panel, requests, table, with_views
from cellcast.plans.profile import truth_table
from cellcast.session import materialize, scratch_path

# --- shared SQL pieces ---------------------------------------------------------------------


def _score_sql(sse: str, sst: str, n: str) -> str:
    return (
        f"CASE WHEN {n} = 0 THEN NULL WHEN {sst} = 0 THEN CASE WHEN {sse} = 0 THEN 100.0 ELSE 0.0 END "
        f"ELSE greatest(0.0, 100 * (1 - {sse} / {sst})) END"
    )


_TRUTH_VIEW = """, A AS (SELECT geohash, day, 4 * CAST(split_part(clock, ':', 1) AS INTEGER)
      + CAST(split_part(clock, ':', 2) AS INTEGER) // 15 AS time_bucket, avg(demand) AS truth
  FROM actuals WHERE demand IS NOT NULL AND NOT isnan(demand) GROUP BY 1, 2, 3)
"""

_SAME_SLOT_VIEW = """, CB AS (SELECT geohash, time_bucket, avg(demand) AS m FROM H GROUP BY 1, 2),
CM AS (SELECT geohash, avg(demand) AS gm FROM H GROUP BY 1)
"""


def _pairs_score(df: DataFrame, actual: str, predicted: str) -> list:
    return score_aggregates(F.col(actual), F.col(predicted))


# --- R^2 score and baselines ---------------------------------------------------------------

R2_SCORE_SQL = with_views(
    """, X AS (SELECT p.demand AS a, h.m AS p FROM P p
  JOIN (SELECT geohash, time_bucket, avg(demand) AS m FROM H GROUP BY 1, 2) h USING (geohash, time_bucket)
  WHERE p.day = 49),
G AS (SELECT count(*) AS n, sum((a - p) * (a - p)) AS sse, sum((a - (SELECT avg(a) FROM X)) * (a - (SELECT avg(a) FROM X))) AS sst FROM X)
SELECT n AS n_pairs, CASE WHEN n > 0 AND sst <> 0 THEN 1 - sse / sst END AS r2, """
    + _score_sql("sse", "sst", "n")
    + " AS score FROM G"
)


def r2_score(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """100 x R^2 (floored at 0) of a same-slot history forecast of the next day's readings."""
    p = panel(spark, data_dir)
    slots = history_slice(p, history_day).groupBy("geohash", "time_bucket").agg(F.avg("demand").alias("pred"))
    pairs = p.where(F.col("day") == history_day + 1).join(slots, ["geohash", "time_bucket"])
    g = pairs.agg(*score_aggregates(F.col("demand"), F.col("pred")))
    return g.select(
        "n_pairs",
        r2_from(F.col("_sse"), F.col("_sst"), F.col("n_pairs")).alias("r2"),
        score_from(F.col("_sse"), F.col("_sst"), F.col("n_pairs")).alias("score"),
    )


SAME_SLOT_BASELINE_SQL = with_views(
    _SAME_SLOT_VIEW
    + """SELECT R.row_id, least(1.0, greatest(0.0, coalesce(CB.m, CM.gm, 0))) AS demand
FROM R LEFT JOIN CM ON CM.geohash = R.geohash
LEFT JOIN CB ON CB.geohash = R.geohash AND CB.time_bucket = R.time_bucket
WHERE R.clock_valid"""
)


def same_slot_predictions(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """Requests with a parseable clock and their history-day same-slot offsets."""
    hist = history_slice(panel(spark, data_dir), history_day)
    req = requests(spark, data_dir).where("clock_valid")
    return ss.attach_grid_features(req, ss.history_grid(hist))


def same_slot_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast = the cell's history demand at the same slot (else cell mean, else 0)."""
    return same_slot_predictions(spark, data_dir).select("row_id", clip01(F.col("d48_b0")).alias("demand"))


WEIGHTED_BLEND_SQL = with_views(
    _SAME_SLOT_VIEW
    + """SELECT R.row_id, 0.45 * coalesce(b0.m, CM.gm, 0) + 0.20 * coalesce(bm1.m, CM.gm, 0)
  + 0.13 * coalesce(bp1.m, CM.gm, 0) + 0.12 * coalesce(bm2.m, CM.gm, 0) + 0.10 * coalesce(bp2.m, CM.gm, 0) AS blend
FROM R LEFT JOIN CM ON CM.geohash = R.geohash
LEFT JOIN CB b0 ON b0.geohash = R.geohash AND b0.time_bucket = R.time_bucket
LEFT JOIN CB bm1 ON bm1.geohash = R.geohash AND bm1.time_bucket = R.time_bucket - 1
LEFT JOIN CB bp1 ON bp1.geohash = R.geohash AND bp1.time_bucket = R.time_bucket + 1
LEFT JOIN CB bm2 ON bm2.geohash = R.geohash AND bm2.time_bucket = R.time_bucket - 2
LEFT JOIN CB bp2 ON bp2.geohash = R.geohash AND bp2.time_bucket = R.time_bucket + 2
WHERE R.clock_valid"""
)

# Blend weights of the five ensemble members, and the preset used with a sixth member.
BLEND_WEIGHTS = (0.45, 0.20, 0.13, 0.12, 0.10)
SIX_MEMBER_WEIGHTS = (0.40, 0.18, 0.12, 0.11, 0.09, 0.10)


def blend(df: DataFrame, members: list[str], weights=BLEND_WEIGHTS, out: str = "blend") -> DataFrame:
    """Weighted sum of member prediction columns."""
    if len(members) != len(weights):
        raise ValueError("one weight per member")
    expr = F.lit(0.0)
    for m, w in zip(members, weights):
        expr = expr + F.lit(w) * F.col(m)
    return df.withColumn(out, expr)


def weighted_blend(spark: SparkSession, data_dir: str, weights=BLEND_WEIGHTS) -> DataFrame:
    """Blend of five members with fixed weights (members: same-slot offsets 0, -1, +1, -2, +2)."""
    df = same_slot_predictions(spark, data_dir)
    members = ["d48_b0", "d48_bm1", "d48_bp1", "d48_bm2", "d48_bp2"]
    return blend(df, members, weights).select("row_id", "blend")


ADD_PRIOR_AND_CLIP_SQL = with_views(
    _SAME_SLOT_VIEW
    + """, CH AS (SELECT geohash, hour, avg(demand) AS hm FROM H GROUP BY 1, 2),
X AS (SELECT R.row_id, coalesce(CB.m, CM.gm, 0) AS prior, coalesce(CH.hm, CM.gm, 0) AS hr
  FROM R LEFT JOIN CM ON CM.geohash = R.geohash
  LEFT JOIN CB ON CB.geohash = R.geohash AND CB.time_bucket = R.time_bucket
  LEFT JOIN CH ON CH.geohash = R.geohash AND CH.hour = R.hour WHERE R.clock_valid)
SELECT row_id, least(1.0, greatest(0.0, prior + (hr - prior) * 1.5)) AS demand FROM X"""
)


def prior_plus_correction(prior, correction):
    """min(1, max(0, prior + correction)); a null or NaN sum falls back to the prior."""
    total = prior + correction
    return F.coalesce(clip01(total), clip01(prior), F.lit(0.0))


def add_prior_and_clip(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Stand-in correction (hour mean - same slot) x factor added to the same-slot prior."""
    df = same_slot_predictions(spark, data_dir)
    corr = (F.col("d48_hour") - F.col("d48_b0")) * factor
    return df.select("row_id", prior_plus_correction(F.col("d48_b0"), corr).alias("demand"))


DRIFT_ADJUSTMENT_SQL = with_views(
    _SAME_SLOT_VIEW
    + """, E AS (SELECT geohash, avg(demand) FILTER (WHERE day = 49) AS m49, avg(demand) FILTER (WHERE day = 48) AS m48
  FROM P WHERE time_bucket BETWEEN 0 AND 8 AND day IN (48, 49) GROUP BY 1),
X AS (SELECT R.row_id, R.time_bucket,
  CASE WHEN E.m49 IS NULL OR E.m48 IS NULL OR E.m48 = 0 THEN 1.0 ELSE E.m49 / E.m48 END AS ratio,
  coalesce(CB.m, CM.gm, 0) AS prior
  FROM R LEFT JOIN CM ON CM.geohash = R.geohash
  LEFT JOIN CB ON CB.geohash = R.geohash AND CB.time_bucket = R.time_bucket
  LEFT JOIN E ON E.geohash = R.geohash WHERE R.clock_valid)
SELECT row_id, ratio, prior * (1 + (ratio - 1) * pow(0.5, (time_bucket - 8) / 8.0)) AS adjusted FROM X"""
)


def drift_ratio(p: DataFrame, history_day: int = HISTORY_DAY, last_slot: int = 8) -> DataFrame:
    """(geohash, ratio): early-window mean of the next day over that of the history day."""
    early = p.where(F.col("time_bucket").between(0, last_slot) & F.col("day").isin(history_day, history_day + 1))
    m = early.groupBy("geohash").agg(
        F.avg(F.when(F.col("day") == history_day + 1, F.col("demand"))).alias("_m1"),
        F.avg(F.when(F.col("day") == history_day, F.col("demand"))).alias("_m0"),
    )
    return m.select(
        "geohash",
        F.when(F.col("_m1").isNull() | F.col("_m0").isNull() | (F.col("_m0") == 0), F.lit(1.0))
        .otherwise(F.col("_m1") / F.col("_m0"))
        .alias("ratio"),
    )


def drift_adjustment(spark: SparkSession, data_dir: str, half_life: float = 8.0, last_slot: int = 8) -> DataFrame:
    """Prior scaled by the cell's early-window drift ratio, fading with the horizon."""
    p = panel(spark, data_dir)
    df = same_slot_predictions(spark, data_dir).join(drift_ratio(p, last_slot=last_slot), "geohash", "left")
    ratio = F.coalesce("ratio", F.lit(1.0))
    horizon = F.col("time_bucket") - last_slot
    adjusted = F.col("d48_b0") * (1 + (ratio - 1) * F.pow(F.lit(0.5), horizon / half_life))
    return df.select("row_id", ratio.alias("ratio"), adjusted.alias("adjusted"))


# --- panel-wide diagnostics ------------------------------------------------------------------

ROLLING_BACKTEST_SQL = with_views(
    """, S AS (SELECT geohash, day, time_bucket, avg(demand) AS m FROM P GROUP BY 1, 2, 3),
X AS (SELECT p.day, p.demand AS a, s.m AS pr FROM P p LEFT JOIN S s
  ON s.geohash = p.geohash AND s.time_bucket = p.time_bucket AND s.day = p.day - 1 WHERE p.day BETWEEN 2 AND 49),
G AS (SELECT day, count(*) AS n_rows, count(pr) AS n_pairs, sum((a - pr) * (a - pr)) AS sse,
  sum(CASE WHEN pr IS NOT NULL THEN a END) / count(pr) AS ma FROM X GROUP BY day),
G2 AS (SELECT G.day, n_rows, n_pairs, sse, (SELECT sum((a - G.ma) * (a - G.ma)) FROM X WHERE X.day = G.day AND pr IS NOT NULL) AS sst FROM G)
SELECT day, n_rows, n_pairs, """
    + _score_sql("sse", "sst", "n_pairs")
    + " AS score FROM G2"
)


def rolling_backtest(spark: SparkSession, data_dir: str, first_day: int = 2, last_day: int = 49) -> DataFrame:
    """Score of the previous-day same-slot forecast on every day of the panel."""
    p = panel(spark, data_dir)
    slots = p.groupBy("geohash", "day", "time_bucket").agg(F.avg("demand").alias("pred"))
    prev = slots.withColumn("day", F.col("day") + 1)
    rows = p.where(F.col("day").between(first_day, last_day)).join(prev, ["geohash", "day", "time_bucket"], "left")
    agg = rows.groupBy("day").agg(F.count("*").alias("n_rows"), *_pairs_score(rows, "demand", "pred"))
    return agg.select(
        "day", "n_rows", "n_pairs", score_from(F.col("_sse"), F.col("_sst"), F.col("n_pairs")).alias("score")
    )


CROSS_DAY_CORRELATION_SQL = with_views(
    """, S AS (SELECT geohash, day, time_bucket, avg(demand) AS m FROM P GROUP BY 1, 2, 3),
X AS (SELECT a.day, a.m AS x, b.m AS y FROM S a JOIN S b
  ON b.geohash = a.geohash AND b.time_bucket = a.time_bucket AND b.day = a.day + 1),
D AS (SELECT range::INTEGER AS day FROM range(1, 49)),
G AS (SELECT day, count(*) AS n, covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM X GROUP BY day)
SELECT D.day, coalesce(G.n, 0) AS n_pairs,
  CASE WHEN G.n >= 2 AND G.sx > 0 AND G.sy > 0 THEN G.c / (G.sx * G.sy) END AS r
FROM D LEFT JOIN G USING (day)"""
)


def cross_day_correlation(spark: SparkSession, data_dir: str, first_day: int = 1, last_day: int = 48) -> DataFrame:
    """Pearson correlation of each cell's slot means on day d and day d + 1."""
    p = panel(spark, data_dir)
    slots = p.groupBy("geohash", "day", "time_bucket").agg(F.avg("demand").alias("x"))
    nxt = slots.select("geohash", (F.col("day") - 1).alias("day"), "time_bucket", F.col("x").alias("y"))
    pairs = slots.join(nxt, ["geohash", "day", "time_bucket"])
    g = pairs.groupBy("day").agg(F.count("*").alias("n_pairs"), pearson(F.col("x"), F.col("y")).alias("r"))
    days = spark.range(first_day, last_day + 1).select(F.col("id").cast("int").alias("day"))
    # days is the requested range of day numbers: at most last_day - first_day + 1 rows
    out = F.broadcast(days).join(g, "day", "left")
    return out.select("day", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "r")


RESIDUAL_DIAGNOSTICS_SQL = with_views(
    _SAME_SLOT_VIEW
    + """, X AS (SELECT p.weather_label, p.temperature, p.demand - coalesce(CB.m, CM.gm, 0) AS res
  FROM P p LEFT JOIN CM ON CM.geohash = p.geohash
  LEFT JOIN CB ON CB.geohash = p.geohash AND CB.time_bucket = p.time_bucket WHERE p.day = 49),
T AS (SELECT count(*) AS n, avg(res) AS mr,
  count(temperature) AS nt, covar_pop(res, temperature) AS c, stddev_pop(CASE WHEN temperature IS NOT NULL THEN res END) AS sr,
  stddev_pop(temperature) AS st, count(DISTINCT temperature) AS dt FROM X)
SELECT weather_label, false AS is_total, count(*) AS n, avg(res) AS mean_residual,
  NULL::DOUBLE AS temp_corr, NULL::BIGINT AS n_temps FROM X GROUP BY weather_label
UNION ALL
SELECT NULL, true, n, mr, CASE WHEN nt >= 2 AND sr > 0 AND st > 0 THEN c / (sr * st) END, dt FROM T"""
)


def residual_diagnostics(spark: SparkSession, data_dir: str, history_day: int = HISTORY_DAY) -> DataFrame:
    """Mean same-slot residual per weather label, plus its correlation with temperature."""
    p = panel(spark, data_dir)
    grid = ss.history_grid(history_slice(p, history_day))
    rows = ss.attach_grid_features(p.where(F.col("day") == history_day + 1), grid, ["d48_b0"])
    rows = rows.withColumn("res", F.col("demand") - F.col("d48_b0"))
    per = rows.groupBy("weather_label").agg(F.count("*").alias("n"), F.avg("res").alias("mean_residual"))
    per = per.select(
        "weather_label",
        F.lit(False).alias("is_total"),
        "n",
        "mean_residual",
        F.lit(None).cast("double").alias("temp_corr"),
        F.lit(None).cast("long").alias("n_temps"),
    )
    tot = rows.agg(
        F.count("*").alias("n"),
        F.avg("res").alias("mean_residual"),
        pearson(F.col("res"), F.col("temperature")).alias("temp_corr"),
        F.count_distinct("temperature").alias("n_temps"),
    ).select(
        F.lit(None).cast("string").alias("weather_label"),
        F.lit(True).alias("is_total"),
        "n",
        "mean_residual",
        "temp_corr",
        "n_temps",
    )
    return per.unionByName(tot)


KFOLD_SCORE_SQL = with_views(
    """, X AS (SELECT *, CAST(((row_id % 5) + 5) % 5 AS INTEGER) AS fold FROM P WHERE day >= 48),
GB AS (SELECT geohash, time_bucket, fold, sum(demand) AS s, count(*) AS n FROM X GROUP BY 1, 2, 3),
GC AS (SELECT geohash, fold, sum(demand) AS s, count(*) AS n FROM X GROUP BY 1, 2),
GF AS (SELECT fold, sum(demand) AS s, count(*) AS n FROM X GROUP BY 1),
Y AS (SELECT x.fold, x.demand AS a,
  coalesce(
    (SELECT sum(s) / sum(n) FROM GB WHERE GB.geohash = x.geohash AND GB.time_bucket = x.time_bucket AND GB.fold <> x.fold),
    (SELECT sum(s) / sum(n) FROM GC WHERE GC.geohash = x.geohash AND GC.fold <> x.fold),
    (SELECT sum(s) / sum(n) FROM GF WHERE GF.fold <> x.fold)) AS p
  FROM X x),
Z AS (SELECT fold, a, p FROM Y UNION ALL SELECT -1, a, p FROM Y),
M AS (SELECT fold, avg(a) AS ma FROM Z GROUP BY fold),
G AS (SELECT Z.fold, count(*) AS n, sum((a - p) * (a - p)) AS sse, sum((a - ma) * (a - ma)) AS sst
  FROM Z JOIN M USING (fold) GROUP BY Z.fold)
SELECT fold, n AS n_rows, """
    + _score_sql("sse", "sst", "n")
    + " AS score FROM G"
)


def kfold_score(spark: SparkSession, data_dir: str, k: int = 5, history_day: int = HISTORY_DAY) -> DataFrame:
    """Out-of-fold score of a slot-mean forecaster; fold = row_id mod k, fold -1 is overall.

    Per-fold sums are aggregated once; a row's out-of-fold mean is (total - own fold).
    """
    rows = panel(spark, data_dir).where(F.col("day") >= history_day).withColumn(
        "fold", F.pmod(F.col("row_id"), F.lit(k)).cast("int")
    )

    def out_of_fold(keys, name):
        per = rows.groupBy(*keys, "fold").agg(F.sum("demand").alias("_s"), F.count("*").alias("_n"))
        tot = per.groupBy(*keys).agg(F.sum("_s").alias("_ts"), F.sum("_n").alias("_tn"))
        j = per.join(tot, keys) if keys else per.join(F.broadcast(tot), how="left")
        return j.select(
            *keys, "fold", F.try_divide(F.col("_ts") - F.col("_s"), F.col("_tn") - F.col("_n")).alias(name)
        )

    slot = out_of_fold(["geohash", "time_bucket"], "_p1")
    cell = out_of_fold(["geohash"], "_p2")
    allr = out_of_fold([], "_p3")
    pred = (
        rows.join(slot, ["geohash", "time_bucket", "fold"], "left")
        .join(cell, ["geohash", "fold"], "left")
        .join(F.broadcast(allr), "fold", "left")
        .select("fold", "demand", F.coalesce("_p1", "_p2", "_p3").alias("pred"))
    )
    both = pred.unionByName(pred.withColumn("fold", F.lit(-1)))
    agg = both.groupBy("fold").agg(F.count("*").alias("n_rows"), *score_aggregates(F.col("demand"), F.col("pred")))
    return agg.select("fold", "n_rows", score_from(F.col("_sse"), F.col("_sst"), F.col("n_pairs")).alias("score"))


# --- forecast runs -------------------------------------------------------------------------

VARIANCE_CALIBRATION_SQL = """
WITH M AS (SELECT run_id, avg(demand) FILTER (WHERE NOT isnan(demand)) AS m FROM forecasts GROUP BY 1)
SELECT f.run_id, f.row_id,
  CASE WHEN f.demand IS NULL OR isnan(f.demand) THEN NULL
       ELSE least(1.0, greatest(0.0, M.m + 1.05 * (f.demand - M.m))) END AS demand
FROM forecasts f JOIN M USING (run_id)
"""


def valid_number(c):
    return c.isNotNull() & ~F.isnan(c)


def calibrate_spread(forecasts: DataFrame, factor: float = 1.05) -> DataFrame:
    """demand -> clip(m + factor (demand - m)) with m the run's mean of valid values."""
    d = F.col("demand")
    means = forecasts.groupBy("run_id").agg(F.avg(F.when(valid_number(d), d)).alias("_m"))
    # one row per run: a handful of runs
    j = forecasts.join(F.broadcast(means), "run_id")
    out = F.when(valid_number(d), clip01(F.col("_m") + factor * (d - F.col("_m"))))
    return j.select("run_id", "row_id", out.alias("demand"))


def variance_calibration(spark: SparkSession, data_dir: str, factor: float = 1.05) -> DataFrame:
    """Widen each run's spread around its mean by ``factor`` and clip to [0, 1]."""
    return calibrate_spread(table(spark, data_dir, "forecasts"), factor)


PREDICTION_SUMMARY_SQL = """
SELECT run_id, count(*) AS n_rows,
  round(avg(demand) FILTER (WHERE demand IS NOT NULL AND NOT isnan(demand)), 4) AS mean_demand
FROM forecasts GROUP BY run_id
"""


def summarise_predictions(forecasts: DataFrame) -> DataFrame:
    d = F.col("demand")
    return forecasts.groupBy("run_id").agg(
        F.count("*").alias("n_rows"), F.round(F.avg(F.when(valid_number(d), d)), 4).alias("mean_demand")
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean prediction (4 decimals) of each forecast run."""
    return summarise_predictions(table(spark, data_dir, "forecasts"))


VALIDATE_PREDICTIONS_SQL = """
WITH Q AS (SELECT DISTINCT row_id FROM requests),
F AS (SELECT f.*, f.row_id IN (SELECT row_id FROM Q) AS known FROM forecasts f),
D AS (SELECT run_id, row_id, count(*) AS c FROM F GROUP BY 1, 2),
G AS (SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE NOT known) AS n_unknown,
  count(*) FILTER (WHERE demand IS NULL OR isnan(demand)) AS n_null,
  count(*) FILTER (WHERE NOT isnan(demand) AND (demand < 0 OR demand > 1)) AS n_out_of_range,
  count(DISTINCT row_id) FILTER (WHERE known) AS n_known FROM F GROUP BY 1),
DU AS (SELECT run_id, count(*) FILTER (WHERE c > 1) AS n_duplicated FROM D GROUP BY 1)
SELECT run_id, n_rows, (SELECT count(*) FROM Q) - n_known AS n_missing, n_unknown, n_duplicated, n_null, n_out_of_range,
  (n_unknown = 0 AND n_duplicated = 0 AND n_null = 0 AND n_out_of_range = 0 AND (SELECT count(*) FROM Q) - n_known = 0) AS valid
FROM G JOIN DU USING (run_id)
"""


def validate_runs(forecasts: DataFrame, reqs: DataFrame) -> DataFrame:
    """Per run: rows, missing and unknown request ids, duplicated ids, null and out-of-range values."""
    ids = reqs.select("row_id").distinct().withColumn("_known", F.lit(True))
    n_req = reqs.select("row_id").distinct().agg(F.count("*").alias("_nreq"))
    f = forecasts.join(ids, "row_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    d = F.col("demand")
    per_id = f.groupBy("run_id", "row_id", "_known").agg(
        F.count("*").alias("_c"),
        F.count_if(~valid_number(d)).alias("_null"),
        F.count_if(valid_number(d) & ((d < 0) | (d > 1))).alias("_oor"),
    )
    g = per_id.groupBy("run_id").agg(
        F.sum("_c").alias("n_rows"),
        F.sum(F.when(~F.col("_known"), F.col("_c")).otherwise(0)).alias("n_unknown"),
        F.count_if(F.col("_c") > 1).alias("n_duplicated"),
        F.sum("_null").alias("n_null"),
        F.sum("_oor").alias("n_out_of_range"),
        F.count_if(F.col("_known")).alias("_n_known"),
    )
    # n_req is a global count: one row
    g = g.join(F.broadcast(n_req), how="left")
    out = g.select(
        "run_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("_nreq") - F.col("_n_known")).alias("n_missing"),
        F.col("n_unknown").cast("long").alias("n_unknown"),
        "n_duplicated",
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_out_of_range").cast("long").alias("n_out_of_range"),
    )
    counts = ["n_missing", "n_unknown", "n_duplicated", "n_null", "n_out_of_range"]
    ok = F.lit(True)
    for c in counts:
        ok = ok & (F.col(c) == 0)
    return out.withColumn("valid", ok)


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every forecast run against the output contract."""
    return validate_runs(table(spark, data_dir, "forecasts"), table(spark, data_dir, "requests"))


SCORE_AGAINST_LABELS_SQL = with_views(
    _TRUTH_VIEW
    + """, PR AS (SELECT run_id, row_id, avg(demand) FILTER (WHERE demand IS NOT NULL AND NOT isnan(demand)) AS p
  FROM forecasts GROUP BY 1, 2),
RUNS AS (SELECT DISTINCT run_id FROM forecasts),
X AS (SELECT PR.run_id, R.row_id, PR.p, A.truth FROM PR JOIN R ON R.row_id = PR.row_id
  LEFT JOIN A ON A.geohash = R.geohash AND A.day = R.day AND A.time_bucket = R.time_bucket WHERE PR.p IS NOT NULL),
M AS (SELECT run_id, avg(truth) AS mt FROM X WHERE truth IS NOT NULL GROUP BY 1),
G AS (SELECT X.run_id, count(truth) AS nm, count(*) - count(truth) AS nt,
  sum((truth - p) * (truth - p)) AS sse, sum((truth - mt) * (truth - mt)) AS sst
  FROM X LEFT JOIN M USING (run_id) GROUP BY 1)
SELECT RUNS.run_id, coalesce(nm, 0) AS n_matched, (SELECT count(*) FROM R) - coalesce(nm, 0) - coalesce(nt, 0) AS n_no_prediction,
  coalesce(nt, 0) AS n_no_truth, """
    + _score_sql("sse", "sst", "coalesce(nm, 0)")
    + " AS score FROM RUNS LEFT JOIN G USING (run_id)"
)


def score_runs(forecasts: DataFrame, reqs: DataFrame, truth: DataFrame) -> DataFrame:
    """Per run: matched, unmatched counts and 100 x R^2 of predictions against truth.

    A request's prediction is the mean of the run's valid values for its row_id (as given,
    unclipped); its truth is the mean measurement of its cell and slot.
    """
    d = F.col("demand")
    preds = forecasts.where(valid_number(d)).groupBy("run_id", "row_id").agg(F.avg("demand").alias("pred"))
    n_req = reqs.agg(F.count("*").alias("_nreq"))
    x = preds.join(reqs.select("row_id", "geohash", "day", "time_bucket"), "row_id").join(
        truth, ["geohash", "day", "time_bucket"], "left"
    )
    g = x.groupBy("run_id").agg(
        F.count("truth").alias("n_matched"),
        (F.count("*") - F.count("truth")).alias("n_no_truth"),
        *score_aggregates(F.col("truth"), F.col("pred")),
    )
    runs = forecasts.select("run_id").distinct()
    out = runs.join(g, "run_id", "left").join(F.broadcast(n_req), how="left")
    nm = F.coalesce("n_matched", F.lit(0)).cast("long")
    nt = F.coalesce("n_no_truth", F.lit(0)).cast("long")
    return out.select(
        "run_id",
        nm.alias("n_matched"),
        (F.col("_nreq") - nm - nt).alias("n_no_prediction"),
        nt.alias("n_no_truth"),
        score_from(F.col("_sse"), F.col("_sst"), nm).alias("score"),
    )


def score_against_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every forecast run against the measured demand of the forecast day."""
    truth = truth_table(table(spark, data_dir, "actuals"))
    return score_runs(table(spark, data_dir, "forecasts"), requests(spark, data_dir), truth)


WRITE_SUBMISSION_SQL = """
WITH F AS (SELECT * FROM forecasts WHERE run_id = 'nightly_0211'),
C AS (SELECT row_id, count(*) AS c FROM F GROUP BY 1)
SELECT F.row_id AS "Index", F.demand FROM F JOIN C USING (row_id)
WHERE C.c = 1 AND F.row_id IN (SELECT row_id FROM requests)
  AND F.demand IS NOT NULL AND NOT isnan(F.demand) AND F.demand BETWEEN 0 AND 1
"""


def submission_rows(forecasts: DataFrame, reqs: DataFrame) -> DataFrame:
    """(row_id, demand, reason): reason is null for a valid row of one run."""
    ids = reqs.select("row_id").distinct().withColumn("_known", F.lit(True))
    counts = forecasts.groupBy("row_id").agg(F.count("*").alias("_c"))
    d = F.col("demand")
    j = forecasts.join(ids, "row_id", "left").join(counts, "row_id")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_row_id"))
        .when(F.col("_c") > 1, F.lit("duplicated_row_id"))
        .when(~valid_number(d), F.lit("missing_value"))
        .when((d < 0) | (d > 1), F.lit("out_of_range"))
    )
    return j.select("row_id", "demand", reason.alias("reason"))


def write_submission_file(forecasts: DataFrame, reqs: DataFrame, out_dir: str) -> dict[str, str]:
    """Write ``<out_dir>/submission`` (one CSV with header Index,demand, ascending Index) and
    ``<out_dir>/rejected`` (the invalid rows with a reason). Returns both paths."""
    rows = submission_rows(forecasts, reqs)
    good = rows.where(F.col("reason").isNull()).select(F.col("row_id").alias("Index"), "demand")
    sub_path, bad_path = f"{out_dir}/submission", f"{out_dir}/rejected"
    # One file is the format. The rows are sorted by many tasks and stored; the one task that
    # writes the file only reads them in order.
    materialize(good.orderBy("Index")).coalesce(1).write.mode("overwrite").option("header", True).csv(sub_path)
    rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(bad_path)
    return {"submission": sub_path, "rejected": bad_path}


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema("Index BIGINT, demand DOUBLE").csv(path)


def write_submission(spark: SparkSession, data_dir: str, run_id: str = "nightly_0211") -> DataFrame:
    """Write one run as a submission file and read it back (Index, demand) in Index order."""
    f = table(spark, data_dir, "forecasts").where(F.col("run_id") == run_id)
    paths = write_submission_file(f, table(spark, data_dir, "requests"), scratch_path(spark, "submission"))
    return read_submission(spark, paths["submission"]).orderBy("Index")


FORECAST_RUN_REPORT_SQL = (
    "SELECT v.run_id, v.n_rows, v.valid, v.n_missing, v.n_unknown, v.n_duplicated, v.n_null, "
    "v.n_out_of_range, m.mean_demand, s.n_matched, s.score FROM ("
    + VALIDATE_PREDICTIONS_SQL
    + ") v JOIN ("
    + PREDICTION_SUMMARY_SQL
    + ") m USING (run_id) JOIN ("
    + SCORE_AGAINST_LABELS_SQL
    + ") s USING (run_id)"
)


def forecast_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per forecast run: contract checks, size, mean and score against actuals,
    so a run can be gated before it is published."""
    f = table(spark, data_dir, "forecasts")
    checks = validate_runs(f, table(spark, data_dir, "requests"))
    means = summarise_predictions(f).select("run_id", "mean_demand")
    truth = truth_table(table(spark, data_dir, "actuals"))
    scores = score_runs(f, requests(spark, data_dir), truth).select("run_id", "n_matched", "score")
    out = checks.join(means, "run_id").join(scores, "run_id")
    return out.select(
        "run_id", "n_rows", "valid", "n_missing", "n_unknown", "n_duplicated", "n_null",
        "n_out_of_range", "mean_demand", "n_matched", "score",
    )


HORIZON_ERROR_REPORT_SQL = with_views(
    _TRUTH_VIEW
    + """, PR AS (SELECT run_id, row_id, avg(demand) FILTER (WHERE demand IS NOT NULL AND NOT isnan(demand)) AS p
  FROM forecasts GROUP BY 1, 2),
C AS (SELECT day, max(time_bucket) AS cutoff FROM P GROUP BY 1),
X AS (SELECT PR.run_id, R.time_bucket - C.cutoff AS horizon, PR.p, A.truth
  FROM PR JOIN R ON R.row_id = PR.row_id
  LEFT JOIN C ON C.day = R.day
  JOIN A ON A.geohash = R.geohash AND A.day = R.day AND A.time_bucket = R.time_bucket
  WHERE PR.p IS NOT NULL),
M AS (SELECT run_id, horizon, avg(truth) AS mt FROM X GROUP BY 1, 2),
G AS (SELECT run_id, horizon, count(*) AS n, avg(truth - p) AS me, sqrt(avg((truth - p) * (truth - p))) AS rmse,
  sum((truth - p) * (truth - p)) AS sse, sum((truth - mt) * (truth - mt)) AS sst
  FROM X JOIN M USING (run_id, horizon) GROUP BY 1, 2)
SELECT run_id, horizon, n AS n_matched, me AS mean_error, rmse, """
    + _score_sql("sse", "sst", "n")
    + " AS score FROM G"
)


def horizon_errors(forecasts: DataFrame, reqs: DataFrame, truth: DataFrame, p: DataFrame) -> DataFrame:
    """Per run and horizon: matched pairs, mean error (truth - prediction), RMSE and score.

    The horizon of a request is its slot minus the last slot the panel holds for its day
    (the feed's cutoff when the forecast was made); null when the panel has no reading of
    that day. A prediction is the mean of the run's valid values for its row_id; only
    requests with measured demand count.
    """
    d = F.col("demand")
    preds = forecasts.where(valid_number(d)).groupBy("run_id", "row_id").agg(F.avg("demand").alias("pred"))
    cutoff = p.groupBy("day").agg(F.max("time_bucket").alias("_cutoff"))
    # one row per day of the panel: the calendar, not the feed, bounds its size
    req = reqs.select("row_id", "geohash", "day", "time_bucket").join(F.broadcast(cutoff), "day", "left")
    x = (
        preds.join(req, "row_id")
        .join(truth, ["geohash", "day", "time_bucket"])
        .withColumn("horizon", F.col("time_bucket") - F.col("_cutoff"))
    )
    err = F.col("truth") - F.col("pred")
    g = x.groupBy("run_id", "horizon").agg(
        F.avg(err).alias("mean_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        *score_aggregates(F.col("truth"), F.col("pred")),
    )
    return g.select(
        "run_id",
        "horizon",
        F.col("n_pairs").alias("n_matched"),
        "mean_error",
        "rmse",
        score_from(F.col("_sse"), F.col("_sst"), F.col("n_pairs")).alias("score"),
    )


def horizon_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accuracy decays with the horizon: every forecast run scored per slots-ahead."""
    truth = truth_table(table(spark, data_dir, "actuals"))
    return horizon_errors(
        table(spark, data_dir, "forecasts"), requests(spark, data_dir), truth, panel(spark, data_dir)
    )
