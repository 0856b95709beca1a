"""Training and request frames for the residual learners, and the final forecast.

Training rows are the clean readings from the history day on, minus each cell's first
(warm-up) reading; their lags count readings and cross day boundaries. Requests carry
their cell's last three training readings, frozen for every horizon. Both get the same
50 non-lag features from one set of history summaries, and the label of a training row
is its demand minus the profile at its cell and slot.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.encoding import clip01
from cellcast.operators import features as ft
from cellcast.operators import lags as lg
from cellcast.operators import learners as ln
from cellcast.operators.history import HISTORY_DAY
from cellcast.operators.profile import RANK
from cellcast.session import materialize, write_small


@dataclass
class ForecastFrames:
    train: DataFrame  # training rows: features vector, label, prof0, day
    requests: DataFrame  # requests with a parseable clock: features vector, prof0
    left_out: DataFrame  # requests whose clock does not parse
    features: list[str]


def needed_readings(panel: DataFrame, history_day: int = HISTORY_DAY) -> DataFrame:
    """The readings that a forecast looks at: those from the history day on, and one of each cell
    that has only older ones, because such a cell still belongs to the map."""
    recent = panel.where(F.col("day") >= history_day)
    # Keeping two numbers a cell needs no sorting of the long history. The cells found are stored,
    # so that the join knows how few they are and looks them up where the readings lie.
    cells = panel.groupBy("geohash").agg(F.max("day").alias("last_day"), F.min("row_id").alias("row_id"))
    gone = write_small(cells.where(F.col("last_day") < history_day).select("geohash", "row_id"), "gone-cells")
    older = panel.join(gone, ["geohash", "row_id"], "left_semi").groupBy("geohash").agg(F.min_by(F.struct(*panel.columns), "row_id").alias("one"))
    return recent.unionByName(older.select("one.*"))


def build_rows(
    panel: DataFrame,
    requests: DataFrame,
    history_day: int = HISTORY_DAY,
    rank: int = RANK,
    clusters: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(training rows, request rows) with every feature column and the label."""
    summaries = ft.materialized(ft.fit_summaries(panel, requests, history_day, rank, clusters))
    series = lg.training_series(panel, history_day)
    train = lg.drop_warmup_rows(lg.series_with_lags(series))
    train = lg.lag_difference(ft.apply_summaries(train, summaries))
    train = train.withColumn("label", F.col("demand") - F.col("prof0"))
    reqs = requests.where(F.col("clock_valid"))
    reqs = lg.lag_difference(lg.last_observed_lags(reqs, series))
    reqs = ft.apply_summaries(reqs, summaries)
    return train, reqs


def build_frames(
    panel: DataFrame,
    requests: DataFrame,
    history_day: int = HISTORY_DAY,
    rank: int = RANK,
    clusters: DataFrame | None = None,
) -> ForecastFrames:
    """Assembled and materialised frames, ready for repeated fitting.

    ``panel`` is read many times, so it should be written out and hold no more than
    ``needed_readings``.
    """
    feats = list(ft.FEATURES)
    train, reqs = build_rows(panel, requests, history_day, rank, clusters)
    keep_train = ["row_id", "geohash", "day", "time_bucket", "demand", "label", "prof0", "features"]
    keep_req = ["row_id", "geohash", "day", "time_bucket", "prof0", "features"]
    with ThreadPoolExecutor(max_workers=2) as pool:
        asked = pool.submit(lambda: materialize(ln.assemble(reqs, feats).select(*keep_req)))
        # stored first, as counting the rows and dealing them out would build every feature twice
        train = materialize(ln.sized_partitions(materialize(ln.assemble(train, feats).select(*keep_train))))
        reqs = asked.result()
    left_out = requests.where(~F.col("clock_valid")).select("row_id", "geohash", "day")
    return ForecastFrames(train, reqs, left_out, feats)


def with_features(df: DataFrame, held: list[str], wanted: list[str]) -> DataFrame:
    """Cut the vector column ``features``, which holds ``held``, down to the ``wanted`` ones."""
    cut = VectorSlicer(inputCol="features", outputCol="_fs", indices=[held.index(f) for f in wanted]).transform(df)
    return cut.drop("features").withColumnRenamed("_fs", "features")


def cut_frames(frames: ForecastFrames, wanted: list[str]) -> ForecastFrames:
    """The same rows with the ``wanted`` features only."""
    train, reqs = (with_features(df, frames.features, wanted) for df in (frames.train, frames.requests))
    return replace(frames, train=train, requests=reqs, features=list(wanted))


def extended_frames(frames: ForecastFrames, name: str, values: DataFrame) -> ForecastFrames:
    """The same rows with one more feature (e.g. the leakage-safe cell encoding).

    ``values`` is (row_id, kind, value); kind is 'train' or 'request'.
    """

    def extended(df: DataFrame, kind: str) -> DataFrame:
        vals = values.where(F.col("kind") == kind).select("row_id", F.col(values.columns[-1]).alias(name))
        joined = ln.feature_columns(df.join(vals, "row_id", "left"), [name])
        longer = VectorAssembler(inputCols=["features", name], outputCol="_fs", handleInvalid="keep").transform(joined)
        return longer.withColumn("features", F.col("_fs")).select(*df.columns)

    train = materialize(ln.sized_partitions(extended(frames.train, "train")))
    return replace(frames, train=train, requests=materialize(extended(frames.requests, "request")), features=[*frames.features, name])


def holdout_parts(train: DataFrame, history_day: int = HISTORY_DAY) -> tuple[DataFrame, DataFrame]:
    """(fit rows of the history day, holdout rows of later days)."""
    return train.where(F.col("day") == history_day), train.where(F.col("day") > history_day)


def blend_forecast(corrections: DataFrame, members: list[str], weights) -> DataFrame:
    """(row_id, demand) = clip(prof0 + weighted sum of corrections, 0, 1); never null."""
    blend = F.lit(0.0)
    for m, w in zip(members, weights):
        blend = blend + F.lit(float(w)) * F.col(m)
    total = F.col("prof0") + blend
    demand = F.coalesce(clip01(total), clip01(F.col("prof0")), F.lit(0.0))
    return corrections.select("row_id", demand.alias("demand"))
