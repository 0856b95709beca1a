"""Feature frames, learners and the blended forecast: invariants and quality floors."""

import math

import pytest
from pyspark.sql import functions as F

from cellcast.operators import features as ft
from cellcast.plans import learning as lj
from cellcast.plans import series as sr
from cellcast.plans.common import requests, table


def test_feature_matrix_is_finite_float(spark, odd_dir):
    m = lj.feature_matrix(spark, odd_dir)
    assert m.columns == ["row_id", "kind", *ft.FEATURES]
    assert all(m.schema[f].dataType.typeName() == "float" for f in ft.FEATURES)
    rows = m.collect()
    assert all(math.isfinite(r[f]) for r in rows for f in ft.FEATURES)
    n_req = requests(spark, odd_dir).where("clock_valid").count()
    assert sum(r.kind == "request" for r in rows) == n_req


def test_build_features_same_columns_both_kinds(spark, small_dir):
    bf = lj.build_features(spark, small_dir)
    assert set(ft.NON_LAG_FEATURES) <= set(bf.columns)
    kinds = {r.kind for r in bf.select("kind").distinct().collect()}
    assert kinds == {"train", "request"}


def test_members_finite_and_forest_within_label_range(spark, small_dir):
    fr = lj.frames(spark, small_dir)
    lo, hi = fr.train.agg(F.min("label"), F.max("label")).first()
    for name in ["seed_averaged_gbt", "subsampled_gbt", "fixed_depth_gbt", "histogram_gbt", "randomized_forest"]:
        c = lj.member_predictions(spark, small_dir, name).collect()
        assert all(r.correction is not None and math.isfinite(r.correction) for r in c)
        if name == "randomized_forest":
            assert all(lo - 1e-12 <= r.correction <= hi + 1e-12 for r in c)


def test_tree_count_at_least_minimum(spark, small_dir):
    t = lj.tree_count(spark, small_dir)
    assert t["n_trees"] >= 120
    assert t["best_iteration"] <= t["rounds_fitted"]


def test_changed_files_are_seen_whatever_their_rows(spark, small_dir, tmp_path):
    """An even number of rows, replaced by as many of the same size."""
    readings = table(spark, small_dir, "observations").limit(6).toPandas()
    asked = table(spark, small_dir, "requests").limit(4).toPandas()
    asked.assign(geohash="w70009").to_parquet(tmp_path / "requests.parquet")
    for cell in ("w70001", "w70002"):
        readings.assign(geohash=cell).to_parquet(tmp_path / "observations.parquet", coerce_timestamps="us")
        assert {r.geohash for r in lj.clusters(spark, str(tmp_path)).collect()} == {cell, "w70009"}


def test_rank_and_features_are_chosen_on_the_holdout(spark, small_dir, tmp_path):
    found = lj.run_forecast_selection(spark, small_dir, str(tmp_path), (8, 3), members=("randomized_forest",), weights=(1.0,)).collect()
    assert [(r["rank"], r.feature_set) for r in found] == [(3, "full"), (3, "no_same_slot"), (8, "full"), (8, "no_same_slot")]
    assert len({r.n_hold for r in found}) == 1 and found[0].n_hold > 0
    best = [r for r in found if r.chosen]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in found)
    valid = requests(spark, small_dir).where("clock_valid").count()
    assert spark.read.parquet(f"{tmp_path}/predictions").where("demand between 0 and 1").count() == valid


def test_features_are_built_once_for_every_member(spark, small_dir, monkeypatch):
    built, build = [], lj.fc.build_frames
    monkeypatch.setattr(lj.fc, "build_frames", lambda *a, **k: built.append(a) or build(*a, **k))
    day = lj.HISTORY_DAY
    full, fewer, encoded = (lj.frames(spark, small_dir, day, 5, *more) for more in ((), (lj.NO_SAME_SLOT,), (None, True)))
    assert len(built) == 1
    enc = {(r.kind, r.row_id): r.te_cell for r in sr.ordered_target_encoding(spark, small_dir).collect()}
    for kind, part in (("train", "train"), ("request", "requests")):
        whole, cut, longer = ({r.row_id: list(r.features) for r in getattr(f, part).collect()} for f in (full, fewer, encoded))
        assert whole and cut == {k: [v for v, f in zip(x, ft.FEATURES) if f in lj.NO_SAME_SLOT] for k, x in whole.items()}
        assert longer.keys() == whole.keys()
        for k, x in longer.items():
            assert x[:-1] == whole[k] and x[-1] == pytest.approx(enc[kind, k], rel=1e-6)
