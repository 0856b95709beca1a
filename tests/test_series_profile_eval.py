"""Series, profile and evaluation jobs against reference SQL and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.plans import evaluation as ev
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_own_reports_match_sql(spark, request, which):
    from cellcast.plans import summaries as sm

    d = request.getfixturevalue(which)
    assert_same(ev.forecast_run_report(spark, d), duck(d, ev.FORECAST_RUN_REPORT_SQL), ["run_id"], tol=1e-8)
    assert_same(sm.slot_coverage(spark, d), duck(d, sm.SLOT_COVERAGE_SQL), ["day"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_horizon_report_matches_sql_and_run_scores(spark, request, which):
    d = request.getfixturevalue(which)
    got = ev.horizon_error_report(spark, d)
    assert_same(got, duck(d, ev.HORIZON_ERROR_REPORT_SQL), ["run_id", "horizon"], tol=1e-8)
    # every matched pair of a run falls in exactly one horizon
    per_run = {r["run_id"]: r["n"] for r in got.groupBy("run_id").agg(F.sum("n_matched").alias("n")).collect()}
    runs = {r["run_id"]: r["n_matched"] for r in ev.score_against_labels(spark, d).collect()}
    assert per_run == {k: v for k, v in runs.items() if v}
