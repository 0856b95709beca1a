"""History summaries, time keys and templates against their reference SQL."""

import pytest

from cellcast.plans import summaries as s
from tests.compare import assert_same, duck

CASES = [
    ("ingest_observations", s.ingest_observations, s.INGEST_OBSERVATIONS_SQL, ["row_id"]),
    ("history_slice", s.history_slice, s.HISTORY_SLICE_SQL, ["row_id"]),
    ("time_bucket", s.time_bucket, s.TIME_BUCKET_SQL, ["row_id"]),
    ("day_of_week", s.day_of_week, s.DAY_OF_WEEK_SQL, ["day"]),
    ("late_arrival_report", s.late_arrival_report, s.LATE_ARRIVAL_REPORT_SQL, ["day"]),
    ("cell_bucket_mean", s.cell_bucket_mean, s.CELL_BUCKET_MEAN_SQL, ["geohash", "time_bucket"]),
    ("cell_hour_mean", s.cell_hour_mean, s.CELL_HOUR_MEAN_SQL, ["geohash", "hour"]),
    ("cell_stats", s.cell_stats, s.CELL_STATS_SQL, ["geohash"]),
    ("global_hour_mean", s.global_hour_mean, s.GLOBAL_HOUR_MEAN_SQL, ["hour"]),
    ("global_bucket_mean", s.global_bucket_mean, s.GLOBAL_BUCKET_MEAN_SQL, ["time_bucket"]),
    ("global_baselines", s.global_baselines, s.GLOBAL_BASELINES_SQL, ["n_rows"]),
    ("shrunk_cell_mean", s.shrunk_cell_mean, s.SHRUNK_CELL_MEAN_SQL, ["geohash"]),
    ("cluster_mean", s.cluster_mean, s.CLUSTER_MEAN_SQL, ["cluster"]),
    ("weekly_slot_profile", s.weekly_slot_profile, s.WEEKLY_SLOT_PROFILE_SQL, ["geohash", "dow", "time_bucket"]),
    ("trailing_week_mean", s.trailing_week_mean, s.TRAILING_WEEK_MEAN_SQL, ["geohash", "day", "time_bucket"]),
    ("cell_dimension", s.cell_dimension, s.CELL_DIMENSION_SQL, ["geohash"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql, keys):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d, sql), keys)
