"""Jobs on the whole history: against their SQL, and values worked out by hand. Rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from cellcast.operators.point_in_time import training_set
from cellcast.operators.slot_series import gap_filled, incidents
from cellcast.plans import history as hj
from tests.compare import assert_same, duck

READING = "row_id bigint, geohash string, day int, time_bucket int, demand double, received_at timestamp"
JOBS = {
    "POINT_IN_TIME_TRAINING_SET_SQL": (hj.point_in_time_training_set, ["row_id"]),
    "GAP_FILLED_PANEL_SQL": (hj.gap_filled_panel, ["geohash", "day", "time_bucket"]),
    "DEMAND_INCIDENTS_SQL": (hj.demand_incidents, ["geohash", "start_day", "start_bucket"]),
}


@pytest.mark.parametrize("sql", JOBS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_sql(spark, request, sql, folder):
    job, keys = JOBS[sql]
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, getattr(hj, sql)), keys)


def arrived(day, slot, late_minutes=0):
    return dt.datetime(2025, 1, day, tzinfo=dt.UTC) + dt.timedelta(minutes=15 * (slot + 1) + late_minutes)


def readings(spark, rows):
    """(cell, day, slot, demand, minutes from the slot's end to arrival) with row ids from 0."""
    return spark.createDataFrame([(k, c, d, s, x, arrived(d, s, late)) for k, (c, d, s, x, late) in enumerate(rows)], READING)


def test_training_rows_know_only_what_had_arrived(spark):
    rows = [
        ("a", 1, 10, 0.2, 0), ("a", 1, 10, 0.4, 0), ("a", 1, 20, 0.9, 0),
        ("a", 2, 8, 0.5, 0),  # arrives at 02:15 sharp
        ("a", 2, 10, 0.6, 0),
        ("b", 2, 10, 0.7, 0),
    ]
    late = [("a", 1, 10, 1.0, 60 * 24), ("a", 2, 7, 1.0, 16)]  # known after 02:15 of day 2

    def features(rows):
        return {r.row_id: tuple(r)[4:] for r in training_set(readings(spark, rows)).where("day = 2").collect()}

    expected = {4: (0.6, pytest.approx(0.3), pytest.approx(0.5), 0.5, 0.9, 0.4), 5: (0.7, None, None, None, None, None)}
    assert features(rows) == expected
    assert features(rows + late) == expected


def test_gaps_are_filled_on_a_line_across_midnight(spark):
    rows = [("a", 1, 94, 0.2, 0), ("a", 1, 94, 0.4, 0), ("a", 2, 2, 0.7, 0), ("a", 2, 3, 0.1, 0), ("b", 5, 5, 0.5, 0)]
    found = sorted(tuple(r) for r in gap_filled(readings(spark, rows)).collect())
    expected = [
        ("a", 1, 94, 0.3, 2, 0), ("a", 1, 95, 0.4, 0, 3), ("a", 2, 0, 0.5, 0, 3), ("a", 2, 1, 0.6, 0, 3),
        ("a", 2, 2, 0.7, 1, 0), ("a", 2, 3, 0.1, 1, 0), ("b", 5, 5, 0.5, 1, 0),
    ]
    assert [r[:3] + r[4:] for r in found] == [r[:3] + r[4:] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected])
    assert gap_filled(readings(spark, rows).limit(0)).collect() == []


def test_incidents_run_across_midnight_and_short_pauses(spark):
    usual = [("a", day, slot, 0.3, 0) for day in range(1, 12) for slot in (*range(6), *range(90, 96))]
    changed = {(3, 95): 0.6, (4, 0): 0.8, (4, 4): 0.5, (6, 1): 0.0, (6, 0): 0.34, (9, 90): 0.5, (9, 95): 0.5}
    rows = [(c, d, s, changed.get((d, s), x), late) for c, d, s, x, late in usual]
    found = sorted(tuple(r) for r in incidents(readings(spark, rows)).collect())
    assert [r[:-1] for r in found] == [
        ("a", 3, 95, 4, 4, "high", 3), ("a", 6, 1, 6, 1, "low", 1), ("a", 9, 90, 9, 90, "high", 1), ("a", 9, 95, 9, 95, "high", 1),
    ]
    assert [r[-1] for r in found] == pytest.approx([0.5, -0.3, 0.2, 0.2])
    assert incidents(readings(spark, [r for r in rows if r[1] < 7])).collect() == []  # six days tell nothing
