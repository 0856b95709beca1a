"""The blend of seasonal templates and its error ranges, against plain Python. Rows are made up."""

from __future__ import annotations

import math
import random
from statistics import mean

import numpy as np
import pytest

from cellcast.operators import stacking as stk

READING = "row_id bigint, geohash string, day int, time_bucket int, demand double"


def made_up(n=900):
    rng = random.Random(6)
    rows = []
    for k in range(n):
        cell, day, slot = rng.choice("aaabcd"), rng.randint(35, 48), rng.randint(9, 14)
        rows.append((k, cell, day, slot, min(1.0, max(0.0, 0.05 * slot + 0.1 * "abcd".index(cell) - 0.5 + rng.random() / 3))))
    return rows


def templates(rows, cell, slot, day):
    """The four templates by their definitions."""

    def average(keep):
        return mean(found) if (found := [x for _, c, d, s, x in rows if keep(c, d, s)]) else None

    values = [
        average(lambda c, d, s: (c, d, s) == (cell, day - 1, slot)),
        average(lambda c, d, s: (c, s) == (cell, slot) and day - 7 <= d < day),
        average(lambda c, d, s: (c, d) == (cell, day - 1)),
        average(lambda c, d, s: d == day - 1),
        0.0,
    ]
    return [next(v for v in values[k:] if v is not None) for k in range(4)]


def test_weights_and_ranges_equal_plain_python(spark):
    rows = made_up()
    panel = spark.createDataFrame(rows, READING).cache()
    sums = stk.slot_sums(panel).cache()
    training = stk.training_slots(sums).cache()
    weights = stk.fit_weights(training)

    past = [(c, x, templates(rows, c, s, d)) for _, c, d, s, x in rows if 42 <= d <= 48]
    members, truth = np.array([t for *_, t in past]), np.array([x for _, x, _ in past])
    assert [e for *_, e in weights] == pytest.approx(np.sqrt(((members - truth[:, None]) ** 2).mean(axis=0)))
    w = np.array([w for _, w, _ in weights])
    assert w.min() >= 0 and w.sum() == pytest.approx(1)
    best = ((members @ w - truth) ** 2).sum()
    for a in range(4):  # moving a little weight from one template to another never helps
        for b in range(4):
            if w[a] >= 1e-4:
                moved = w + 1e-4 * (np.eye(4)[b] - np.eye(4)[a])
                assert ((members @ moved - truth) ** 2).sum() >= best - 1e-12

    errors = {}
    for (cell, x, _), expected in zip(past, members @ w, strict=True):
        errors.setdefault(cell, []).append(x - expected)
    everywhere = sorted(e for own in errors.values() for e in own)
    own, common = stk.error_ranges(panel, training, stk.blended(weights), min_errors=80)
    found = {r.geohash: tuple(r)[1:] for r in own.collect()} | {"all": tuple(common.first())}
    expected = {c: sorted(e) for c, e in errors.items() if len(e) >= 80} | {"all": everywhere}
    assert 1 < len(expected) < 5
    assert found == {c: pytest.approx((e[math.ceil(len(e) / 20) - 1], e[math.ceil(19 * len(e) / 20) - 1])) for c, e in expected.items()}


def test_weights_on_the_simplex():
    assert stk.simplex_least_squares(np.zeros((3, 3))).tolist() == [1, 0, 0]
    assert stk.simplex_least_squares(np.diag([1.0, 3.0])).tolist() == pytest.approx([0.75, 0.25])
    assert stk.simplex_least_squares(np.array([[1.0, 2.0], [2.0, 5.0]])).tolist() == pytest.approx([1, 0])


def test_forecast_jobs(spark, medium_dir, tmp_path):
    from cellcast.plans import stacking as bl

    found = bl.run_forecast_intervals(spark, medium_dir, str(tmp_path)).toPandas()
    plain = bl.stacked_forecast(spark, medium_dir).toPandas()
    assert np.allclose(found.sort_values("row_id").demand, plain.sort_values("row_id").demand)
    assert (found.lower <= found.upper).all() and found.lower.min() >= 0 and found.upper.max() <= 1
    coverage = spark.read.parquet(f"{tmp_path}/coverage").first()
    assert coverage.n_with_truth == found.truth.notna().sum() and 0.7 < coverage.share_inside < 1
    assert spark.read.parquet(f"{tmp_path}/weights").count() == 4


def test_no_history(spark):
    empty = spark.createDataFrame([], READING)
    sums = stk.slot_sums(empty)
    weights = stk.fit_weights(stk.training_slots(sums))
    assert [(w, e) for _, w, e in weights] == [(1, None), (0, None), (0, None), (0, None)]
    asked = spark.createDataFrame([("a", 49, 9)], "geohash string, day int, time_bucket int")
    forecast = stk.attach_templates(asked, sums).withColumn("demand", stk.blended(weights))
    own, common = stk.error_ranges(empty, stk.training_slots(sums), stk.blended(weights))
    r = stk.with_range(forecast, own, common).first()
    assert (r.demand, r.lower, r.upper) == (0, 0, 0)
