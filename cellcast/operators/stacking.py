"""A blend of seasonal templates whose weights are learned on past days.

Four templates predict a cell's demand at a slot from earlier days only. Their weights are the
least-squares solution among weights that are at least 0 and sum to 1. Because they sum to 1,
the blend's error is the weighted sum of the templates' errors, so the fit needs nothing but the
4 x 4 table of error products, summed in one aggregate over cells, days and slots.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.encoding import clip01
from cellcast.operators.point_in_time import EARLY_SLOTS, LAST_REQUESTED_SLOT
from cellcast.operators.sequence import ordered_sequence

FORECAST_DAY = 49
WEEK = 7
TEMPLATES = {
    "slot_yesterday": "the cell's mean at the same slot of the day before",
    "slot_last_week": "the cell's mean at the same slot over the seven days before",
    "cell_yesterday": "the cell's mean over the day before",
    "all_yesterday": "the mean of all cells over the day before",
}
MIN_OWN_ERRORS = 20


def slot_sums(panel: DataFrame) -> DataFrame:
    """(geohash, day, time_bucket, n, total, square): all that templates and errors need."""
    d = F.col("demand")
    return panel.groupBy("geohash", "day", "time_bucket").agg(
        F.count("*").alias("n"), F.sum(d).alias("total"), F.coalesce(F.var_pop(d) * F.count("*"), F.lit(0.0)).alias("square")
    )


def attach_templates(rows: DataFrame, sums: DataFrame) -> DataFrame:
    """Add the templates to rows with ``geohash``, ``day`` and ``time_bucket``.

    A missing template takes the value of the next one; the last is 0 if the day before is empty.
    """
    later = sums.withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(WEEK)))).withColumn("day", F.col("day") + F.col("back"))
    yesterday = F.col("back") == 1

    def mean(which: Column) -> Column:
        return F.try_divide(F.sum(F.when(which, F.col("total"))), F.sum(F.when(which, F.col("n"))))

    slot = later.groupBy("geohash", "day", "time_bucket").agg(mean(yesterday).alias("slot_yesterday"), mean(F.lit(True)).alias("slot_last_week"))
    before = sums.withColumn("day", F.col("day") + 1)
    cell = before.groupBy("geohash", "day").agg((F.sum("total") / F.sum("n")).alias("cell_yesterday"))
    # one row per day of the calendar
    everywhere = F.broadcast(before.groupBy("day").agg((F.sum("total") / F.sum("n")).alias("all_yesterday")))
    out = rows.join(slot, ["geohash", "day", "time_bucket"], "left").join(cell, ["geohash", "day"], "left").join(everywhere, "day", "left")
    names = list(TEMPLATES)
    return out.withColumns({name: F.coalesce(*names[k:], F.lit(0.0)) for k, name in enumerate(names)})


def training_slots(sums: DataFrame, last_day: int = FORECAST_DAY - 1, days: int = WEEK) -> DataFrame:
    """Slots of the requested part of the last days, with their templates; one row stands for ``n``."""
    rows = sums.where(F.col("day").between(last_day - days + 1, last_day) & F.col("time_bucket").between(EARLY_SLOTS, LAST_REQUESTED_SLOT))
    return attach_templates(rows, sums)


def simplex_least_squares(products: np.ndarray) -> np.ndarray:
    """Weights w >= 0 with sum 1 that minimise w' P w, for a table P of error products.

    The best weights on a subset of the templates solve a linear system; the answer is the best
    of those without a negative weight. With few templates all subsets can be tried.
    """
    n = len(products)
    scale = max(float(np.trace(products)), 1e-300)
    best, least = np.eye(n)[0], np.inf
    for size in range(1, n + 1):
        for some in map(list, combinations(range(n), size)):
            system = np.block([[products[np.ix_(some, some)] / scale, np.ones((size, 1))], [np.ones((1, size)), np.zeros((1, 1))]])
            found = np.linalg.lstsq(system, np.r_[np.zeros(size), 1.0], rcond=None)[0][:size]
            if found.min() < -1e-12:
                continue
            weights = np.zeros(n)
            weights[some] = np.maximum(found, 0) / np.maximum(found, 0).sum()
            error = weights @ products @ weights
            if error < least - 1e-15 * scale:
                best, least = weights, error
    return best


def fit_weights(training: DataFrame) -> list[tuple[str, float, float | None]]:
    """(template, weight, root mean squared error of the template alone) on the training slots.

    Without training rows the first template gets all the weight and no error is known.
    """
    names = list(TEMPLATES)
    off = {name: F.col(name) - F.col("total") / F.col("n") for name in names}
    pairs = [(a, b) for k, a in enumerate(names) for b in names[k:]]
    found = training.agg(F.sum("n"), *(F.sum(F.col("n") * off[a] * off[b] + F.col("square")) for a, b in pairs)).first()
    products = np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, found[1:], strict=True):
        i, j = names.index(a), names.index(b)
        products[i, j] = products[j, i] = value or 0.0
    weights = simplex_least_squares(products)
    return [(name, float(weights[k]), float(np.sqrt(products[k, k] / found[0])) if found[0] else None) for k, name in enumerate(names)]


def blended(weights: list[tuple[str, float, float | None]]) -> Column:
    return sum((F.lit(weight) * F.col(name) for name, weight, _ in weights), F.lit(0.0))


def _places(errors: DataFrame, key: str) -> DataFrame:
    """(key, n, e_low, e_high): errors number ceil(n / 20) and ceil(19 n / 20) of each key, exactly.

    Equal errors of a key are counted first and the counts summed in order, without a task per key.
    """
    counted = errors.groupBy(key, "error").agg(F.count("*").cast("double").alias("uses"))
    ranked = ordered_sequence(counted, key, ["error"], value="uses")
    sizes = errors.groupBy(key).agg(F.count("*").alias("n"))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("cum_before") < place) & (place <= F.col("cum_before") + F.col("uses")), F.col("error")))

    low, high = F.ceil(F.col("n") / 20), F.ceil(19 * F.col("n") / 20)
    return ranked.join(sizes, key).groupBy(key).agg(F.first("n").alias("n"), at(low).alias("e_low"), at(high).alias("e_high"))


def error_ranges(panel: DataFrame, training: DataFrame, prediction: Column, min_errors: int = MIN_OWN_ERRORS) -> tuple[DataFrame, DataFrame]:
    """The 5% and 95% places of past errors: per cell with ``min_errors`` or more, and of all cells."""
    slots = training.select("geohash", "day", "time_bucket", prediction.alias("expected"))
    rows = panel.select("geohash", "day", "time_bucket", "demand").join(slots, ["geohash", "day", "time_bucket"])
    errors = rows.select("geohash", (F.col("demand") - F.col("expected")).alias("error"), F.lit(0).alias("everywhere"))
    own = _places(errors, "geohash").where(F.col("n") >= min_errors)
    return own.select("geohash", "e_low", "e_high"), _places(errors, "everywhere").select("e_low", "e_high")


def with_range(forecast: DataFrame, own: DataFrame, everywhere: DataFrame) -> DataFrame:
    """Add ``lower`` and ``upper`` to rows with ``geohash`` and ``demand``, clipped to [0, 1].

    Without any past error the range is the forecast itself.
    """
    common = F.broadcast(everywhere.select(F.col("e_low").alias("all_low"), F.col("e_high").alias("all_high")))  # one row
    rows = forecast.join(own, "geohash", "left").join(common, how="left")
    edge = {"lower": F.coalesce("e_low", "all_low", F.lit(0.0)), "upper": F.coalesce("e_high", "all_high", F.lit(0.0))}
    return rows.withColumns({name: clip01(F.col("demand") + e) for name, e in edge.items()}).drop("e_low", "e_high", "all_low", "all_high")
