"""Row-level feature encodings: weekday, day parts, cyclic harmonics, codes and flags."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed integer codes of the categorical attributes; any other value (or null) encodes as -1.
ROAD_CODES = {"Residential": 0, "Street": 1, "Highway": 2}
WEATHER_CODES = {"Sunny": 0, "Rainy": 1, "Foggy": 2, "Snowy": 3}

# Tokens that make a binary flag 1; matching is exact (case and spaces matter).
LARGE_VEHICLES_TOKEN = "Allowed"
LANDMARK_TOKEN = "Yes"


def day_of_week(day: Column) -> Column:
    """(day - 1) mod 7, non-negative; there is no calendar behind it."""
    return F.pmod(day - 1, F.lit(7))


def daypart_flags(hour: Column) -> dict[str, Column]:
    """Peak (7-9, 17-19), night (>= 22 or <= 5) and lunch (11-13) as 0/1; null hour -> null."""
    return {
        "is_peak": (hour.between(7, 9) | hour.between(17, 19)).cast("int"),
        "is_night": ((hour >= 22) | (hour <= 5)).cast("int"),
        "is_lunch": hour.between(11, 13).cast("int"),
    }


def cyclic_harmonics(hour: Column, bucket: Column, slots: int = 96) -> dict[str, Column]:
    """Sine/cosine of the hour on a 24 h circle and of the slot at frequencies 1, 2, 3."""
    two_pi = 2 * math.pi
    out = {
        "hour_sin": F.sin(hour * two_pi / 24),
        "hour_cos": F.cos(hour * two_pi / 24),
    }
    for k in (1, 2, 3):
        out[f"bkt_sin_{k}"] = F.sin(bucket * (two_pi * k) / slots)
        out[f"bkt_cos_{k}"] = F.cos(bucket * (two_pi * k) / slots)
    return out


def ordinal_code(c: Column, codes: dict[str, int]) -> Column:
    """Exact-match code lookup; unknown or null gives -1."""
    expr = F.lit(-1)
    for label, code in reversed(list(codes.items())):
        expr = F.when(c == F.lit(label), F.lit(code)).otherwise(expr)
    return expr.cast("int")


def binary_flag(c: Column, token: str) -> Column:
    """1 exactly when ``c`` equals ``token``; null gives 0."""
    return c.eqNullSafe(F.lit(token)).cast("int")


def clip01(x: Column) -> Column:
    """Clip to [0, 1]; null and NaN stay null (``least``/``greatest`` would hide them)."""
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), x))
    )


def finite_or_zero(x: Column) -> Column:
    """null, NaN and +/- infinity -> 0."""
    return F.when(
        x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf")), F.lit(0.0)
    ).otherwise(x)
