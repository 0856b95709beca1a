"""Clock text -> hour, minute and 15-minute slot, as Spark column expressions.

The feed stamps each reading with the start of its slot as text such as ``2:15``. The text is
trimmed of white space and must be ``H:M`` or ``H:M:S`` in digits, with H in 0-23 and M in
0-59 (seconds are ignored). Anything else is an invalid clock: all derived values are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_EPOCH = "2025-01-01 00:00:00"

SLOT_MINUTES = 15
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES

CLOCK_PATTERN = r"^([0-9]+):([0-9]+)(:[0-9]+)?$"


_WHITE = "\t\n\r\f\u000b"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks).

    Other white space characters are mapped to spaces first, so a cheap ``trim`` does the
    work of a regular expression.
    """
    return F.trim(F.translate(c, _WHITE, " " * len(_WHITE)))


def normalize_cell(c: Column) -> Column:
    """Canonical geohash: trimmed and lower-cased."""
    return F.lower(trim_space(c))


def parse_clock(clock: Column) -> dict[str, Column]:
    """Return ``hour``, ``minute``, ``time_bucket`` and ``valid`` expressions for a clock.

    One anchored pattern check decides the shape; hour and minute come from a split and an
    integer cast, which keeps the expression cheap when Catalyst inlines it.
    """
    text = trim_space(clock)
    parts = F.split(text, ":")
    h = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m = F.try_element_at(parts, F.lit(2)).try_cast("int")
    valid = F.coalesce(text.rlike(CLOCK_PATTERN) & h.between(0, 23) & m.between(0, 59), F.lit(False))
    hour = F.when(valid, h)
    minute = F.when(valid, m)
    bucket = F.when(valid, h * (60 // SLOT_MINUTES) + F.floor(m / SLOT_MINUTES).cast("int"))
    return {"hour": hour, "minute": minute, "time_bucket": bucket, "valid": valid}


def slot_end(day, bucket):
    """End of a slot as a timestamp: day 1 starts at ``FEED_EPOCH``, in UTC in any session."""
    start = F.to_timestamp(F.lit(f"{FEED_EPOCH}+00:00"))
    return start + F.make_dt_interval(day - 1, F.lit(0), (bucket + 1) * 15, F.lit(0))
