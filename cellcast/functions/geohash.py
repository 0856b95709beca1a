"""Geohash decoding as Spark expressions, meant for a table of distinct cells.

A geohash of L characters is 5*L bits, read from the top and alternating between longitude
(first) and latitude. Folding the longitude bits gives a column index ``ix`` on a grid of
2^ceil(5L/2) columns, the latitude bits a row index ``iy`` on 2^floor(5L/2) rows. The cell
centre follows from the index, and touching cells are the ones at index offsets -1..1.
Higher-order functions run outside whole-stage codegen, so decode per distinct cell and
join the result to rows, never per reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet, in digit order.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_LENGTH = 24  # the row and column index of a cell then just fit 64-bit integers


def digit_codes(cell: Column) -> Column:
    """Array of 0..31 digit values; -1 marks a character outside the alphabet."""
    return F.transform(F.split(cell, ""), lambda ch: F.instr(F.lit(BASE32), ch) - 1)


def is_valid(cell: Column) -> Column:
    codes = digit_codes(cell)
    return (
        (F.length(cell) >= 1)
        & (F.length(cell) <= MAX_LENGTH)
        & F.forall(codes, lambda d: (d >= 0) & (F.length(cell) > 0))
    )


def grid_index(cell: Column) -> dict[str, Column]:
    """Column index ``ix``, row index ``iy`` and their bit counts for a valid geohash."""
    codes = digit_codes(cell)
    nbits = F.length(cell) * 5

    def bit(i):
        digit = F.element_at(codes, (i / 5).cast("int") + 1)
        return F.getbit(digit, 4 - F.pmod(i, F.lit(5))).cast("long")

    start = F.struct(F.lit(0).cast("long").alias("ix"), F.lit(0).cast("long").alias("iy"))
    folded = F.aggregate(
        F.sequence(F.lit(0), nbits - 1),
        start,
        lambda acc, i: F.when(
            F.pmod(i, F.lit(2)) == 0,
            F.struct((acc["ix"] * 2 + bit(i)).alias("ix"), acc["iy"].alias("iy")),
        ).otherwise(F.struct(acc["ix"].alias("ix"), (acc["iy"] * 2 + bit(i)).alias("iy"))),
    )
    return {
        "ix": folded["ix"],
        "iy": folded["iy"],
        "xbits": F.ceil(nbits / 2).cast("int"),
        "ybits": F.floor(nbits / 2).cast("int"),
    }


def with_grid_index(df, cell_col: str = "geohash"):
    """Add ``valid_cell``, ``ix``, ``iy``, ``xbits``, ``ybits`` for each (distinct) cell."""
    cell = F.col(cell_col)
    g = grid_index(cell)
    valid = is_valid(cell)
    return df.withColumns(
        {
            "valid_cell": valid,
            "ix": F.when(valid, g["ix"]),
            "iy": F.when(valid, g["iy"]),
            "xbits": F.when(valid, g["xbits"]),
            "ybits": F.when(valid, g["ybits"]),
        }
    )


def centre_lat(iy: Column, ybits: Column) -> Column:
    return F.lit(-90.0) + (iy + 0.5) * 180.0 / F.pow(F.lit(2.0), ybits)


def centre_lon(ix: Column, xbits: Column) -> Column:
    return F.lit(-180.0) + (ix + 0.5) * 360.0 / F.pow(F.lit(2.0), xbits)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km=6371.0):
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
