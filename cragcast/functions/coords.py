"""Coordinate expressions: zero and NaN handling, and the rounded join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse joins on coordinates rounded to this many decimals.
KEY_DECIMALS = 4


def is_zero(col: Column) -> Column:
    """True for 0 and -0.0; false for null and NaN (never null itself)."""
    return col.eqNullSafe(F.lit(0.0))


def nan_to_null(col: Column) -> Column:
    """Turn NaN into null; other values, nulls included, are unchanged."""
    return F.when(~F.isnan(col), col)


def is_missing(col: Column) -> Column:
    """Null or NaN."""
    return col.isNull() | F.isnan(col)


def coordinate_key(col: Column, decimals: int = KEY_DECIMALS) -> Column:
    """Integer key of a coordinate as the warehouse stores it.

    The coordinate is first narrowed to a 32-bit float, as the warehouse
    column is.  That float's exact value times ``10**decimals`` is exact in a
    double (24 + 14 bits of mantissa), so rounding it half away from zero gives
    the key without any double-rounding error.
    """
    scaled = col.cast("float").cast("double") * F.lit(float(10 ** decimals))
    return F.round(scaled, 0).cast("long")
