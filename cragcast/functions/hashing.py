"""Order-independent content fingerprints of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _encodable(df: DataFrame, name: str) -> Column:
    """Column value in a zone-independent, exactly reproducible form."""
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp") if isinstance(dtype, T.TimestampNTZType) else col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    return col


def row_hash(df: DataFrame) -> Column:
    """A 60-bit hash of the whole row, as DECIMAL(38,0).

    Rows are encoded as JSON objects keyed by column name, with explicit nulls,
    so ``('a', null)`` and ``(null, 'a')`` encode differently; then 15 hex
    digits of their MD5 are read as a number.
    """
    fields = [_encodable(df, c).alias(c) for c in df.columns]
    encoded = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    digits = F.substr(F.md5(encoded), F.lit(1), F.lit(15))
    return F.conv(digits, 16, 10).cast("decimal(38,0)")


def fingerprint(df: DataFrame) -> Column:
    """Aggregate: sum of row hashes.  Equal multisets of rows give equal sums."""
    return F.coalesce(F.sum(row_hash(df)), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)")
