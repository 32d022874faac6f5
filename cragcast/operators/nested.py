"""Unnesting arrays of structs while keeping parent columns and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def explode_children(df: DataFrame, array_col: str, pos_name: str, child_name: str,
                     keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``array_col``, with its 0-based position.

    A null or empty array keeps one row whose position and child are null, so
    no parent disappears.  ``keep`` lists the parent columns to carry (all but
    the array by default); parent values are copied, never joined, so this is a
    narrow transformation without a shuffle.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != array_col]
    return df.select(*[F.col(f"`{c}`") for c in keep],
                     F.posexplode_outer(F.col(array_col)).alias(pos_name, child_name))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Replace every (nested) struct column by its leaf fields, named by path.

    ``{"routes": {"sectors": [...]}}`` becomes a column ``routes.sectors``;
    arrays are left whole.  Names containing ``sep`` must be quoted with
    backticks when referenced, so ``sep`` is a parameter.
    """
    def leaves(dtype, path):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from leaves(field.dataType, path + [field.name])
        else:
            yield path

    columns = []
    for field in df.schema.fields:
        for path in leaves(field.dataType, [field.name]):
            ref = F.col(".".join(f"`{p}`" for p in path))
            columns.append(ref.alias(sep.join(path)))
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: list[str], strict: bool = True) -> DataFrame:
    """Drop ``columns``; with ``strict`` a name the frame lacks is an error
    (Spark's own ``drop`` ignores unknown names)."""
    missing = [c for c in columns if c not in df.columns]
    if strict and missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*[c for c in columns if c in df.columns])
