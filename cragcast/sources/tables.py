"""Readers for the input tables, always with an explicit schema.

Each table is one Parquet dataset named ``<source_dir>/<name>.parquet``.  The
reader checks the dataset's own footer schema first, so a missing column or a
catalogue without the nested sector array fails fast instead of reading as
nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cragcast.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table lacks a field the jobs need, or has another type."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _missing_fields(expected: T.DataType, actual: T.DataType, prefix: str = "") -> list[str]:
    """Paths of fields in ``expected`` that ``actual`` lacks or types differently."""
    if isinstance(expected, T.StructType):
        if not isinstance(actual, T.StructType):
            return [prefix or "<root>"]
        names = {f.name: f.dataType for f in actual.fields}
        out = []
        for field in expected.fields:
            path = f"{prefix}.{field.name}" if prefix else field.name
            if field.name not in names:
                out.append(path)
            else:
                out.extend(_missing_fields(field.dataType, names[field.name], path))
        return out
    if isinstance(expected, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            return [prefix]
        return _missing_fields(expected.elementType, actual.elementType, prefix + "[]")
    return [] if expected == actual else [f"{prefix} ({actual.simpleString()})"]


def read_table(spark: SparkSession, source_dir: str, name: str,
               required: list[str] | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema.

    ``required`` lists the top-level columns whose presence (with the declared
    type, nested fields included) is enforced; by default all of them.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(source_dir, name)
    stored = spark.read.parquet(path).schema  # footer only; no data is read
    wanted = [f for f in schema.fields if required is None or f.name in required]
    problems = _missing_fields(T.StructType(wanted), stored)
    if problems:
        raise SchemaMismatch(f"{path}: missing or mistyped fields {problems}")
    return spark.read.schema(schema).parquet(path)
