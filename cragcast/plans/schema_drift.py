"""What raw catalogue files really hold: every member, its types, and how they differ from the declared schema.

To be read before a new country's files are loaded: the load takes members by name, so
a renamed or retyped one would only show as nulls.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragcast.schemas import CRAGS
from cragcast.sources.tables import read_table

# The functions below run in Python workers, which may have no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "number",
         type(None): "null"}
ALLOWED = {T.LongType: ["integer"], T.DoubleType: ["integer", "number"], T.StringType: ["string"]}


def declared_members(kind: T.DataType, path: str) -> Iterator[tuple[str, list[str]]]:
    """Every path that a value of a declared type has, with the JSON types allowed there."""
    if isinstance(kind, T.StructType):
        yield path, ["object", "null"]
        for field in kind:
            yield from declared_members(field.dataType, f"{path}.{field.name}")
    elif isinstance(kind, T.ArrayType):
        yield path, ["array", "null"]
        yield from declared_members(kind.elementType, f"{path}[]")
    else:
        yield path, [*ALLOWED[type(kind)], "null"]


def declared_schema() -> list[tuple[str, list[str]]]:
    """Paths and types of a catalogue document: an object whose ``crags`` are stored crags before their scrape."""
    crag = T.StructType([field for field in CRAGS if field.name != "scraped_at"])
    return [("$", ["object"]), ("$.crags", ["array"]), *declared_members(crag, "$.crags[]")]


def _not_json(text: str):
    raise ValueError(text)


def members(body: str) -> Counter:
    """Number of values per path and JSON type; none if the text is no JSON document.

    Of a name repeated in an object, the last value counts.
    """
    try:
        # Numbers only matter by how they are written.
        document = json.loads(body, parse_int=lambda _: 0, parse_float=lambda _: 0.5, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return Counter()
    found, left = Counter(), [("$", document)]
    while left:
        path, value = left.pop()
        found[path.encode("utf-8", "replace").decode(), NAMES[type(value)]] += 1
        if isinstance(value, dict):
            left += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner) for inner in value]
    return found


def schema_drift(files: DataFrame) -> DataFrame:
    """One row per path and type found in ``body``, and per declared path that no file has.

    ``status`` is ``declared``, ``type`` (known path, other type), ``undeclared`` or ``missing``.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column("body"):
                found = members(body.as_py() or "")
                paths, types = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths, pa.string()), pa.array(types, pa.string()), pa.array(found.values(), pa.int64())],
                    ["path", "json_type", "n"])

    found = (files.select("body").mapInArrow(find, "path string, json_type string, n long")
             .groupBy("path", "json_type").agg(F.sum("n").alias("value_count"), F.count("*").alias("file_count")))
    # One row per column of the declared schema.
    declared = F.broadcast(files.sparkSession.createDataFrame(declared_schema(), "path string, allowed array<string>"))
    status = (F.when(F.col("json_type").isNull(), "missing").when(F.col("allowed").isNull(), "undeclared")
              .when(F.array_contains("allowed", F.col("json_type")), "declared").otherwise("type"))
    return found.join(declared, "path", "full").select(
        "path", "json_type", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("value_count", "file_count")),
        status.alias("status"))


def catalogue_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of all raw catalogue files, compared with the declared schema."""
    return schema_drift(read_table(spark, source_dir, "catalogue_files"))
