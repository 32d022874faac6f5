"""Stage snapshots: each stage is written as Parquet and read back typed.

A ``Workspace`` names the folders one run of the jobs over a source dataset
writes to.  Reading a snapshot back also cuts the lineage of the plan that
produced it, so a later stage, or a retried task, never re-runs the upstream
work.  Snapshots live under ``snapshots/<stage>/<run id>``.  A manifest beside
them names the current one, so a new run's snapshot replaces the previous one of its
stage without deleting files that DataFrames of an earlier run may still be reading.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cragcast.session import output_root
from cragcast.sources.published import PublishedGroup


# Version of the folder layout under the output root.  State written by
# another layout (another version of the library) lives beside it and is
# never read back by this one.
LAYOUT_VERSION = 3


def _slug(source_dir: str) -> str:
    base = re.sub(r"[^A-Za-z0-9]+", "_", source_dir.rstrip("/").split("/")[-1]) or "source"
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    return f"{base}_{digest}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` in folders named by copies of the ``partition_by`` columns.

    The columns themselves stay in the files, so an empty text does not come
    back as null, nor a text of digits as a number.
    """
    copies = {f"{name}_part": F.col(name) for name in partition_by or []}
    writer = (df.withColumns(copies) if copies else df).write.mode("overwrite")
    (writer.partitionBy(*copies) if copies else writer).parquet(path)


class Workspace:
    """Output folders for the jobs over one source folder.

    Within one ``Workspace`` every stage is built and written at most once, so
    a job that needs the same upstream stage twice reads its snapshot instead of
    recomputing it.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = (root or f"{output_root(spark)}/layout{LAYOUT_VERSION}/{_slug(self.source_dir)}").rstrip("/")
        self.run_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        self._schemas: dict[str, StructType] = {}
        self._tables: dict[str, DataFrame] = {}

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def snapshot_path(self, stage: str) -> str:
        return self.path("snapshots", stage, self.run_id)

    def write_snapshot(self, stage: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Overwrite the stage's snapshot with ``df`` and return it read back."""
        write_parquet(df, self.snapshot_path(stage), partition_by)
        PublishedGroup(self.spark, self.path("snapshots", stage)).publish({stage: {"": self.run_id}})
        self._schemas[stage] = df.schema
        return self.read_snapshot(stage)

    def current_snapshot(self, stage: str) -> DataFrame | None:
        """The stage's newest snapshot, of whatever run."""
        return PublishedGroup(self.spark, self.path("snapshots", stage)).read(stage)

    def stored(self, stage: str) -> DataFrame:
        """This run's snapshot with the columns and types that its files have now."""
        found = self.spark.read.parquet(self.snapshot_path(stage))
        return found.drop(*(name for name in found.columns if name.endswith("_part")))

    def written_schema(self, stage: str) -> StructType:
        return self._schemas[stage]

    def table(self, name: str, build, check=None) -> DataFrame:
        """Replace the published table ``name``, once ``check`` has passed it, and return it.

        Built and published at most once within a ``Workspace``.
        """
        if name not in self._tables:
            written = PublishedGroup(self.spark, self.path("tables", name)).write(
                {name: build()}, before_publish=(lambda tables: check(tables[name])) if check else None)[name]
            written.createOrReplaceTempView(name)
            self._tables[name] = written
        return self._tables[name]

    def read_snapshot(self, stage: str, columns: list[str] | None = None) -> DataFrame:
        schema = self._schemas[stage]
        return self.spark.read.schema(schema).parquet(self.snapshot_path(stage)).select(*(columns or schema.names))

    def stage(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Return the stage's snapshot, building and writing it on first use."""
        if name in self._schemas:
            return self.read_snapshot(name)
        return self.write_snapshot(name, build(), partition_by)

    def has_stage(self, name: str) -> bool:
        return name in self._schemas
