"""Tables published all-or-nothing through numbered manifest files.

Every write goes to a new folder, so no two loads touch the same files, and what an
earlier version returned stays readable.  A version exists once its manifest does:
the file with the next number, put in place by one rename, which names the folders
that make up each table.  Readers follow the highest number.  Manifests are never
replaced, so a job that stops anywhere leaves every reader on the previous version.

A load that brings whole tables takes the next free number: of two overlapping ones
the later to finish wins, as a whole.  A merge builds on the version it has read, and
fails with ``PublishConflict`` if another has been published since.

Old versions are left to a retention policy; the newest manifest names all folders in use.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragcast.sources import storage

_MANIFEST = "_VERSION_"


class PublishConflict(RuntimeError):
    """Another load was published after this merge had read the tables."""


class PublishedGroup:
    """A group of tables under ``root`` that are replaced together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int:
        """Number of the newest version; 0 before the first."""
        return max((int(name.removeprefix(_MANIFEST)) for name in storage.names(self.spark, self.root)
                    if name.startswith(_MANIFEST)), default=0)

    def folders(self, table: str, version: int | None = None) -> dict[str, str]:
        """The folders that make up ``table``, by the name of the part each holds."""
        version = self.version() if version is None else version
        text = storage.read_text(self.spark, f"{self.root}/{_MANIFEST}{version}") if version else None
        return json.loads(text)["tables"].get(table, {}) if text else {}

    def read(self, table: str, version: int | None = None, parts: list[str] | None = None) -> DataFrame | None:
        """The table, or only the named parts of it; ``None`` if there are none."""
        folders = self.folders(table, version)
        paths = [f"{self.root}/{folder}" for part, folder in folders.items() if parts is None or part in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, tables: dict, partition_by: dict[str, list[str]] | None = None,
              before_publish=None, based_on: int | None = None) -> dict[str, DataFrame]:
        """Write ``tables``, run ``before_publish`` on them as written (it may raise to abort), and publish them.

        A table may be given as a function of the tables written before it
        (in dict order), so a later table can be built from the written, and
        therefore stable, earlier ones.  Returns the published tables.
        """
        partition_by = partition_by or {}
        run = uuid.uuid4().hex
        written: dict[str, DataFrame] = {}
        for name, table in tables.items():
            df = table(dict(written)) if callable(table) else table
            writer = df.write.partitionBy(*partition_by[name]) if partition_by.get(name) else df.write
            writer.parquet(f"{self.root}/{run}/{name}")
            written[name] = self.spark.read.schema(df.schema).parquet(f"{self.root}/{run}/{name}").select(*df.columns)
        if before_publish is not None:
            before_publish(written)
        self.publish({name: {"": f"{run}/{name}"} for name in tables}, based_on)
        return written

    def replace_parts(self, table: str, rows: DataFrame, part: str, based_on: int) -> DataFrame:
        """Replace the parts of ``table`` that ``rows`` holds, and keep its other parts.

        ``part`` is the column that names a row's part; it is not stored itself.
        Returns the whole table.
        """
        run = uuid.uuid4().hex
        rows.write.partitionBy(part).parquet(f"{self.root}/{run}/{table}")
        new = {name.partition("=")[2]: f"{run}/{table}/{name}"
               for name in storage.names(self.spark, f"{self.root}/{run}/{table}") if name.startswith(f"{part}=")}
        version = self.publish({table: self.folders(table, based_on) | new}, based_on)
        return self.read(table, version) if new or based_on else rows.drop(part)

    def replace_in_tables(self, tables: dict, part: str, replaced: list[str], based_on: int,
                          before_publish=None) -> dict[str, DataFrame]:
        """Replace the parts ``replaced`` of several tables together, and keep their other parts.

        Tables are given as in ``write``, with their part in column ``part``; those
        without that column are replaced whole.  ``before_publish`` gets the rows as
        written and the whole tables as they would be.  Returns the whole tables.
        """
        run = uuid.uuid4().hex
        written: dict[str, DataFrame] = {}
        folders: dict[str, dict[str, str]] = {}
        whole: dict[str, DataFrame] = {}
        for name, table in tables.items():
            df = table(dict(written)) if callable(table) else table
            place, in_parts = f"{run}/{name}", part in df.columns
            writer = df.hint("rebalance", F.col(part)).write.partitionBy(part) if in_parts else df.write
            writer.parquet(f"{self.root}/{place}")
            written[name] = self.spark.read.schema(df.schema).parquet(f"{self.root}/{place}").select(*df.columns)
            folders[name] = {"": place}
            if in_parts:
                kept = {key: folder for key, folder in self.folders(name, based_on).items() if key not in replaced}
                folders[name] = kept | {found.partition("=")[2]: f"{place}/{found}" for found in
                                        storage.names(self.spark, f"{self.root}/{place}") if found.startswith(f"{part}=")}
            # Without any part the folder just written, which is empty, stands for the table.
            paths = [f"{self.root}/{folder}" for folder in folders[name].values()] or [f"{self.root}/{place}"]
            whole[name] = self.spark.read.schema(df.drop(part).schema).parquet(*paths)
        if before_publish is not None:
            before_publish(written, whole)
        self.publish(folders, based_on)
        return whole

    def publish(self, tables: dict[str, dict[str, str]], based_on: int | None = None) -> int:
        """Make the given folders below ``root``, by table and part, the next version; returns its number."""
        while True:
            version = (self.version() if based_on is None else based_on) + 1
            try:
                storage.write_text_atomically(self.spark, f"{self.root}/{_MANIFEST}{version}",
                                              json.dumps({"version": version, "tables": tables}))
                return version
            except FileExistsError:
                if based_on is not None:
                    raise PublishConflict(f"{self.root} has changed since version {based_on}; run the merge again")
