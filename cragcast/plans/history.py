"""Every past state of each crag's catalogue record, with the period in which it held.

The history is one row per version of a crag.  A version lasts while scraped records
stay equal, and remembers when each of them was scraped.  So a record that arrives
late finds its place: it may move the start of a version, or part one in two.  A merge
reads and rewrites only the parts of the table with crags that the new records are of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cragcast.schemas import CRAGS
from cragcast.sources.published import PublishedGroup
from cragcast.sources.snapshots import Workspace
from cragcast.sources.tables import read_table

TABLE = "crag_history"
# Parts that the table is kept in, by a hash of the crag id.  Changing it means building the table anew.
PARTS = 64
COMPARED = sorted(field.name for field in CRAGS if field.name != "scraped_at")
HISTORY_COLUMNS = ["crag_id", "version", "valid_from", "valid_to", "changed_columns", "crag_name", "county", "country",
                   "rocktype", "latitude", "longitude", "routes_count"]


def _mark(column: str) -> Column:
    """Digest of a value; equal for nulls, for NaN, and for both zeros."""
    value = F.col(column) + 0.0 if CRAGS[column].dataType.typeName() == "double" else F.col(column)
    return F.md5(F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"}))


def observations(crags: DataFrame) -> DataFrame:
    """One row per crag and scrape, with the whole record and a digest of each compared column.

    Records without an id or a time have no place in a history and are left out.
    """
    return (crags.where("id is not null and scraped_at is not null").dropDuplicates(["id", "scraped_at"])
            .select(F.col("id").alias("crag_id"), F.col("scraped_at").alias("seen_at"),
                    F.array(*map(_mark, COMPARED)).alias("marks"), F.struct(*COMPARED).alias("record")))


def versions(seen: DataFrame, records: DataFrame) -> DataFrame:
    """History of the crags in ``seen`` (``crag_id``, ``seen_at``, ``marks``).

    ``records`` gives the ``record`` that belongs to a crag's ``marks``.
    """
    in_order = Window.partitionBy("crag_id").orderBy("seen_at")
    before = F.lag("marks").over(in_order)
    differs = F.filter(F.array(*map(F.lit, COMPARED)),
                       lambda name, i: F.get("marks", i) != F.get("before", i))
    told = (seen.dropDuplicates(["crag_id", "seen_at"]).withColumn("before", before)
            .withColumn("changed_columns", F.when(F.col("before").isNull(), F.array().cast("array<string>"))
                        .otherwise(differs))
            .withColumn("starts", F.col("before").isNull() | (F.size("changed_columns") > 0))
            .withColumn("version", F.sum(F.col("starts").cast("int")).over(in_order).cast("int")))
    # As many rows meet here as a crag was scraped while it stayed the same.
    runs = told.groupBy("crag_id", "version").agg(
        F.min("seen_at").alias("valid_from"), F.min_by("changed_columns", "seen_at").alias("changed_columns"),
        F.min_by("marks", "seen_at").alias("marks"), F.array_sort(F.collect_list("seen_at")).alias("seen"))
    until = F.lead("valid_from").over(Window.partitionBy("crag_id").orderBy("version"))
    return runs.withColumn("valid_to", until).join(records.dropDuplicates(["crag_id", "marks"]), ["crag_id", "marks"])


def merge_history(group: PublishedGroup, crags: DataFrame) -> DataFrame:
    """Put scraped records, in whatever order they arrive, into the history; returns the whole history.

    Records that are there already change nothing.
    """
    part = F.pmod(F.xxhash64("crag_id"), F.lit(PARTS))
    new, base = observations(crags), group.version()
    touched = [str(row[0]) for row in new.select(part).distinct().collect()]   # at most PARTS
    old = group.read(TABLE, base, touched)
    if old is None:
        merged = versions(new, new)
    else:
        ids = new.select("crag_id").distinct()
        known = old.join(ids, "crag_id", "left_semi")
        seen = known.select("crag_id", "marks", F.explode("seen").alias("seen_at"))
        merged = versions(seen.unionByName(new.select(*seen.columns)),
                          known.select("crag_id", "marks", "record").unionByName(new.select("crag_id", "marks", "record")))
        merged = merged.unionByName(old.join(ids, "crag_id", "left_anti").select(*merged.columns))
    if base and not touched:
        return group.read(TABLE, base)
    return group.replace_parts(TABLE, merged.withColumn("part", part), "part", base)


def crag_history(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Merge ``crags`` into the persistent history and return one row per version of each crag."""
    ws = ws if ws is not None else Workspace(spark, source_dir)
    history = merge_history(PublishedGroup(spark, ws.path("tables", TABLE)), read_table(spark, source_dir, "crags"))
    return history.withColumn("crag_name", F.col("record.name")).select(
        *HISTORY_COLUMNS[:6], *(f"record.{name}" for name in HISTORY_COLUMNS[6:]))
