"""Persistent merges: the crag catalogue keyed by id, and hourly weather
keyed by coordinate and hour.

The catalogue is published through ``PublishedGroup``: a merge writes the
complete new version history into a new folder and publishes it last.
The weather table is partitioned by UTC day and a merge rewrites only the
days that new responses touch.  Both merges are idempotent and order-free:
the winner of a key is a maximum, and repeated input rows collapse, so a
rerun or a restart after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragcast.operators.dedupe import latest_per_key
from cragcast.plans.catalogue import nested_route_count
from cragcast.plans.forecasts import UPSERT_COLUMNS, latest_first, latest_hours, responses_table, touched_days
from cragcast.sources import storage
from cragcast.sources.published import PublishedGroup
from cragcast.sources.snapshots import Workspace
from cragcast.sources.tables import read_table

VERSION_COLUMNS = ["id", "scraped_at", "name", "slug", "county", "country", "rocktype", "latitude",
                   "longitude", "routes_count", "route_total"]
CATALOGUE_COLUMNS = ["crag_id", "crag_name", "slug", "county", "country", "rocktype", "latitude", "longitude",
                     "routes_count", "route_total", "versions", "first_scraped_at", "last_scraped_at"]


def _workspace(spark, source_dir, ws):
    return ws if ws is not None else Workspace(spark, source_dir)


def crag_versions(crags: DataFrame) -> DataFrame:
    """One row per (id, scraped_at): the record's scalars and its route total."""
    rows = crags.select("id", "scraped_at", "name", "slug", "county", "country", "rocktype", "latitude",
                        "longitude", "routes_count",
                        nested_route_count(F.col("routes.sectors")).alias("route_total"))
    return rows.filter(F.col("id").isNotNull()).dropDuplicates(["id", "scraped_at"])


def merge_versions(current: DataFrame | None, batch_versions: DataFrame) -> DataFrame:
    combined = batch_versions if current is None else current.select(*VERSION_COLUMNS).unionByName(
        batch_versions.select(*VERSION_COLUMNS))
    return combined.dropDuplicates(["id", "scraped_at"])


def catalogue_from_versions(versions: DataFrame) -> DataFrame:
    """Per id: latest record's fields, first and last scrape, version count."""
    latest = F.max_by(F.struct(*[c for c in VERSION_COLUMNS if c not in ("id", "scraped_at")]),
                      F.col("scraped_at"))
    agg = versions.groupBy("id").agg(
        latest.alias("l"), F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"), F.count(F.lit(1)).cast("int").alias("versions"))
    return agg.select(
        F.col("id").alias("crag_id"), F.col("l.name").alias("crag_name"), "l.slug", "l.county", "l.country",
        "l.rocktype", "l.latitude", "l.longitude", "l.routes_count", "l.route_total", "versions",
        "first_scraped_at", "last_scraped_at")


def merge_crags(group: PublishedGroup, batch: DataFrame) -> DataFrame:
    """Merge scraped crag records into the catalogue group; returns the catalogue."""
    base = group.version()
    versions = merge_versions(group.read("versions", base), crag_versions(batch))
    written = group.write({"versions": versions}, based_on=base)
    catalogue = catalogue_from_versions(written["versions"])
    return catalogue.select(*CATALOGUE_COLUMNS)


def crag_catalogue_upsert(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Merge ``crags`` into the persistent catalogue keyed by crag id."""
    ws = _workspace(spark, source_dir, ws)
    group = PublishedGroup(spark, ws.path("tables", "crag_catalogue"))
    return merge_crags(group, read_table(spark, source_dir, "crags"))


WEATHER_TABLE_SCHEMA = ("latitude double, longitude double, date timestamp, temperature_c float, "
                        "relative_humidity_percentage float, precipitation_percentage float, "
                        "response_id bigint, fetched_at timestamp, day date")


def merge_weather(spark: SparkSession, table: str, responses: DataFrame, staging: str) -> DataFrame:
    """Merge usable responses into the day-partitioned weather table at ``table``.

    Only the UTC days that the new responses touch are read (partition
    pruning), merged and rewritten (dynamic partition overwrite); the merged
    days are first written to ``staging`` so the overwrite does not read the
    partitions it replaces.  The merge keeps the maximum of (fetched_at,
    response_id) per key, so repeating it after a stop, or with the same
    responses, gives the same table.
    """
    merged = latest_hours(responses)
    if storage.exists(spark, table):
        days = [r["day"] for r in touched_days(responses).collect()]   # bounded by the forecast horizon
        current = spark.read.schema(WEATHER_TABLE_SCHEMA).parquet(table).filter(F.col("day").isin(*days))
        latest_per_key(current.unionByName(merged), ["day", "latitude", "longitude", "date"], latest_first(),
                       null_keys="drop").write.mode("overwrite").parquet(f"{staging}/merged")
        # In order of coordinates, values repeat from row to row and take less space.
        merged = spark.read.parquet(f"{staging}/merged").sortWithinPartitions("day", "latitude", "longitude", "date")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
    return spark.read.schema(WEATHER_TABLE_SCHEMA).parquet(table)


def latest_forecast_upsert(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Merge every usable response into the persistent hourly weather table."""
    ws = _workspace(spark, source_dir, ws)
    merged = merge_weather(spark, ws.path("tables", "hourly_weather"), responses_table(spark, source_dir),
                           ws.path("staging", "hourly_weather", ws.run_id))
    return merged.select(*UPSERT_COLUMNS)
