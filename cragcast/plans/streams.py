"""Batch entry points that drive the streaming jobs over a source folder.

Each job streams its input table (new files landing in it are picked up on
the next run), processes everything available, stops, and returns the
merged table.  Progress lives in a checkpoint beside the table, so running
the job again only processes what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cragcast.sources.snapshots import Workspace
from cragcast.sources.tables import table_path
from cragcast.streaming.merges import CatalogueIngest, CragUpsert, ForecastMerge
from cragcast.streaming.monitor import FetchMonitor


def _root(spark, source_dir, name) -> str:
    return Workspace(spark, source_dir).path("streams", name)


def streaming_forecast_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    job = ForecastMerge(spark, table_path(source_dir, "forecast_responses"),
                        _root(spark, source_dir, "forecast_merge"))
    job.run()
    return job.weather()


def streaming_good_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    job = ForecastMerge(spark, table_path(source_dir, "forecast_responses"),
                        _root(spark, source_dir, "good_hours"), good_hours=True)
    job.run()
    return job.good_hours_table()


def streaming_catalogue_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    job = CatalogueIngest(spark, table_path(source_dir, "catalogue_files"),
                          _root(spark, source_dir, "catalogue_ingest"))
    job.run()
    return job.publish()


def streaming_crag_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    job = CragUpsert(spark, table_path(source_dir, "crags"), _root(spark, source_dir, "crag_upsert"))
    job.run()
    return job.catalogue()


def streaming_fetch_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    job = FetchMonitor(spark, table_path(source_dir, "forecast_responses"),
                       _root(spark, source_dir, "fetch_monitor"))
    job.run()
    return job.counts()
