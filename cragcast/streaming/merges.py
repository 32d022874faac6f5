"""Streaming merges of responses, catalogue files and crag records.

Each stream reads new input files as they land (``readStream`` over a
folder), and a ``foreachBatch`` sink writes what the micro-batch contributes
into a log table partitioned by ``batch`` (the epoch id), with dynamic
partition overwrite.  Structured Streaming replays an epoch after a failure
with the same id and the same input, so the replay overwrites its own
partition: every batch's effect lands exactly once, and the checkpoint makes
a restart resume where it stopped.

The catalogue and crag tables are views over their logs; the weather table
is merged in place, one touched UTC day at a time.  The winner of each key
is a maximum (latest fetch, latest scrape, newest file), so arrival order,
late arrivals and repeated rows do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cragcast.functions.timecols import utc_day
from cragcast.plans.catalogue_files import clean_file_routes, newest_objects
from cragcast.plans.forecasts import UPSERT_COLUMNS, length_rejects, touched_days
from cragcast.plans.upserts import (CATALOGUE_COLUMNS, WEATHER_TABLE_SCHEMA, catalogue_from_versions, crag_versions,
                                    merge_weather)
from cragcast.plans.weather import is_good_hour
from cragcast.schemas import CATALOGUE_FILES, CRAGS, FORECAST_RESPONSES
from cragcast.sources import catalogue_json as CJ
from cragcast.sources import storage
from cragcast.sources.snapshots import write_parquet

COORD = ["latitude", "longitude"]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder (or a glob) for new files.  A table stored as
    a single file is watched through a glob that matches exactly that file.
    """
    path = path.rstrip("/")
    if storage.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    path = stream_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, epoch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace this epoch's partition(s) of the log at ``path``."""
    (df.withColumn("batch", F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), "batch").parquet(path))


def read_log(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    if not storage.exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process every input available now, then stop (the checkpoint keeps progress)."""
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------
# Forecast responses -> hourly weather (and good hours)
# --------------------------------------------------------------------------

class ForecastMerge:
    """Keeps the hourly weather table (and optionally good hours) up to date
    from a folder of stored forecast responses.

    Each micro-batch is merged into the day-partitioned weather table, which
    rewrites only the UTC days its responses touch; with ``good_hours`` the
    good-hour counts of those days are recomputed and their partitions
    replaced.  Replaying an epoch repeats the same max-based merge, so its
    effect lands once.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, good_hours: bool = False,
                 max_files_per_trigger: int | None = None):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.good_hours = good_hours
        self.max_files = max_files_per_trigger

    @property
    def weather_path(self) -> str:
        return f"{self.root}/weather"

    @property
    def good_path(self) -> str:
        return f"{self.root}/good_hours"

    def _handle(self, batch: DataFrame, epoch_id: int) -> None:
        write_batch(length_rejects(batch), f"{self.root}/rejects", epoch_id)
        staging = f"{self.root}/staging/{epoch_id}"
        merged = merge_weather(self.spark, self.weather_path, batch, staging)
        if self.good_hours:
            days = [r["day"] for r in touched_days(batch).collect()]   # the forecast horizon
            if days:
                revised = good_hours_of(merged.filter(F.col("day").isin(*days)))
                (revised.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("day").parquet(self.good_path))

    def run(self) -> None:
        stream = read_stream(self.spark, self.source, FORECAST_RESPONSES, self.max_files)
        run_until_caught_up(stream, self._handle, f"{self.root}/checkpoint")

    def weather(self) -> DataFrame:
        """The merged weather table."""
        if not storage.exists(self.spark, self.weather_path):
            return self.spark.createDataFrame([], WEATHER_TABLE_SCHEMA).select(*UPSERT_COLUMNS)
        return self.spark.read.schema(WEATHER_TABLE_SCHEMA).parquet(self.weather_path).select(*UPSERT_COLUMNS)

    def good_hours_table(self) -> DataFrame:
        if not storage.exists(self.spark, self.good_path):
            return good_hours_of(self.weather().withColumn("day", utc_day(F.col("date"))))
        return self.spark.read.parquet(self.good_path).select(*COORD, "day", "hours", "good_hours")


def good_hours_of(weather_with_day: DataFrame) -> DataFrame:
    """Hours and good hours per exact coordinate and UTC day."""
    return (weather_with_day.groupBy(*COORD, "day")
            .agg(F.count(F.lit(1)).cast("int").alias("hours"),
                 F.count_if(is_good_hour()).cast("int").alias("good_hours")))


# --------------------------------------------------------------------------
# Catalogue files -> multi-country routes
# --------------------------------------------------------------------------

class CatalogueIngest:
    """Parses catalogue files as they land; the routes table keeps, per crag
    id, the object from the newest file."""

    def __init__(self, spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.max_files = max_files_per_trigger

    def _handle(self, batch: DataFrame, epoch_id: int) -> None:
        write_batch(CJ.quarantine(self._parsed(batch)), f"{self.root}/quarantine", epoch_id)
        write_batch(self._objects(batch), f"{self.root}/objects", epoch_id)

    def _parsed(self, files: DataFrame) -> DataFrame:
        return CJ.parse_documents(files, keep=["file_id", "path", "modified_at"])

    def _objects(self, files: DataFrame) -> DataFrame:
        return CJ.crag_rows(self._parsed(files), extra=["modified_at"])

    def run(self) -> None:
        stream = read_stream(self.spark, self.source, CATALOGUE_FILES, self.max_files)
        run_until_caught_up(stream, self._handle, f"{self.root}/checkpoint")

    def routes(self) -> DataFrame:
        schema = self._objects(self.spark.createDataFrame([], CATALOGUE_FILES)).schema
        objects = read_log(self.spark, f"{self.root}/objects", schema)
        if objects is None:
            raise FileNotFoundError("no catalogue file has been ingested yet")
        # A file replayed by a restarted stream may sit in two batches: keep one copy.
        objects = objects.drop("batch").dropDuplicates(["file_id", "crag_pos"])
        return clean_file_routes(newest_objects(objects))

    def publish(self) -> DataFrame:
        """Write the routes table partitioned by country and return it."""
        path = f"{self.root}/routes"
        routes = self.routes()
        write_parquet(routes, path, ["country"])
        return self.spark.read.schema(routes.schema).parquet(path).select(*routes.columns)


# --------------------------------------------------------------------------
# Crag records -> catalogue keyed by id
# --------------------------------------------------------------------------

class CragUpsert:
    """Applies scraped crag records to the catalogue as they arrive."""

    def __init__(self, spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.max_files = max_files_per_trigger

    def _handle(self, batch: DataFrame, epoch_id: int) -> None:
        write_batch(crag_versions(batch), f"{self.root}/versions", epoch_id)

    def run(self) -> None:
        stream = read_stream(self.spark, self.source, CRAGS, self.max_files)
        run_until_caught_up(stream, self._handle, f"{self.root}/checkpoint")

    def catalogue(self) -> DataFrame:
        versions = read_log(self.spark, f"{self.root}/versions")
        if versions is None:
            raise FileNotFoundError("no crag record has been applied yet")
        versions = versions.drop("batch").dropDuplicates(["id", "scraped_at"])
        return catalogue_from_versions(versions).select(*CATALOGUE_COLUMNS)
