"""The daily job: raw catalogue and stored responses to a published warehouse.

``daily_refresh`` is the single entry point a scheduler submits once a day.
Every stage writes its snapshot and the next stage reads it back; the suites
validate exactly the snapshots that are loaded; the warehouse is published
all-or-nothing, last.  Rerunning on the same input rewrites the same
snapshots and publishes identical tables, and a run stopped half-way leaves
the previous warehouse readable, so a restart simply runs the job again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragcast.plans.catalogue import clean_routes, extract_locations, flatten_routes, route_rejects
from cragcast.plans.forecasts import clean_forecasts, fetch_plan, hourly_forecasts
from cragcast.plans.quality import route_table, validate, weather_table
from cragcast.plans.warehouse import load_star_schema
from cragcast.schemas import DIM_ROUTES, DIM_WEATHER, FACT_TABLE
from cragcast.sources.snapshots import Workspace

SNAPSHOT_STAGES = ["extracted", "flattened", "cleaned", "weather", "cleaned_weather"]


class SnapshotSchemaChanged(RuntimeError):
    """A snapshot read back with other column names, order or types."""


def _counts(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for stage, df in parts:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def stage_snapshots(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Write every catalogue and forecast stage, read each back, count its rows.

    Fails if a snapshot reads back with a schema other than the one written.
    """
    ws = ws if ws is not None else Workspace(spark, source_dir)
    for build in (extract_locations, flatten_routes, clean_routes, hourly_forecasts, clean_forecasts):
        build(spark, source_dir, ws)
    parts = []
    for stage in SNAPSHOT_STAGES:
        read_back = ws.stored(stage)
        if [(f.name, f.dataType) for f in read_back.schema] != [(f.name, f.dataType) for f in ws.written_schema(stage)]:
            raise SnapshotSchemaChanged(f"snapshot {stage} reads back as {read_back.schema.simpleString()}")
        parts.append((stage, read_back))
    return _counts(parts)


def daily_refresh(spark: SparkSession, source_dir: str, on_failure: str = "warn",
                  ws: Workspace | None = None) -> DataFrame:
    """Run every stage, validate, load and publish; one row count per stage.

    With ``on_failure='fail'`` a failing suite stops the job before the load
    (the reports are still written); ``'warn'`` reports and loads.
    """
    ws = ws if ws is not None else Workspace(spark, source_dir)
    extracted = extract_locations(spark, source_dir, ws)
    flattened = flatten_routes(spark, source_dir, ws)
    cleaned = clean_routes(spark, source_dir, ws)
    rejected = route_rejects(spark, source_dir, ws)
    planned = fetch_plan(spark, source_dir, ws)
    weather = hourly_forecasts(spark, source_dir, ws)
    clean_forecasts(spark, source_dir, ws)
    validate(spark, route_table(spark, source_dir, ws), weather_table(spark, source_dir, ws),
             ws.path("reports", ws.run_id), on_failure)
    sizes = load_star_schema(spark, source_dir, ws).withColumnRenamed("table_name", "stage")
    stages = _counts([("extracted", extracted), ("flattened", flattened), ("cleaned", cleaned),
                      ("rejected", rejected), ("planned_coordinates", planned), ("weather", weather)])
    ordered = [DIM_ROUTES, DIM_WEATHER, FACT_TABLE]
    return stages.unionByName(sizes.filter(F.col("stage").isin(*ordered)))
