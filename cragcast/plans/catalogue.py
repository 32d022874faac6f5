"""Catalogue jobs: current crags, one row per route, cleaning and its rejects.

The chain is ``crags -> extract -> flatten -> clean`` with narrow
transformations only: to pick the latest scrape of each crag, its records are
compared by id and time, and their nested routes stay where they are.  Every stage writes its snapshot through a ``Workspace`` and the
next stage reads that snapshot back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragcast.functions.coords import is_missing, is_zero, nan_to_null
from cragcast.functions.grades import difficulty_grade, safety_grade
from cragcast.functions.text import DEFAULT_SECTOR_NAME, sentinel_to_null
from cragcast.operators.dedupe import latest_per_key, latest_stored_rows
from cragcast.operators.nested import explode_children
from cragcast.schemas import CLEAN_ROUTE_COLUMNS, ROUTE_PUBLIC_COLUMNS
from cragcast.sources.snapshots import Workspace
from cragcast.sources.tables import read_table

EXTRACTED_COLUMNS = [
    "crag_id", "crag_name", "slug", "county", "country", "rocktype", "direction", "is_hill",
    "latitude", "longitude", "routes_count", "sectors", "scraped_at",
]

CRAG_COLUMNS = [c for c in EXTRACTED_COLUMNS if c != "sectors"]

FLAT_COLUMNS = CRAG_COLUMNS + [
    "sector_pos", "sector_name", "route_pos", "route_name", "grade", "type", "difficulty", "stars",
]

REJECT_COLUMNS = ["crag_id", "sector_pos", "route_pos", "latitude", "longitude", "reason"]


def _workspace(spark: SparkSession, source_dir: str, ws: Workspace | None) -> Workspace:
    return ws if ws is not None else Workspace(spark, source_dir)


# --------------------------------------------------------------------------
# Pure transformations
# --------------------------------------------------------------------------

def current_catalogue(crags: DataFrame) -> DataFrame:
    """One row per crag id: the record with the latest ``scraped_at``.

    Records equal in id and scrape time are copies, so the choice among them
    does not matter.
    """
    return catalogue_columns(latest_per_key(crags, ["id"], [F.col("scraped_at").desc()], null_keys="drop"))


def catalogue_columns(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.col("id").alias("crag_id"), F.col("name").alias("crag_name"), "slug", "county", "country",
        "rocktype", "direction", "is_hill", "latitude", "longitude", "routes_count",
        F.col("routes.sectors").alias("sectors"), "scraped_at")


def flatten(extracted: DataFrame, crag_columns: list[str] | None = None) -> DataFrame:
    """One row per (crag, sector, route), keeping placeholder rows.

    A crag without sectors, and a sector without routes, keeps one row whose
    positions and route fields are null.
    """
    crag_columns = crag_columns or CRAG_COLUMNS
    sectors = explode_children(extracted, "sectors", "sector_pos", "sector", keep=crag_columns)
    sectors = sectors.select(*crag_columns, "sector_pos",
                             F.col("sector.sector_name").alias("sector_name"),
                             F.col("sector.routes").alias("routes"))
    routes = explode_children(sectors, "routes", "route_pos", "route")
    return routes.select(
        *crag_columns, "sector_pos", "sector_name", "route_pos",
        F.col("route.name").alias("route_name"), F.col("route.grade").alias("grade"),
        F.col("route.type").alias("type"), F.col("route.difficulty").alias("difficulty"),
        F.col("route.stars").alias("stars"))


def _zero_coordinate(df: DataFrame):
    return is_zero(F.col("latitude")) | is_zero(F.col("longitude"))


def clean(flat: DataFrame, key_columns: list[str] | None = None) -> DataFrame:
    """Cleaned routes, in the documented order of steps.

    1. drop rows at a zero coordinate (0 or -0.0; null and NaN pass);
    2. null every string cell that is exactly ``Summit`` or ``summit``;
    3. NaN coordinates become null;
    4. a null sector name becomes ``Main Area``;
    5. split the grade into safety and difficulty parts;
    6. drop rows whose coordinate is still missing.
    """
    key_columns = key_columns or ["crag_id", "sector_pos", "route_pos"]
    kept = flat.filter(~_zero_coordinate(flat))
    strings = {f.name for f in kept.schema.fields if isinstance(f.dataType, T.StringType)}
    kept = kept.select(*[sentinel_to_null(F.col(c)).alias(c) if c in strings else F.col(c)
                         for c in kept.columns])
    kept = kept.withColumns({
        "latitude": nan_to_null(F.col("latitude")),
        "longitude": nan_to_null(F.col("longitude")),
        "sector_name": F.coalesce(F.col("sector_name"), F.lit(DEFAULT_SECTOR_NAME)),
        "difficulty_grade": difficulty_grade(F.col("grade")),
        "safety_grade": safety_grade(F.col("grade")),
    })
    kept = kept.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return kept.select(*key_columns, *ROUTE_PUBLIC_COLUMNS)


def rejects(flat: DataFrame, key_columns: list[str] | None = None) -> DataFrame:
    """The flattened rows that ``clean`` removes, with the reason."""
    key_columns = key_columns or ["crag_id", "sector_pos", "route_pos"]
    reason = (F.when(_zero_coordinate(flat), F.lit("zero_coordinate"))
              .when(is_missing(F.col("latitude")) | is_missing(F.col("longitude")),
                    F.lit("missing_coordinate")))
    return (flat.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*key_columns, "latitude", "longitude", "reason"))


def nested_route_count(sectors):
    """Number of route elements over all sectors; 0 for a null or empty list."""
    per_sector = F.transform(sectors, lambda s: F.greatest(F.size(s["routes"]), F.lit(0)))
    total = F.aggregate(per_sector, F.lit(0).cast("long"), lambda acc, n: acc + n.cast("long"))
    return F.coalesce(total, F.lit(0).cast("long"))


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------

def extract_locations(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Current catalogue, one row per crag, sector list intact.

    Reads ``crags`` with its explicit nested schema (a table without the
    ``routes.sectors`` array fails), keeps the latest scrape per crag id and
    writes the ``extracted`` snapshot.
    """
    ws = _workspace(spark, source_dir, ws)
    return ws.stage("extracted", lambda: catalogue_columns(
        latest_stored_rows(read_table(spark, source_dir, "crags"), ["id"], ["scraped_at"])))


def flatten_routes(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """One row per route of the current catalogue, placeholders kept.

    A crag's routes all come from its one row, so unnesting needs no shuffle.
    """
    ws = _workspace(spark, source_dir, ws)
    return ws.stage("flattened", lambda: flatten(extract_locations(spark, source_dir, ws)))


def clean_routes(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Cleaned routes; the removed rows go to the ``rejected`` snapshot."""
    ws = _workspace(spark, source_dir, ws)
    if not ws.has_stage("cleaned"):
        flat = flatten_routes(spark, source_dir, ws)
        ws.stage("rejected", lambda: rejects(flat))
    return ws.stage("cleaned", lambda: clean(flatten_routes(spark, source_dir, ws)))


def route_rejects(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Flattened rows removed by cleaning, with ``zero_coordinate`` or
    ``missing_coordinate`` as the reason."""
    ws = _workspace(spark, source_dir, ws)
    clean_routes(spark, source_dir, ws)
    return ws.read_snapshot("rejected", columns=REJECT_COLUMNS)


def route_table(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """The validated route table: cleaned routes without keys (12 columns)."""
    return clean_routes(spark, source_dir, ws).select(*ROUTE_PUBLIC_COLUMNS)


def routes_count_reconcile(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Crags whose stated ``routes_count`` is null or differs from the routes
    actually nested under them."""
    extracted = extract_locations(spark, source_dir, ws)
    counted = extracted.select("crag_id", F.col("routes_count").alias("stated"),
                               nested_route_count(F.col("sectors")).alias("nested"))
    return counted.filter(F.col("stated").isNull() | (F.col("stated") != F.col("nested")))


def category_domain(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Distinct non-null rock and climbing types of cleaned routes, with counts."""
    routes = clean_routes(spark, source_dir, ws)
    return (routes.select(F.inline(F.array(
                F.struct(F.lit("rocktype").alias("column_name"), F.col("rocktype").alias("value")),
                F.struct(F.lit("type").alias("column_name"), F.col("type").alias("value")))))
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))


def county_route_summary(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Crags, routes, placeholder rows and distinct coordinates per county."""
    routes = clean_routes(spark, source_dir, ws)
    return (routes.groupBy("county").agg(
        F.count_distinct("crag_id").alias("crags"),
        F.count_if(F.col("route_pos").isNotNull()).alias("routes"),
        F.count_if(F.col("route_pos").isNull()).alias("placeholders"),
        F.count_distinct("latitude", "longitude").alias("coordinates")))


__all__ = [
    "CLEAN_ROUTE_COLUMNS", "current_catalogue", "flatten", "clean", "rejects",
    "extract_locations", "flatten_routes", "clean_routes", "route_rejects", "route_table",
    "routes_count_reconcile", "category_domain", "county_route_summary",
]
