"""The daily job for every country: catalogue files beside the scraped crags.

The scraped catalogue and a folder of JSON files, one per region, are cleaned the same
way and put together.  Forecasts are planned, unpacked and checked over all routes, and
one warehouse is published for all countries, last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragcast.plans.catalogue import clean_routes
from cragcast.plans.catalogue_files import (EXPECTED_COUNTRIES, clean_file_routes, country_report, newest_objects)
from cragcast.plans.forecasts import (COORD, check_reject_share, forecast_length_rejects, hours, plan, rename_measures,
                                      responses_table)
from cragcast.plans.quality import domain_pairs
from cragcast.plans.warehouse import flag_domain_violations, publish_star_schema
from cragcast.schemas import DIM_ROUTES, FACT_TABLE, ROUTE_PUBLIC_COLUMNS
from cragcast.sources import catalogue_json as CJ
from cragcast.sources.published import PublishedGroup
from cragcast.sources.snapshots import Workspace

# A route's crag is named by its id, or by its place in a file if it has none.
ROUTE_KEYS = ["crag_id", "file_id", "crag_pos", "sector_pos", "route_pos"]
COUNTS = ["crags", "routes", "quarantined", "coordinates", "forecast_coordinates", "fact_rows"]


def file_routes(files: DataFrame, folder: str, ws: Workspace) -> DataFrame:
    """Cleaned routes of the catalogue files in ``folder``.

    ``files`` lists them by ``file_id``, ``path`` (below the folder) and ``modified_at``.  Files
    that are missing or cannot be read go to the ``catalogue_quarantine`` snapshot, with
    path and reason.
    """
    found = files.select("file_id", "path", "modified_at").join(
        CJ.read_documents(files.sparkSession, folder), "path", "left").fillna("", ["body"])
    parsed = ws.stage("catalogue_documents", lambda: CJ.parse_documents(found, ["file_id", "path", "modified_at"]))
    ws.stage("catalogue_quarantine", lambda: CJ.quarantine(parsed))
    return clean_file_routes(newest_objects(CJ.crag_rows(parsed, extra=["modified_at"])))


def all_routes(scraped: DataFrame, from_files: DataFrame) -> DataFrame:
    """Routes of both catalogues; a crag that has been scraped is not taken from a file."""
    own = scraped.withColumns({"file_id": F.lit(None).cast("long"), "crag_pos": F.lit(None).cast("int")})
    others = from_files.join(scraped.select("crag_id").distinct(), "crag_id", "left_anti")
    columns = [*ROUTE_KEYS, *ROUTE_PUBLIC_COLUMNS]
    return own.select(*columns).unionByName(others.select(*columns))


def summarize_countries(flagged: DataFrame, weather: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """What each country brought; ``flagged`` are all routes with ``in_domains``.

    Every count is a table of its own by country, and all are added up at once, so
    that routes without a country are one more group.
    """
    def part(rows: DataFrame, **counts) -> DataFrame:
        return rows.groupBy("country").agg(*(c.cast("long").alias(n) for n, c in counts.items())).select(
            "country", *(F.col(n) if n in counts else F.lit(0).cast("long").alias(n) for n in COUNTS))

    one = F.count(F.lit(1))
    crags = flagged.select("country", "crag_id", *(
        F.when(F.col("crag_id").isNull(), F.col(c)).alias(c) for c in ("file_id", "crag_pos"))).distinct()
    places = flagged.select("country", *COORD).distinct()
    facts = tables[FACT_TABLE].groupBy("route_id").agg(one.alias("n")).join(
        tables[DIM_ROUTES].select("route_id", "country"), "route_id")
    parts = [part(crags, crags=one),
             part(flagged, routes=F.count_if("in_domains"), quarantined=F.count_if(~F.col("in_domains"))),
             part(places, coordinates=one),
             part(places.join(weather.select(*COORD).distinct(), COORD), forecast_coordinates=one),
             part(facts, fact_rows=F.sum("n"))]
    whole = parts[0]
    for other in parts[1:]:
        whole = whole.unionByName(other)
    return whole.groupBy("country").agg(*(F.sum(name).alias(name) for name in COUNTS))


def all_countries_refresh(spark: SparkSession, source_dir: str, files: DataFrame, folder: str,
                          expected_countries=EXPECTED_COUNTRIES, ws: Workspace | None = None) -> DataFrame:
    """Run the daily job over the scraped crags and the catalogue files in ``folder``.

    Returns one row per country.  Snapshots keep what was left out: unreadable files,
    routes with a rock or climbing type outside the domains (``domain_quarantine``),
    and countries that were not expected (``country_report``).  If a key of the new
    tables does not hold, the previous ones stay published.
    """
    ws = ws if ws is not None else Workspace(spark, source_dir)
    routes = all_routes(clean_routes(spark, source_dir, ws), file_routes(files, folder, ws))
    flagged = ws.stage("all_routes", lambda: flag_domain_violations(routes, domain_pairs(spark, source_dir)))
    ws.stage("domain_quarantine", lambda: flagged.where("not in_domains"))
    ws.stage("country_report", lambda: country_report(flagged, expected_countries))
    planned = ws.stage("all_planned", lambda: plan(flagged))
    check_reject_share(spark, source_dir, forecast_length_rejects(spark, source_dir, ws))
    weather = ws.stage("all_weather", lambda: rename_measures(hours(responses_table(spark, source_dir), planned)))
    tables = publish_star_schema(PublishedGroup(spark, ws.path("warehouse_all_countries")), flagged.drop("in_domains"),
                                 weather, planned, domain_pairs(spark, source_dir), ROUTE_KEYS)
    return summarize_countries(flagged, weather, tables)
