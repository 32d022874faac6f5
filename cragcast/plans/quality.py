"""Data-quality jobs over the validated route and weather tables.

The route table is the cleaned routes projected to their 12 public columns;
the weather table is the cleaned forecasts.  Each single check is one
aggregate over its table.  The two suites evaluate all their checks in one
pass (``operators.checks.run_checks``), and ``validate_datasets`` writes one
JSON report per suite and gates the warehouse load on the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragcast.functions.hashing import fingerprint
from cragcast.functions.timecols import hour_bit, past_hour, utc_day
from cragcast.operators import checks as C
from cragcast.plans.catalogue import FLAT_COLUMNS, clean_routes, extract_locations
from cragcast.plans.forecasts import clean_forecasts, coordinate_key, responses_table
from cragcast.schemas import (CLIMBING_TYPE_DOMAIN, ROCK_TYPE_DOMAIN, ROUTE_PUBLIC_COLUMNS,
                              WEATHER_COLUMNS)
from cragcast.sources.snapshots import Workspace
from cragcast.sources.storage import save
from cragcast.sources.tables import read_table

CRAG_SUITE = "crag_suite"
WEATHER_SUITE = "weather_suite"

# Row counts of one past scrape of England (routes) and of a run capped at 50
# coordinates x 168 hours (weather); parameters, not properties of the data.
EXPECTED_ROUTE_ROWS = 138754
EXPECTED_WEATHER_ROWS = 8400
EXPECTED_COUNTRY = "England"

ROUTE_TYPES = {
    "routes_count": "bigint", "sector_name": "string", "crag_name": "string", "county": "string",
    "country": "string", "route_name": "string", "difficulty_grade": "string", "rocktype": "string",
    "type": "string", "longitude": "double", "latitude": "double",
}
WEATHER_TYPES = {
    "date": "timestamp", "temperature_c": "float", "relative_humidity_percentage": "float",
    "precipitation_percentage": "float", "longitude": "double", "latitude": "double",
}
ROUTE_NOT_NULL = ["routes_count", "crag_name", "longitude", "latitude"]
ROUTE_FORBIDDEN = ["grade", "slug", "direction", "is_hill", "difficulty", "stars", "routes"]
WEATHER_FORBIDDEN = ["temperature_2m", "relative_humidity_2m", "precipitation"]

# (table, column, lower, upper) inclusive ranges.
RANGES = [
    ("weather", "longitude", -180.0, 180.0),
    ("weather", "latitude", -90.0, 90.0),
    ("weather", "temperature_c", -20.0, 45.0),
    ("weather", "relative_humidity_percentage", 0.0, 100.0),
    ("weather", "precipitation_percentage", 0.0, 100.0),
    ("routes", "routes_count", 0.0, 1500.0),
]

# Values that cleaning must keep (or must have removed, for a sentinel).
KNOWN_VALUES = [("route_name", "North summit"), ("crag_name", "Summit")]


def _workspace(spark, source_dir, ws):
    return ws if ws is not None else Workspace(spark, source_dir)


def route_table(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    return clean_routes(spark, source_dir, ws).select(*ROUTE_PUBLIC_COLUMNS)


def weather_table(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    return clean_forecasts(spark, source_dir, ws).select(*WEATHER_COLUMNS)


def _tables(spark, source_dir, ws):
    ws = _workspace(spark, source_dir, ws)
    return route_table(spark, source_dir, ws), weather_table(spark, source_dir, ws)


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, column: str) -> Column:
    return C.missing(F.col(column), _is_floating(df, column))


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Schema-level results (column names and types), a handful of rows."""
    return spark.createDataFrame(rows, schema)


def domain_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (domain, value) pairs of the closed value lists."""
    return read_table(spark, source_dir, "value_domains").select("domain", "value").distinct()


def _unpivot(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])))


# --------------------------------------------------------------------------
# Schema checks: what the files of both tables hold, not what the jobs meant to write
# --------------------------------------------------------------------------

def _stored_tables(spark, source_dir, ws):
    ws = _workspace(spark, source_dir, ws)
    _tables(spark, source_dir, ws)
    return ws.stored("cleaned").drop("crag_id", "sector_pos", "route_pos"), ws.stored("cleaned_weather")

def expect_column_count(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes, weather = _stored_tables(spark, source_dir, ws)
    rows = [(CRAG_SUITE, 12, len(routes.columns)), (WEATHER_SUITE, 6, len(weather.columns))]
    return _rows(spark, [(s, e, o, e == o) for s, e, o in rows],
                 "suite string, expected int, observed int, success boolean")


def expect_column_set(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes, weather = _stored_tables(spark, source_dir, ws)
    out = []
    for suite, df, expected in [(CRAG_SUITE, routes, ROUTE_PUBLIC_COLUMNS),
                                (WEATHER_SUITE, weather, WEATHER_COLUMNS)]:
        missing = sorted(set(expected) - set(df.columns))
        extra = sorted(set(df.columns) - set(expected))
        out.append((suite, missing, extra, not missing and not extra))
    return _rows(spark, out, "suite string, missing array<string>, extra array<string>, success boolean")


def expect_column_type(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes, weather = _stored_tables(spark, source_dir, ws)
    out = []
    for suite, df, types in [(WEATHER_SUITE, weather, WEATHER_TYPES), (CRAG_SUITE, routes, ROUTE_TYPES)]:
        for column, expected in types.items():
            observed = df.schema[column].dataType.simpleString() if column in df.columns else None
            out.append((suite, column, expected, observed, observed == expected))
    return _rows(spark, out, "suite string, column_name string, expected string, observed string, success boolean")


def expect_columns_present(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes, weather = _stored_tables(spark, source_dir, ws)
    out = []
    for suite, df, required, forbidden in [
            (CRAG_SUITE, routes, ROUTE_PUBLIC_COLUMNS, ROUTE_FORBIDDEN),
            (WEATHER_SUITE, weather, WEATHER_COLUMNS, WEATHER_FORBIDDEN)]:
        for column in required:
            present = column in df.columns
            out.append((suite, column, "required", present, present))
        for column in forbidden:
            present = column in df.columns
            out.append((suite, column, "forbidden", present, not present))
    return _rows(spark, out, "suite string, column_name string, rule string, present boolean, success boolean")


# --------------------------------------------------------------------------
# Value checks (one aggregate each)
# --------------------------------------------------------------------------

def expect_row_count(spark: SparkSession, source_dir: str, expected_routes: int = EXPECTED_ROUTE_ROWS,
                     expected_weather: int = EXPECTED_WEATHER_ROWS, ws: Workspace | None = None) -> DataFrame:
    routes, weather = _tables(spark, source_dir, ws)

    def one(df, suite, expected):
        return df.agg(F.count(F.lit(1)).alias("observed")).select(
            F.lit(suite).alias("suite"), F.lit(expected).cast("long").alias("expected"), "observed",
            (F.col("observed") == F.lit(expected)).alias("success"))
    return one(routes, CRAG_SUITE, expected_routes).unionByName(one(weather, WEATHER_SUITE, expected_weather))


def expect_not_null(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes = route_table(spark, source_dir, ws)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.count_if(_missing(routes, c)).alias(c) for c in ROUTE_NOT_NULL]
    one = routes.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("n").alias("element_count"),
                     F.col(c).alias("unexpected_count"),
                     F.try_divide(F.col(c) * 100.0, F.col("n")).alias("unexpected_percent"),
                     (F.col(c) == 0).alias("success")) for c in ROUTE_NOT_NULL]
    return one.select(F.inline(F.array(*rows)))


def expect_distinct_set(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes = route_table(spark, source_dir, ws)
    observed = (_unpivot(routes, ["country", "rocktype", "type"]).filter(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("observed_rows")))
    domains = domain_values(spark, source_dir)
    expected = (domains.select(
        F.when(F.col("domain") == ROCK_TYPE_DOMAIN, F.lit("rocktype"))
         .when(F.col("domain") == CLIMBING_TYPE_DOMAIN, F.lit("type")).alias("column_name"), "value")
        .filter(F.col("column_name").isNotNull())
        .unionByName(spark.range(1).select(F.lit("country").alias("column_name"),
                                            F.lit(EXPECTED_COUNTRY).alias("value")))
        .withColumn("in_expected", F.lit(True)))
    joined = observed.join(expected, ["column_name", "value"], "full_outer")
    return joined.select("column_name", "value", F.coalesce("in_expected", F.lit(False)).alias("in_expected"),
                         F.coalesce("observed_rows", F.lit(0)).cast("long").alias("observed_rows"))


def expect_between(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes, weather = _tables(spark, source_dir, ws)
    out = None
    for table_name, df in [("weather", weather), ("routes", routes)]:
        checks = [r for r in RANGES if r[0] == table_name]
        aggs = [F.count(F.lit(1)).alias("n")]
        for _, col, lo, hi in checks:
            value = F.when(~_missing(df, col), F.col(col).cast("double"))
            aggs += [F.count_if(_missing(df, col)).alias(f"{col}__nulls"),
                     F.count_if(value.isNotNull() & ~value.between(lo, hi)).alias(f"{col}__out"),
                     F.min(value).alias(f"{col}__min"), F.max(value).alias(f"{col}__max")]
        one = df.agg(*aggs)
        rows = []
        for _, col, lo, hi in checks:
            nulls_ok = F.lit(True) if table_name == "routes" else (F.col(f"{col}__nulls") == 0)
            rows.append(F.struct(
                F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), F.col("n").alias("element_count"),
                F.col(f"{col}__nulls").alias("null_count"), F.col(f"{col}__out").alias("out_of_range"),
                F.col(f"{col}__min").alias("min_value"), F.col(f"{col}__max").alias("max_value"),
                ((F.col(f"{col}__out") == 0) & nulls_ok).alias("success")))
        part = one.select(F.inline(F.array(*rows)))
        out = part if out is None else out.unionByName(part)
    return out


def expect_no_duplicate_rows(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Weather rows minus distinct weather rows (nulls equal to nulls)."""
    return duplicate_rows(weather_table(spark, source_dir, ws))


def duplicate_rows(weather: DataFrame) -> DataFrame:
    """Rows and repeated rows of hourly weather.

    Equal rows have the same coordinate and instant.  So whole rows are only
    compared on the days of coordinates that have fewer instants than rows.
    """
    parts = {"__latitude": F.col("latitude"), "__longitude": F.col("longitude"),
             "__day": utc_day(F.col("date")), "__past_hour": past_hour(F.col("date"))}
    counted = save(weather.withColumns(parts).groupBy(*parts).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.bit_count(F.bit_or(hour_bit(F.col("date")))), F.lit(0)).alias("instants")),
        "weather_days")
    repeated = counted.where("rows > instants")
    groups = counted.where("rows = instants").select(F.col("rows").alias("c"), F.col("rows").alias("distinct"))
    if not repeated.isEmpty():
        same = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in parts]
        unsure = weather.withColumns(parts).alias("a").join(repeated.alias("b"), same, "left_semi")
        groups = groups.unionByName(unsure.groupBy(*weather.columns).agg(
            F.count(F.lit(1)).alias("c"), F.lit(1).cast("long").alias("distinct")).select("c", "distinct"))
    return (groups.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("element_count"),
                       F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct_rows"))
            .select(F.col("element_count").cast("long"),
                    (F.col("element_count") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"))
            .withColumn("success", F.col("duplicate_rows") == 0))


def expect_contains_value(spark: SparkSession, source_dir: str, pairs: list[tuple[str, str]] | None = None,
                          ws: Workspace | None = None) -> DataFrame:
    pairs = pairs or KNOWN_VALUES
    routes = route_table(spark, source_dir, ws)
    one = routes.agg(*[F.count_if(F.col(c) == F.lit(v)).alias(f"p{i}") for i, (c, v) in enumerate(pairs)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("value"), F.col(f"p{i}").alias("matches"),
                     (F.col(f"p{i}") > 0).alias("success")) for i, (c, v) in enumerate(pairs)]
    return one.select(F.inline(F.array(*rows)))


def expect_constant(spark: SparkSession, source_dir: str, column: str = "country",
                    value: str = EXPECTED_COUNTRY, ws: Workspace | None = None) -> DataFrame:
    routes = route_table(spark, source_dir, ws)
    return routes.agg(F.count(F.lit(1)).alias("element_count"),
                      F.count_if(~F.col(column).eqNullSafe(F.lit(value))).alias("unexpected_count")).select(
        F.lit(column).alias("column_name"), F.lit(value).alias("value"), "element_count", "unexpected_count",
        (F.col("unexpected_count") == 0).alias("success"))


def expect_stage_reconciles(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _workspace(spark, source_dir, ws)
    maxima = (extract_locations(spark, source_dir, ws).select(F.lit("before").alias("stage"), "routes_count")
              .unionByName(route_table(spark, source_dir, ws).select(F.lit("after").alias("stage"), "routes_count")))
    both = maxima.agg(F.max(F.when(F.col("stage") == "before", F.col("routes_count"))).alias("before"),
                      F.max(F.when(F.col("stage") == "after", F.col("routes_count"))).alias("after"))
    flat_columns = len(FLAT_COLUMNS) - 3
    return both.select(F.inline(F.array(
        F.struct(F.lit("max_routes_count").alias("check_name"), F.col("before").cast("long").alias("before"),
                 F.col("after").cast("long").alias("after"),
                 F.coalesce(F.col("before") == F.col("after"), F.lit(False)).alias("success")),
        F.struct(F.lit("column_count").alias("check_name"), F.lit(flat_columns).cast("long").alias("before"),
                 F.lit(len(ROUTE_PUBLIC_COLUMNS)).cast("long").alias("after"),
                 F.lit(len(ROUTE_PUBLIC_COLUMNS) <= flat_columns).alias("success")))))


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------

def column_min_max(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes, weather = _tables(spark, source_dir, ws)
    out = None
    for table_name, df, cols in [
            ("routes", routes, ["latitude", "longitude", "routes_count"]),
            ("weather", weather, ["temperature_c", "relative_humidity_percentage",
                                  "precipitation_percentage", "latitude", "longitude"])]:
        aggs = []
        for c in cols:
            v = F.col(c).cast("double")
            aggs += [F.count(v).alias(f"{c}__n"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
        rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"{c}__n").alias("non_null"), F.col(f"{c}__min").alias("min_value"),
                         F.col(f"{c}__max").alias("max_value")) for c in cols]
        part = df.agg(*aggs).select(F.inline(F.array(*rows)))
        out = part if out is None else out.unionByName(part)
    return out


def null_counts(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes, weather = _tables(spark, source_dir, ws)
    out = None
    for table_name, df in [("routes", routes), ("weather", weather)]:
        aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(_missing(df, c)).alias(c) for c in df.columns]
        rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col("__n").alias("n_rows"), F.col(c).alias("null_count")) for c in df.columns]
        part = df.agg(*aggs).select(F.inline(F.array(*rows)))
        out = part if out is None else out.unionByName(part)
    return out


def value_counts(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes = route_table(spark, source_dir, ws)
    return (_unpivot(routes, ["country", "county", "rocktype", "type"])
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))


# --------------------------------------------------------------------------
# Closed domains
# --------------------------------------------------------------------------

def domain_pairs(spark, source_dir) -> DataFrame:
    """(column_name, value) for each closed domain value; 50 rows."""
    return (domain_values(spark, source_dir)
            .select(F.when(F.col("domain") == ROCK_TYPE_DOMAIN, F.lit("rocktype"))
                     .when(F.col("domain") == CLIMBING_TYPE_DOMAIN, F.lit("type")).alias("column_name"),
                    "value")
            .filter(F.col("column_name").isNotNull()))


def violations(routes: DataFrame, domain_pairs: DataFrame) -> DataFrame:
    """Cleaned rows whose rocktype or type is outside its domain (nulls pass)."""
    checked = routes.select("crag_id", "sector_pos", "route_pos", F.inline(F.array(
        F.struct(F.lit("rocktype").alias("column_name"), F.col("rocktype").alias("value")),
        F.struct(F.lit("type").alias("column_name"), F.col("type").alias("value")))))
    # The domain lists are a fixed, small table: broadcasting them is bounded.
    return (checked.filter(F.col("value").isNotNull())
            .join(F.broadcast(domain_pairs), ["column_name", "value"], "left_anti")
            .select("crag_id", "sector_pos", "route_pos", "column_name", "value"))


def enum_violations(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    return violations(clean_routes(spark, source_dir, ws), domain_pairs(spark, source_dir))


def domain_difference(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    observed = (_unpivot(clean_routes(spark, source_dir, ws), ["rocktype", "type"])
                .filter(F.col("value").isNotNull()).distinct().withColumn("observed", F.lit(True)))
    expected = domain_pairs(spark, source_dir).withColumn("expected", F.lit(True))
    joined = observed.join(expected, ["column_name", "value"], "full_outer")
    return (joined.filter(F.col("observed").isNull() | F.col("expected").isNull())
            .select("column_name", "value",
                    F.when(F.col("expected").isNull(), F.lit("unexpected")).otherwise(F.lit("missing"))
                    .alias("label")))


# --------------------------------------------------------------------------
# Coordinates
# --------------------------------------------------------------------------

def _ok_coordinates(spark, source_dir) -> DataFrame:
    return responses_table(spark, source_dir).filter(F.col("status") == 200)


def coordinate_left_join(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Each successfully forecast coordinate, flagged when a cleaned crag has it."""
    coords = _ok_coordinates(spark, source_dir).select("latitude", "longitude").distinct()
    crags = (clean_routes(spark, source_dir, ws).groupBy("latitude", "longitude")
             .agg(F.count_distinct("crag_id").alias("crags")))
    joined = coords.join(crags, ["latitude", "longitude"], "left")
    return joined.select("latitude", "longitude", F.col("crags").isNotNull().alias("matched"),
                         F.coalesce("crags", F.lit(0)).cast("long").alias("crags"))


def expect_coordinate_coverage(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Successfully forecast coordinates that no cleaned crag has (orphans)."""
    ok = (_ok_coordinates(spark, source_dir).groupBy("latitude", "longitude")
          .agg(F.count_distinct("response_id").alias("responses")))
    crags = clean_routes(spark, source_dir, ws).select("latitude", "longitude")
    return ok.join(crags, ["latitude", "longitude"], "left_anti")


def approx_distinct_coordinates(spark: SparkSession, source_dir: str, rsd: float = 0.01,
                                ws: Workspace | None = None) -> DataFrame:
    """Exact and HyperLogLog++ counts of distinct coordinates and join keys.

    With a relative standard deviation of 1 %, a 5 % error is a five-sigma
    event.
    """
    ws = _workspace(spark, source_dir, ws)
    sources = [
        ("routes", clean_routes(spark, source_dir, ws), "latitude", "longitude"),
        ("responses", _ok_coordinates(spark, source_dir), "latitude", "longitude"),
        ("keys", coordinate_key(spark, source_dir, ws), "lat_key", "lon_key"),
    ]
    out = None
    for name, df, a, b in sources:
        part = df.agg(F.count_distinct(a, b).alias("exact"),
                      F.approx_count_distinct(F.struct(a, b), rsd).alias("estimate")).select(
            F.lit(name).alias("source"), "exact", "estimate")
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------
# Suites
# --------------------------------------------------------------------------

def route_checks(routes: DataFrame, expected_rows: int = EXPECTED_ROUTE_ROWS,
                 copies: Column | None = None) -> list[C.Check]:
    """The checks of a route table with the columns of ``routes``.

    They may run over fewer rows than it has, if ``copies`` says how many each stands for.
    """
    checks = [C.column_count(routes, 12), C.row_count(expected_rows, copies),
              C.distinct_set("country", [EXPECTED_COUNTRY], copies)]
    checks += [C.not_null(routes, c, copies) for c in ROUTE_NOT_NULL]
    checks.append(C.column_set(routes, ROUTE_PUBLIC_COLUMNS))
    for column in ["routes_count", "sector_name", "crag_name", "county", "country", "route_name",
                   "difficulty_grade", "rocktype", "type", "longitude", "latitude"]:
        checks.append(C.column_type(routes, column, ROUTE_TYPES[column]))
    return checks


def weather_checks(weather: DataFrame, expected_rows: int = EXPECTED_WEATHER_ROWS) -> list[C.Check]:
    checks = [C.column_count(weather, 6), C.row_count(expected_rows), C.column_set(weather, WEATHER_COLUMNS)]
    for column in ["date", "temperature_c", "relative_humidity_percentage", "precipitation_percentage",
                   "longitude", "latitude"]:
        checks.append(C.column_type(weather, column, WEATHER_TYPES[column]))
    return checks


def route_suite(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes = route_table(spark, source_dir, ws)
    return C.run_checks(routes, CRAG_SUITE, route_checks(routes))


def weather_suite(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    weather = weather_table(spark, source_dir, ws)
    return C.run_checks(weather, WEATHER_SUITE, weather_checks(weather))


def summarize(results: DataFrame) -> DataFrame:
    return (results.groupBy("suite")
            .agg(F.count(F.lit(1)).cast("int").alias("evaluated"),
                 F.count_if("success").cast("int").alias("successful"))
            .select("suite", "evaluated", "successful",
                    (F.col("evaluated") - F.col("successful")).alias("unsuccessful"),
                    (F.col("successful") * 100.0 / F.col("evaluated")).alias("success_percent"),
                    (F.col("successful") == F.col("evaluated")).alias("success")))


def suite_summary(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _workspace(spark, source_dir, ws)
    return summarize(route_suite(spark, source_dir, ws).unionByName(weather_suite(spark, source_dir, ws)))


def fingerprints(routes: DataFrame, weather: DataFrame) -> DataFrame:
    def one(df, suite):
        return df.agg(F.count(F.lit(1)).alias("row_count"), fingerprint(df).alias("fingerprint")).select(
            F.lit(suite).alias("suite"), "row_count", "fingerprint")
    return one(routes, CRAG_SUITE).unionByName(one(weather, WEATHER_SUITE))


def dataset_fingerprint(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    routes, weather = _tables(spark, source_dir, ws)
    return fingerprints(routes, weather)


KEEP_NULLS = {"ignoreNullFields": "false"}


class ValidationFailed(RuntimeError):
    """A suite failed and the job was asked to stop the load."""


def validate(spark: SparkSession, routes: DataFrame, weather: DataFrame, report_dir: str,
             on_failure: str = "warn") -> DataFrame:
    """Run both suites over the given (written) tables and save the reports.

    One JSON report per suite holds its check rows, its summary and the table
    fingerprint.  With ``on_failure='fail'`` a failing suite raises
    ``ValidationFailed`` after the reports are written.
    """
    if on_failure not in ("warn", "fail"):
        raise ValueError("on_failure must be 'warn' or 'fail'")
    results = (C.run_checks(routes, CRAG_SUITE, route_checks(routes))
               .unionByName(C.run_checks(weather, WEATHER_SUITE, weather_checks(weather))))
    # 28 rows, read by the report, the gate and the caller: evaluate the suites
    # once, as a small table beside the reports.
    results.coalesce(1).write.mode("overwrite").parquet(f"{report_dir}/results")
    results = spark.read.parquet(f"{report_dir}/results")
    summary = summarize(results)
    prints = fingerprints(routes, weather)
    report = (results.groupBy("suite").agg(F.sort_array(F.collect_list(F.struct(*C.RESULT_COLUMNS[1:])))
                                           .alias("results"))
              .join(summary, "suite").join(prints, "suite"))
    (report.select("suite", F.to_json(F.struct(
        "suite", "success", F.struct("evaluated", "successful", "unsuccessful", "success_percent")
        .alias("statistics"), "results", F.struct("row_count", F.col("fingerprint").cast("string")
                                                  .alias("fingerprint")).alias("batch")), KEEP_NULLS)
        .alias("value"))
     .repartition(1, "suite").write.mode("overwrite").partitionBy("suite").text(f"{report_dir}/reports"))
    failed = summary.filter(~F.col("success")).select("suite").collect()
    out = results.orderBy("suite", "check_index")
    if failed and on_failure == "fail":
        raise ValidationFailed(f"suites failed: {[r['suite'] for r in failed]}")
    return out


def validate_datasets(spark: SparkSession, source_dir: str, on_failure: str = "warn",
                      ws: Workspace | None = None) -> DataFrame:
    """Validate the written route and weather snapshots with both suites."""
    ws = _workspace(spark, source_dir, ws)
    routes = route_table(spark, source_dir, ws)
    weather = weather_table(spark, source_dir, ws)
    return validate(spark, routes, weather, ws.path("reports", ws.run_id), on_failure)


REPORT_COLUMNS = ["suite", "check_index", "check_type", "column_name", "success", "observed", "element_count",
                  "unexpected_count", "unexpected_percent", "sample_crag_ids"]


def detailed_results(spark: SparkSession, routes: DataFrame, weather: DataFrame, folder: str,
                     samples: int = 20) -> DataFrame:
    """What every check of both suites has found, and the first crags with unexpected rows.

    ``routes`` are cleaned routes with their ``crag_id``.  All checked values belong to a
    crag, so its routes are first counted into one row; the checks and the samples
    both read these few rows, and the route table is read once.
    """
    values = ["country", *ROUTE_NOT_NULL]
    per_crag = f"{folder}/per_crag"
    routes.groupBy("crag_id", *values).agg(F.count(F.lit(1)).alias("copies")).write.mode("overwrite").parquet(per_crag)
    crags = spark.read.parquet(per_crag)
    checks = route_checks(routes.select(*ROUTE_PUBLIC_COLUMNS), copies=F.col("copies"))
    results = (C.run_checks(crags, CRAG_SUITE, checks, with_observed=True)
               .unionByName(C.run_checks(weather, WEATHER_SUITE, weather_checks(weather), with_observed=True)))
    by_row = [(i, check.failing) for i, check in enumerate(checks, 1) if check.failing is not None]
    failing = crags.select("crag_id", F.explode(F.array(
        *(F.when(fails, F.lit(i)) for i, fails in by_row))).alias("check_index")).where("check_index is not null")
    # The rank also limits what each task sends on, so no check gathers all its crags.
    first = Window.partitionBy("check_index").orderBy("crag_id")
    sampled = (failing.withColumn("rank", F.dense_rank().over(first)).where(F.col("rank") <= samples)
               .groupBy("check_index").agg(F.array_sort(F.collect_set("crag_id")).alias("found")))
    rows = crags.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"))
    counted = spark.createDataFrame([(CRAG_SUITE, i) for i, _ in by_row], "suite string, check_index int").join(
        F.broadcast(rows)).join(sampled, "check_index", "left").select(
        "suite", "check_index", F.col("rows").alias("element_count"),
        F.coalesce("found", F.array().cast("array<bigint>")).alias("sample_crag_ids"))
    return results.join(F.broadcast(counted), ["suite", "check_index"], "left").withColumn(
        "unexpected_percent", F.try_divide(F.col("unexpected_count") * 100.0, F.col("element_count"))).select(
        *REPORT_COLUMNS)


def validation_report(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Per check what was observed, how many rows failed, and which crags to look at.

    Also writes one JSON report per suite, beside those of earlier runs.
    """
    ws = _workspace(spark, source_dir, ws)
    folder = ws.path("reports", ws.run_id, "details")
    found = detailed_results(spark, clean_routes(spark, source_dir, ws), weather_table(spark, source_dir, ws), folder)
    found.coalesce(1).write.mode("overwrite").parquet(f"{folder}/results")
    found = spark.read.parquet(f"{folder}/results")   # one row per check
    checks = F.array_sort(F.collect_list(F.struct(*REPORT_COLUMNS[1:])))
    (found.groupBy("suite").agg(F.bool_and("success").alias("success"), checks.alias("results"))
     .select("suite", F.to_json(F.struct("suite", "success", "results"), KEEP_NULLS).alias("value"))
     .repartition(1, "suite").write.mode("overwrite").partitionBy("suite").text(f"{folder}/reports"))
    return found
