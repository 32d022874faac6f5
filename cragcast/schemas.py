"""Explicit schemas for every table boundary, and the published column lists."""

from __future__ import annotations

from pyspark.sql import types as T

ROUTE_ELEMENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("difficulty", T.StringType()),
    T.StructField("stars", T.StringType()),
])

SECTOR_ELEMENT = T.StructType([
    T.StructField("sector_name", T.StringType()),
    T.StructField("routes", T.ArrayType(ROUTE_ELEMENT)),
])

SECTORS = T.ArrayType(SECTOR_ELEMENT)

# Scalar fields of a crag record, in catalogue order.
CRAG_SCALARS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("rocktype", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("is_hill", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("routes_count", T.LongType()),
])

# One scraped crag record (table ``crags``).
CRAGS = T.StructType(
    CRAG_SCALARS.fields
    + [T.StructField("routes", T.StructType([T.StructField("sectors", SECTORS)])),
       T.StructField("scraped_at", T.TimestampType())])

CATALOGUE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

FORECAST_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("grid_latitude", T.FloatType()),
    T.StructField("grid_longitude", T.FloatType()),
    T.StructField("elevation_m", T.FloatType()),
    T.StructField("time_start", T.LongType()),
    T.StructField("time_end", T.LongType()),
    T.StructField("interval_s", T.IntegerType()),
    T.StructField("temperature_2m", T.ArrayType(T.FloatType())),
    T.StructField("relative_humidity_2m", T.ArrayType(T.FloatType())),
    T.StructField("precipitation", T.ArrayType(T.FloatType())),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("stored_at", T.TimestampType()),
])

TRIP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_ref", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("start_at", T.TimestampType()),
    T.StructField("end_at", T.TimestampType()),
    T.StructField("county", T.StringType()),
    T.StructField("climbing_types", T.ArrayType(T.StringType())),
    T.StructField("rock_types", T.ArrayType(T.StringType())),
    T.StructField("grades", T.ArrayType(T.StringType())),
    T.StructField("temp_min_c", T.FloatType()),
    T.StructField("temp_max_c", T.FloatType()),
    T.StructField("humidity_max_pct", T.FloatType()),
    T.StructField("precipitation_max_mm", T.FloatType()),
    T.StructField("top_k", T.IntegerType()),
])

VALUE_DOMAINS = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

GRADE_BANDS = T.StructType([
    T.StructField("grade", T.StringType()),
    T.StructField("band", T.StringType()),
])

TABLE_SCHEMAS = {
    "crags": CRAGS,
    "catalogue_files": CATALOGUE_FILES,
    "forecast_responses": FORECAST_RESPONSES,
    "trip_requests": TRIP_REQUESTS,
    "value_domains": VALUE_DOMAINS,
    "grade_bands": GRADE_BANDS,
}

# Columns of the cleaned route table, keys first.
ROUTE_KEYS = ["crag_id", "sector_pos", "route_pos"]
ROUTE_PUBLIC_COLUMNS = [
    "sector_name", "crag_name", "county", "country", "rocktype", "latitude", "longitude",
    "routes_count", "route_name", "type", "difficulty_grade", "safety_grade",
]
CLEAN_ROUTE_COLUMNS = ROUTE_KEYS + ROUTE_PUBLIC_COLUMNS

# Cleaned weather table (warehouse names of the three measures).
WEATHER_COLUMNS = [
    "date", "temperature_c", "relative_humidity_percentage", "precipitation_percentage",
    "latitude", "longitude",
]
MEASURE_RENAMES = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "relative_humidity_percentage",
    "precipitation": "precipitation_percentage",
}

# Warehouse tables, in published column order.
DIM_ROUTES = "dimRoutes"
DIM_WEATHER = "dimHourlyWeatherInfo"
FACT_TABLE = "fact_hourlyrouteweather"

DIM_ROUTES_SCHEMA = T.StructType([
    T.StructField("route_id", T.IntegerType()),
    T.StructField("route_name", T.StringType()),
    T.StructField("climbing_type", T.StringType()),
    T.StructField("safety_grade", T.StringType()),
    T.StructField("climbing_grade", T.StringType()),
    T.StructField("sector_name", T.StringType()),
    T.StructField("rocktype", T.StringType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("route_count", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("county", T.StringType()),
])

DIM_WEATHER_SCHEMA = T.StructType([
    T.StructField("weather_id", T.IntegerType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("precipitation_percentage", T.IntegerType()),
    T.StructField("temperature_c", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("relative_humidity_percentage", T.IntegerType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("route_id", T.IntegerType()),
    T.StructField("weather_id", T.IntegerType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("relative_humidity_percentage", T.IntegerType()),
    T.StructField("temperature_c", T.FloatType()),
    T.StructField("precipitation_percentage", T.IntegerType()),
])

# Names of the two closed domains in ``value_domains``.
ROCK_TYPE_DOMAIN = "rock_type"
CLIMBING_TYPE_DOMAIN = "climbing_type"
