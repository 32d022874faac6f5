"""Climbing-weather questions over the cleaned forecasts.

The flagship question, "which locations have the best climbing weather each
day?", aggregates both sides before joining them: good hours per rounded
coordinate key and day on the weather side, route counts per crag on the
catalogue side.  Joining the aggregates avoids the 168-fold fan-out of the
route-by-hour fact table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cragcast.functions.coords import coordinate_key as key_of
from cragcast.functions.timecols import hour_bit, past_hour, utc_day
from cragcast.plans.catalogue import clean_routes
from cragcast.plans.forecasts import clean_forecasts
from cragcast.sources.snapshots import Workspace

# Default thresholds of a good climbing hour: dry, mild and not too humid.
GOOD_TEMP_MIN_C = 5.0
GOOD_TEMP_MAX_C = 25.0
GOOD_HUMIDITY_MAX = 80.0
GOOD_PRECIPITATION_MAX = 0.0

DEFAULT_TOP_K = 5
KEY = ["lat_key", "lon_key"]


def _workspace(spark, source_dir, ws):
    return ws if ws is not None else Workspace(spark, source_dir)


def is_good_hour(temp: Column | None = None, humidity: Column | None = None,
                 precipitation: Column | None = None) -> Column:
    """True for a dry hour between 5 and 25 degC with humidity at most 80 %.

    A null measure makes the hour not good (the result is never null).
    """
    temp = F.col("temperature_c") if temp is None else temp
    humidity = F.col("relative_humidity_percentage") if humidity is None else humidity
    precipitation = F.col("precipitation_percentage") if precipitation is None else precipitation
    good = ((precipitation == GOOD_PRECIPITATION_MAX)
            & temp.between(GOOD_TEMP_MIN_C, GOOD_TEMP_MAX_C)
            & (humidity <= GOOD_HUMIDITY_MAX))
    return F.coalesce(good, F.lit(False))


@dataclass(frozen=True)
class WeatherBounds:
    """What counts as good weather; every bound is included."""

    temp_min_c: float = GOOD_TEMP_MIN_C
    temp_max_c: float = GOOD_TEMP_MAX_C
    humidity_max: float = GOOD_HUMIDITY_MAX
    precipitation_max: float = GOOD_PRECIPITATION_MAX

    def fit(self) -> Column:
        """Whether a row lies within the bounds; a null measure does not."""
        return F.coalesce(F.col("temperature_c").between(self.temp_min_c, self.temp_max_c)
                          & (F.col("relative_humidity_percentage") <= self.humidity_max)
                          & (F.col("precipitation_percentage") <= self.precipitation_max), F.lit(False))


def good_hours_per_key(weather: DataFrame, good: Column | None = None) -> DataFrame:
    """Hours and good hours (``good``, or ``is_good_hour``) per rounded key and UTC day.

    Two coordinates sharing a key count an instant once, as good if any row there
    is good.  A day's instants are bits of one number, so no row per hour is shuffled.
    """
    bit = hour_bit(F.col("date"))
    instants = (weather
                .select(key_of(F.col("latitude")).alias("lat_key"), key_of(F.col("longitude")).alias("lon_key"),
                        utc_day(F.col("date")).alias("day"), past_hour(F.col("date")).alias("past_hour"),
                        bit.alias("hour"), F.when(is_good_hour() if good is None else good, bit).alias("good_hour"))
                .groupBy(*KEY, "day", "past_hour").agg(F.bit_or("hour").alias("hours"), F.bit_or("good_hour").alias("good_hours")))
    return instants.groupBy(*KEY, "day").agg(
        *(F.coalesce(F.sum(F.bit_count(name)), F.lit(0)).cast("int").alias(name) for name in ("hours", "good_hours")))


def crags_with_keys(routes: DataFrame) -> DataFrame:
    """One row per cleaned crag: name, county, coordinate key and route count.

    Name, county and coordinate are crag-level values, identical on all rows of
    a crag, so they are grouping keys (a hash aggregate) rather than ``first``.
    """
    crags = (routes.groupBy("crag_id", "crag_name", "county", "latitude", "longitude")
             .agg(F.count_if(F.col("route_pos").isNotNull()).alias("route_count")))
    return crags.withColumns({"lat_key": key_of(F.col("latitude")), "lon_key": key_of(F.col("longitude"))})


def rank_best(crags: DataFrame, good: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top ``k`` crags per day by good hours, then route count, then crag id."""
    candidates = crags.join(good.filter(F.col("good_hours") > 0), KEY)
    order = Window.partitionBy("day").orderBy(
        F.col("good_hours").desc(), F.col("route_count").desc(), F.col("crag_id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "crag_id", "crag_name", "county",
                         "good_hours", "route_count")


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------

def good_hours_by_coordinate_day(spark: SparkSession, source_dir: str,
                                 ws: Workspace | None = None) -> DataFrame:
    """Good climbing hours per rounded coordinate key and UTC day."""
    ws = _workspace(spark, source_dir, ws)
    return ws.stage("good_hours", lambda: good_hours_per_key(clean_forecasts(spark, source_dir, ws)))


def best_locations_by_day(spark: SparkSession, source_dir: str, k: int = DEFAULT_TOP_K,
                          ws: Workspace | None = None, bounds: WeatherBounds | None = None) -> DataFrame:
    """The ``k`` best crags of each day by hours of good climbing weather, or of weather within ``bounds``."""
    ws = _workspace(spark, source_dir, ws)
    good = (good_hours_by_coordinate_day(spark, source_dir, ws) if bounds is None
            else good_hours_per_key(clean_forecasts(spark, source_dir, ws), bounds.fit()))
    crags = crags_with_keys(clean_routes(spark, source_dir, ws))
    return rank_best(crags, good, k)


def daily_weather_summary(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Per exact coordinate and UTC day: temperature range and mean, total
    precipitation, peak humidity and good hours."""
    weather = clean_forecasts(spark, source_dir, ws)
    return (weather.groupBy("latitude", "longitude", utc_day(F.col("date")).alias("day"))
            .agg(F.count(F.lit(1)).cast("int").alias("hours"),
                 F.min("temperature_c").alias("min_temp_c"),
                 F.max("temperature_c").alias("max_temp_c"),
                 F.avg(F.col("temperature_c").cast("double")).alias("mean_temp_c"),
                 F.sum(F.col("precipitation_percentage").cast("double")).alias("total_precipitation"),
                 F.max("relative_humidity_percentage").alias("max_humidity"),
                 F.count_if(is_good_hour()).cast("int").alias("good_hours")))


def county_weather_outlook(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Per county and day: crags with forecasts, crags with good hours, and
    their total good hours."""
    ws = _workspace(spark, source_dir, ws)
    good = good_hours_by_coordinate_day(spark, source_dir, ws)
    crags = crags_with_keys(clean_routes(spark, source_dir, ws)).select("crag_id", "county", *KEY)
    # A crag has one key and a key one row per day: one joined row per crag and day.
    joined = crags.join(good, KEY)
    return (joined.groupBy("county", "day")
            .agg(F.count(F.lit(1)).alias("crags"),
                 F.count_if(F.col("good_hours") > 0).alias("crags_with_good_hours"),
                 F.sum(F.col("good_hours").cast("long")).alias("good_hours")))


def approx_temperature_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000,
                                 ws: Workspace | None = None) -> DataFrame:
    """Daily median and 90th percentile of temperature over all coordinates.

    ``percentile_approx`` keeps a bounded summary per day and returns actual
    values whose rank is within ``n / accuracy`` of the exact rank.
    """
    weather = clean_forecasts(spark, source_dir, ws)
    q = F.percentile_approx("temperature_c", [0.5, 0.9], accuracy)
    return (weather.groupBy(utc_day(F.col("date")).alias("day"))
            .agg(F.count("temperature_c").alias("n"), q.alias("q"))
            .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def forecast_coverage_by_county(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Per county: cleaned crags, those whose exact coordinate has hourly
    weather, and the covered share - where the forecast fetch left gaps."""
    ws = _workspace(spark, source_dir, ws)
    crags = clean_routes(spark, source_dir, ws).select("crag_id", "county", "latitude", "longitude").distinct()
    covered = clean_forecasts(spark, source_dir, ws).select("latitude", "longitude").distinct() \
        .withColumn("covered", F.lit(True))
    joined = crags.join(covered, ["latitude", "longitude"], "left")
    return (joined.groupBy("county")
            .agg(F.count(F.lit(1)).alias("crags"), F.count_if(F.col("covered").isNotNull()).alias("crags_with_weather"))
            .withColumn("covered_share", F.col("crags_with_weather") / F.col("crags")))
