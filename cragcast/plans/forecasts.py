"""Forecast jobs: which coordinates to request, and stored responses to hours.

Forecast responses arrive as one row per request, with three parallel value
arrays over a regular hourly axis.  The jobs pick usable responses, keep the
latest one per coordinate, and unpack the arrays with ``posexplode`` - a narrow
operation that never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragcast.functions.coords import coordinate_key as key_of
from cragcast.functions.coords import nan_to_null
from cragcast.functions.timecols import utc_day
from cragcast.operators.dedupe import latest_per_key, latest_stored_rows
from cragcast.operators.dense_keys import with_dense_key
from cragcast.plans.catalogue import clean_routes
from cragcast.schemas import MEASURE_RENAMES, WEATHER_COLUMNS
from cragcast.sources.snapshots import Workspace
from cragcast.sources.tables import read_table

ARRAYS = ["temperature_2m", "relative_humidity_2m", "precipitation"]
HOURLY_COLUMNS = ["date", "temperature_2m", "relative_humidity_2m", "precipitation", "latitude", "longitude"]
COORD = ["latitude", "longitude"]
# Responses that one task unpacks and merges: about 1.7 million hours of weekly forecasts.
RESPONSES_PER_TASK = 10_000

# Cache lifetime of a successful response, in seconds.
DEFAULT_TTL_S = 3600
DEFAULT_AS_OF = dt.datetime(2026, 3, 14, 1, 0, 0, tzinfo=dt.timezone.utc)
# Share of status-200 responses allowed to have arrays that do not fit their axis.
DEFAULT_MAX_REJECT_SHARE = 0.2


class TooManyRejects(RuntimeError):
    """More forecast responses were unusable than the configured threshold."""


def _workspace(spark, source_dir, ws):
    return ws if ws is not None else Workspace(spark, source_dir)


# --------------------------------------------------------------------------
# Pure transformations
# --------------------------------------------------------------------------

def expected_steps() -> Column:
    """Number of steps of the response's axis; null unless it is whole."""
    interval = F.col("interval_s")
    length = F.col("time_end") - F.col("time_start")
    return F.when((interval > 0) & (F.try_mod(length, interval) == 0), F.floor(length / interval)).cast("long")


def usable() -> Column:
    """Status 200, a positive step, and three arrays as long as the axis."""
    steps = expected_steps()
    ok = (F.col("status") == 200) & steps.isNotNull()
    for name in ARRAYS:
        ok = ok & F.col(name).isNotNull() & (F.size(F.col(name)).cast("long") == steps)
    return F.coalesce(ok, F.lit(False))


def plan(routes: DataFrame) -> DataFrame:
    """Distinct exact coordinates of cleaned routes, numbered by first crag.

    The aggregate is partial before the shuffle, so a coordinate shared by a
    third of all routes sends one row per map task.  ``seq`` comes from the
    distributed dense-key operator, not a global window.
    """
    pairs = routes.groupBy(*COORD).agg(
        F.min("crag_id").alias("first_crag_id"),
        F.count_distinct("crag_id").cast("int").alias("crag_count"),
        F.count(F.lit(1)).alias("route_rows"))
    # The coordinate only decides among places of crags without an id.
    numbered = with_dense_key(pairs, [F.col("first_crag_id").asc_nulls_last(), *map(F.col, COORD)], "seq")
    return numbered.select(*COORD, "first_crag_id", "seq", "crag_count", "route_rows")


def with_coordinate_key(df: DataFrame) -> DataFrame:
    return df.withColumns({"lat_key": key_of(F.col("latitude")), "lon_key": key_of(F.col("longitude"))})


def latest_first() -> list[Column]:
    return [F.col("fetched_at").desc(), F.col("response_id").desc()]


def latest_usable(responses: DataFrame, coordinates: DataFrame | None = None) -> DataFrame:
    """Latest usable response per exact coordinate (fetched_at, then response_id).

    With ``coordinates`` only those pairs are kept.  ``responses`` must be read
    from Parquet files: the value arrays stay there until they are unpacked.
    """
    return latest_stored_rows(responses.filter(usable()), COORD, ["fetched_at", "response_id"], coordinates)


def unpack(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per array position: the instant and the three values.

    NaN values become null.  Positions come from ``posexplode``; the three
    arrays are zipped so each row reads its values at one position.
    """
    keep = keep or []
    zipped = F.arrays_zip(*[F.col(n) for n in ARRAYS])
    exploded = responses.select(*COORD, *keep, "time_start", "interval_s",
                                F.posexplode(zipped).alias("pos", "v"))
    date = F.timestamp_seconds(F.col("time_start") + F.col("pos").cast("long") * F.col("interval_s"))
    return exploded.select(
        date.alias("date"),
        *[nan_to_null(F.col(f"v.{n}")).alias(n) for n in ARRAYS],
        *COORD, *keep)


def hours(responses: DataFrame, coordinates: DataFrame) -> DataFrame:
    return unpack(latest_usable(responses, coordinates)).select(*HOURLY_COLUMNS)


def length_rejects(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose arrays do not fit their time axis."""
    bad = responses.filter((F.col("status") == 200) & ~usable())
    out = bad.select(
        "response_id", *COORD, expected_steps().alias("expected_hours"),
        *[F.when(F.col(a).isNotNull(), F.size(a)).alias(n) for a, n in
          [("temperature_2m", "temperature_len"), ("relative_humidity_2m", "humidity_len"),
           ("precipitation", "precipitation_len")]])
    # Copies of a response are identical; keep one of each.
    return out.dropDuplicates(["response_id"])


def rename_measures(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(MEASURE_RENAMES).select(*WEATHER_COLUMNS)


# --------------------------------------------------------------------------
# Jobs over a source folder
# --------------------------------------------------------------------------

def responses_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "forecast_responses")


def fetch_plan(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Distinct exact coordinates of cleaned routes, numbered 1..N by the
    smallest crag id at each, with crag and route counts."""
    ws = _workspace(spark, source_dir, ws)
    return ws.stage("planned", lambda: plan(clean_routes(spark, source_dir, ws)))


def first_n_coordinates(spark: SparkSession, source_dir: str, n: int = 50,
                        ws: Workspace | None = None) -> DataFrame:
    """The first ``n`` planned coordinates (a debugging cap on requests)."""
    return fetch_plan(spark, source_dir, ws).filter(F.col("seq") <= n).select(*COORD, "seq")


def coordinate_key(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Rounded integer join key of each planned coordinate."""
    return with_coordinate_key(fetch_plan(spark, source_dir, ws).select(*COORD))


def coordinate_key_collisions(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Keys shared by two or more exact coordinates (they multiply fact rows)."""
    planned = with_coordinate_key(fetch_plan(spark, source_dir, ws))
    return (planned.groupBy("lat_key", "lon_key")
            .agg(F.count(F.lit(1)).cast("int").alias("coordinates"), F.min("seq").alias("min_seq"))
            .filter(F.col("coordinates") >= 2))


def response_cache_ttl(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       ttl_s: int = DEFAULT_TTL_S, ws: Workspace | None = None) -> DataFrame:
    """Planned coordinates that still need a request at ``as_of``.

    A coordinate is served from cache if a status-200 response for exactly that
    pair was fetched within ``(as_of - ttl_s, as_of]``.  ``last_ok_at`` is the
    latest successful fetch at or before ``as_of``.
    """
    planned = fetch_plan(spark, source_dir, ws).select(*COORD, "seq")
    as_of_lit = F.lit(as_of).cast("timestamp")
    ok = (responses_table(spark, source_dir)
          .filter((F.col("status") == 200) & (F.col("fetched_at") <= as_of_lit))
          .groupBy(*COORD).agg(F.max("fetched_at").alias("last_ok_at")))
    fresh_after = as_of_lit - F.make_dt_interval(secs=F.lit(ttl_s))
    joined = planned.join(ok, COORD, "left")
    return (joined.filter(F.col("last_ok_at").isNull() | (F.col("last_ok_at") <= fresh_after))
            .select(*COORD, "seq", "last_ok_at"))


def forecast_length_rejects(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Status-200 responses whose arrays do not match their time axis."""
    ws = _workspace(spark, source_dir, ws)
    return ws.stage("forecast_rejects", lambda: length_rejects(responses_table(spark, source_dir)))


def check_reject_share(spark: SparkSession, source_dir: str, rejected: DataFrame,
                       max_share: float = DEFAULT_MAX_REJECT_SHARE) -> None:
    """Fail the forecast stage when too many successful responses are unusable."""
    ok = (responses_table(spark, source_dir).filter(F.col("status") == 200)
          .agg(F.count_distinct("response_id").alias("n")).first()["n"])
    bad = rejected.count()
    if ok and bad / ok > max_share:
        raise TooManyRejects(f"{bad} of {ok} successful responses do not fit their time axis")


def hourly_forecasts(spark: SparkSession, source_dir: str, ws: Workspace | None = None,
                     max_reject_share: float = DEFAULT_MAX_REJECT_SHARE) -> DataFrame:
    """One row per planned coordinate and hour, from its latest usable response.

    Responses with mismatched arrays go to the ``forecast_rejects`` snapshot;
    the stage fails when their share exceeds ``max_reject_share``.
    """
    ws = _workspace(spark, source_dir, ws)
    if not ws.has_stage("weather"):
        rejected = forecast_length_rejects(spark, source_dir, ws)
        check_reject_share(spark, source_dir, rejected, max_reject_share)
    return ws.stage("weather", lambda: hours(responses_table(spark, source_dir),
                                             fetch_plan(spark, source_dir, ws)))


def clean_forecasts(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Hourly forecasts with the warehouse names of the three measures.

    ``precipitation_percentage`` keeps the name of the warehouse column but
    still holds the hourly amount in millimetres.
    """
    ws = _workspace(spark, source_dir, ws)
    return ws.stage("cleaned_weather", lambda: rename_measures(hourly_forecasts(spark, source_dir, ws)))


def forecast_page(spark: SparkSession, source_dir: str, after: int = 0, size: int = 50,
                  ws: Workspace | None = None) -> DataFrame:
    """Cleaned weather of the planned coordinates with ``after < seq <= after + size``.

    Only the page's own responses are ranked and unpacked.
    """
    ws = _workspace(spark, source_dir, ws)
    page = fetch_plan(spark, source_dir, ws).filter(
        (F.col("seq") > after) & (F.col("seq") <= after + size)).select(*COORD, "seq")
    page = F.broadcast(page)   # at most ``size`` rows
    weather = rename_measures(hours(responses_table(spark, source_dir), page))
    return (weather.join(page, COORD)
            .select("seq", *COORD, "date", "temperature_c", "relative_humidity_percentage",
                    "precipitation_percentage"))


def fetch_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored responses per HTTP status: responses, coordinates, attempts, late.

    A response stored twice counts once.  Late means stored more than a day
    after it was fetched.
    """
    per_response = (responses_table(spark, source_dir)
                    .groupBy("response_id")
                    .agg(F.first("status").alias("status"), F.first("latitude").alias("latitude"),
                         F.first("longitude").alias("longitude"), F.first("attempts").alias("attempts"),
                         F.first(_is_late()).alias("late")))
    return per_response.groupBy("status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("latitude", "longitude").alias("coordinates"),
        F.sum(F.col("attempts").cast("long")).alias("attempts"),
        F.count_if(F.col("late")).alias("late"))


def _is_late() -> Column:
    return (F.unix_micros("stored_at") - F.unix_micros("fetched_at")) > F.lit(86_400 * 1_000_000)


def merge_latest(current: DataFrame | None, responses: DataFrame) -> DataFrame:
    """Per (coordinate, hour), the value of the latest fetched usable response.

    ``current`` is a previous result of this function (or ``None``); merging
    is associative and idempotent because the winner is a pure maximum of
    ``(fetched_at, response_id)``.
    """
    hourly = latest_hours(responses).drop("day")
    return hourly if current is None else latest_per_key(
        current.unionByName(hourly), [*COORD, "date"], latest_first(), null_keys="drop")


def latest_hours(responses: DataFrame) -> DataFrame:
    """The hours of ``merge_latest`` with their UTC ``day``, in tasks sorted by day and coordinate.

    Responses are gathered by coordinate before they are unpacked, so what
    moves is their arrays and not a row per hour.  The number of tasks follows
    that of the responses, which bounds the hours that a task has to sort.
    """
    # As text, a coordinate is a key that needs no further shuffle; -0.0 + 0.0 is 0.0.
    place = F.concat(*(F.concat((F.col(c) + F.lit(0.0)).cast("string"), F.lit(" ")) for c in COORD))
    tasks = responses.count() // RESPONSES_PER_TASK + 1
    gathered = responses.filter(usable()).withColumn("place", place).repartition(tasks, "place")
    hourly = unpack(gathered, keep=["fetched_at", "response_id", "place"]).withColumn("day", utc_day(F.col("date")))
    latest = latest_per_key(hourly, ["day", "place", "date"], latest_first(), null_keys="drop")
    return rename_measures_keep(latest, "day")


def touched_days(responses: DataFrame) -> DataFrame:
    """The UTC days (``day``) that have an hour in a usable response, from the time axes alone."""
    start, step = F.col("time_start"), F.col("interval_s")
    days = F.transform(F.sequence(F.lit(0).cast("long"), expected_steps() - 1),
                       lambda at: utc_day(F.timestamp_seconds(start + at * step)))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (responses.filter(usable() & placed & (expected_steps() > 0))
            .select(F.explode(F.array_distinct(days)).alias("day")).distinct())


def rename_measures_keep(df: DataFrame, *also: str) -> DataFrame:
    return df.withColumnsRenamed(MEASURE_RENAMES).select(
        *COORD, "date", "temperature_c", "relative_humidity_percentage", "precipitation_percentage",
        "response_id", "fetched_at", *also)


UPSERT_COLUMNS = [*COORD, "date", "temperature_c", "relative_humidity_percentage",
                  "precipitation_percentage", "response_id"]
