"""Good hours per key and day, counted without a shuffled row per hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cragcast.plans.weather import good_hours_per_key

SCHEMA = ("latitude double, longitude double, date timestamp, temperature_c float, "
          "relative_humidity_percentage float, precipitation_percentage float")


def test_instants_count_once_per_key_and_day(spark):
    start = dt.datetime(1969, 12, 31, 22, tzinfo=dt.timezone.utc)
    # Every quarter of an hour over two days; the second coordinate shares the first one's key, and only it is warm.
    rows = [(lat, 1.0, start + i * dt.timedelta(minutes=15), temp, 50.0, 0.0)
            for lat, temp, n in [(50.0, 0.0, 16), (50.000001, 10.0, 10)] for i in range(n)]
    found = {r["day"]: (r["hours"], r["good_hours"]) for r in good_hours_per_key(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {dt.date(1969, 12, 31): (8, 8), dt.date(1970, 1, 1): (8, 2)}


def test_hours_of_a_day_are_shuffled_as_one_row(spark, scratch):
    hour = F.timestamp_seconds(F.col("id") % 240 * 3600)
    spark.range(0, 2400, 1, 1).select(
        (F.floor(F.col("id") / 240) + 40).cast("double").alias("latitude"), F.lit(1.0).alias("longitude"), hour.alias("date"),
        *(F.lit(value).cast("float").alias(name) for name, value in [
            ("temperature_c", 10), ("relative_humidity_percentage", 50), ("precipitation_percentage", 0)])).write.parquet(f"{scratch}/w")
    found = good_hours_per_key(spark.read.parquet(f"{scratch}/w"))
    assert found.count() == 100 and found.where("good_hours = 24").count() == 100
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "date" not in "".join(line for line in plan.splitlines() if "hashpartitioning" in line)
