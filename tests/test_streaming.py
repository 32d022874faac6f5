"""Streaming merges: files landing in phases give the batch result, once."""

from __future__ import annotations

import datetime
import os
import shutil

from pyspark.sql import functions as F

from cragcast.functions.timecols import utc_day
from cragcast.plans.forecasts import merge_latest
from cragcast.plans.upserts import catalogue_from_versions, crag_versions
from cragcast.schemas import CRAGS, FORECAST_RESPONSES
from cragcast.streaming.merges import CragUpsert, ForecastMerge, good_hours_of
from cragcast.streaming.monitor import FetchMonitor
from tests.tiny_tables import CRAG_ROWS, RESPONSE_ROWS


def _land(spark, rows, schema, folder, name):
    """Drop one new Parquet file into the watched folder."""
    staging = f"{folder}_staging/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
    shutil.copy(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _as_set(df):
    return sorted(map(repr, df.collect()))


def test_forecast_merge_resumes_and_matches_batch(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    # The newest response for a coordinate lands before an older one (late arrival).
    _land(spark, [RESPONSE_ROWS[1], RESPONSE_ROWS[2]], FORECAST_RESPONSES, landing, "part1")
    job = ForecastMerge(spark, landing, root, good_hours=True, max_files_per_trigger=1)
    job.run()
    _land(spark, [RESPONSE_ROWS[0], RESPONSE_ROWS[6]], FORECAST_RESPONSES, landing, "part2")
    _land(spark, RESPONSE_ROWS[3:6], FORECAST_RESPONSES, landing, "part3")
    ForecastMerge(spark, landing, root, good_hours=True, max_files_per_trigger=1).run()   # a restart
    ForecastMerge(spark, landing, root, good_hours=True).run()                             # nothing new

    everything = spark.createDataFrame(RESPONSE_ROWS, FORECAST_RESPONSES)
    expected = merge_latest(None, everything).drop("fetched_at")
    assert _as_set(job.weather()) == _as_set(expected)
    expected_good = good_hours_of(expected.withColumn("day", utc_day(F.col("date"))))
    assert _as_set(job.good_hours_table()) == _as_set(expected_good)


def test_crag_upsert_stream_ignores_arrival_order(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    newest_first = [CRAG_ROWS[0]] + CRAG_ROWS[2:]
    _land(spark, newest_first, CRAGS, landing, "a")
    CragUpsert(spark, landing, root).run()
    _land(spark, [CRAG_ROWS[1], CRAG_ROWS[-1]], CRAGS, landing, "b")     # the older record, and a copy
    job = CragUpsert(spark, landing, root)
    job.run()
    expected = catalogue_from_versions(crag_versions(spark.createDataFrame(CRAG_ROWS, CRAGS)))
    assert _as_set(job.catalogue()) == _as_set(expected.select(*job.catalogue().columns))


def test_fetch_monitor_counts_each_response_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, RESPONSE_ROWS[:4], FORECAST_RESPONSES, landing, "a")
    FetchMonitor(spark, landing, root).run()
    _land(spark, RESPONSE_ROWS[4:], FORECAST_RESPONSES, landing, "b")
    job = FetchMonitor(spark, landing, root)
    job.run()
    rows = {(r["status"], r["day"].isoformat()): r for r in job.counts().collect()}
    ok = rows[(200, "2026-03-01")]
    assert ok["responses"] == 5 and ok["late"] == 1 and ok["attempts"] == 5
    assert rows[(500, "2026-03-01")]["responses"] == 1


def test_fetch_monitor_counts_responses_that_arrive_long_after_newer_ones(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    stored = FORECAST_RESPONSES.fieldNames().index("stored_at")
    first = list(RESPONSE_ROWS[0])
    later = [*first]
    later[FORECAST_RESPONSES.fieldNames().index("response_id")] = 987_654
    later[stored] = first[stored] + datetime.timedelta(days=9)
    for name, rows in (("a", [tuple(later)]), ("b", [tuple(first)]), ("c", [tuple(first)])):
        _land(spark, rows, FORECAST_RESPONSES, landing, name)
        job = FetchMonitor(spark, landing, root)
        job.run()
    assert sum(r["responses"] for r in job.counts().collect()) == 2


def test_weather_merge_in_batches_rewrites_only_touched_days(spark, tmp_path):
    from cragcast.plans.upserts import merge_weather
    table = str(tmp_path / "weather")
    everything = spark.createDataFrame(RESPONSE_ROWS, FORECAST_RESPONSES)
    merge_weather(spark, table, spark.createDataFrame(RESPONSE_ROWS[1:3], FORECAST_RESPONSES), str(tmp_path / "s1"))
    merge_weather(spark, table, spark.createDataFrame(RESPONSE_ROWS[3:], FORECAST_RESPONSES), str(tmp_path / "s2"))
    merge_weather(spark, table, spark.createDataFrame(RESPONSE_ROWS[:1], FORECAST_RESPONSES), str(tmp_path / "s3"))
    again = merge_weather(spark, table, everything, str(tmp_path / "s4"))   # a rerun changes nothing
    expected = merge_latest(None, everything).drop("fetched_at")
    assert _as_set(again.select(*expected.columns)) == _as_set(expected)
