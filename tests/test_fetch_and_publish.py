"""Forecast fetch with an in-process service, and all-or-nothing publishing."""

from __future__ import annotations

import json

import pytest

from cragcast.sources.forecast_service import Pacer, fetch_forecasts, fetch_one
from cragcast.sources.published import PublishConflict, PublishedGroup


class FlakyService:
    """Made-up forecast service: fails a coordinate's first calls, never answers one."""

    def __init__(self, failures: int):
        self.failures = failures
        self.calls: dict = {}

    def __call__(self, url, params):
        key = (params["latitude"], params["longitude"])
        self.calls[key] = self.calls.get(key, 0) + 1
        if key[0] < 0:
            return 503, "unavailable"
        if self.calls[key] <= self.failures:
            return 429, "slow down"
        body = {"latitude": key[0], "longitude": key[1], "elevation": 10.0,
                "hourly": {"time": [0, 3600, 7200], "temperature_2m": [1.0, None, 3.0],
                           "relative_humidity_2m": [50.0, 60.0, 70.0], "precipitation": [0.0, 0.0, 0.1]}}
        return 200, json.dumps(body)


def test_fetch_one_retries_then_succeeds():
    sleeps = []
    row = fetch_one(FlakyService(2), "u", 53.0, -1.0, Pacer(0), max_retries=5, backoff=0.2, sleep=sleeps.append)
    assert row["status"] == 200 and row["attempts"] == 3
    assert sleeps == [0.2, 0.4]
    assert row["time_end"] == 3 * 3600 and row["temperature_2m"][0] == 1.0


def test_fetch_one_gives_up_after_max_retries():
    row = fetch_one(FlakyService(0), "u", -53.0, -1.0, Pacer(0), max_retries=5, backoff=0.0, sleep=lambda s: None)
    assert row["status"] == 503 and row["attempts"] == 6 and row["error"] == "unavailable"


def test_pacer_spaces_requests():
    now = [0.0]
    waits = []

    def sleep(s):
        waits.append(round(s, 6))
        now[0] += s
    pacer = Pacer(2.0, clock=lambda: now[0], sleep=sleep)
    for _ in range(3):
        pacer.wait()
    assert waits == [0.5, 0.5]


def test_fetch_job_keeps_every_coordinate(spark):
    coords = spark.createDataFrame([(53.0, -1.0), (54.0, -2.0), (-1.0, 1.0)], "latitude double, longitude double")
    rows = {r["latitude"]: r for r in fetch_forecasts(coords, transport=FlakyService(1), partitions=2,
                                                      rate_per_second=1000, backoff=0.0).collect()}
    assert rows[53.0]["status"] == 200 and rows[53.0]["attempts"] == 2
    assert rows[-1.0]["status"] == 503
    assert len({r["response_id"] for r in rows.values()}) == 3


def test_failed_publish_leaves_previous_version(spark, tmp_path):
    group = PublishedGroup(spark, str(tmp_path / "wh"))
    group.write({"t": spark.range(3)})
    assert group.read("t").count() == 3

    def refuse(tables):
        raise RuntimeError("check failed")
    with pytest.raises(RuntimeError):
        group.write({"t": spark.range(10)}, before_publish=refuse)
    assert group.read("t").count() == 3 and group.version() == 1
    group.write({"t": spark.range(5)})
    assert group.read("t").count() == 5 and group.version() == 2


def test_publish_stopped_before_the_manifest_keeps_every_version_readable(spark, tmp_path, monkeypatch):
    group = PublishedGroup(spark, str(tmp_path / "wh"))
    group.write({"t": spark.range(3)})

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr("cragcast.sources.storage.write_text_atomically", stop)
        with pytest.raises(KeyboardInterrupt):
            group.write({"t": spark.range(10)})
    again = PublishedGroup(spark, str(tmp_path / "wh"))
    assert again.read("t").count() == 3 and again.version() == 1
    again.write({"t": spark.range(4)})
    assert again.read("t").count() == 4


def test_overlapping_loads_do_not_mix_and_old_results_stay_readable(spark, tmp_path):
    group = PublishedGroup(spark, str(tmp_path / "wh"))
    first = group.write({"a": spark.range(1), "b": spark.range(1)})

    def other_load(_):
        PublishedGroup(spark, group.root).write({"a": spark.range(7), "b": spark.range(7)})
    group.write({"a": spark.range(100), "b": spark.range(100)}, before_publish=other_load)
    assert [group.read(name).count() for name in "ab"] == [100, 100] and group.version() == 3
    group.write({"a": spark.range(2), "b": spark.range(2)})
    assert first["a"].count() == 1 and group.read("b", version=2).count() == 7


def test_a_merge_fails_if_its_base_was_replaced(spark, tmp_path):
    group = PublishedGroup(spark, str(tmp_path / "wh"))
    base = group.version()
    group.write({"t": spark.range(3)})
    with pytest.raises(PublishConflict):
        group.write({"t": spark.range(9)}, based_on=base)
    parts = spark.range(10).selectExpr("id", "id % 2 as half")
    with pytest.raises(PublishConflict):
        group.replace_parts("t", parts, "half", based_on=base)
    assert group.read("t").count() == 3


def test_parts_are_replaced_one_by_one(spark, tmp_path):
    group = PublishedGroup(spark, str(tmp_path / "wh"))
    parts = spark.range(10).selectExpr("id", "id % 2 as half")
    assert group.replace_parts("t", parts, "half", group.version()).count() == 10
    before = group.folders("t")
    assert group.replace_parts("t", parts.where("id = 1"), "half", group.version()).columns == ["id"]
    assert sorted(r["id"] for r in group.read("t").collect()) == [0, 1, 2, 4, 6, 8]
    assert group.folders("t")["0"] == before["0"] and group.read("t", parts=["1"]).count() == 1
