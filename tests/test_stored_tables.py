"""Checks of what is really stored: schemas, keys, and the current snapshot."""

from __future__ import annotations

import pytest

from cragcast.plans import quality, refresh
from cragcast.sources.snapshots import Workspace
from tests.tiny_tables import write_tiny_tables


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_tiny_tables(spark, str(tmp_path_factory.mktemp("tables")))


def failures(result):
    return {tuple(v for v in row if isinstance(v, str)) for row in result.collect() if not row["success"]}


def test_changed_stored_columns_fail_the_right_checks(spark, source, tmp_path):
    ws = Workspace(spark, source, root=str(tmp_path))
    jobs = [quality.expect_column_count, quality.expect_column_set, quality.expect_column_type,
            quality.expect_columns_present]
    assert [failures(job(spark, source, ws=ws)) for job in jobs] == [set()] * 4
    good = spark.createDataFrame(ws.read_snapshot("cleaned").collect(), ws.written_schema("cleaned"))

    def store(changed):
        changed.write.mode("overwrite").parquet(ws.snapshot_path("cleaned"))
        return [failures(job(spark, source, ws=ws)) for job in jobs]
    lost = store(good.drop("county"))
    assert lost == [{("crag_suite",)}, {("crag_suite",)}, {("crag_suite", "county", "string")},
                    {("crag_suite", "county", "required")}]
    renamed = store(good.withColumnRenamed("safety_grade", "grade"))
    assert renamed == [set(), {("crag_suite",)}, set(),
                       {("crag_suite", "safety_grade", "required"), ("crag_suite", "grade", "forbidden")}]
    retyped = store(good.withColumn("latitude", good["latitude"].cast("string")))
    assert retyped == [set(), set(), {("crag_suite", "latitude", "double", "string")}, set()]
    with pytest.raises(refresh.SnapshotSchemaChanged):
        refresh.stage_snapshots(spark, source, ws)


def test_a_new_snapshot_replaces_the_previous_one(spark, tmp_path):
    first, second = (Workspace(spark, "made-up", root=str(tmp_path)) for _ in range(2))
    old = first.write_snapshot("s", spark.range(3))
    second.write_snapshot("s", spark.range(5))
    assert first.current_snapshot("s").count() == 5 and old.count() == 3


def test_value_checks_count_bad_rows(spark, source, tmp_path):
    ws = Workspace(spark, source, root=str(tmp_path))
    assert failures(quality.expect_row_count(spark, source, ws=ws)) == {("crag_suite",), ("weather_suite",)}
    routes = quality.route_table(spark, source, ws).count()
    found = {r["suite"]: r for r in quality.expect_row_count(spark, source, routes, 0, ws).collect()}
    assert found["crag_suite"]["success"] and not found["weather_suite"]["success"]
    pairs = [("route_name", "The Nose"), ("route_name", "summit")]
    assert [r["success"] for r in quality.expect_contains_value(spark, source, pairs, ws).collect()] == [True, False]
    values = {(r["column_name"], r["value"]): (r["in_expected"], r["observed_rows"] > 0)
              for r in quality.expect_distinct_set(spark, source, ws).collect()}
    assert values["rocktype", "Marble"] == (False, True) and values["rocktype", "Limestone"] == (True, False)
    assert values["country", "England"] == (True, True)
