"""Generic operators: dense keys, latest per key, skew-aware join, unnesting."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cragcast.operators.dedupe import latest_per_key, latest_stored_rows
from cragcast.operators.dense_keys import with_dense_key
from cragcast.plans.catalogue import flatten
from cragcast.schemas import SECTORS


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-10**6, 10**6), unique=True, max_size=300), st.integers(1, 7))
def test_dense_key_is_one_to_n_in_order(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(partitions)
    rows = with_dense_key(df, [F.col("v")], "k", partitions=partitions).collect()
    by_value = sorted((r["v"], r["k"]) for r in rows)
    assert [k for _, k in by_value] == list(range(1, len(values) + 1))


def test_dense_key_orders_nulls_first(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, None), (0, 5)], "a long, b int")
    rows = with_dense_key(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], "k").collect()
    assert sorted((r["k"], r["a"], r["b"]) for r in rows) == [(1, None, None), (2, 0, 5), (3, 1, None), (4, 1, 0)]


def test_latest_per_key_keeps_null_keys_apart(spark):
    df = spark.createDataFrame([(1, 10, "old"), (1, 20, "new"), (None, 5, "x"), (None, 6, "y"), (2, 1, "only")],
                               "k long, t int, v string")
    got = sorted(r["v"] for r in latest_per_key(df, ["k"], [F.col("t").desc()]).collect())
    assert got == ["new", "only", "x", "y"]
    dropped = sorted(r["v"] for r in latest_per_key(df, ["k"], [F.col("t").desc()], null_keys="drop").collect())
    assert dropped == ["new", "only"]


def test_flatten_keeps_placeholders(spark):
    schema = f"crag_id long, sectors {SECTORS.simpleString()}"
    route = ("R", "E1 5b", "Trad", None, None)
    df = spark.createDataFrame([
        (1, None), (2, []), (3, [("S", [])]), (4, [("S", None), ("T", [route, route])]),
    ], schema)
    flat = flatten(df, crag_columns=["crag_id"])
    rows = sorted((r["crag_id"], r["sector_pos"], r["route_pos"]) for r in flat.collect())
    assert rows == [(1, None, None), (2, None, None), (3, 0, None), (4, 0, None), (4, 1, 0), (4, 1, 1)]


def test_numbered_rows_are_kept_in_files_by_column(spark):
    keyed = with_dense_key(spark.range(20), [F.col("id").desc()], "k")
    plan = keyed._jdf.queryExecution().toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_latest_stored_rows_by_two_keys_among_given_ones(spark, tmp_path):
    rows = [(0.0, 1, 1, "a"), (-0.0, 1, 2, "b"), (1.0, 1, 3, "c"), (1.0, None, 4, "d"), (2.0, 1, 5, "e"), (0.0, 1, 9, "unusable")]
    spark.createDataFrame(rows, "x double, y int, version int, payload string").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t")).filter("payload <> 'unusable'")
    among = spark.createDataFrame([(0.0, 1), (1.0, 1), (1.0, None), (1.0, 1)], "x double, y int")
    latest = latest_stored_rows(table, ["x", "y"], ["version"], among)
    assert sorted(row["payload"] for row in latest.collect()) == ["b", "c"]


def test_latest_stored_rows_leave_wide_rows_in_place(spark, tmp_path):
    rows = [(i % 70_000, i // 70_000, "wide") for i in range(100_000)] + [(None, 9, "no key"), (5, 1, "wide")]
    spark.createDataFrame(rows, "id int, version int, payload string").coalesce(2).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    latest = latest_stored_rows(table, ["id"], ["version"])
    expected = latest_per_key(table, ["id"], [F.col("version").desc()], null_keys="drop")
    assert latest.count() == 70_000 and latest.exceptAll(expected).count() == 0
    shuffles = [line for line in latest._jdf.queryExecution().toString().split("\n") if "Exchange hashpartitioning" in line]
    assert shuffles and "payload" not in "".join(shuffles)
    assert "SortMergeJoin" not in latest._jdf.queryExecution().toString()
