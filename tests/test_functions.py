"""Column functions on the edge cases of grades, coordinates and measures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cragcast.functions.coords import coordinate_key, is_zero, nan_to_null
from cragcast.functions.grades import difficulty_grade, safety_grade
from cragcast.functions.hashing import row_hash
from cragcast.functions.text import sentinel_to_null
from cragcast.functions.timecols import utc_day, utc_wall_clock


@pytest.mark.parametrize("grade, safety, difficulty", [
    ("E1 5b", "E1", "5b"),
    ("f6A", None, "f6A"),
    ("ED1 V 5", "ED1", "V 5"),
    (" 4a", "", "4a"),
    ("VS ", "VS", ""),
    ("", None, ""),
    ("HVS\t5a", None, "HVS\t5a"),
    (None, None, None),
])
def test_grade_split(spark, grade, safety, difficulty):
    row = spark.createDataFrame([(grade,)], "g string").select(
        safety_grade(F.col("g")).alias("s"), difficulty_grade(F.col("g")).alias("d")).first()
    assert (row["s"], row["d"]) == (safety, difficulty)


@pytest.mark.parametrize("value, key", [
    (49.787351, 497873), (53.03125, 530313), (-1.03125, -10313), (0.03125, 313), (-0.03125, -313),
    (0.00005, 0),
])
def test_coordinate_key_narrows_to_float_first(spark, value, key):
    got = spark.createDataFrame([(value,)], "x double").select(coordinate_key(F.col("x")).alias("k")).first()["k"]
    assert got == key


def test_zero_and_nan(spark):
    rows = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (None,), (1.5,)], "x double").select(
        is_zero(F.col("x")).alias("z"), nan_to_null(F.col("x")).alias("n")).collect()
    assert [r["z"] for r in rows] == [True, True, False, False, False]
    assert [r["n"] for r in rows][2:] == [None, None, 1.5]


def test_sentinel_only_exact_values(spark):
    values = ["Summit", "summit", "SUMMIT", "North summit", "", " summit", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string")
           .select(sentinel_to_null(F.col("s"))).collect()]
    assert got == [None, None, "SUMMIT", "North summit", "", " summit", None]


def test_half_even_rounding_of_measures(spark):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in [0.4, 0.5, 0.6, 1.5, 2.5]], "x float")
           .select(F.bround("x").cast("int")).collect()]
    assert got == [0, 0, 1, 2, 2]


def test_utc_day_and_wall_clock_ignore_session_zone(spark):
    instant = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(utc_day(F.col("t")).alias("d"), utc_wall_clock(F.col("t")).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["d"] == dt.date(2026, 3, 1)
    assert row["w"] == dt.datetime(2026, 3, 1, 23, 30)


def test_row_hash_tells_swapped_values_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "b"), ("b", "a")], "x string, y string")
    hashes = [r[0] for r in df.select(row_hash(df)).collect()]
    assert len(set(hashes)) == 4
