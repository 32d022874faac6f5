"""Repeated rows of hourly weather, found without shuffling every row."""

from __future__ import annotations

import datetime as dt

from cragcast.plans.quality import duplicate_rows

SCHEMA = "date timestamp, temperature_c float, latitude double, longitude double"


def test_repeated_rows_are_counted(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    hours = [(start + i * dt.timedelta(minutes=30), 1.0, lat, 2.0) for lat in (50.0, 51.0, None) for i in range(60)]
    # An instant may come twice with different values; only equal rows are repeated, nulls and NaN included.
    other = [(start, 5.0, 50.0, 2.0), (start, None, 50.0, 2.0), (None, 1.0, 50.0, 2.0)]
    nan = [(start, float("nan"), 51.0, 2.0)]
    repeated = [hours[3], hours[3], hours[150], other[1], other[2], nan[0]]

    def result(rows):
        return tuple(duplicate_rows(spark.createDataFrame(rows, SCHEMA)).first())
    assert result(hours) == (180, 0, True)
    assert result([*hours, *other, *nan]) == (184, 0, True)
    assert result([*hours, *other, *nan, *repeated]) == (190, 6, False)
    assert result([]) == (0, 0, True)
