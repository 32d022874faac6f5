"""Queries without reference SQL, checked against plain-Python recomputation
over the collected tables (small enough at the smallest scale)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from cragcast.plans import quality, weather
from cragcast.sources.snapshots import Workspace


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    ws = Workspace(spark, sf_small)
    routes = [r.asDict() for r in quality.route_table(spark, sf_small, ws).collect()]
    weather_rows = [r.asDict() for r in quality.weather_table(spark, sf_small, ws).collect()]
    return ws, routes, weather_rows


def test_expect_between(spark, sf_small, tables):
    ws, routes, weather_rows = tables
    got = {(r["table_name"], r["column_name"]): r for r in quality.expect_between(spark, sf_small, ws).collect()}
    for table, column, lo, hi in quality.RANGES:
        rows = weather_rows if table == "weather" else routes
        values = [r[column] for r in rows if not _missing(r[column])]
        row = got[(table, column)]
        assert row["element_count"] == len(rows)
        assert row["null_count"] == sum(_missing(r[column]) for r in rows)
        assert row["out_of_range"] == sum(not lo <= v <= hi for v in values)
        assert row["min_value"] == pytest.approx(min(values)) and row["max_value"] == pytest.approx(max(values))


def test_min_max_and_null_counts(spark, sf_small, tables):
    ws, routes, weather_rows = tables
    by_table = {"routes": routes, "weather": weather_rows}
    for r in quality.column_min_max(spark, sf_small, ws).collect():
        values = [x[r["column_name"]] for x in by_table[r["table_name"]] if x[r["column_name"]] is not None]
        assert r["non_null"] == len(values)
        assert r["min_value"] == pytest.approx(min(values)) and r["max_value"] == pytest.approx(max(values))
    for r in quality.null_counts(spark, sf_small, ws).collect():
        rows = by_table[r["table_name"]]
        assert r["n_rows"] == len(rows)
        assert r["null_count"] == sum(_missing(x[r["column_name"]]) for x in rows)


def test_approximate_distinct_counts_within_five_percent(spark, sf_small, tables):
    ws, routes, _ = tables
    got = {r["source"]: r for r in quality.approx_distinct_coordinates(spark, sf_small, ws=ws).collect()}
    assert got["routes"]["exact"] == len({(r["latitude"], r["longitude"]) for r in routes})
    for row in got.values():
        assert abs(row["estimate"] - row["exact"]) <= 0.05 * row["exact"]


def test_approximate_quantiles_are_close_in_rank(spark, sf_small, tables):
    ws, _, weather_rows = tables
    days = defaultdict(list)
    for w in weather_rows:
        if w["temperature_c"] is not None:
            days[w["date"].date()].append(w["temperature_c"])
    for r in weather.approx_temperature_quantiles(spark, sf_small, ws=ws).collect():
        values = sorted(days[r["day"]])
        assert r["n"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * len(values) + 1


def test_suites_agree_with_single_checks(spark, sf_small, tables):
    ws, routes, _ = tables
    suite = {r["check_index"]: r for r in quality.route_suite(spark, sf_small, ws).collect()}
    not_null = {r["column_name"]: r for r in quality.expect_not_null(spark, sf_small, ws).collect()}
    for index, column in zip(range(4, 8), quality.ROUTE_NOT_NULL):
        assert suite[index]["column_name"] == column
        assert suite[index]["success"] == not_null[column]["success"]
        assert suite[index]["unexpected_count"] == not_null[column]["unexpected_count"]
    countries = Counter(r["country"] for r in routes if r["country"] is not None)
    assert suite[3]["success"] == (set(countries) == {"England"})
    assert suite[3]["unexpected_count"] == sum(n for c, n in countries.items() if c != "England")
    assert suite[2]["success"] == (len(routes) == quality.EXPECTED_ROUTE_ROWS)
    summary = {r["suite"]: r for r in quality.suite_summary(spark, sf_small, ws).collect()}
    assert summary["crag_suite"]["evaluated"] == 19 and summary["weather_suite"]["evaluated"] == 9
    assert summary["crag_suite"]["successful"] == sum(r["success"] for r in suite.values())
