"""End-to-end behaviour on the hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cragcast.plans import catalogue, forecasts, quality, upserts, weather
from cragcast.sources.snapshots import Workspace
from tests.tiny_tables import write_tiny_tables


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    return write_tiny_tables(spark, str(tmp_path_factory.mktemp("tiny")))


def keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_extract_keeps_latest_scrape_once(spark, tiny):
    rows = {r["crag_id"]: r for r in catalogue.extract_locations(spark, tiny).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[1]["crag_name"] == "Alpha" and rows[1]["routes_count"] == 3


def test_flatten_row_count_rule(spark, tiny):
    flat = catalogue.flatten_routes(spark, tiny)
    # Alpha 2+1, Beta 1 (no sectors), three one-route crags, Summit 1 (empty sector), Nowhere 1.
    assert flat.count() == 3 + 1 + 3 + 1 + 1


def test_clean_and_rejects_partition_the_flat_rows(spark, tiny):
    ws = Workspace(spark, tiny)
    cleaned = catalogue.clean_routes(spark, tiny, ws)
    rejected = catalogue.route_rejects(spark, tiny, ws)
    reasons = dict(((r["crag_id"]), r["reason"]) for r in rejected.collect())
    assert reasons == {3: "zero_coordinate", 4: "zero_coordinate", 5: "missing_coordinate",
                       7: "missing_coordinate"}
    assert cleaned.count() + rejected.count() == catalogue.flatten_routes(spark, tiny, ws).count()
    alpha = {(r["sector_pos"], r["route_pos"]): r for r in cleaned.filter("crag_id = 1").collect()}
    assert alpha[(1, 0)]["sector_name"] == "Main Area" and alpha[(1, 0)]["route_name"] is None
    assert alpha[(1, 0)]["safety_grade"] is None and alpha[(1, 0)]["difficulty_grade"] is None
    assert alpha[(0, 1)]["route_name"] == "North summit"
    assert (alpha[(0, 0)]["safety_grade"], alpha[(0, 0)]["difficulty_grade"]) == ("E1", "5b")
    summit = cleaned.filter("crag_id = 6").first()
    assert summit["crag_name"] is None and summit["route_pos"] is None


def test_near_coordinates_are_two_requests_and_one_key(spark, tiny):
    ws = Workspace(spark, tiny)
    plan = keys(forecasts.fetch_plan(spark, tiny, ws), "latitude", "longitude", "seq")
    assert [p[2] for p in sorted(plan, key=lambda p: p[2])] == [1, 2, 3]
    coords = keys(forecasts.coordinate_key(spark, tiny, ws), "lat_key", "lon_key")
    assert coords.count((531000, -15000)) == 2
    collisions = forecasts.coordinate_key_collisions(spark, tiny, ws).collect()
    assert [(r["coordinates"], r["min_seq"]) for r in collisions] == [(2, 1)]


def test_hourly_forecasts_take_latest_usable_response(spark, tiny):
    ws = Workspace(spark, tiny)
    hourly = forecasts.hourly_forecasts(spark, tiny, ws)
    alpha = sorted((r["date"], r["temperature_2m"]) for r in hourly.filter("latitude = 53.10001").collect())
    assert [t for _, t in alpha] == [10.0, 12.0, None, 30.0]
    assert alpha[0][0] == dt.datetime(2026, 3, 1, 0, 0)
    # The short response is rejected; the coordinate gets no weather.
    assert hourly.filter("latitude = 54.0").count() == 0
    rejects = forecasts.forecast_length_rejects(spark, tiny, ws).collect()
    assert [(r["response_id"], r["expected_hours"], r["temperature_len"]) for r in rejects] == [(103, 4, 3)]


def test_validation_gate_blocks_on_failure(spark, tiny):
    with pytest.raises(quality.ValidationFailed):
        quality.validate_datasets(spark, tiny, on_failure="fail")
    rows = quality.validate_datasets(spark, tiny, on_failure="warn").collect()
    assert len(rows) == 28


def test_fingerprint_ignores_order_and_sees_changes(spark, tiny):
    routes = quality.route_table(spark, tiny)
    weather = quality.weather_table(spark, tiny)
    a = quality.fingerprints(routes, weather).collect()
    b = quality.fingerprints(routes.orderBy("route_name").repartition(3), weather.repartition(2)).collect()
    assert a == b
    c = quality.fingerprints(routes.limit(routes.count() - 1), weather).collect()
    assert a[0]["fingerprint"] != c[0]["fingerprint"]


def test_upserts_are_idempotent(spark, tiny):
    ws = Workspace(spark, tiny)
    first = upserts.crag_catalogue_upsert(spark, tiny, ws)
    rows = {r["crag_id"]: r for r in first.collect()}
    assert rows[1]["versions"] == 2 and rows[1]["route_total"] == 3 and rows[1]["crag_name"] == "Alpha"
    assert rows[7]["versions"] == 1
    again = upserts.crag_catalogue_upsert(spark, tiny, ws)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))
    weather_rows = upserts.latest_forecast_upsert(spark, tiny, ws)
    assert weather_rows.filter("latitude = 53.10001").select("response_id").distinct().first()[0] == 101
    assert weather_rows.filter("latitude = 55.0").count() == 4


def test_forecast_coverage_by_county_matches_a_direct_count(spark, tiny):
    ws = Workspace(spark, tiny)
    got = {r["county"]: (r["crags"], r["crags_with_weather"]) for r in
           weather.forecast_coverage_by_county(spark, tiny, ws).collect()}
    cleaned = catalogue.clean_routes(spark, tiny, ws).collect()
    hourly = {(r["latitude"], r["longitude"]) for r in forecasts.clean_forecasts(spark, tiny, ws).collect()}
    crags = {(r["crag_id"], r["county"], r["latitude"], r["longitude"]) for r in cleaned}
    expected = {}
    for _, county, lat, lon in crags:
        n, k = expected.get(county, (0, 0))
        expected[county] = (n + 1, k + ((lat, lon) in hourly))
    assert got == expected == {"Peak": (3, 2)}
