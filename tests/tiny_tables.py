"""A tiny, hand-built set of input tables with the awkward cases.

All names, coordinates and forecasts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from cragcast.schemas import CATALOGUE_FILES, CRAGS, FORECAST_RESPONSES, TRIP_REQUESTS, VALUE_DOMAINS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
START = int(T0.timestamp())


def _route(name, grade, kind):
    return (name, grade, kind, None, None)


def crag(id_, name, lat, lon, sectors, scraped_days=0, rocktype="Gritstone", routes_count=None, county="Peak"):
    return (id_, name, "slug", county, "England", rocktype, "N", "false", lat, lon, routes_count,
            (sectors,), T0 - dt.timedelta(days=10 - scraped_days))


CRAG_ROWS = [
    # Re-scraped crag: the later record wins.
    crag(1, "Alpha", 53.10001, -1.5, [("North", [_route("The Nose", "E1 5b", "Trad"),
                                                  _route("North summit", "VS 4c", "Sport")]),
                                       ("Summit", [_route("summit", "summit", "Trad")])],
         scraped_days=5, routes_count=3),
    crag(1, "Alpha old", 53.10001, -1.5, [], scraped_days=1, routes_count=9),
    # 0.00001 degrees away from Alpha: its own request, the same rounded key.
    crag(2, "Beta", 53.10002, -1.5, None, routes_count=0),
    crag(3, "Zero", 0.0, -2.0, [("A", [_route("R", "f6A", "Sport")])]),
    crag(4, "NegZero", 53.2, -0.0, [("A", [_route("R", "f6A", "Sport")])]),
    crag(5, "NotANumber", float("nan"), -2.0, [("A", [_route("R", "f6A", "Sport")])]),
    crag(6, "Summit", 54.0, -2.0, [("East", [])], rocktype="Marble", routes_count=None),
    crag(7, "Nowhere", None, -2.0, [(None, [_route("R", " 4a", "Bouldering")])]),
]
# An identical copy of a record.
CRAG_ROWS.append(CRAG_ROWS[-1])

DOMAIN_ROWS = [("rock_type", "Gritstone", 1), ("rock_type", "Limestone", 2),
               ("climbing_type", "Trad", 1), ("climbing_type", "Sport", 2), ("climbing_type", "Sport", 2)]


def forecast(response_id, lat, lon, fetched_hours, temps, status=200, stored_delay_h=0, n=None):
    n = len(temps) if n is None else n
    fetched = T0 + dt.timedelta(hours=fetched_hours)
    if status != 200:
        return (response_id, lat, lon, None, None, None, None, None, None, None, None, None, status, 3,
                "server error", fetched, fetched)
    return (response_id, lat, lon, float(round(lat, 2)), float(round(lon, 2)), 100.0, START, START + 3600 * n,
            3600, temps, [70.0] * len(temps), [0.0] * len(temps), 200, 1, None, fetched,
            fetched + dt.timedelta(hours=stored_delay_h))


WARM = [10.0, 12.0, float("nan"), 30.0]
RESPONSE_ROWS = [
    forecast(100, 53.10001, -1.5, 0, [1.0, 1.0, 1.0, 1.0]),
    forecast(101, 53.10001, -1.5, 5, WARM, stored_delay_h=30),
    forecast(102, 53.10002, -1.5, 1, [20.0, 20.0, 20.0, 20.0]),
    forecast(103, 54.0, -2.0, 1, [15.0, 15.0, 15.0], n=4),          # three values for four hours
    forecast(104, 55.0, -3.0, 1, [15.0, 15.0, 15.0, 15.0]),         # no crag here
    forecast(105, 54.0, -2.0, 2, [], status=500),
]
RESPONSE_ROWS.append(RESPONSE_ROWS[1])  # stored twice

TRIP_ROWS = [
    (1, "u1", T0, T0, T0 + dt.timedelta(hours=3), None, [" trad ", "TRAD"], None, None, 5.0, 25.0, None, None, 2),
    (2, "u2", T0, T0, T0, None, None, None, None, None, None, None, None, None),        # empty window
    (3, "u3", T0, T0, T0 + dt.timedelta(hours=4), "peak", None, ["gritstone"], ["e1"], None, None, None, None, None),
]

CATALOGUE_ROWS = [
    (10, "catalogues/england/a.json", "England", json.dumps({"crags": [
        {"id": 20, "name": "File crag", "latitude": "53.5", "longitude": -1.0, "routes_count": 1,
         "extra": True, "routes": {"sectors": [{"sector_name": "S", "routes": [
             {"name": "R1", "grade": "E2 5c", "type": "Trad"}]}]}},
        {"id": "21", "name": "Quoted id", "latitude": True, "longitude": 1.0}]}),
     T0),
    (11, "catalogues/england/b.json", "England", '{"crags": [{"id": 20, "name": "Newer"', T0),
    (12, "catalogues/wales/c.json", "Wales", json.dumps({"locations": []}), T0),
    (13, "catalogues/wales/d.json", "Wales", json.dumps({"crags": [
        {"id": 20, "name": "Newer file", "latitude": 52.0, "longitude": -3.5,
         "routes": {"sectors": []}}]}), T0 + dt.timedelta(days=1)),
    (14, "catalogues/wales/e.json", "Wales", json.dumps({"crags": []}), T0),
]


def write_tiny_tables(spark, folder: str) -> str:
    tables = {
        "crags": (CRAG_ROWS, CRAGS),
        "value_domains": (DOMAIN_ROWS, VALUE_DOMAINS),
        "forecast_responses": (RESPONSE_ROWS, FORECAST_RESPONSES),
        "trip_requests": (TRIP_ROWS, TRIP_REQUESTS),
        "catalogue_files": (CATALOGUE_ROWS, CATALOGUE_FILES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def is_nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)
