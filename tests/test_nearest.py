"""Nearest points on the sphere, against comparing all pairs."""

from __future__ import annotations

import math
import random

import pytest

from cragcast.operators import nearest
from cragcast.operators.nearest import nearest_points


def distance(a, b):
    """By the angle between two vectors from the centre."""
    def place(p):
        lat, lon = map(math.radians, p)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    u, v = place(a), place(b)
    cross = [u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0]]
    return 6371 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v)))


@pytest.mark.parametrize("group_size", [1, 32])
def test_nearest_matches_all_pairs(spark, group_size):
    """Made-up places: a far cluster, the poles, both sides of the date line, mirrored ties and points a metre apart."""
    rng = random.Random(1)
    targets = [(1, 50 + rng.random(), -2 + rng.random()) for _ in range(300)]
    targets += [(1, -89.9999, 10.0), (1, 12.0, 179.999), (1, 12.0, -179.9), (1, 0.5, 30.0), (1, -0.5, 30.0),
                (1, 53.00001, -1.5), (1, 53.0, -1.5), (2, 90.0, 0.0), (2, 90.0, 77.0), (3, -10.0, 180.0)]
    queries = [(1, rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    queries += [(1, 12.0, -179.9999), (1, -90.0, 5.0), (1, 0.0, 30.0), (1, 53.000009, -1.5), (1, 53.0, -1.5),
                (1, 20.0, 0.0), (2, -90.0, 3.0), (2, 90.0, -50.0), (3, -10.0, -180.0), (4, 1.0, 1.0)]
    named = [(day, lat, lon, 1000 - i) for i, (day, lat, lon) in enumerate(targets)]
    found = nearest_points(spark.createDataFrame(queries + queries[:5], "day int, latitude double, longitude double"),
                           spark.createDataFrame(named + named[:9], "day int, latitude double, longitude double, id int"),
                           ["day"], "id", group_size=group_size).collect()
    assert len(found) == len(queries) - 1
    for row in found:
        here = row["latitude"], row["longitude"]
        all_pairs = [(round(distance(here, t[1:3]), 7), t[3]) for t in named if t[0] == row["day"]]
        assert row["distance_km"] == pytest.approx(min(all_pairs)[0], abs=1e-6)
        assert row["id"] == min(all_pairs)[1]


def test_a_limit_changes_nothing_within_it_and_saves_rows(spark, monkeypatch):
    points = "select 1 day, 50 + id % 40 / 10D latitude, id div 40 / 10D longitude, id from range(1600)"
    queries = spark.sql("select 1 day, 50.03D + id / 3D latitude, 0.04D + id / 5D longitude from range(15)")
    written = []
    write = nearest._written
    monkeypatch.setattr(nearest, "_written", lambda df: written.append(df) or write(df))
    near = nearest_points(queries, spark.sql(points), ["day"], "id", within_km=5.0).where("distance_km <= 5").collect()
    limited = sum(df.count() for df in written[2:])
    written.clear()
    every = nearest_points(queries, spark.sql(points), ["day"], "id")
    assert 0 < len(near) < every.count() and sorted(near) == sorted(every.where("distance_km <= 5").collect())
    assert limited < sum(df.count() for df in written[2:])
