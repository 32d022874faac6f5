"""Nearest point on the sphere, for any number of points and any distance.

Points are cut into cubes around the unit sphere, so poles and the date line are
no special places.  Cubes nest: each level's are an eighth as wide as those of the
level above.  For every query the search goes down from the widest cubes, keeps
those that may hold a point as near as the nearest one known, and opens only these.
What is left are small groups of points, whose exact distances are compared.  Both
the cubes looked at per query and the points compared stay few however many points
lie far away in one place.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cragcast.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0
BITS = 21
STEP = 3
POINT = ["latitude", "longitude"]
AXES = ["x", "y", "z"]
# Distances that differ by less than this (as chords of a unit sphere) are told apart by exact distance only.
ROUNDING = 1e-14


def on_earth() -> Column:
    """Whether ``latitude`` and ``longitude`` are a place on the sphere; nulls and NaN are none."""
    return F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))


def great_circle_km(a_lat: Column, a_lon: Column, b_lat: Column, b_lon: Column) -> Column:
    """Distance over the ground, exact for points a metre apart as well as for opposite ones."""
    both = F.cos(F.radians(a_lat)) * F.cos(F.radians(b_lat))
    half = F.radians(a_lon - b_lon) / 2
    near = F.pow(F.sin(F.radians(a_lat - b_lat) / 2), 2) + both * F.pow(F.sin(half), 2)
    far = F.pow(F.sin(F.radians(a_lat + b_lat) / 2), 2) + both * F.pow(F.cos(half), 2)
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(near), F.sqrt(far))


def _placed(points: DataFrame) -> DataFrame:
    """Add the point's place in space."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: Column) -> Column:
    """Number of the cube that holds the point, ``level`` bits along each axis."""
    def part(axis: str) -> Column:
        return F.least(F.floor((F.col(axis) + 1) * 2 ** (BITS - 1)), F.lit(2 ** BITS - 1))
    fine = [F.call_function("shiftright", part(axis), (F.lit(BITS) - level).cast("int")) for axis in AXES]
    return fine[0] * 2 ** (2 * BITS) + fine[1] * 2 ** BITS + fine[2]


def _written(df: DataFrame) -> DataFrame:
    path = f"{checkpoint_root(df.sparkSession)}/nearest/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nearest_points(queries: DataFrame, targets: DataFrame, by: list[str], name: str,
                   group_size: int = 32, within_km: float = math.inf) -> DataFrame:
    """For each query, the nearest target with the same ``by`` values.

    Targets farther away than ``within_km`` may be left out, which saves looking at their cubes.

    Both tables have ``latitude`` and ``longitude``, which must be on the sphere;
    targets are called by their column ``name``.  Returns the distinct ``by`` values and
    coordinates of the queries with ``name`` and ``distance_km``; queries without any
    target are left out.  Of targets equally far away the smallest name wins.
    """
    levels = F.explode(F.array(*map(F.lit, range(STEP, BITS + 1, STEP)))).alias("level")
    named = _placed(targets.groupBy(*by, *POINT).agg(F.min(name).alias(name)))
    leveled = _written(named.select("*", levels).withColumn("cube", _cube(F.col("level"))))
    bounds = [f(axis).alias(f"{f.__name__}_{axis}") for axis in AXES for f in (F.min, F.max)]
    cubes = _written(
        leveled.groupBy(*by, "level", "cube", _cube(F.col("level") - STEP).alias("outer"))
        .agg(F.count("*").alias("points"), *bounds, *(F.min_by(axis, name).alias(f"one_{axis}") for axis in AXES))
        .withColumn("open", (F.col("points") > group_size) & (F.col("level") < BITS)))

    gaps = [F.greatest(F.col(f"min_{a}") - F.col(a), F.col(a) - F.col(f"max_{a}"), F.lit(0.0)) for a in AXES]
    at_least = F.sqrt(sum(gap * gap for gap in gaps))
    at_most = F.sqrt(sum(F.pow(F.col(f"one_{a}") - F.col(a), 2) for a in AXES))
    query = [*by, *POINT]
    columns = [*query, *AXES, "level", "cube", "open", "at_least", "at_most"]
    known = Window.partitionBy(*query)

    def opened(found: DataFrame, level: int) -> DataFrame:
        """The cubes of ``level`` inside those in ``found``, with the distances that their points can have.

        Cubes beyond what is known of a query are dropped here, before anything is shuffled by query.
        """
        inner = cubes.where(F.col("level") == level)
        return (found.join(inner, [*by, "outer"]).withColumn("at_least", at_least)
                .where(F.col("at_least") <= F.col("at_most") + ROUNDING)
                .withColumn("at_most", F.least("at_most", at_most)).select(*columns))

    # The limit as a chord, with some micrometres to spare; exact distances are left to the caller.
    reach = 2 * math.sin(min(within_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-12
    start = _placed(queries.select(*query).distinct()).withColumns(
        {"outer": F.lit(0).cast("long"), "at_most": F.lit(reach)})
    found = opened(start, STEP)
    for level in range(2 * STEP, BITS + STEP + 1, STEP):
        found = _written(found.withColumn("at_most", F.min("at_most").over(known))
                         .where(F.col("at_least") <= F.col("at_most") + ROUNDING))
        if level > BITS or not found.where("open").limit(1).count():
            break
        wide = found.where("open").select(*query, *AXES, F.col("cube").alias("outer"), "at_most")
        found = found.where("not open").union(opened(wide, level))

    points = leveled.select(*by, "level", "cube", name, *(F.col(c).alias(f"to_{c}") for c in POINT))
    exact = found.join(points, [*by, "level", "cube"]).withColumn("distance_km", great_circle_km(
        F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude")))
    # To a thousandth of a millimetre, equal distances are equal.
    nearest = F.min(F.struct(F.round("distance_km", 9).alias("rank"), name, "distance_km"))
    return exact.groupBy(*query).agg(nearest.alias("nearest")).select(
        *query, f"nearest.{name}", "nearest.distance_km")
