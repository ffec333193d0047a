"""Joining points that are near one another on the globe.

Longitude and latitude become points in space, where two places are within a distance
along the great circle exactly if the straight line between them is short enough.  Space is
cut into cubes; near points are in the same or neighboring cubes, so an equality join finds
them.  The poles and the 180 degree meridian need no special treatment.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractshift.operators.components import connected_components
from tractshift.operators.geometry import BOUNDS, polygon_bounds
from tractshift.session import materialize

EARTH_KM = 6371.0088
XYZ = ("x", "y", "z")


def tract_points(boundaries: DataFrame) -> DataFrame:
    """geoid10 and the middle of the bounding box of every valid polygon, as x, y, z in km from the earth's middle."""
    box = boundaries.select(F.col("GEOID").alias("geoid10"), polygon_bounds("geometry").alias("box")).select("geoid10", "box.*")
    west, south, east, north = map(F.col, BOUNDS)
    lon, lat = F.radians((west + east) / 2), F.radians((south + north) / 2)
    return box.where("west IS NOT NULL").select("geoid10", *[(EARTH_KM * c).alias(name) for name, c in zip(
        XYZ, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))])


def straight_reach(km: float) -> float:
    """Length of the straight line between two points ``km`` apart along the great circle."""
    if not km > 0:
        raise ValueError("the distance must be above 0")
    return 2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2))


def _cube(side: float) -> Column:
    return F.array(*[F.floor(F.col(c) / side) for c in XYZ])


def _steps(reach: int, forward: bool) -> Column:
    """Ways to the cubes up to ``reach`` away along each axis, or only to the half of them that comes later in order."""
    steps = [s for s in product(range(-reach, reach + 1), repeat=3) if not forward or s > (0, 0, 0)]
    return F.explode(F.expr("array(" + ", ".join(f"array({x}L, {y}L, {z}L)" for x, y, z in steps) + ")")).alias("step")


def _squared(a: str, b: str) -> Column:
    return sum(((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) * (F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) for c in XYZ), F.lit(0.0))


def _neighbor(cube: str, step: str) -> Column:
    return F.zip_with(cube, step, lambda a, b: a + b)


def areas_within(points: DataFrame, km: float, kind: str) -> DataFrame:
    """``points`` (geoid10, ``kind``, x, y, z) with area_id: those of one kind, joined over steps of at most ``km``.

    A cube is so small that all its points of one kind belong together.  Cubes are linked if
    any of their points are near enough, and only cubes, not points, form the graph.  The
    area's name is its smallest geoid10.
    """
    reach = straight_reach(km)
    points = materialize(points.withColumn("cube", _cube(reach / math.sqrt(3) * (1 - 1e-9))), "points")
    cubes = points.groupBy(kind, "cube").agg(F.min("geoid10").alias("first"))
    around = (cubes.select(kind, "cube", F.col("first").alias("a"), _steps(2, forward=True))
              .select(kind, "cube", "a", _neighbor("cube", "step").alias("other")))
    pairs = around.join(cubes.select(kind, F.col("cube").alias("other"), F.col("first").alias("b")), [kind, "other"])
    here = points.dropDuplicates([kind, *XYZ]).select(kind, "cube", F.struct(*XYZ).alias("at"))
    near = (pairs.join(here.withColumnRenamed("at", "p"), [kind, "cube"])
            .join(here.select(kind, F.col("cube").alias("other"), F.col("at").alias("q")), [kind, "other"])
            .where(_squared("p", "q") <= reach * reach).select("a", "b").distinct())
    joined = connected_components(near).select(F.col("node").alias("first"), F.col("root"))
    named = cubes.join(joined, "first", "left").select(kind, "cube", F.coalesce("root", "first").alias("area_id"))
    return points.join(named, [kind, "cube"]).drop("cube")


def sums_within(points: DataFrame, km: float, value: str) -> DataFrame:
    """geoid10, n_near and sum_near: the number of points at most ``km`` away, itself included, and the sum of their ``value``.

    Points at the same place are one row of the join.
    """
    reach = straight_reach(km)
    points = materialize(points.withColumn("cube", _cube(reach)), "points")
    places = points.groupBy("cube", *XYZ).agg(F.count("*").alias("n"), F.sum(value).alias("sum"))
    around = (places.select("cube", F.struct(*XYZ).alias("p"), _steps(1, forward=False))
              .select("p", _neighbor("cube", "step").alias("cube")))
    near = (around.join(places.select("cube", F.struct(*XYZ).alias("q"), "n", "sum"), "cube")
            .where(_squared("p", "q") <= reach * reach)
            .groupBy("p").agg(F.sum("n").alias("n_near"), F.sum("sum").alias("sum_near")).select("p.*", "n_near", "sum_near"))
    return points.drop("cube").join(near, list(XYZ))
