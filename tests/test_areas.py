"""Distance joins, areas and hotspots against brute force, on points and polygons made up for the tests."""

import math
import random
import statistics
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_geometry import _polygon
from tractshift.operators.nearby import EARTH_KM, areas_within, sums_within, tract_points
from tractshift.plans import areas, jobs


def _apart(a, b):
    """Kilometers along the great circle (haversine)."""
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1, math.sqrt(h)))


def _places():
    random.seed(3)
    centers = [(179.999, 10.0), (-77.0, 38.9), (30.0, 89.99), (-120.0, -89.995), (0.0, 0.0)]
    places = [(lon + random.uniform(-0.12, 0.12) / max(math.cos(math.radians(lat)), 1e-4), lat + random.uniform(-0.009, 0.009))
              for lon, lat in centers for _ in range(40)]
    return [((lon + 180) % 360 - 180, lat) for lon, lat in places] + [(-77.0, 38.9)] * 5


def _points(spark, places):
    def around(lon, lat):
        ring = [(lon - 1e-6, lat - 1e-6), (lon + 1e-6, lat - 1e-6), (lon + 1e-6, lat + 1e-6), (lon - 1e-6, lat - 1e-6)]
        return _polygon([ring])

    rows = [(f"{i:03}", around(*p)) for i, p in enumerate(places)] + [("bad", b"\x01"), ("none", None)]
    return tract_points(spark.createDataFrame(rows, "GEOID string, geometry binary"))


def _groups(places, kinds, km):
    group = list(range(len(places)))
    for i in range(len(places)):
        for j in range(i):
            if kinds[i] == kinds[j] and group[i] != group[j] and _apart(places[i], places[j]) <= km:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


@pytest.mark.parametrize("km", [0.4, 2.0, 30.0, 30_000.0])
def test_areas_at_meridian_and_poles(spark, km):
    places = _places()
    kinds = ["up" if i % 3 else "down" for i in range(len(places))]
    points = _points(spark, places).join(spark.createDataFrame([(f"{i:03}", k) for i, k in enumerate(kinds)], "geoid10 string, kind string"), "geoid10")
    found = {r.geoid10: r.area_id for r in areas_within(points, km, "kind").collect()}
    assert found == {f"{i:03}": f"{g:03}" for i, g in enumerate(_groups(places, kinds, km))}
    assert areas_within(points.limit(0), km, "kind").count() == 0


def test_sums_of_surroundings(spark):
    places = _places()
    points = _points(spark, places).selectExpr("*", "cast(geoid10 as double) value")
    found = {r.geoid10: (r.n_near, r.sum_near) for r in sums_within(points, 2.0, "value").collect()}
    near = [[j for j, q in enumerate(places) if _apart(p, q) <= 2] for p in places]
    assert found == {f"{i:03}": (len(js), float(sum(js))) for i, js in enumerate(near)}
    with pytest.raises(ValueError):
        sums_within(points, 0, "value")


def _polygons(spark, directory):
    """The rings of every valid polygon of a table folder."""
    out = {}
    valid = {r.GEOID for r in jobs.boundary_geometry_audit(spark, directory).where("valid").collect()}
    for r in spark.read.parquet(f"{directory}/tract_boundaries.parquet").select("GEOID", "geometry").collect():
        if r.GEOID in valid:
            blob, at, out[r.GEOID] = bytes(r.geometry), 9, []
            for _ in range(struct.unpack_from("<I", blob, 5)[0]):
                n = struct.unpack_from("<I", blob, at)[0]
                out[r.GEOID].append(np.frombuffer(blob, "<f8", 2 * n, at + 4).reshape(n, 2))
                at += 4 + 16 * n
    return out


def _bounds_middle(spark, directory):
    points = {g: np.concatenate(rings) for g, rings in _polygons(spark, directory).items()}
    return {g: tuple((xy.min(0) + xy.max(0)) / 2) for g, xy in points.items()}


def test_change_clusters_and_hotspots(spark, root):
    directory, km = str(root / "sf0.01"), 25.0  # so far apart that the made-up tracts have neighbors
    middle = _bounds_middle(spark, directory)
    labels = sorted((r.geoid10, r.nc_cats_br) for r in jobs.national_labels(spark, directory).collect()
                    if r.nc_cats_br != "other" and r.geoid10 in middle)
    group = _groups([middle[g] for g, _ in labels], [k for _, k in labels], km)
    wanted = {(g, k, labels[a][0], group.count(a)) for (g, k), a in zip(labels, group)}
    assert {tuple(r) for r in areas.change_clusters(spark, directory, km).collect()} == wanted
    assert max(n for *_, n in wanted) > 2

    change = areas.C.row_measured_panel(areas.Tables.from_dir(spark, directory), None).select("geoid10", "c_u200pctpov").collect()
    change = {g: x for g, x in change if g in middle and x is not None and math.isfinite(x)}
    n, mean, deviation = len(change), statistics.fmean(change.values()), statistics.pstdev(change.values())
    z = {}
    for g in change:
        near = [x for h, x in change.items() if _apart(middle[g], middle[h]) <= km]
        spread = deviation * math.sqrt(len(near) * (n - len(near)) / (n - 1))
        z[g] = (len(near), (sum(near) - mean * len(near)) / spread)
    p = {g: math.erfc(abs(v) / math.sqrt(2)) for g, (_, v) in z.items()}
    for share in (0.05, 0.6):
        least = max((x for x in p.values() if x <= share * sum(y <= x for y in p.values()) / n), default=-1)
        for r in areas.low_income_hotspots(spark, directory, km, share).collect():
            assert r.n_near == z[r.geoid10][0] and abs(r.z - z[r.geoid10][1]) < 1e-9
            assert r.spot == ("none" if p[r.geoid10] > least else "rising" if r.z > 0 else "falling")


def test_map_tiles(spark, root):
    directory, out = str(root / "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    areas.change_map_tiles(spark, directory, out)
    found = {(r.zoom, r.tile_x, r.tile_y, r.geoid10): (r.nc_cats, r.shape) for r in areas.change_map_tiles(spark, directory, out).collect()}
    labels = {r.geoid10: r.nc_cats for r in jobs.national_labels(spark, directory).collect()}
    wanted = {}
    for geoid, rings in _polygons(spark, directory).items():
        for zoom in (6, 9, 12) if geoid in labels else ():
            width, shape = 256 * 2 ** zoom, []
            for ring in rings:
                points = []
                for lon, lat in ring.tolist():
                    lat = math.radians(max(-85.06, min(85.06, lat)))
                    p = [math.floor(width * (lon + 180) / 360), math.floor(width * (1 - math.asinh(math.tan(lat)) / math.pi) / 2)]
                    p = [min(max(c, 0), width - 1) for c in p]
                    points += [p] if points[-1:] != [p] else []
                shape.append(points)
            xs, ys = ([p[i] // 256 for r in shape for p in r] for i in (0, 1))
            wanted |= {(zoom, x, y, geoid): (labels[geoid], shape) for x in range(min(xs), max(xs) + 1) for y in range(min(ys), max(ys) + 1)}
    assert found == wanted and len(found) > 200
    zoom, x, y, _ = max(found)
    tile = areas.read_tile(spark, out, zoom, x, y)
    assert {r.geoid10 for r in tile.collect()} == {k[3] for k in found if k[:3] == (zoom, x, y)}
    files = {r[0] for r in tile.select(F.input_file_name()).collect()}
    assert len(files) == 1 < len(set(spark.read.parquet(out).inputFiles()))
