"""Tract polygons: choosing them by state, attaching them to results and checking
their well-known-binary encoding.

Polygons are carried as WKB bytes.  The audit and what needs a tract's place decode them in
Arrow-batched pandas UDFs, as Spark has no built-in WKB reader.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

POLYGON_COLUMNS = ["STATEFP", "COUNTYFP", "TRACTCE", "NAMELSAD", "ALAND", "AWATER", "geometry"]


def boundaries_for_states(boundaries: DataFrame, states: DataFrame | None) -> DataFrame:
    """Polygons of the given states (a one-column ``STATEFP`` frame, exact match),
    keyed ``geoid10`` for joining to tract results; all states when None."""
    out = boundaries
    if states is not None:
        out = out.join(F.broadcast(states.select("STATEFP").distinct()), "STATEFP", "left_semi")
    return out.select(F.col("GEOID").alias("geoid10"), *POLYGON_COLUMNS)


def attach_geometry(result: DataFrame, polygons: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Add polygon columns to each result row by ``geoid10``.

    ``keep_unmatched`` keeps rows with no polygon (NULL polygon columns); otherwise
    only rows with one remain.  Joined last, so polygon bytes cross one shuffle only.
    """
    return result.join(polygons, "geoid10", "left" if keep_unmatched else "inner")


def _rings(blob: bytes | None) -> list[np.ndarray] | None:
    """The rings of a WKB polygon, each an array of (longitude, latitude); None if malformed."""
    if blob is None or len(blob) < 9 or blob[0] not in (0, 1):
        return None
    fmt = "<" if blob[0] == 1 else ">"
    kind, n_rings = struct.unpack_from(fmt + "II", blob, 1)
    if kind != 3:
        return None
    pos, rings = 9, []
    for _ in range(n_rings):
        if pos + 4 > len(blob):
            return None
        (n,) = struct.unpack_from(fmt + "I", blob, pos)
        pos += 4
        if pos + 16 * n > len(blob):
            return None
        rings.append(np.frombuffer(blob, fmt + "f8", 2 * n, pos).reshape(n, 2) if n else np.empty((0, 2)))
        pos += 16 * n
    return rings if pos == len(blob) else None


def _closed(rings: list[np.ndarray]) -> bool:
    """Whether every ring has at least four finite points and ends where it begins."""
    return all(len(xy) >= 4 and np.isfinite(xy).all() and (xy[0] == xy[-1]).all() for xy in rings)


def _wkb_stats(blob: bytes | None) -> tuple[int | None, int | None, bool]:
    """(rings, points, valid) of a WKB polygon; rings and points NULL if malformed."""
    rings = _rings(blob)
    if rings is None:
        return None, None, False
    return len(rings), sum(map(len, rings)), _closed(rings)


_STATS_TYPE = StructType([
    StructField("n_rings", LongType()), StructField("n_points", LongType()),
    StructField("valid", BooleanType()),
])


# Ship this module's decoding helpers with the UDF, so Python workers need no copy of
# the library on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(_STATS_TYPE)
def wkb_polygon_stats(geometry: pd.Series) -> pd.DataFrame:
    rows = [_wkb_stats(None if g is None else bytes(g)) for g in geometry]
    out = pd.DataFrame(rows, columns=["n_rings", "n_points", "valid"])
    return out.astype({"n_rings": "Int64", "n_points": "Int64", "valid": "bool"})


#: Web maps end at this latitude.
MAP_LATITUDE = 85.06
BOUNDS = ["west", "south", "east", "north"]


@F.pandas_udf(StructType([StructField(c, DoubleType()) for c in BOUNDS]))
def polygon_bounds(geometry: pd.Series) -> pd.DataFrame:
    """The least and greatest longitude and latitude of a valid polygon; NULL for others."""
    found = []
    for g in geometry:
        rings = _rings(None if g is None else bytes(g))
        points = np.concatenate(rings) if rings and _closed(rings) else None
        found.append([*points.min(0), *points.max(0)] if points is not None else [None] * 4)
    return pd.DataFrame(found, columns=BOUNDS, dtype="float64").astype("Float64")


def place_order(bits: int = 16) -> Column:
    """A number that is close for most polygons that are close, by the middle of their ``BOUNDS``: the bits of both axes in turn."""
    x, y = (f"CAST(({a} + {b} + {width}) / {2 * width} * {(1 << bits) - 1} AS BIGINT)"
            for a, b, width in (("west", "east", 360), ("south", "north", 180)))
    return F.expr(" + ".join(f"shiftleft(shiftright({axis}, {i}) & 1L, {2 * i + odd})" for i in range(bits) for odd, axis in enumerate((x, y))))


def pixel_rings(rings: list[np.ndarray], zoom: int) -> list[np.ndarray]:
    """The rings in pixels of a web map, 256 x 2^zoom wide and high, without points equal to the one before."""
    width, found = 256 << zoom, []
    for xy in rings:
        lat = np.radians(np.clip(xy[:, 1], -MAP_LATITUDE, MAP_LATITUDE))
        at = np.stack([width * (xy[:, 0] + 180) / 360, width * (1 - np.arcsinh(np.tan(lat)) / np.pi) / 2], 1)
        at = np.clip(np.floor(at), 0, width - 1).astype(np.int32)
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]).any(1)
        found.append(at[new])
    return found


#: Shapes leave a Python worker as soon as they have so many points together.
POINTS_AT_ONCE = 1 << 18
_SHAPE_TYPES = {"geoid10": pa.string(), **dict.fromkeys(("zoom", "west", "north", "east", "south"), pa.int32())}


def _lists(lengths: list[int] | np.ndarray, values: pa.Array) -> pa.Array:
    """``values`` cut into lists of these lengths."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), values)


def _shape_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of plain values and a shape, an array of points for each ring."""
    *plain, shapes = zip(*rows) if rows else [()] * (len(_SHAPE_TYPES) + 1)
    rings = [ring for shape in shapes for ring in shape]
    points = np.concatenate([np.empty((0, 2), np.int32), *rings])
    pairs = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), 2).cast(pa.list_(pa.int32()))
    shape = _lists([len(x) for x in shapes], _lists([len(x) for x in rings], pairs))
    return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(plain, _SHAPE_TYPES.values())), shape], [*_SHAPE_TYPES, "shape"])


def draw_shapes(batches: Iterator[pa.RecordBatch], zooms: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """``map_shapes`` of batches of ids and polygons, holding a bounded number of points however large the polygons are."""
    for batch in batches:
        rows, n_points = [], 0
        for geoid, blob in zip(*batch.columns):
            rings = _rings(blob.as_py())
            if not rings or not _closed(rings):
                continue
            for zoom in zooms:
                shape = pixel_rings(rings, zoom)
                tiles = np.concatenate(shape) // 256
                rows.append((geoid.as_py(), zoom, *tiles.min(0).tolist(), *tiles.max(0).tolist(), shape))
                n_points += len(tiles)
                if n_points >= POINTS_AT_ONCE:
                    yield _shape_batch(rows)
                    rows, n_points = [], 0
        yield _shape_batch(rows)


def map_shapes(polygons: DataFrame, zooms: tuple[int, ...]) -> DataFrame:
    """geoid10, zoom, the least and greatest tile of each valid polygon, and its shape in pixels."""
    return polygons.select("geoid10", "geometry").mapInArrow(
        lambda batches: draw_shapes(batches, zooms),
        "geoid10 string, zoom int, west int, north int, east int, south int, shape array<array<array<int>>>")


def boundary_geometry_audit(boundaries: DataFrame) -> DataFrame:
    """Ring and point counts of every polygon, and whether it is a valid closed polygon."""
    stats = boundaries.select("GEOID", wkb_polygon_stats("geometry").alias("_g"))
    return stats.select("GEOID", "_g.n_rings", "_g.n_points", "_g.valid")
