"""The WKB polygon audit on hand-made polygons (all made up for the test)."""

import math
import struct

import pyarrow as pa

from tractshift.operators.geometry import POINTS_AT_ONCE, boundary_geometry_audit, draw_shapes


def _polygon(rings, order="<", gtype=3):
    out = bytes([1 if order == "<" else 0]) + struct.pack(order + "II", gtype, len(rings))
    for ring in rings:
        out += struct.pack(order + "I", len(ring))
        for x, y in ring:
            out += struct.pack(order + "dd", x, y)
    return out


SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]
HOLE = [(0.2, 0.2), (0.4, 0.2), (0.4, 0.4), (0.2, 0.2)]


def test_audit(spark):
    cases = {
        "ok": (_polygon([SQUARE, HOLE]), 2, 9, True),
        "big_endian": (_polygon([SQUARE], ">"), 1, 5, True),
        "open": (_polygon([SQUARE[:-1] + [(0.0, 0.5)]]), 1, 5, False),
        "short": (_polygon([[(0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]]), 1, 3, False),
        "nan": (_polygon([[(0.0, 0.0), (float("nan"), 0.0), (1.0, 1.0), (0.0, 0.0)]]), 1, 4, False),
        "point": (_polygon([SQUARE], gtype=1), None, None, False),
        "truncated": (_polygon([SQUARE])[:-8], None, None, False),
        "trailing": (_polygon([SQUARE]) + b"\x00", None, None, False),
        "empty": (b"", None, None, False),
    }
    rows = [(k, None, None, None, None, 0, 0, 2019, v[0]) for k, v in cases.items()]
    df = spark.createDataFrame(rows, "GEOID string, STATEFP string, COUNTYFP string, TRACTCE string, "
                                     "NAMELSAD string, ALAND bigint, AWATER bigint, year int, geometry binary")
    got = {r["GEOID"]: (r["n_rings"], r["n_points"], r["valid"]) for r in boundary_geometry_audit(df).collect()}
    assert got == {k: v[1:] for k, v in cases.items()}


def test_large_shapes_leave_in_small_batches():
    circle = [(math.cos(i * math.pi / 2000), math.sin(i * math.pi / 2000)) for i in range(4000)]
    ids = [f"t{i}" for i in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array([_polygon([circle + circle[:1]])] * 200)], ["geoid10", "geometry"])
    found = list(draw_shapes(iter([batch]), (12,)))
    points = [sum(len(ring) for shape in b.column("shape") for ring in shape) for b in found]
    assert max(points) < POINTS_AT_ONCE + 4001 and sum(points) > 2 * POINTS_AT_ONCE
    assert [x for b in found for x in b.column("geoid10").to_pylist()] == ids
