"""Round trips of the writers, reruns of the table jobs and restarts of the streams."""

import math
import os
import shutil
import struct
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tractshift.operators.geometry import BOUNDS
from tractshift.plans import jobs, outputs
from tractshift.plans import reference_sql as R


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_export_change_delimited(spark, root):
    d = str(root / "sf0.001")
    out = _fresh()
    outputs.export_change_delimited(spark, d, out)
    back = outputs.export_change_delimited(spark, d, out)  # a rerun overwrites
    want = jobs.neighborhood_change(spark, d).select(*outputs.EXPORT_COLUMNS).collect()
    got = {r["geoid10"]: r for r in back.collect()}
    assert len(got) == len(want) == back.count()
    for w in want:
        g = got[w["geoid10"]]
        for c in ("n_pci00", "n_pci19", "y_pci"):
            if w[c] is None:
                assert g[c] is None
            elif math.isnan(w[c]):
                assert float(g[c]) != float(g[c])
            else:
                assert float(g[c]) == w[c]
        assert all(g[c] == w[c] for c in ("nc_cats", "nc_cats_br", "catA_pci", "catB_pci", "catC_pci"))


def test_gis_export_round_trip(spark, root):
    d = str(root / "odd")
    out = _fresh()
    outputs.tract_change_gis_export(spark, d, out)
    back = outputs.tract_change_gis_export(spark, d, out)
    want = jobs.attach_geometry(spark, d).withColumns(
        {"state": F.substring("geoid10", 1, 2), "crs": F.lit("EPSG:4269")}).select(*back.columns)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def _square(west, south, side=0.01):
    corners = [(west, south), (west + side, south), (west + side, south + side), (west, south + side), (west, south)]
    return struct.pack("<BIII10d", 1, 3, 1, 5, *[c for corner in corners for c in corner])


def _boxes_of_row_groups(metadata):
    for i in range(metadata.num_row_groups):
        columns = [metadata.row_group(i).column(j) for j in range(metadata.num_columns)]
        yield {c.path_in_schema: (c.statistics.min, c.statistics.max) for c in columns if c.path_in_schema in BOUNDS}


def test_upsert_rerun_is_a_no_op(spark, root):
    d = str(root / "odd")
    out = _fresh()
    first = outputs.upsert_late_cells(spark, d, out)
    from tractshift.plans.outputs import CELL_SCHEMA, merge_cells
    from tractshift.sources.tables import Tables
    stored = spark.read.schema(CELL_SCHEMA).parquet(f"{out}/v1")
    acs = Tables.from_dir(spark, d).acs.where(F.col("fetched_at") >= F.lit("2026-04-01").cast("timestamp"))
    again = merge_cells(stored, acs)
    assert again.exceptAll(stored).count() == 0 and stored.exceptAll(again).count() == 0
    assert_same_rows(first, duck_for(d).sql(R.UPSERT_LATE_CELLS_SQL))


def test_incremental_refresh_rerun_is_a_no_op(spark, root):
    d = str(root / "sf0.001")
    out = _fresh()
    first = outputs.incremental_change_refresh(spark, d, out)
    from tractshift.sources.tables import Tables
    again = outputs.refresh_labels(spark, Tables.from_dir(spark, d), f"{out}/refreshed", f"{out}/again")
    assert_same_rows(first, duck_for(d).sql(R.INCREMENTAL_CHANGE_REFRESH_SQL))
    a = first.collect()
    b = again.select(*first.columns).collect()
    assert sorted(a) == sorted(b)


def test_boundary_audit(spark, root):
    d = str(root / "odd")
    rows = jobs.boundary_geometry_audit(spark, d).collect()
    assert len(rows) == spark.read.parquet(f"{d}/tract_boundaries.parquet").count()
    assert all((r["valid"] is False) or (r["n_rings"] >= 1 and r["n_points"] >= 4 * r["n_rings"]) for r in rows)


def _deliveries(src, parts=3):
    """A folder where each extract arrives as ``parts`` files in fetch-time order (the
    re-fetched late rows last), with the fixed tables beside them."""
    d = _fresh()
    for name in ("tract_crosswalk", "county_metro", "variable_catalog", "tract_exclusions", "tract_boundaries"):
        shutil.copyfile(src / f"{name}.parquet", f"{d}/{name}.parquet")
    start = 1_700_000_000
    for name in ("acs_estimates", "decennial_counts"):
        table = pq.read_table(src / f"{name}.parquet").sort_by("fetched_at")
        cuts = [table.num_rows * i // parts for i in range(parts + 1)]
        for i in range(parts):
            path = f"{d}/{name}.parquet" if i == 0 else f"{d}/{name}-{i}.parquet"
            pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
            os.utime(path, (start + 10 * i, start + 10 * i))
    return d


def _batches(checkpoint):
    return len([p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()])
