"""Extracts that arrive in several deliveries, late or malformed, and stores refreshed from them."""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tractshift.functions.codes import is_tract_id
from tractshift.operators.ranking import percent_rank_approx, percent_rank_exact
from tractshift.plans import jobs, outputs
from tractshift.plans.outputs import refresh_labels, store_labels
from tractshift.sources.tables import Tables


def _split_folder(root, tmp_path):
    """The survey extract as a folder of files and a later delivery whose file is a month old."""
    folder = tmp_path / "tables"
    shutil.copytree(root / "sf0.001", folder)
    os.chmod(folder, 0o755)
    for path in folder.iterdir():
        os.chmod(path, 0o644)
    rows = pq.read_table(folder / "acs_estimates.parquet")
    (folder / "acs_estimates.parquet").rename(folder / "acs_estimates_old.parquet")
    (folder / "acs_estimates.parquet").mkdir()
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), folder / "acs_estimates.parquet" / "part-0.parquet")
    late = folder / "acs_estimates-late.parquet"
    pq.write_table(rows.slice(half), late)
    os.utime(late, (late.stat().st_mtime - 30 * 86400,) * 2)
    return str(folder)


def test_estimated_rank_holds_its_error_for_unequal_columns(spark):
    random = np.random.default_rng(1)
    few = set(random.choice(40_000, 1_000, replace=False).tolist())
    rows = [(str(i), float(random.normal()), float(random.normal(9, 0.001)) if i in few else None) for i in range(40_000)]
    df = spark.createDataFrame(rows, "geoid10 string, a double, b double")
    exact = percent_rank_exact(df, ["a", "b"]).toDF("geoid10", "ea", "eb")
    worst = percent_rank_approx(df, ["a", "b"]).join(exact, "geoid10").agg(
        F.max(F.abs(F.col("r_a") - F.col("ea"))), F.max(F.abs(F.col("r_b") - F.col("eb")))).first()
    assert max(worst) <= 0.001


def test_tract_ids(spark):
    ids = ["11001000100", "1100100010\n", "1100100010", "110010001000", "١١٠٠١٠٠٠١٠٠", "", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select(is_tract_id("id")).collect()
    assert [r[0] for r in rows] == [True] + [False] * 6


def test_refresh_equals_a_rebuild(spark, root, tmp_path):
    t = Tables.from_dir(spark, str(root / "sf0.001"))
    labels = jobs.change_labels(spark, str(root / "sf0.001"))
    ids = [r.geoid10 for r in labels.select("geoid10").orderBy("geoid10").limit(2).collect()]

    def refreshed(stored, now, name):
        store_labels(stored, str(tmp_path / name), None)
        return refresh_labels(spark, now, str(tmp_path / name), str(tmp_path / f"{name}-new")).select(labels.columns)

    def tables(**other):
        return Tables(**({k: getattr(t, k) for k in ("acs", "decennial", "crosswalk", "county_metro", "catalog", "exclusions", "boundaries")} | other))

    nothing = refreshed(tables(acs=t.acs.limit(0), decennial=t.decennial.limit(0)), t, "empty")
    assert nothing.exceptAll(labels).isEmpty() and nothing.count() == labels.count()
    held_back = refreshed(tables(acs=t.acs.where(F.col("GEOID") != ids[0])), t, "held")
    assert held_back.exceptAll(labels).isEmpty() and held_back.count() == labels.count()
    excluded = t.exclusions.union(spark.createDataFrame([(ids[1],)], "geoid10 string"))
    assert refreshed(t, tables(exclusions=excluded), "excluded").where(F.col("geoid10") == ids[1]).isEmpty()
