"""Checks on physical plans: pushdown, no Python in the analysis, no global window."""

import tempfile
from tractshift.operators.ranking import percent_rank_exact
from tractshift.plans import change, jobs
from tractshift.session import materialize
from tractshift.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_filters_reach_the_scan(spark, root):
    plan = _plan(jobs.snapshot_2019(spark, str(root / "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "acs_estimates" in line]
    assert scan and "PushedFilters: [IsNotNull(year), EqualTo(year,2019), In(variable" in scan[0]
    assert "NAME" not in scan[0].split("ReadSchema")[1]


def test_analysis_runs_no_python(spark, root):
    plan = _plan(jobs.neighborhood_change(spark, str(root / "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rank_never_uses_one_partition(spark):
    df = spark.createDataFrame([(f"t{i}", float(i % 17)) for i in range(200)], "geoid10 string, v double")
    plan = _plan(percent_rank_exact(df, ["v"]))
    assert "SinglePartition" not in plan
    assert "Window" in plan


def test_movers_take_the_top_k_before_the_shuffle(spark, root):
    df = jobs.metro_rank_movers(spark, str(root / "sf0.001"), k=3)
    df.collect()
    plan = _plan(df)
    final = plan.split("Initial Plan")[0]
    limits = [i for i, line in enumerate(final.splitlines()) if "WindowGroupLimit" in line]
    shuffles = [i for i, line in enumerate(final.splitlines()) if "Exchange hashpartitioning(cbsacode" in line]
    assert len(limits) == 2 and shuffles and limits[0] < shuffles[0] < limits[1]
    assert max(r.mover_rank for r in df.collect()) <= 3


def test_estimated_rank_shuffles_no_rows(spark):
    from tractshift.operators.ranking import percent_rank_approx

    df = spark.createDataFrame([(f"t{i}", float(i % 23), float(i % 7)) for i in range(300)],
                               "geoid10 string, a double, b double")
    ranked = percent_rank_approx(df, ["a", "b"], buckets=16)
    assert ranked.count() == 300
    final = _plan(ranked).split("Initial Plan")[0]
    shuffles = [line for line in final.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("hashpartitioning(_k" in line for line in shuffles)


def _broadcast_joins(df) -> list[str]:
    df.collect()
    return [line for line in _plan(df).split("Initial Plan")[0].splitlines() if "BroadcastHashJoin" in line]


def test_touched_tracts_and_crosswalk_are_not_broadcast(spark, root):
    t = Tables.from_dir(spark, str(root / "sf0.001"))
    assert not _broadcast_joins(change.touched_tracts(t, t.acs, t.decennial))
    joins = _broadcast_joins(change.panel_for_tracts(t, materialize(t.acs.selectExpr("GEOID AS geoid10").distinct(), "touched")))
    # Only the lists of counties and of excluded tracts are.
    assert joins and all("[state#" in line or "LeftAnti" in line for line in joins)


def test_reallocation_counts_sources_without_holding_them(spark, root):
    moved = jobs.reallocate_variable(spark, str(root / "sf0.001"))
    keys = [line.split("keys=[")[1].split("]")[0] for line in _plan(moved).splitlines() if "keys=[" in line]
    assert keys and not any("trtid10" in k and "GEOID" in k for k in keys)
