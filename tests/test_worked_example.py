"""A hand-checkable example from crosswalk to labels.

All tracts, values and weights are made up for the test.  2000 tracts A-D map onto
2010 tracts T1-T4 (D has no edge and is lost); T5 exists only in 2019.  T4 and T5 are
excluded, so the region is T1-T3.
"""

import pytest

from tractshift.plans import change as C
from tractshift.sources.tables import SCHEMAS, Tables

TS = "2026-02-01 00:00:00"
A, B, Cc, D = "11001000001", "11001000002", "11001000003", "11001000004"
T1, T2, T3, T4, T5 = (f"1100110000{i}" for i in range(1, 6))

BASE = {A: (4000, 120e6, 3000), B: (2000, 40e6, 1000), Cc: (3000, 150e6, 2700), D: (500, 10e6, 300)}
END = {T1: (3500, 140e6, 2000), T2: (3200, 224e6, 2400), T3: (1500, 120e6, 1350), T5: (1200, 48e6, 900)}
EDGES = [(A, T1, 0.75), (A, T2, 0.25), (B, T2, 1.0), (Cc, T3, 0.5), (Cc, T4, 0.5)]


def _tables(spark, exclusions):
    from datetime import datetime
    ts = datetime.fromisoformat(TS)
    acs, dec = [], []
    for g, (pop, inc, ov) in END.items():
        for code, v in (("B01003_001", pop), ("B19313_001", inc), ("C17002_001", pop), ("C17002_008", ov)):
            acs.append((g, "n", code, float(v), None, "11", "001", 2019, "acs5", ts))
    for g, (pop, inc, ov) in BASE.items():
        for code, v in (("P001001", pop), ("P083001", inc), ("P088001", pop), ("P088010", ov)):
            dec.append((g, "n", code, float(v), "11", "001", 2000, "sf3", ts))
    metro = [("47900", None, None, "t", "Metropolitan Statistical Area", "c", "s", "11", "1", "Central")]
    return Tables(
        acs=spark.createDataFrame(acs, SCHEMAS["acs_estimates"]),
        decennial=spark.createDataFrame(dec, SCHEMAS["decennial_counts"]),
        crosswalk=spark.createDataFrame([(s, t, w, None, None, None) for s, t, w in EDGES], SCHEMAS["tract_crosswalk"]),
        county_metro=spark.createDataFrame(metro, SCHEMAS["county_metro"]),
        catalog=spark.createDataFrame([], SCHEMAS["variable_catalog"]),
        exclusions=spark.createDataFrame([(g,) for g in exclusions], SCHEMAS["tract_exclusions"]),
        boundaries=spark.createDataFrame([], SCHEMAS["tract_boundaries"]),
    )


def test_reallocated_panel(spark):
    panel = {r["geoid10"]: r for r in C.change_panel(_tables(spark, [])).collect()}
    assert set(panel) == {T1, T2, T3, T4, T5}
    assert (panel[T1]["n_totpop00"], panel[T1]["n_agginc00"], panel[T1]["n_ov200pctpov00"]) == (3000, 90e6, 2250)
    assert (panel[T2]["n_totpop00"], panel[T2]["n_agginc00"], panel[T2]["n_ov200pctpov00"]) == (3000, 70e6, 1750)
    assert panel[T4]["n_totpop19"] is None and panel[T5]["n_totpop00"] is None


def test_labels(spark):
    out = {r["geoid10"]: r for r in C.neighborhood_change(_tables(spark, [T4, T5])).collect()}
    assert set(out) == {T1, T2, T3}
    t1, t2, t3 = out[T1], out[T2], out[T3]
    assert t1["p_ov200pctpov"] == pytest.approx(-0.111111, abs=1e-6)
    assert t1["c_u200pctpov"] == pytest.approx(0.178571, abs=1e-6) and t1["a_u200pctpov"] == 750
    assert t2["p_ov200pctpov"] == pytest.approx(0.371429, abs=1e-6) and t2["a_u200pctpov"] == -450
    assert t3["p_ov200pctpov"] == 0 and t3["c_u200pctpov"] == 0
    assert [t1["y_pci"], t2["y_pci"], t3["y_pci"]] == pytest.approx([-0.279761, 0.441270, -0.240373], abs=1e-6)
    assert (t1["r_n_pci00"], t1["r_n_pci19"], t2["r_n_pci00"], t2["r_n_pci19"]) == (0.5, 0.0, 0.0, 0.5)
    assert (t3["r_n_pci00"], t3["r_n_pci19"]) == (1.0, 1.0)
    assert t1["nc_cats"] == "economic decline with low-income concentration - strong"
    assert t2["nc_cats"] == "economic expansion with displacement - moderate"
    assert t3["nc_cats"] == "other"
    assert [t["catA_pci"] for t in (t1, t2, t3)] == ["decline 10% or more", "increase 10% or greater",
                                                     "decline 10% or more"]
    assert [t["catB_pci"] for t in (t1, t2, t3)] == ["stayed between 30% & 70% regional pci"] * 2 + [
        "stayed 70% or over regional pci"]
    assert [t["catC_pci"] for t in (t1, t2, t3)] == ["other", "other", "stayed above 60th pctile of per capita income"]
    assert len(out[T1]) == 135


def test_kept_one_period_tract_nulls_regional_values(spark):
    out = C.neighborhood_change(_tables(spark, [T5])).collect()
    assert all(r["y_pci"] is None and r["catA_pci"] == "lt 10% change" for r in out)


def test_identity_crosswalk_conserves_totals(spark):
    t = _tables(spark, [])
    ident = spark.createDataFrame([(g, g, 1.0, None, None, None) for g in BASE], SCHEMAS["tract_crosswalk"])
    base = C.snapshot_base(Tables(t.acs, t.decennial, ident, t.county_metro, t.catalog, t.exclusions, t.boundaries))
    got = {r["geoid10"]: r["n_totpop00"] for r in base.collect()}
    assert got == {g: float(v[0]) for g, v in BASE.items()}
