"""The operators that add one measure family, the period harmonizers and the scans.

Each family operator must add exactly its slice of the full measure projection, with
the same values; the scans must keep exactly the rows asked for and filter at the
Parquet scan.
"""

import math

import pytest

from tractshift.config import BASE_SUFFIX as B, END_SUFFIX as E, STEMS
from tractshift.operators import measures as M
from tractshift.operators.reshape import harmonize_base_period, harmonize_end_period, measure_columns
from tractshift.sources import (
    scan_boundaries, scan_decennial_counts, scan_survey_estimates, scan_variable_catalog,
)
from tractshift.sources.tables import Tables

PANEL = ["geoid10", *measure_columns(E), *measure_columns(B)]


def _panel(spark):
    # Invented tracts: ordinary counts, a tract with zeros (0/0 and x/0), one with a NULL
    # base period and one with equal counts in both periods.
    rows = []
    for i, scale in enumerate([1.0, 0.0, None, 3.0]):
        end = [None if scale is None else (k + 1) * 10.0 + i for k in range(len(STEMS))]
        base = [(k + 2) * 7.0 * scale if scale is not None else None for k in range(len(STEMS))]
        if i == 3:
            base = list(end)
        rows.append((f"1100100010{i}", *[v if i != 1 else 0.0 for v in end], *base))
    schema = ", ".join(["geoid10 string", *[f"`{c}` double" for c in PANEL[1:]]])
    return spark.createDataFrame(rows, schema)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


FAMILIES = [
    (M.poverty_shares, {}, [c for c in M.POVERTY_COLUMNS if c.startswith("s_")]),
    (M.poverty_change, {}, [c for c in M.POVERTY_COLUMNS if not c.startswith("s_")]),
    (M.race_shares, {}, [c for c in M.RACE_COLUMNS if c.startswith("s_")]),
    (M.race_shares, {"corrected": True}, [c for c in M.RACE_COLUMNS if c.startswith("s_")]),
    (M.race_change, {}, [c for c in M.RACE_COLUMNS if not c.startswith("s_")]),
    (M.race_change, {"corrected": True}, [c for c in M.RACE_COLUMNS if not c.startswith("s_")]),
    (M.per_capita_income, {}, ["n_pci00", "n_pci19", "a_pci"]),
    (M.population_change, {}, ["a_totpop", "a_totpoppov", "a_totpopraceth", "p_totpoppov", "p_totpopraceth"]),
    (M.housing_change, {}, [f"{p}_{m}" for p in "ap" for m in ("hu", "huten", "huown", "hurent")]),
    (M.housing_change, {"corrected": True}, [f"{p}_{m}" for p in "ap" for m in ("hu", "huten", "huown", "hurent")]),
    (M.tenure_shares, {}, ["s_huown00", "s_huown19", "s_hurent00", "s_hurent19", "c_huown", "c_hurent"]),
]


@pytest.mark.parametrize("op,kw,expected", FAMILIES)
def test_family_is_its_slice_of_the_full_projection(spark, op, kw, expected):
    panel = _panel(spark)
    got = op(panel, **kw)
    added = got.columns[len(PANEL):]
    assert sorted(added) == sorted(expected)
    full = {r["geoid10"]: r for r in M.row_measures(panel, kw.get("corrected", False)).collect()}
    for row in got.collect():
        for c in added:
            assert _same(row[c], full[row["geoid10"]][c]), (row["geoid10"], c)


def test_population_change_has_no_relative_total(spark):
    assert "p_totpop" not in M.population_change(_panel(spark)).columns


def test_published_slips_only_without_correction(spark):
    panel = _panel(spark)
    pub = {r["geoid10"]: r for r in M.race_change(panel).collect()}
    fix = {r["geoid10"]: r for r in M.race_change(panel, corrected=True).collect()}
    # p_blklat divides the change by itself: 1 wherever the change is finite and non-zero.
    assert pub["11001000100"]["p_blklat"] == 1.0
    assert fix["11001000100"]["p_blklat"] != 1.0
    hs = {r["geoid10"]: r for r in M.housing_change(panel).collect()}
    hc = {r["geoid10"]: r for r in M.housing_change(panel, corrected=True).collect()}
    assert hs["11001000100"]["p_huten"] != hc["11001000100"]["p_huten"]


def test_harmonize_periods(spark):
    base_codes = [s for s in STEMS if s not in ("50to99pctpov", "upov", "u200pctpov", "blklat")]
    cols = ["GEOID", *base_codes, "x75to99pctpov", "x50to74pctpov"]
    vals = ["t", *[float(i + 1) for i in range(len(base_codes))], 5.0, None]
    wide = spark.createDataFrame([tuple(vals)], ", ".join(
        ["GEOID string", *[f"`{c}` double" for c in cols[1:]]]))
    base = harmonize_base_period(wide).collect()[0]
    # A NULL band makes the merged band and upov NULL; u200pctpov does not use it.
    assert base["50to99pctpov"] is None and base["upov"] is None
    assert base["u200pctpov"] == base["totpoppov"] - base["ov200pctpov"]
    assert "x75to99pctpov" not in base.asDict()
    assert base["blklat"] == base["nlblk"] + base["lat"]
    end_cols = ["GEOID", *base_codes, "50to99pctpov"]
    end_wide = spark.createDataFrame([("t", *[float(i + 1) for i in range(len(base_codes))], 4.0)],
                                     ", ".join(["GEOID string", *[f"`{c}` double" for c in end_cols[1:]]]))
    end = harmonize_end_period(end_wide, suffix=E).collect()[0]
    assert end[f"n_upov{E}"] == end[f"n_u50pctpov{E}"] + 4.0
    assert end[f"n_u200pctpov{E}"] == end[f"n_totpoppov{E}"] - end[f"n_ov200pctpov{E}"]
    assert list(end.asDict()) == ["GEOID", *measure_columns(E)]


def _scan_line(df, table):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    return [line for line in plan.splitlines() if "FileScan parquet" in line and table in line][0]


def test_scans_keep_the_asked_rows_and_push_filters(spark, root):
    d = str(root / "sf0.001")
    t = Tables.from_dir(spark, d)
    acs = scan_survey_estimates(t.acs, 2019, "acs5", ["B01003_001"])
    assert {(r[0], r[1], r[2]) for r in acs.select("year", "survey", "variable").distinct().collect()} \
        == {(2019, "acs5", "B01003_001")}
    assert acs.count() == t.acs.where("variable = 'B01003_001' AND year = 2019 AND survey = 'acs5'").count()
    assert "EqualTo(survey,acs5)" in _scan_line(acs, "acs_estimates")
    dec = scan_decennial_counts(t.decennial, codes=["P001001"])
    assert dec.count() == t.decennial.where("variable = 'P001001' AND year = 2000 AND sumfile = 'sf3'").count()
    assert "EqualTo(sumfile,sf3)" in _scan_line(dec, "decennial_counts")
    none = scan_survey_estimates(t.acs, 2000)
    assert none.count() == 0
    polys = scan_boundaries(t.boundaries, 2019, ["11", "24"])
    assert {r[0] for r in polys.select("STATEFP").distinct().collect()} <= {"11", "24"}
    assert polys.count() == t.boundaries.where("STATEFP IN ('11', '24') AND year = 2019").count()
    assert "In(STATEFP" in _scan_line(polys, "tract_boundaries")
    assert scan_boundaries(t.boundaries).count() == t.boundaries.where("year = 2019").count()
    cat = scan_variable_catalog(t.catalog, 2000, "sf3")
    assert cat.columns == ["name", "label", "concept"]
    assert cat.count() == t.catalog.where("year = 2000 AND dataset = 'sf3'").count() > 0
