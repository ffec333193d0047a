"""Audits and summaries over the tracts of the worked example, with values worked out by hand.

The example's made-up tables are written to a folder, with a repeated cell, an edge of a
tract that has no counts, exclusions listed twice or naming nothing, and polygons for
two retained tracts and one that isn't in the panel.
"""

from dataclasses import fields
from datetime import datetime

import pytest

from tests.test_worked_example import D, T1, T2, T3, T4, T5, _tables
from tractshift.plans import jobs
from tractshift.sources.tables import SCHEMAS

NAMES = {"acs": "acs_estimates", "decennial": "decennial_counts", "crosswalk": "tract_crosswalk",
         "county_metro": "county_metro", "catalog": "variable_catalog", "exclusions": "tract_exclusions",
         "boundaries": "tract_boundaries"}
NO_COUNTS, NO_PANEL, NO_TRACT = "11001000009", "11001100009", "99999999999"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = _tables(spark, [T4, T5, T4, NO_TRACT])
    earlier = [(T1, "n", "B01003_001", 3400.0, None, "11", "001", 2019, "acs5", datetime(2026, 1, 1))]
    shapes = [(g, "11", "001", g[5:], "t", 1, 0, 2019, b"") for g in (T1, T2, NO_PANEL)]
    more = {"acs": earlier, "crosswalk": [(NO_COUNTS, T1, 0.5, None, None, None)], "boundaries": shapes}
    path = tmp_path_factory.mktemp("worked")
    for field in fields(made):
        name = NAMES[field.name]
        rows = getattr(made, field.name).union(spark.createDataFrame(more.get(field.name, []), SCHEMAS[name]))
        rows.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_reallocated_population(spark, folder):
    moved = jobs.reallocate_variable(spark, folder, ["P001001"])
    assert rows_of(moved, "geoid10", "variable", "value", "n_sources") == [
        (T1, "P001001", 3000, 1), (T2, "P001001", 3000, 2), (T3, "P001001", 1500, 1), (T4, "P001001", 1500, 1)]


def test_population_lost_by_the_crosswalk(spark, folder):
    kept = jobs.reallocation_conservation(spark, folder)
    assert rows_of(kept, "state", "county", "pop_before", "pop_after", "n_unmatched") == [("11", "001", 9500, 9000, 1)]
    assert rows_of(jobs.unmatched_base_tracts(spark, folder), "GEOID", "totpop") == [(D, 500)]


def test_weights_that_do_not_add_up(spark, folder):
    assert rows_of(jobs.crosswalk_weight_audit(spark, folder), "trtid00", "n_edges", "weight_sum") == [(NO_COUNTS, 1, 0.5)]


def test_cell_delivered_twice(spark, folder):
    assert rows_of(jobs.duplicate_cell_conflicts(spark, folder), "*") == [
        (2019, T1, "B01003_001", 2, 2, 3400, 3500)]


def test_tracts_that_lack_variables(spark, folder):
    lacking = rows_of(jobs.extract_completeness(spark, folder), "year", "GEOID", "n_present", "n_required")
    assert [r for r in lacking if r[0] == 2019] == [(2019, g, 4, 19) for g in (T1, T2, T3, T5)]
    assert [r[2:] for r in lacking if r[0] == 2000] == [(4, 20)] * 4


def test_exclusions_listed_twice_or_naming_nothing(spark, folder):
    assert rows_of(jobs.exclusion_list_audit(spark, folder), "geoid10", "n_listed", "in_panel") == [
        (T4, 2, True), (T5, 1, True), (NO_TRACT, 1, False)]


def test_tracts_and_polygons_without_each_other(spark, folder):
    assert rows_of(jobs.tracts_without_boundary(spark, folder), "geoid10", "side") == [
        (T3, "no_polygon"), (NO_PANEL, "no_tract")]


def test_county_summary(spark, folder):
    [row] = jobs.county_change_summary(spark, folder).collect()
    assert (row["countyfips"], row["n_tracts"], row["totpop00"], row["totpop19"]) == ("11001", 3, 7500, 8200)
    assert (row["agginc00"], row["agginc19"], row["n_expansion"], row["n_decline"]) == (235e6, 484e6, 1, 1)
    assert (row["pci00"], row["pci19"]) == pytest.approx((31333.3333, 59024.3902), abs=1e-3)


def test_label_counts(spark, folder):
    third = pytest.approx(1 / 3)
    assert rows_of(jobs.metro_class_counts(spark, folder), "cbsacode", "nc_cats", "n_tracts", "share") == [
        ("47900", "economic decline with low-income concentration - strong", 1, third),
        ("47900", "economic expansion with displacement - moderate", 1, third), ("47900", "other", 1, third)]
    pairs = rows_of(jobs.class_transition_matrix(spark, folder), "catB_pci", "n_tracts", "share")
    assert pairs == [("stayed 70% or over regional pci", 1, third)] + [("stayed between 30% & 70% regional pci", 1, third)] * 2
