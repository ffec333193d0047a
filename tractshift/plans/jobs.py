"""Entry points: one function per result, each taking a session and the folder that
holds the input tables (``<folder>/<table>.parquet``) and returning a DataFrame.

Metro parameters are lists of CBSA codes; ``None`` means every metro of the county
lookup for per-metro results.  Results are lazy; nothing runs until an action.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractshift.config import (
    DECENNIAL_CODES, DECENNIAL_YEAR, DEFAULT_CONFIG, SURVEY_CODES, SURVEY_YEAR, AnalysisConfig,
)
from tractshift.functions.arith import ratio, strict_sum
from tractshift.functions.sqltext import strict_steady_sum_sql
from tractshift.operators import audits, geometry
from tractshift.operators.classify import LABEL_COLUMNS, cat_a_pci, cat_c_pci, nc_cats, nc_cats_br
from tractshift.operators.geography import metro_states, select_metro_counties
from tractshift.operators.measures import (
    PCI_COLUMNS, per_capita_income, POPULATION_HOUSING_COLUMNS, POVERTY_COLUMNS, RACE_COLUMNS,
)
from tractshift.operators.panel import exclusion_keys, flag_anomalous_tracts
from tractshift.operators.ranking import percent_rank_approx
from tractshift.operators.regional import regional_per_capita as regional_totals
from tractshift.operators.reshape import union_tables
from tractshift.plans import change as C
from tractshift.session import materialize
from tractshift.sources.extracts import current_cells
from tractshift.sources.tables import Tables, scan_variable_catalog

METRO = DEFAULT_CONFIG.metros


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.from_dir(spark, tables_dir)


# ---------------------------------------------------------------- lookups and scans

def metro_counties(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Counties of the chosen metros with zero-padded state, county and combined codes."""
    return (select_metro_counties(_t(spark, tables_dir).county_metro, metros)
            .select("countyfips", "cbsacode", "state_pad", "county_pad", "countycountyequivalent"))


def variable_lookup(spark: SparkSession, tables_dir: str, dataset: str = "acs5",
                    year: int = SURVEY_YEAR) -> DataFrame:
    """Variables of one dataset and year from the variable catalog."""
    return scan_variable_catalog(_t(spark, tables_dir).catalog, year, dataset)


def boundaries_for_states(spark: SparkSession, tables_dir: str,
                          states: Iterable[str] | None = None, metros: Iterable[str] = METRO) -> DataFrame:
    """Tract polygons of the given states (default: the states of the metro's counties)."""
    t = _t(spark, tables_dir)
    chosen = (spark.createDataFrame([(s,) for s in states], "STATEFP string")
              if states is not None else metro_states(t.county_metro, metros))
    return geometry.boundaries_for_states(t.boundaries, chosen)


# ---------------------------------------------------------------- snapshots and panels

def snapshot_2019(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Wide 2015-2019 snapshot of the metro: the 22 harmonized measures per tract."""
    return C.snapshot_end(_t(spark, tables_dir), metros)


def snapshot_2000_on_2010(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """2000 measures of the metro reallocated onto 2010 tracts."""
    return C.snapshot_base(_t(spark, tables_dir), metros)


def change_panel(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Two-period panel of the metro: every 2010 tract present in either period."""
    return C.change_panel(_t(spark, tables_dir), metros)


def national_change_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-period panel of the whole country, with no metro filter."""
    return C.change_panel(_t(spark, tables_dir), None)


def multi_metro_change_panel(spark: SparkSession, tables_dir: str,
                             metros: Iterable[str] | None = None) -> DataFrame:
    """Change panels of many metros in one job, each as if computed alone."""
    return C.change_panel(_t(spark, tables_dir), metros, per_metro=True)


def retained_panel(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """The metro's panel without the tracts of the curated exclusion list."""
    return C.retained_panel(_t(spark, tables_dir), metros)


def anomalous_tracts(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO,
                     cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Panel tracts with missing or implausibly small population, for manual review."""
    panel = C.change_panel(_t(spark, tables_dir), metros)
    return flag_anomalous_tracts(panel, cfg.min_end_population, cfg.min_base_population)


def metro_anomalous_tracts(spark: SparkSession, tables_dir: str, metros: Iterable[str] | None = None,
                           cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The anomaly report of every metro at once, each metro's panel as if alone."""
    panel = C.change_panel(_t(spark, tables_dir), metros, per_metro=True)
    return flag_anomalous_tracts(panel, cfg.min_end_population, cfg.min_base_population, keys=("cbsacode",))


def panel_period_coverage(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Panel tracts counted by the periods they have and whether they are excluded."""
    t = _t(spark, tables_dir)
    panel = C.change_panel(t, metros)
    flagged = panel.join(exclusion_keys(t.exclusions).withColumn("_x", F.lit(True)), "geoid10", "left")
    e, b = F.col("n_totpop19").isNotNull(), F.col("n_totpop00").isNotNull()
    coverage = (F.when(e & b, "both").when(e, "2019 only").when(b, "2000 only").otherwise("neither"))
    return (flagged.select(coverage.alias("coverage"), F.coalesce("_x", F.lit(False)).alias("excluded"))
            .groupBy("coverage", "excluded").agg(F.count(F.lit(1)).alias("n_tracts")))


# ---------------------------------------------------------------- measures

def _measured(spark, tables_dir, metros=METRO, per_metro=False, corrected=False) -> DataFrame:
    return C.neighborhood_change(_t(spark, tables_dir), metros, per_metro, corrected)


def _labelled(spark, tables_dir, metros=METRO, per_metro=False) -> DataFrame:
    """Labels, per capita incomes and ranks, without the other measures."""
    return C.labels_and_incomes(_t(spark, tables_dir), metros, per_metro)


def _row_measured(spark, tables_dir, metros=METRO, corrected=False) -> DataFrame:
    """Measures that need no regional value, for results that use no rank."""
    return C.row_measured_panel(_t(spark, tables_dir), metros, corrected=corrected)


def neighborhood_change(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """The whole analysis: the 135-column classified tract table of the metro."""
    return _measured(spark, tables_dir, metros)


def neighborhood_change_corrected(spark: SparkSession, tables_dir: str,
                                  metros: Iterable[str] = METRO) -> DataFrame:
    """The whole analysis with the published formula and label slips corrected."""
    return _measured(spark, tables_dir, metros, corrected=True)


def regional_per_capita(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Regional income per head in each period over the retained tracts (one row)."""
    return regional_totals(C.retained_panel(_t(spark, tables_dir), metros))


def metro_regional_per_capita(spark: SparkSession, tables_dir: str,
                              metros: Iterable[str] | None = None) -> DataFrame:
    """Regional income per head of every metro, each computed as if alone."""
    t = _t(spark, tables_dir)
    totals = regional_totals(C.retained_panel(t, metros, per_metro=True), by=("cbsacode",))
    chosen = select_metro_counties(t.county_metro, metros).select("cbsacode").distinct()
    return (chosen.join(F.broadcast(totals), "cbsacode", "left")
            .select("cbsacode", "reg_pci00", "reg_pci19",
                    F.coalesce("n_tracts", F.lit(0)).cast("long").alias("n_tracts")))


def per_capita_income_measures(spark: SparkSession, tables_dir: str,
                               metros: Iterable[str] = METRO) -> DataFrame:
    """Per capita income of each retained tract, its change and regional ratio."""
    return C.regional_income_panel(_t(spark, tables_dir), metros).select("geoid10", *PCI_COLUMNS)


def income_percent_rank(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Exact percent rank of per capita income among the retained tracts, per period."""
    return _labelled(spark, tables_dir, metros).select("geoid10", "r_n_pci00", "r_n_pci19")


def income_percent_rank_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated percent ranks over the whole country, within 0.001 of the exact ones."""
    retained = C.retained_panel(_t(spark, tables_dir), None)
    # The rank reads its input several times (split points, range counts, range ends,
    # estimates): write the tract-level incomes once instead of rerunning the extracts.
    pci = materialize(per_capita_income(retained).select("geoid10", "n_pci00", "n_pci19"), "national_pci")
    return percent_rank_approx(pci, ["n_pci00", "n_pci19"]).select("geoid10", "r_n_pci00", "r_n_pci19")


def metro_income_rank(spark: SparkSession, tables_dir: str, metros: Iterable[str] | None = None) -> DataFrame:
    """Per capita income, regional ratio and rank of every tract within its own metro."""
    return (_labelled(spark, tables_dir, metros, per_metro=True)
            .select("cbsacode", "geoid10", "n_pci00", "n_pci19", "y_pci", "r_n_pci00", "r_n_pci19"))


def metro_rank_movers(spark: SparkSession, tables_dir: str, metros: Iterable[str] | None = None,
                      k: int = 10) -> DataFrame:
    """The ``k`` tracts of each metro whose per capita income rank moved most.

    Ranks are within each metro, as if alone; movement is ``r_n_pci19 - r_n_pci00``
    and tracts are ordered by its size, then by ``geoid10``, so ties are resolved the
    same way every run.  Tracts without both ranks (NULL or NaN) are left out.  The
    limit is the report's purpose: curators review the largest moves first.  The
    ``row_number() <= k`` filter becomes a per-metro top-k on the map side before the
    shuffle, so a metro holding a large share of all tracts sends at most ``k`` rows
    per task.
    """
    ranks = _labelled(spark, tables_dir, metros, per_metro=True)
    r0, r1 = F.col("r_n_pci00"), F.col("r_n_pci19")
    both = ranks.where(r0.isNotNull() & r1.isNotNull() & ~F.isnan(r0) & ~F.isnan(r1))
    moved = both.select("cbsacode", "geoid10", "r_n_pci00", "r_n_pci19", (r1 - r0).alias("rank_change"))
    order = Window.partitionBy("cbsacode").orderBy(F.abs("rank_change").desc(), "geoid10")
    return (moved.withColumn("mover_rank", F.row_number().over(order))
            .where(F.col("mover_rank") <= k))


def poverty_measures(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Poverty-band shares in both periods and their changes."""
    return _row_measured(spark, tables_dir, metros).select("geoid10", *POVERTY_COLUMNS)


def race_measures(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Race and ethnicity shares and changes, with the published formulas."""
    return _row_measured(spark, tables_dir, metros).select("geoid10", *RACE_COLUMNS)


def race_measures_corrected(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Race and ethnicity shares and changes with the two formula slips corrected."""
    return _row_measured(spark, tables_dir, metros, corrected=True).select("geoid10", *RACE_COLUMNS)


def population_housing_change(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Population, housing and tenure change, with the published formulas."""
    return _row_measured(spark, tables_dir, metros).select("geoid10", *POPULATION_HOUSING_COLUMNS)


def population_housing_change_corrected(spark: SparkSession, tables_dir: str,
                                        metros: Iterable[str] = METRO) -> DataFrame:
    """Population, housing and tenure change with the housing-unit denominator corrected."""
    return (_row_measured(spark, tables_dir, metros, corrected=True)
            .select("geoid10", *POPULATION_HOUSING_COLUMNS))


# ---------------------------------------------------------------- labels

def change_labels(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """All five change labels of each retained tract."""
    return _labelled(spark, tables_dir, metros).select("geoid10", *LABEL_COLUMNS)


def change_labels_corrected(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """The five labels with the middle income-band label spelled correctly."""
    return (_labelled(spark, tables_dir, metros)
            .withColumn("catC_pci", cat_c_pci(DEFAULT_CONFIG, corrected=True))
            .select("geoid10", *LABEL_COLUMNS))


def change_labels_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2026-04-01 00:00:00",
                        metros: Iterable[str] = METRO) -> DataFrame:
    """The five labels as they stood when only rows fetched up to ``cutoff`` were known."""
    t = _t(spark, tables_dir).fetched_until(cutoff)
    return C.change_labels(t, metros)


def classify_change(spark, tables_dir, metros=METRO) -> DataFrame:
    """Nine-class label of economic change (from the tract's own measures only)."""
    return _row_measured(spark, tables_dir, metros).select("geoid10", nc_cats(DEFAULT_CONFIG).alias("nc_cats"))


def classify_change_broad(spark, tables_dir, metros=METRO) -> DataFrame:
    """Five-class label of economic change, without strength (own measures only)."""
    return (_row_measured(spark, tables_dir, metros)
            .select("geoid10", nc_cats_br(DEFAULT_CONFIG).alias("nc_cats_br")))


def classify_income_shift(spark, tables_dir, metros=METRO) -> DataFrame:
    """Movement of the tract's income relative to the region (no rank needed)."""
    return (C.regional_income_panel(_t(spark, tables_dir), metros)
            .select("geoid10", cat_a_pci(DEFAULT_CONFIG).alias("catA_pci")))


def classify_rank_30_70(spark, tables_dir, metros=METRO) -> DataFrame:
    """Stayed in the top or bottom 30 percent by per capita income rank."""
    return change_labels(spark, tables_dir, metros).select("geoid10", "catB_pci")


def classify_rank_40_60(spark, tables_dir, metros=METRO) -> DataFrame:
    """Stayed in the bottom, middle or top income-rank band (published spelling)."""
    return change_labels(spark, tables_dir, metros).select("geoid10", "catC_pci")


def classify_rank_40_60_corrected(spark, tables_dir, metros=METRO) -> DataFrame:
    """Income-rank band label with the middle label spelled correctly."""
    return change_labels_corrected(spark, tables_dir, metros).select("geoid10", "catC_pci")


def national_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five labels of every retained tract of the country, as one region."""
    return _labelled(spark, tables_dir, None).select("geoid10", *LABEL_COLUMNS)


def change_class_counts(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Retained tracts per label for each of the five classifiers of the metro."""
    return C.label_counts(change_labels(spark, tables_dir, metros))


def national_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts per label for each classifier over the whole country."""
    return C.label_counts(national_labels(spark, tables_dir))


def metro_class_counts(spark: SparkSession, tables_dir: str, metros: Iterable[str] | None = None) -> DataFrame:
    """Retained tracts per nine-class label in each metro, with their share of the metro."""
    labels = (C.row_measured_panel(_t(spark, tables_dir), metros, per_metro=True)
              .select("cbsacode", nc_cats(DEFAULT_CONFIG).alias("nc_cats")))
    counts = labels.groupBy("cbsacode", "nc_cats").agg(F.count(F.lit(1)).alias("n_tracts"))
    totals = counts.groupBy("cbsacode").agg(F.sum("n_tracts").alias("_n"))
    return (counts.join(F.broadcast(totals), "cbsacode")
            .select("cbsacode", "nc_cats", "n_tracts",
                    (F.col("n_tracts") / F.col("_n")).alias("share")))


def label_population_summary(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Per nine-class label of the metro: tracts, population, and the low-income
    (under 200% of poverty) and higher-income populations in both periods.

    Sums are NULL when any tract's value is.
    """
    df = _row_measured(spark, tables_dir, metros).withColumn("nc_cats", nc_cats(DEFAULT_CONFIG))
    return df.groupBy("nc_cats").agg(
        F.count(F.lit(1)).alias("n_tracts"),
        *[strict_sum(f"n_{m}{t}").alias(f"{alias}{t}")
          for m, alias in (("totpop", "pop"), ("u200pctpov", "low_income"), ("ov200pctpov", "higher_income"))
          for t in ("00", "19")])


def class_transition_matrix(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Income-rank persistence against broad economic change over the retained tracts."""
    labels = change_labels(spark, tables_dir, metros)
    counts = labels.groupBy("catB_pci", "nc_cats_br").agg(F.count(F.lit(1)).alias("n_tracts"))
    # One row per pair of labels (at most 3 x 5), so the total over all rows is a window
    # on a table of fixed size, not a second run of the labels.
    total = F.sum("n_tracts").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_tracts") / total)


def county_change_summary(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Population, income and label counts of the retained tracts of each county."""
    df = (_row_measured(spark, tables_dir, metros)
          .withColumns({"nc_cats": nc_cats(DEFAULT_CONFIG), "countyfips": F.substring("geoid10", 1, 5)}))
    out = df.groupBy("countyfips").agg(
        F.count(F.lit(1)).alias("n_tracts"),
        strict_sum("n_totpop00").alias("totpop00"), strict_sum("n_totpop19").alias("totpop19"),
        strict_sum("n_agginc00").alias("agginc00"), strict_sum("n_agginc19").alias("agginc19"),
        F.count(F.when(F.col("nc_cats").startswith("economic expansion"), 1)).alias("n_expansion"),
        F.count(F.when(F.col("nc_cats").startswith("economic decline"), 1)).alias("n_decline"))
    return out.select("countyfips", "n_tracts", "totpop00", "totpop19", "agginc00", "agginc19",
                      ratio("agginc00", "totpop00").alias("pci00"),
                      ratio("agginc19", "totpop19").alias("pci19"), "n_expansion", "n_decline")


# ---------------------------------------------------------------- geometry

def attach_geometry(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Polygons attached to every retained tract of the metro, keeping tracts with none."""
    t = _t(spark, tables_dir)
    polygons = geometry.boundaries_for_states(t.boundaries, metro_states(t.county_metro, metros))
    return geometry.attach_geometry(change_labels(spark, tables_dir, metros), polygons, keep_unmatched=True)


def attach_geometry_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National variant: polygons attached, only tracts that have one."""
    t = _t(spark, tables_dir)
    polygons = geometry.boundaries_for_states(t.boundaries, None)
    return geometry.attach_geometry(national_labels(spark, tables_dir), polygons, keep_unmatched=False)


def tracts_without_boundary(spark: SparkSession, tables_dir: str, metros: Iterable[str] = METRO) -> DataFrame:
    """Retained tracts with no polygon, and polygons in retained tracts' counties with no
    retained tract."""
    t = _t(spark, tables_dir)
    # Read three times below: write the retained tract ids once.
    retained = materialize(C.retained_panel(t, metros).select("geoid10"), "retained_tracts")
    polygons = geometry.boundaries_for_states(t.boundaries, metro_states(t.county_metro, metros)).select("geoid10")
    no_polygon = retained.join(polygons, "geoid10", "left_anti").withColumn("side", F.lit("no_polygon"))
    counties = retained.select(F.substring("geoid10", 1, 5).alias("_c")).distinct()
    no_tract = (polygons.join(retained, "geoid10", "left_anti")
                .join(counties, F.substring(polygons["geoid10"], 1, 5) == counties["_c"], "left_semi")
                .withColumn("side", F.lit("no_tract")))
    return union_tables(no_polygon, no_tract)


def boundary_geometry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ring and point counts of every polygon and whether it is a valid closed polygon."""
    return geometry.boundary_geometry_audit(_t(spark, tables_dir).boundaries)


# ---------------------------------------------------------------- audits

def crosswalk_weight_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2000 tracts whose crosswalk weights do not add up to one."""
    return audits.crosswalk_weight_audit(_t(spark, tables_dir).crosswalk)


def duplicate_cell_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract cells fetched more than once, and whether the fetches disagree."""
    t = _t(spark, tables_dir)
    return audits.duplicate_cell_conflicts(t.acs, t.decennial)


def extract_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts whose extract lacks some of the variables the change measures need."""
    t = _t(spark, tables_dir)
    end = audits.extract_completeness(t.acs, SURVEY_YEAR, list(SURVEY_CODES.values()))
    base = audits.extract_completeness(t.decennial, DECENNIAL_YEAR, list(DECENNIAL_CODES.values()))
    return union_tables(end, base)


def unmatched_base_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2000 tracts that no crosswalk edge carries onto 2010 tracts, with their population."""
    t = _t(spark, tables_dir)
    return audits.unmatched_base_tracts(t.decennial, t.crosswalk, DECENNIAL_YEAR, DECENNIAL_CODES["totpop"])


def reallocation_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, the 2000 population before and after the crosswalk."""
    t = _t(spark, tables_dir)
    return audits.reallocation_conservation(t.decennial, t.crosswalk, DECENNIAL_YEAR, DECENNIAL_CODES["totpop"])


def exclusion_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats, blanks and ids naming no tract in the curated exclusion list."""
    t = _t(spark, tables_dir)
    return audits.exclusion_list_audit(t.exclusions, C.panel_keys(t))


def reallocate_variable(spark: SparkSession, tables_dir: str,
                        codes: Iterable[str] | None = None) -> DataFrame:
    """Any 2000 tract count moved onto 2010 tracts: (geoid10, variable, value, n_sources)."""
    t = _t(spark, tables_dir)
    cells = current_cells(t.decennial, DECENNIAL_YEAR, codes).select("GEOID", "variable", "value")
    # A source tract counts once for a target, by the first of its edges there: marking it
    # spares holding every (target, variable, source) to count them.
    nth = F.row_number().over(Window.partitionBy("trtid00", "trtid10").orderBy("weight"))
    edges = t.crosswalk.select("trtid00", "trtid10", "weight", (nth == 1).alias("counts"))
    moved = cells.join(edges, cells["GEOID"] == edges["trtid00"])
    return (moved.groupBy(F.col("trtid10").alias("geoid10"), "variable")
            .agg(F.expr(strict_steady_sum_sql("value * weight")).alias("value"),
                 F.count_if("counts").alias("n_sources")))
