"""The neighborhood change analysis as one lazy plan.

Scope of an analysis:

* ``metros=("47900",)``: one region made of the counties of the listed metros,
  pooled, as the method is published;
* ``metros=None``: the whole country as one region, with no county filter and every
  crosswalk edge;
* ``per_metro=True``: every listed metro (all of them when ``metros`` is None) is its
  own region, computed as if alone, in one job; rows carry ``cbsacode``.

Plan shape, for any scope: two pruned scans of the extracts, each widened by one
aggregation on the tract id; the base period joins the crosswalk and is summed on
the current tract id; the periods meet in a full outer join that reuses both
aggregations' partitioning; the exclusion list is an anti join; measures and labels
are projections; regional totals are one small aggregate and ranks are the
distributed rank of ``operators.ranking``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.config import (
    BASE_SUFFIX as B, DECENNIAL_CODES, DECENNIAL_YEAR, DEFAULT_CONFIG, END_SUFFIX as E,
    STEMS, SURVEY_CODES, SURVEY_YEAR, AnalysisConfig,
)
from tractshift.operators.classify import LABEL_COLUMNS, classify
from tractshift.operators.crosswalk import reallocate
from tractshift.operators.geography import metro_county_keys, restrict_to_counties
from tractshift.operators.measures import RESULT_DERIVED_COLUMNS, relative_income_index, row_measures
from tractshift.operators.panel import exclude_tracts, join_periods
from tractshift.operators.ranking import percent_rank_approx, percent_rank_exact
from tractshift.operators.regional import attach_regional, regional_per_capita
from tractshift.operators.reshape import harmonize_base_period, harmonize_end_period, measure_columns
from tractshift.sources.extracts import wide_current
from tractshift.session import materialize
from tractshift.sources.tables import Tables

DEFAULT_METROS = DEFAULT_CONFIG.metros
PANEL_COLUMNS = ["geoid10", *measure_columns(E), *measure_columns(B)]


#: What regional values, ranks and labels are computed from.
LABEL_INPUTS = ("n_agginc00", "n_agginc19", "n_totpop00", "n_totpop19", "n_pci00", "n_pci19",
                "a_u200pctpov", "c_u200pctpov", "p_ov200pctpov")


def _keys(per_metro: bool) -> tuple[str, ...]:
    return ("cbsacode",) if per_metro else ()


def scoped_extract(t: Tables, extract: DataFrame, metros: Iterable[str] | None,
                   per_metro: bool) -> DataFrame:
    """Extract rows of the analysis scope, tagged with ``cbsacode`` when per metro."""
    if metros is None and not per_metro:
        return extract
    counties = metro_county_keys(t.county_metro, metros, tag=per_metro)
    return restrict_to_counties(extract, counties, tag=per_metro)


def snapshot_end(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                 per_metro: bool = False) -> DataFrame:
    """Wide 2015-2019 snapshot: one row per tract with the 22 ``n_<stem>19`` measures."""
    keys = _keys(per_metro)
    rows = scoped_extract(t, t.acs, metros, per_metro)
    wide = wide_current(rows, SURVEY_YEAR, SURVEY_CODES, keys).withColumnRenamed("GEOID", "geoid10")
    return harmonize_end_period(wide, (*keys, "geoid10"), suffix=E)


def snapshot_base_unweighted(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                             per_metro: bool = False) -> DataFrame:
    """Wide 2000 snapshot on 2000 tracts: one row per 2000 tract, 22 stems."""
    keys = _keys(per_metro)
    rows = scoped_extract(t, t.decennial, metros, per_metro)
    return harmonize_base_period(wide_current(rows, DECENNIAL_YEAR, DECENNIAL_CODES, keys), (*keys, "GEOID"))


def snapshot_base(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                  per_metro: bool = False, skip_nulls: bool = False) -> DataFrame:
    """2000 measures reallocated onto 2010 tracts: one row per 2010 tract reached."""
    keys = _keys(per_metro)
    wide = snapshot_base_unweighted(t, metros, per_metro)
    rename = {s: f"n_{s}{B}" for s in STEMS}
    return reallocate(wide, t.crosswalk, STEMS, source_key="GEOID", target_key="geoid10",
                      keys=keys, rename=rename, skip_nulls=skip_nulls)


def change_panel(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                 per_metro: bool = False) -> DataFrame:
    """Every 2010 tract present in either period, with both periods' 22 measures."""
    keys = _keys(per_metro)
    return join_periods(snapshot_end(t, metros, per_metro), snapshot_base(t, metros, per_metro), keys)


def retained_panel(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                   per_metro: bool = False) -> DataFrame:
    """The change panel less the tracts on the curated exclusion list."""
    return exclude_tracts(change_panel(t, metros, per_metro), t.exclusions)


def with_regional_income(retained: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add the ratios of per capita income to the regional value (``x_pci``, ``y_pci``)."""
    totals = regional_per_capita(retained, by)
    df = attach_regional(retained, totals, [f"reg_pci{B}", f"reg_pci{E}"], by)
    return relative_income_index(df, f"reg_pci{B}", f"reg_pci{E}").drop(f"reg_pci{B}", f"reg_pci{E}")


def regional_income_panel(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                          per_metro: bool = False) -> DataFrame:
    """Row measures plus the regional income ratios, without ranks.  The panel feeds
    both the regional total and the rows, so it is written once."""
    keys = _keys(per_metro)
    measured = row_measured_panel(t, metros, per_metro).select(*keys, "geoid10", *LABEL_INPUTS, "a_pci")
    measured = materialize(measured, "measured_panel")
    return with_regional_income(measured, keys)


def with_income_measures(retained: DataFrame, by: tuple[str, ...] = (),
                         cfg: AnalysisConfig = DEFAULT_CONFIG, exact_rank: bool = True) -> DataFrame:
    """Add regional per capita ratios and the percent ranks of per capita income."""
    df = with_regional_income(retained, by)
    if exact_rank:
        ranks = percent_rank_exact(df, [f"n_pci{B}", f"n_pci{E}"], by=by, buckets=cfg.rank_buckets)
    else:
        ranks = percent_rank_approx(df, [f"n_pci{B}", f"n_pci{E}"])
    return df.join(ranks, [*by, "geoid10"], "left")


def row_measured_panel(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                       per_metro: bool = False, corrected: bool = False) -> DataFrame:
    """The retained panel with every measure that needs no regional value (shares,
    changes, per capita income): what the poverty, race and housing results and the
    two economic-change labels read.  No ranks, so no split points are computed."""
    return row_measures(retained_panel(t, metros, per_metro), corrected)


def neighborhood_change(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                        per_metro: bool = False, corrected: bool = False,
                        cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole analysis: the 135-column classified tract table.

    Columns: (``cbsacode``,) ``geoid10``, 22 end-period and 22 base-period measures,
    85 derived measures in the method's order, then the five labels.
    """
    return finished_dataset(retained_panel(t, metros, per_metro), _keys(per_metro), corrected, cfg)


def finished_dataset(retained: DataFrame, by: tuple[str, ...] = (), corrected: bool = False,
                     cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """All measures and labels of an already built retained panel."""
    # The measured panel feeds the regional totals, both ranks and the output: write it
    # once to the shared folder so those branches read it instead of the extracts.
    measured = materialize(row_measures(retained, corrected), "measured_panel")
    labelled = classify(with_income_measures(measured, by, cfg), cfg, corrected)
    return labelled.select(*by, *PANEL_COLUMNS, *RESULT_DERIVED_COLUMNS, *LABEL_COLUMNS)


def change_labels(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                  per_metro: bool = False, corrected: bool = False,
                  cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The five labels of every retained tract."""
    return labels_and_incomes(t, metros, per_metro, corrected, cfg).select(*_keys(per_metro), "geoid10", *LABEL_COLUMNS)


def labels_and_incomes(t: Tables, metros: Iterable[str] | None = DEFAULT_METROS,
                       per_metro: bool = False, corrected: bool = False,
                       cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The five labels with per capita incomes, their regional ratios and ranks.

    Writes only the dozen columns these need, not the whole measured panel.
    """
    by = _keys(per_metro)
    measured = row_measured_panel(t, metros, per_metro, corrected).select(*by, "geoid10", *LABEL_INPUTS)
    return classify(with_income_measures(materialize(measured, "label_inputs"), by, cfg), cfg, corrected)


def label_counts(labels: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Tracts per (classifier, label): one grouped count over the five label columns."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("classifier"), F.col(c).alias("label")) for c in LABEL_COLUMNS]))
    return (labels.select(*by, stacked.alias("_s")).select(*by, "_s.classifier", "_s.label")
            .groupBy(*by, "classifier", "label").agg(F.count(F.lit(1)).alias("n_tracts")))


def panel_keys(t: Tables) -> DataFrame:
    """The ``geoid10`` of every national panel tract, without computing measures:
    end-period tracts with a needed cell, and targets of base tracts with one."""
    end = (t.acs.where((F.col("year") == SURVEY_YEAR) & F.col("variable").isin(list(SURVEY_CODES.values())))
           .select(F.col("GEOID").alias("geoid10")))
    base = (t.decennial.where((F.col("year") == DECENNIAL_YEAR)
                              & F.col("variable").isin(list(DECENNIAL_CODES.values())))
            .select("GEOID").distinct())
    moved = (t.crosswalk.join(base, t.crosswalk["trtid00"] == base["GEOID"], "left_semi")
             .select(F.col("trtid10").alias("geoid10")))
    return end.unionByName(moved).distinct()


def touched_tracts(t: Tables, end_rows: DataFrame, base_rows: DataFrame) -> DataFrame:
    """2010 tracts whose panel row can change when these extract rows arrive: the
    tract of each 2019 row, and every target of each 2000 row's tract."""
    x = t.crosswalk.select("trtid00", "trtid10").hint("merge")
    end = end_rows.select(F.col("GEOID").alias("geoid10"))
    base = (base_rows.select("GEOID").distinct().join(x, F.col("GEOID") == x["trtid00"])
            .select(F.col("trtid10").alias("geoid10")))
    return end.unionByName(base).distinct()


def panel_for_tracts(t: Tables, tracts: DataFrame, metros: Iterable[str] | None = DEFAULT_METROS) -> DataFrame:
    """Retained panel rows of the given 2010 tracts only, from all rows that feed them.

    The extracts are first cut to those tracts and to the 2000 tracts with an edge into
    them, so the work grows with the number of tracts touched, not with the extracts.
    """
    # Tract ids take much more memory than room in files, by which Spark would choose to broadcast them.
    tracts = tracts.hint("merge")
    x = t.crosswalk.select("trtid00", "trtid10")
    sources = (x.join(tracts, x["trtid10"] == tracts["geoid10"], "left_semi")
               .select(F.col("trtid00").alias("GEOID")).distinct())
    scoped = Tables(
        acs=t.acs.join(tracts.withColumnRenamed("geoid10", "GEOID"), "GEOID", "left_semi"),
        decennial=t.decennial.join(sources.hint("merge"), "GEOID", "left_semi"),
        crosswalk=t.crosswalk, county_metro=t.county_metro, catalog=t.catalog,
        exclusions=t.exclusions, boundaries=t.boundaries)
    return retained_panel(scoped, metros).join(tracts, "geoid10", "left_semi")


def labels_from_measured(measured: DataFrame, by: tuple[str, ...] = (), corrected: bool = False,
                         cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Regional values, ranks and the five labels over an already measured panel."""
    out = classify(with_income_measures(measured, by, cfg), cfg, corrected)
    return out.select(*by, "geoid10", *LABEL_COLUMNS)
