"""How firm the change labels are: thresholds, margins of error and revised source data.

As in ``plans.jobs``, each function takes a session and the folder of the input tables, and
covers the whole country.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractshift.config import DECENNIAL_CODES, DECENNIAL_YEAR, DEFAULT_CONFIG, SURVEY_CODES, SURVEY_YEAR
from tractshift.functions.codes import utc_instant
from tractshift.operators.classify import change_class_sql, nc_cats, nc_cats_br
from tractshift.plans import change as C
from tractshift.plans.reports import poverty_margins
from tractshift.sources.extracts import scan_extract, value_column
from tractshift.sources.tables import Tables

LAST_RELEASE = "2026-04-01 00:00:00"
#: Margins of error are given for 90% confidence.
MARGIN_DEVIATIONS = 1.645
OUTCOMES = ("prob_abandonment", "prob_concentration", "prob_displacement", "prob_growth")


def threshold_sensitivity(spark: SparkSession, tables_dir: str, growth: Iterable[float] = (0.05, 0.075, 0.095, 0.1, 0.15),
                          share: Iterable[float] = (0.025, 0.045, 0.05, 0.075),
                          strong: Iterable[float] = (500, 700, 1000)) -> DataFrame:
    """Tracts per nine-class label for every combination of thresholds, and how many keep their label.

    Each tract becomes one row per combination only until the first, partial count.
    """
    tracts = C.row_measured_panel(Tables.from_dir(spark, tables_dir), None).select(
        "p_ov200pctpov", "c_u200pctpov", "a_u200pctpov", nc_cats().alias("usual"))
    names = {"growth": growth, "share": share, "strong": strong}
    for name, values in names.items():
        tracts = tracts.select("*", F.explode(F.array(*[F.lit(float(v)) for v in dict.fromkeys(values)])).alias(name))
    return (tracts.withColumn("nc_cats", F.expr(change_class_sql(*names))).groupBy(*names, "nc_cats")
            .agg(F.count("*").alias("n_tracts"), F.count_if(F.col("nc_cats") == F.col("usual")).alias("n_same")))


def revision_impact(spark: SparkSession, tables_dir: str, cutoff: str = LAST_RELEASE) -> DataFrame:
    """Which cells were revised since ``cutoff``, which tracts they feed, and those tracts' labels before and now."""
    t = Tables.from_dir(spark, tables_dir)
    known = F.col("fetched_at") <= utc_instant(cutoff)

    def revised(extract: DataFrame, year: int, codes: Iterable[str]) -> DataFrame:
        value = F.col(value_column(extract))
        cells = scan_extract(extract, year, codes).groupBy(F.col("GEOID").alias("source_geoid"), "variable").agg(
            F.max_by(value, F.when(known, F.col("fetched_at"))).alias("old_value"),
            F.max_by(value, F.col("fetched_at")).alias("new_value"))
        return cells.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).withColumn("year", F.lit(year))

    end = revised(t.acs, SURVEY_YEAR, SURVEY_CODES.values()).withColumns(
        {"geoid10": F.col("source_geoid"), "weight": F.lit(1.0)})
    edges = t.crosswalk.select(F.col("trtid00").alias("source_geoid"), F.col("trtid10").alias("geoid10"), "weight")
    base = revised(t.decennial, DECENNIAL_YEAR, DECENNIAL_CODES.values()).join(edges, "source_geoid")
    now, before = (C.row_measured_panel(tables, None).select("geoid10", nc_cats().alias(name))
                   for tables, name in ((t, "nc_cats"), (t.fetched_until(cutoff), "nc_cats_before")))
    return (end.unionByName(base).join(now.join(before, "geoid10", "left"), "geoid10")
            .select("geoid10", "year", "source_geoid", "variable", "old_value", "new_value", "weight", "nc_cats_before", "nc_cats"))


@lru_cache(maxsize=1)
def _normal(steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The middles of ``steps`` equally likely ranges of a standard normal value, and its distribution as a table."""
    normal, at = NormalDist(), np.linspace(-9, 9, 18001)
    return (np.array([normal.inv_cdf((i + 0.5) / steps) for i in range(steps)]),
            at, np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in at]))


def label_probabilities(higher00: float, all00: float, higher: float, higher_error: float, all19: float,
                        all_error: float, steps: int = 500) -> list[float]:
    """Probabilities of the four labels of change, in the order of ``OUTCOMES``, with uncertain survey counts.

    The higher-income count takes the middles of equally likely ranges.  For each of them the
    label can only change at four values of the whole count, so the label between them counts
    with the exact probability of that range.  Errors are standard deviations.
    """
    growth, share = DEFAULT_CONFIG.growth, DEFAULT_CONFIG.share
    middles, at, upto = _normal(steps)
    with np.errstate(all="ignore"):
        low00, v = np.float64(all00) - higher00, higher + higher_error * (middles if higher_error > 0 else np.zeros(1))[:, None]
        share00, relative = low00 / np.float64(all00), (v - higher00) / np.float64(higher00)
        if all_error > 0:
            cuts = np.concatenate([v * 0, v / (1 - share00 - share), v / (1 - share00 + share), v + low00], 1)
            cuts = np.sort(np.where(np.isfinite(cuts), cuts, 0), 1)
            total = np.concatenate([cuts[:, :1] - 1, (cuts[:, 1:] + cuts[:, :-1]) / 2, cuts[:, -1:] + 1], 1)
            below = np.interp((cuts - all19) / all_error, at, upto)
            chance = np.diff(below, axis=1, prepend=0, append=1)
        else:
            total, chance = np.full_like(v, all19), np.ones_like(v)
        change, more = (total - v) / total - share00, total - v - low00
        decline = (relative <= -growth) & (change >= share)
        expansion = (relative >= growth) & (change <= -share)
    return [float((chance * (some & side)).sum() / len(v)) for some in (decline, expansion) for side in (more < 0, more > 0)]


def change_label_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each broad change label, given the survey's margins of error.

    The counts of all people and of those with higher incomes are taken as independent normal
    values around the survey's; those of 2000 as exact.  Without a margin or count it is NULL.
    """
    t = Tables.from_dir(spark, tables_dir)
    counts = ["n_ov200pctpov00", "n_totpoppov00", "n_ov200pctpov19", "higher", "n_totpoppov19", "universe"]
    rows = (C.row_measured_panel(t, None).select("geoid10", nc_cats_br().alias("nc_cats_br"), *[c for c in counts if c[0] == "n"])
            .join(poverty_margins(t), "geoid10", "left"))

    @F.pandas_udf("array<double>")
    def probabilities(rows: pd.DataFrame) -> pd.Series:
        rows = rows.astype("float64")
        rows[["higher", "universe"]] /= MARGIN_DEVIATIONS
        return pd.Series([None if np.isnan(row).any() else label_probabilities(*row) for row in rows.to_numpy()], dtype=object)

    found = rows.select("geoid10", "nc_cats_br", probabilities(F.struct(*counts)).alias("p"))
    return found.select("geoid10", "nc_cats_br", *[F.col("p")[i].alias(name) for i, name in enumerate(OUTCOMES)],
                        F.when(F.col("p").isNotNull(), F.greatest(F.lit(0.0), 1 - F.aggregate("p", F.lit(0.0), lambda a, b: a + b)))
                        .alias("prob_other"))
