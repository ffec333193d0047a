"""The two-period panel, the curated exclusion list and the anomaly report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.config import BASE_SUFFIX, END_SUFFIX
from tractshift.functions.codes import clean_entry
from tractshift.operators.reshape import measure_columns


def join_periods(end: DataFrame, base: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Full outer join of the end and base snapshots on ``geoid10`` (and ``keys``).

    A tract present in one period only gets NULLs for the other.  Both inputs come
    out of aggregations hash-partitioned on the tract id, so the join reuses that
    partitioning instead of shuffling again.
    """
    on = [*keys, "geoid10"]
    return (end.join(base, on, "full")
            .select(*on, *measure_columns(END_SUFFIX), *measure_columns(BASE_SUFFIX)))


def exclusion_keys(exclusions: DataFrame, column: str = "geoid10") -> DataFrame:
    """Distinct cleaned entries of the exclusion list: trimmed, with empty and NA
    entries removed (they match nothing)."""
    return (exclusions.select(clean_entry(column).alias("geoid10"))
            .where(F.col("geoid10").isNotNull()).distinct())


def exclude_tracts(panel: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the panel tracts named by the exclusion list (a left anti join).

    The anti join keeps rows whose key is NULL (it never equals an entry) and never
    loses rows to a NULL entry, unlike ``NOT IN``.  The list is small relative to the
    panel, so AQE broadcasts it at runtime; if it grows, the plan stays a shuffle join.
    """
    return panel.join(exclusion_keys(exclusions), "geoid10", "left_anti")


def flag_anomalous_tracts(panel: DataFrame, min_end: float = 1000.0, min_base: float = 10.0,
                          keys: tuple[str, ...] = ()) -> DataFrame:
    """Panel rows whose population is missing (NULL or NaN) or implausibly small.

    A report for manual review: nothing is dropped by it.
    """
    end, base = F.col(f"n_totpop{END_SUFFIX}"), F.col(f"n_totpop{BASE_SUFFIX}")
    missing = end.isNull() | base.isNull() | F.isnan(end) | F.isnan(base)
    cond = missing | (end < F.lit(min_end)) | (base < F.lit(min_base))
    return panel.where(F.coalesce(cond, F.lit(True))).select(
        *keys, "geoid10", f"n_totpop{END_SUFFIX}", f"n_totpop{BASE_SUFFIX}")
