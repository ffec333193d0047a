"""Validating extract rows and keeping one current row per tract cell.

A row is bad when its GEOID is not 11 ASCII digits or its value is negative; bad rows
go to a quarantine table with the reason and are left out.  Of the good rows of the
year, each (GEOID, variable) keeps its latest fetch; ``n_rows`` counts the good rows
of the cell, repeats included.  Codes are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractshift.functions.codes import is_tract_id
from tractshift.sources.extracts import value_column


def rejection_reason(extract: DataFrame) -> Column:
    """NULL for a good row, else why it is bad."""
    value = F.col(value_column(extract))
    return (F.when(~is_tract_id("GEOID"), F.lit("geoid is not 11 ascii digits"))
            .when(value < 0, F.lit("negative value")))


def split_rows(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with a ``reason`` column)."""
    tagged = extract.withColumn("reason", rejection_reason(extract))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def current_rows(good: DataFrame, year: int, carry: tuple[str, ...]) -> DataFrame:
    """One row per (GEOID, variable) of ``year``: the latest fetch's ``carry`` columns."""
    rows = good.where(F.col("year") == F.lit(year))
    return rows.groupBy("GEOID", "variable").agg(
        *[F.max_by(c, "fetched_at").alias(c) for c in carry],
        F.max("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("n_rows"))
