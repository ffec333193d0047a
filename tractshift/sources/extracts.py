"""Census extracts: the current cell of every tract and variable.

An extract is long: one row per fetched (tract, variable) cell.  Cells can be
delivered twice and fetched again later with revised values; the latest fetch of a
cell is its current value.  ``current_cells`` keeps that row per cell with one
partially aggregated shuffle on the cell key, so repeated deliveries collapse on the
map side before they move.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractshift.functions.sqltext import q

SURVEY_VALUE = "estimate"
DECENNIAL_VALUE = "value"


def value_column(extract: DataFrame) -> str:
    """Name of the measured value of an extract: ``estimate`` (survey) or ``value``."""
    return SURVEY_VALUE if SURVEY_VALUE in extract.columns else DECENNIAL_VALUE


def scan_extract(extract: DataFrame, year: int, codes: Iterable[str] | None = None) -> DataFrame:
    """Rows of one year, restricted to ``codes`` when given (exact match)."""
    out = extract.where(F.col("year") == F.lit(year))
    if codes is not None:
        out = out.where(F.col("variable").isin(sorted(set(codes))))
    return out


def scan_survey_estimates(observations: DataFrame, year: int = 2019, survey: str = "acs5",
                          codes: Iterable[str] | None = None) -> DataFrame:
    """Long survey rows of one year and survey (value in ``estimate``), for ``codes``.

    Filters on stored columns only, so they reach the Parquet scan as pushed filters.
    """
    return scan_extract(observations, year, codes).where(F.col("survey") == F.lit(survey))


def scan_decennial_counts(observations: DataFrame, year: int = 2000, sumfile: str = "sf3",
                          codes: Iterable[str] | None = None) -> DataFrame:
    """Long census rows of one year and summary file (value in ``value``), for ``codes``."""
    return scan_extract(observations, year, codes).where(F.col("sumfile") == F.lit(sumfile))


def current_cells(extract: DataFrame, year: int, codes: Iterable[str] | None = None,
                  keys: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (``keys``, GEOID, variable): the value of its latest fetch.

    Rows equal in GEOID, variable and fetched_at are copies, so the latest row is
    well defined.  ``n_rows`` counts the cell's rows, repeats included.  ``carry``
    names further columns taken from that latest row.
    """
    value = value_column(extract)
    rows = scan_extract(extract, year, codes)
    latest = [F.max_by(F.col(c), F.col("fetched_at")).alias(c) for c in (value, *carry)]
    return (rows.groupBy(*keys, "GEOID", "variable")
            .agg(*latest, F.max("fetched_at").alias("fetched_at"),
                 F.count(F.lit(1)).alias("n_rows")))


def latest_value_of(code: str, value: str) -> Column:
    """Aggregate over a tract's rows: the value of the latest fetch of ``code``."""
    return F.max_by(F.col(value), F.when(F.col("variable") == F.lit(code), F.col("fetched_at")))


def wide_current(extract: DataFrame, year: int, codes: dict[str, str],
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """Pivot the current cells into one row per (``keys``, GEOID), one column per stem.

    Keeping the latest fetch and pivoting happen in the same aggregation: for every
    code, ``max_by(value, fetched_at of that code's rows)``.  A tract appears when it
    has at least one row among the codes; a missing cell gives NULL.  One shuffle on
    the tract id, with map-side partial aggregation.
    """
    value = value_column(extract)
    rows = scan_extract(extract, year, codes.values()).select(*keys, "GEOID", "variable", value, "fetched_at")
    return rows.groupBy(*keys, "GEOID").agg(*[
        F.expr(f"max_by({q(value)}, CASE WHEN variable = '{code}' THEN fetched_at END) AS {q(stem)}")
        for stem, code in codes.items()])
