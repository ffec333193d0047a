"""Derived change measures.

Four formulas, generated from the measure families of ``tractshift.config``:

* share           ``s_<m><t> = n_<m><t> / n_<universe><t>``
* absolute change ``a_<m> = n_<m>19 - n_<m>00``
* share change    ``c_<m> = s_<m>19 - s_<m>00``
* relative change ``p_<m> = a_<m> / n_<m>00`` (a fraction, not times 100)

All divisions are IEEE (see ``functions.arith.ratio``).  All families together are
one projection, which keeps plan analysis cheap on this wide table.
``corrected=False`` reproduces the published formulas, slips included:
``s_nlso19`` divides the base-period count, ``p_blklat`` divides the change by
itself and ``p_huten`` divides by the base housing units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.config import (
    BASE_SUFFIX as B, END_SUFFIX as E, HOUSING_STEMS, POPULATION_STEMS, POVERTY_STEMS,
    POVERTY_UNIVERSE, RACE_CHANGE_STEMS, RACE_STEMS, RACE_UNIVERSE, TENURE_STEMS,
    TENURE_UNIVERSE,
)
from tractshift.functions.sqltext import q, ratio_sql


def n(stem: str, t: str) -> str:
    return q(f"n_{stem}{t}")


def _share(m: str, t: str, universe: str) -> str:
    return ratio_sql(n(m, t), n(universe, t))


def _abs(m: str) -> str:
    return f"({n(m, E)} - {n(m, B)})"


def poverty_columns() -> dict[str, str]:
    """Shares of the poverty universe, and their absolute, share and relative changes."""
    out = {f"s_{m}{t}": _share(m, t, POVERTY_UNIVERSE) for m in POVERTY_STEMS for t in (B, E)}
    out.update({f"a_{m}": _abs(m) for m in POVERTY_STEMS})
    out.update({f"c_{m}": f"({out[f's_{m}{E}']} - {out[f's_{m}{B}']})" for m in POVERTY_STEMS})
    out.update({f"p_{m}": ratio_sql(_abs(m), n(m, B)) for m in POVERTY_STEMS})
    return out


def race_columns(corrected: bool = False) -> dict[str, str]:
    """Race and ethnicity shares, and changes of the five tracked groups."""
    out = {f"s_{m}{t}": _share(m, t, RACE_UNIVERSE) for m in RACE_STEMS for t in (B, E)}
    out.update({f"s_blklat{t}": ratio_sql(f"({n('nlblk', t)} + {n('lat', t)})", n(RACE_UNIVERSE, t)) for t in (B, E)})
    if not corrected:
        out[f"s_nlso{E}"] = ratio_sql(n("nlso", B), n(RACE_UNIVERSE, E))
    out.update({f"a_{m}": _abs(m) for m in RACE_CHANGE_STEMS})
    out.update({f"c_{m}": f"({out[f's_{m}{E}']} - {out[f's_{m}{B}']})" for m in RACE_CHANGE_STEMS})
    out.update({f"p_{m}": ratio_sql(_abs(m), n(m, B)) for m in RACE_CHANGE_STEMS})
    if not corrected:
        out["p_blklat"] = ratio_sql(_abs("blklat"), _abs("blklat"))
    return out


def per_capita_columns() -> dict[str, str]:
    """``n_pci<t> = n_agginc<t> / n_totpop<t>`` and ``a_pci``; no inflation adjustment."""
    pci = {f"n_pci{t}": ratio_sql(n("agginc", t), n("totpop", t)) for t in (B, E)}
    pci["a_pci"] = f"({pci[f'n_pci{E}']} - {pci[f'n_pci{B}']})"
    return pci


def population_housing_columns(corrected: bool = False) -> dict[str, str]:
    """Population, housing-unit and tenure change."""
    out = {f"a_{m}": _abs(m) for m in (*POPULATION_STEMS, *HOUSING_STEMS)}
    out.update({f"p_{m}": ratio_sql(_abs(m), n(m, B)) for m in (*POPULATION_STEMS[1:], *HOUSING_STEMS)})
    if not corrected:
        out["p_huten"] = ratio_sql(_abs("huten"), n("hu", B))
    out.update({f"s_{m}{t}": _share(m, t, TENURE_UNIVERSE) for m in TENURE_STEMS for t in (B, E)})
    out.update({f"c_{m}": f"({out[f's_{m}{E}']} - {out[f's_{m}{B}']})" for m in TENURE_STEMS})
    return out


def with_measures(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add measure columns given as expression text (one projection)."""
    return df.select("*", *[F.expr(f"{text} AS {q(name)}") for name, text in columns.items()])


def relative_income_index(df: DataFrame, reg_pci00: str, reg_pci19: str) -> DataFrame:
    """``x_pci<t> = n_pci<t> / regional value`` and ``y_pci = x_pci19 - x_pci00``."""
    x00 = ratio_sql(q(f"n_pci{B}"), q(reg_pci00))
    x19 = ratio_sql(q(f"n_pci{E}"), q(reg_pci19))
    return with_measures(df, {f"x_pci{B}": x00, f"x_pci{E}": x19, "y_pci": f"({x19} - {x00})"})


def _family(df: DataFrame, columns: dict[str, str], prefixes: tuple[str, ...],
            stems: tuple[str, ...]) -> DataFrame:
    """Add the columns ``<prefix>_<stem>[<period>]`` of one measure family."""
    names = [k for k in columns if k.split("_", 1)[0] in prefixes
             and any(k.split("_", 1)[1] in (m, f"{m}{B}", f"{m}{E}") for m in stems)]
    return with_measures(df, {k: columns[k] for k in names})


def poverty_shares(df: DataFrame) -> DataFrame:
    """Shares of the poverty universe in both periods for the five poverty bands."""
    return _family(df, poverty_columns(), ("s",), POVERTY_STEMS)


def poverty_change(df: DataFrame) -> DataFrame:
    """Absolute, share and relative change of the five poverty bands."""
    return _family(df, poverty_columns(), ("a", "c", "p"), POVERTY_STEMS)


def race_shares(df: DataFrame, corrected: bool = False) -> DataFrame:
    """Race and ethnicity shares in both periods (published ``s_nlso19`` unless corrected)."""
    return _family(df, race_columns(corrected), ("s",), RACE_STEMS)


def race_change(df: DataFrame, corrected: bool = False) -> DataFrame:
    """Absolute, share and relative change of the five tracked race and ethnicity groups."""
    return _family(df, race_columns(corrected), ("a", "c", "p"), RACE_CHANGE_STEMS)


def per_capita_income(df: DataFrame) -> DataFrame:
    """Per capita income in both periods and its absolute change."""
    return with_measures(df, per_capita_columns())


def population_change(df: DataFrame) -> DataFrame:
    """Absolute change of the three population counts, relative change of the last two."""
    return _family(df, population_housing_columns(), ("a", "p"), POPULATION_STEMS)


def housing_change(df: DataFrame, corrected: bool = False) -> DataFrame:
    """Absolute and relative change of the housing-unit and tenure counts."""
    return _family(df, population_housing_columns(corrected), ("a", "p"), HOUSING_STEMS)


def tenure_shares(df: DataFrame) -> DataFrame:
    """Owner and renter shares of tenure in both periods, and their change."""
    return _family(df, population_housing_columns(), ("s", "c"), TENURE_STEMS)


# Output column orders of the measure families.
POVERTY_COLUMNS = (
    [f"s_{m}{t}" for m in POVERTY_STEMS for t in (B, E)]
    + [f"{p}_{m}" for p in ("a", "c", "p") for m in POVERTY_STEMS]
)
RACE_COLUMNS = (
    [f"s_{m}{t}" for m in RACE_STEMS for t in (B, E)]
    + [f"{p}_{m}" for p in ("a", "c", "p") for m in RACE_CHANGE_STEMS]
)
PCI_COLUMNS = ["n_pci00", "n_pci19", "a_pci", "x_pci00", "x_pci19", "y_pci"]
POPULATION_HOUSING_COLUMNS = (
    [f"a_{m}" for m in POPULATION_STEMS] + [f"p_{m}" for m in POPULATION_STEMS[1:]]
    + [f"a_{m}" for m in HOUSING_STEMS] + [f"p_{m}" for m in HOUSING_STEMS]
    + [f"s_{m}{t}" for m in TENURE_STEMS for t in (B, E)]
    + [f"c_{m}" for m in TENURE_STEMS]
)
# The derived block of the full result, in the order the method computes it.
RESULT_DERIVED_COLUMNS = (
    POVERTY_COLUMNS + RACE_COLUMNS
    + ["n_pci00", "n_pci19", "r_n_pci00", "r_n_pci19", "a_pci", "x_pci00", "x_pci19", "y_pci"]
    + [f"a_{m}" for m in POPULATION_STEMS] + [f"a_{m}" for m in HOUSING_STEMS]
    + ["s_huown00", "s_hurent00", "s_huown19", "s_hurent19"]
    + [f"p_{m}" for m in POPULATION_STEMS[1:]] + [f"p_{m}" for m in HOUSING_STEMS]
    + ["c_huown", "c_hurent"]
)


def row_measures(df: DataFrame, corrected: bool = False) -> DataFrame:
    """All per-tract measures that need no regional value, in one projection.

    Every measure is written in terms of the panel columns, so no measure depends on
    another derived column; repeated terms are shared by subexpression elimination.
    """
    return with_measures(df, {**poverty_columns(), **race_columns(corrected), **per_capita_columns(),
                              **population_housing_columns(corrected)})
