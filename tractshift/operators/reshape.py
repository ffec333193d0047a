"""Widening and harmonizing the two periods' measures.

Both periods end with the same 22 stems: the base period's two 50-99% poverty bands
are merged, and upov, u200pctpov and blklat are derived in each period before any
weighting, so a NULL component makes the derived measure NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractshift.config import BASE_MERGED_BANDS, DERIVED_MEASURES, STEMS
from tractshift.functions.sqltext import q


def alias_variables(long: DataFrame, aliases: dict[str, str], column: str = "variable") -> DataFrame:
    """Replace each variable code by its alias; codes without one become NULL."""
    pairs = []
    for alias, code in aliases.items():
        pairs += [F.lit(code), F.lit(alias)]
    return long.withColumn(column, F.try_element_at(F.create_map(*pairs), F.col(column)))


def harmonized_columns(merge_bands: bool, suffix: str | None = None) -> list[Column]:
    """The 22 stems as expressions over a wide snapshot, in panel order.

    The base period's two 50-99% bands are added first; the derived stems are then
    built on the harmonized ones.  With ``suffix`` the outputs are named
    ``n_<stem><suffix>``.
    """
    exprs: dict[str, str] = {s: q(s) for s in STEMS}
    if merge_bands:
        target, a, b = BASE_MERGED_BANDS
        exprs[target] = f"({q(a)} + {q(b)})"
    for target, op, a, b in DERIVED_MEASURES:
        exprs[target] = f"({exprs[a]} {op} {exprs[b]})"
    return [F.expr(f"{exprs[s]} AS {q(f'n_{s}{suffix}' if suffix else s)}") for s in STEMS]


def harmonize(wide: DataFrame, keys: tuple[str, ...], merge_bands: bool,
              suffix: str | None = None) -> DataFrame:
    """Key columns followed by the 22 harmonized stems (one projection)."""
    return wide.select(*keys, *harmonized_columns(merge_bands, suffix))


def harmonize_end_period(wide: DataFrame, keys: tuple[str, ...] = ("GEOID",),
                         suffix: str | None = None) -> DataFrame:
    """The 2015-2019 snapshot with upov, u200pctpov and blklat derived."""
    return harmonize(wide, keys, merge_bands=False, suffix=suffix)


def harmonize_base_period(wide: DataFrame, keys: tuple[str, ...] = ("GEOID",),
                          suffix: str | None = None) -> DataFrame:
    """The 2000 snapshot with the two 50-99% bands merged (and dropped), and upov,
    u200pctpov and blklat derived."""
    return harmonize(wide, keys, merge_bands=True, suffix=suffix)


def measure_columns(suffix: str) -> list[str]:
    return [f"n_{s}{suffix}" for s in STEMS]


def arrange_columns(df: DataFrame, first: list[str], drop: tuple[str, ...] = (),
                    rename: dict[str, str] | None = None) -> DataFrame:
    """Move ``first`` to the front, keep the rest in order, drop and rename columns."""
    rest = [c for c in df.columns if c not in first and c not in drop]
    out = df.select(*first, *rest)
    return out.withColumnsRenamed(rename) if rename else out


def pivot_wide(long: DataFrame, id_col: str, names: dict[str, str], names_from: str = "variable",
               values_from: str = "value", strict: bool = True) -> DataFrame:
    """One row per ``id_col``, one column per alias of ``names`` (alias -> code).

    The column list is given, so the pivot is one aggregation and one shuffle; absent
    cells are NULL.  With ``strict``, a cell present more than once raises an error
    instead of silently keeping one value (extracts with repeated fetches should use
    ``sources.extracts.wide_current``, which keeps the latest).
    """
    aggs = []
    for alias, code in names.items():
        hit = F.col(names_from) == F.lit(code)
        value = F.max(F.when(hit, F.col(values_from)))
        if strict:
            n = F.count(F.when(hit, F.lit(1)))
            value = F.when(n > 1, F.raise_error(F.concat(
                F.lit(f"duplicate cell {code} for "), F.col(id_col).cast("string")))).otherwise(value)
        aggs.append(value.alias(alias))
    return long.groupBy(id_col).agg(*aggs)


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
