"""Reallocating base-period counts onto current tracts through a weighted crosswalk.

``target = sum over edges of source x weight``.  The weights are used as given; they
are neither checked nor normalized.  A source tract with no edge is lost; a NULL
term makes the target's sum NULL.

Plan: the wide source rows are hash-partitioned on the source id by the aggregation
that built them, so the inner join only shuffles the crosswalk.  The crosswalk isn't
broadcast: its ids take ten times as much memory as they take room in files, by which
Spark would judge.  A source split into many targets
is a hot join key; AQE's skew-join handling splits that partition.  The grouped sum
on the target id runs partial aggregation first, so a target fed by many sources is
combined on the map side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.functions.sqltext import q, steady_sum_sql, strict_steady_sum_sql


def join_crosswalk(base: DataFrame, crosswalk: DataFrame, source_key: str = "GEOID") -> DataFrame:
    """Inner join of source rows with their crosswalk edges (``trtid00`` = source key)."""
    edges = crosswalk.select("trtid00", "trtid10", "weight").hint("merge")
    return base.join(edges, base[source_key] == edges["trtid00"], "inner").drop("trtid00")


def apply_weights(df: DataFrame, measures: Iterable[str], weight: str = "weight",
                  rename: dict[str, str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """``keep`` columns and each measure multiplied by the weight (one projection)."""
    rename = rename or {}
    return df.select(*keep, *[F.expr(f"{q(m)} * {q(weight)} AS {q(rename.get(m, m))}") for m in measures])


def sum_by_target(df: DataFrame, target_keys: Iterable[str], measures: Iterable[str],
                  skip_nulls: bool = False, count_sources: str | None = None,
                  source_key: str = "GEOID") -> DataFrame:
    """Grouped sum of the weighted measures per target tract, NULL-propagating.

    The order in which Spark adds the sources doesn't change a bit of the result.
    """
    total = steady_sum_sql if skip_nulls else strict_steady_sum_sql
    aggs = [F.expr(f"{total(q(m))} AS {q(m)}") for m in measures]
    if count_sources:
        aggs.append(F.count_distinct(source_key).alias(count_sources))
    return df.groupBy(*target_keys).agg(*aggs)


def reallocate(df: DataFrame, crosswalk: DataFrame, measures: Iterable[str],
               source_key: str = "GEOID", target_key: str = "geoid10",
               keys: tuple[str, ...] = (), rename: dict[str, str] | None = None,
               skip_nulls: bool = False) -> DataFrame:
    """Move additive measures from source to target tracts: join, weight, sum.

    ``keys`` are carried grouping columns (a metro tag, a variable code).
    """
    measures = list(measures)
    rename = rename or {}
    weighted = apply_weights(join_crosswalk(df, crosswalk, source_key), measures, rename=rename,
                             keep=(*keys, "trtid10"))
    out = sum_by_target(weighted, (*keys, "trtid10"), [rename.get(m, m) for m in measures], skip_nulls)
    return out.withColumnRenamed("trtid10", target_key)
