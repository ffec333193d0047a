"""Percent ranks of per capita income, distributed.

``r(v) = (number of values below v) / (|V| - 1)`` over the values V of a region that
are neither NULL nor NaN (±inf included); equal values share a rank, NULL and NaN get
NULL, and a region with one value gives NaN.

A window ``percent_rank().over(orderBy(v))`` with no partition moves the whole region
into one task.  ``percent_rank_exact`` instead:

1. collapses equal values per region into (value, weight) with a partially
   aggregated shuffle, so a value held by a third of all tracts is one row;
2. cuts the value line into ranges at approximate quantiles (``approxQuantile``, a
   bounded list of split points), and places every value in its range with a binary
   search (``Bucketizer``); the splits are literals of the plan, so every branch of
   the plan sees the same ranges;
3. ranks inside each (region, range) with a window, and adds the running count of
   the lower ranges from a table of one row per (region, range);
4. joins the ranks back by value; AQE broadcasts the ranks or splits a hot value.

Equal values always share a range, so the result is exact; the split points only
decide how evenly the work is spread.

``percent_rank_approx`` skips the value shuffle for one huge region: it estimates
each rank from exact per-range counts and linear interpolation inside the range,
within a stated absolute error.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractshift.functions.arith import as_comparable, ratio

_INF = float("inf")


def _long_values(df: DataFrame, value_cols: list[str], key: str, by: tuple[str, ...]) -> DataFrame:
    """One row per (key, region, measure) with the comparable value ``_v``."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("_m"), as_comparable(F.col(c)).cast("double").alias("_v"))
        for c in value_cols]))
    return df.select(key, *by, stacked.alias("_s")).select(key, *by, "_s._m", "_s._v")


def range_splits(values: DataFrame, buckets: int, rel_error: float) -> list[float]:
    """Strictly increasing split points: -inf, approximate quantiles, +inf."""
    probs = [i / buckets for i in range(1, buckets)]
    qs = values.approxQuantile("_v", probs, rel_error) if buckets > 1 else []
    inner = sorted({q for q in qs if q is not None and q not in (_INF, -_INF)}) or [0.0]
    return [-_INF, *inner, _INF]


def place(values: DataFrame, splits: list[float], out: str = "_k") -> DataFrame:
    """Add the index of each value's range ``[splits[i], splits[i+1])`` (binary search)."""
    b = Bucketizer(splits=splits, inputCol="_v", outputCol=out, handleInvalid="keep")
    return b.transform(values).withColumn(out, F.col(out).cast("int"))


def _pivot_ranks(long: DataFrame, key: str, by: tuple[str, ...], value_cols: list[str],
                 prefix: str) -> DataFrame:
    return long.groupBy(key, *by).agg(*[
        F.max(F.when(F.col("_m") == c, F.col("_r"))).alias(f"{prefix}{c}") for c in value_cols])


def percent_rank_exact(df: DataFrame, value_cols: list[str], by: tuple[str, ...] = (),
                       key: str = "geoid10", buckets: int = 256, prefix: str = "r_") -> DataFrame:
    """Exact percent ranks of ``value_cols`` within each region ``by``.

    Returns one row per (``key``, ``by``) with a ``<prefix><column>`` per value column.
    Computing the split points runs one small job (a sketch over the values, no shuffle
    of rows).
    """
    long = _long_values(df, value_cols, key, by)
    grp = [*by, "_m"]
    valid = long.where(F.col("_v").isNotNull())
    values = valid.groupBy(*grp, "_v").agg(F.count(F.lit(1)).alias("_w"))
    placed = place(values, range_splits(valid, buckets, 0.25 / buckets))
    in_range = Window.partitionBy(*grp, "_k")
    below = in_range.orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranged = placed.withColumn("_below", F.coalesce(F.sum("_w").over(below), F.lit(0)))
    lower = Window.partitionBy(*grp).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*grp, "_k").agg(F.sum("_w").alias("_kn"))
               .withColumn("_off", F.coalesce(F.sum("_kn").over(lower), F.lit(0)))
               .withColumn("_n", F.sum("_kn").over(Window.partitionBy(*grp)))
               .drop("_kn"))
    # No broadcast hint: with one row per (region, range) the offsets are small for one
    # region and AQE broadcasts them from their runtime size; for every metro at once
    # they can reach tens of MB, and the join then reuses the window's partitioning on
    # (region, measure, range), shuffling only the offsets.
    ranks = (ranged.join(offsets, [*grp, "_k"])
             .select(*grp, "_v", ratio((F.col("_off") + F.col("_below")).cast("double"),
                                       (F.col("_n") - 1).cast("double")).alias("_r")))
    ranked = long.join(ranks, [*grp, "_v"], "left")
    return _pivot_ranks(ranked, key, by, value_cols, prefix)


def percent_rank_window(df: DataFrame, value_cols: list[str], by: tuple[str, ...] = (),
                        key: str = "geoid10", prefix: str = "r_") -> DataFrame:
    """The same ranks with one window per region: simple, but a region is one task.

    Kept as the plain statement of the rank, for small regions and for tests.
    """
    long = _long_values(df, value_cols, key, by)
    grp = [*by, "_m"]
    valid = F.col("_v").isNotNull()
    w = Window.partitionBy(*grp, valid).orderBy("_v")
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*grp, valid))
    r = F.when(valid, ratio((F.rank().over(w) - 1).cast("double"), (cnt - 1).cast("double")))
    return _pivot_ranks(long.withColumn("_r", r), key, by, value_cols, prefix)


def _range_table(placed: DataFrame) -> DataFrame:
    """One row per range ``_k`` of one measure: its count, smallest and largest value,
    the counts at those two values, and the count of all lower ranges."""
    lower = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    stats = placed.groupBy("_k").agg(
        F.count(F.lit(1)).alias("_kn"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ends = (placed.join(F.broadcast(stats.select("_k", "_lo", "_hi")), "_k")
            .groupBy("_k").agg(F.count(F.when(F.col("_v") == F.col("_lo"), 1)).alias("_at_lo"),
                               F.count(F.when(F.col("_v") == F.col("_hi"), 1)).alias("_at_hi")))
    # At most one row per range (``buckets`` rows), so the running count over all of
    # them is a window on a table of fixed size.
    return (stats.join(ends, "_k")
            .withColumn("_off", F.coalesce(F.sum("_kn").over(lower), F.lit(0)))
            .withColumn("_n", F.sum("_kn").over(Window.partitionBy())))


def percent_rank_approx(df: DataFrame, value_cols: list[str], key: str = "geoid10",
                        buckets: int = 4096, rel_error: float = 1e-5, prefix: str = "r_") -> DataFrame:
    """Estimated percent ranks over one region, with no shuffle of the rows themselves.

    Values are placed in ranges cut at approximate quantiles.  Exact per-range counts
    (all values, and those equal to the range's smallest and largest value) rank the
    ends of every range exactly; a value strictly inside a range is interpolated
    linearly between them.  The error is at most the share of the region strictly
    inside one range, about ``1/buckets + 2 * rel_error`` (below 0.0003 by default), a
    region with few distinct values is ranked exactly, and the estimate never
    decreases as the value grows.

    Rows stay where they are: per measure, the range table (at most ``buckets`` rows,
    built from partial aggregates) is broadcast and joined on the range index.
    Returns one row per input row: ``key`` and a ``<prefix><column>`` per value column.
    """
    values = {c: f"_v_{i}" for i, c in enumerate(value_cols)}
    wide = df.select(key, *[as_comparable(F.col(c)).cast("double").alias(v) for c, v in values.items()])
    out = wide
    for c, v in values.items():
        known = wide.select(F.col(v).alias("_v")).where(F.col("_v").isNotNull())
        splits = range_splits(known, buckets, rel_error)
        placed = place(known, splits)
        table = _range_table(placed).select(*[F.col(x).alias(f"{x}{v}") for x in
                                              ("_k", "_kn", "_lo", "_hi", "_at_lo", "_at_hi", "_off", "_n")])
        # A NULL value is placed in the extra range of invalid values, which has no row
        # in the table, so its rank stays NULL.
        with_k = place(out.withColumn("_v", F.coalesce(F.col(v), F.lit(float("nan")))), splits, f"_k{v}")
        out = with_k.join(F.broadcast(table), f"_k{v}", "left")
        kn, lo, hi = F.col(f"_kn{v}"), F.col(f"_lo{v}"), F.col(f"_hi{v}")
        at_lo, at_hi, off, n, x = F.col(f"_at_lo{v}"), F.col(f"_at_hi{v}"), F.col(f"_off{v}"), F.col(f"_n{v}"), F.col(v)
        inside = (kn - at_lo - at_hi).cast("double")
        span = hi - lo
        frac = F.when((span > 0) & (span < F.lit(_INF)), (x - lo) / span).otherwise(0.0)
        below = (F.when(x == lo, off.cast("double"))
                 .when(x == hi, (off + kn - at_hi).cast("double"))
                 .otherwise(off + at_lo + frac * inside))
        rank = F.when(kn.isNotNull(), ratio(below, (n - 1).cast("double")))
        out = out.withColumn(f"{prefix}{c}", rank).drop(
            "_v", *[f"{x}{v}" for x in ("_k", "_kn", "_lo", "_hi", "_at_lo", "_at_hi", "_off", "_n")])
    return out.select(key, *[f"{prefix}{c}" for c in value_cols])
