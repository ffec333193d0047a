"""Arithmetic with the semantics of the analysis, independent of ANSI mode.

* ``ratio``: x/0 is +inf or -inf by the sign of x, 0/0 is NaN, NULL in gives NULL.
  Spark's ``/`` raises under ANSI mode and ``try_divide`` gives NULL, and a NULL
  would turn an infinite relative change (a tract that starts with nobody in a band)
  into no class at all, so the division is spelled out.
* ``as_comparable``: NaN becomes NULL so that every comparison with it is false;
  Spark orders NaN above every number, which would make ``NaN >= 0.095`` true.
* ``strict_sum``: a sum that is NULL as soon as one term is NULL, as the method's
  totals are; Spark's ``sum`` skips NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """IEEE division: ±inf for x/0, NaN for 0/0 and NaN/x, NULL if either side is NULL."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d == 0, n * F.lit(_INF)).otherwise(n / d)


def as_comparable(c: Column | str) -> Column:
    """The value with NaN turned into NULL, for use in comparisons."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def strict_sum(c: Column | str) -> Column:
    """Aggregate: the sum of the group, NULL when any row of the group is NULL."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_total(c: Column | str, skip_nulls: bool = False) -> Column:
    """Aggregate: ``strict_sum``, or Spark's NULL-skipping ``sum`` when asked."""
    return F.sum(_col(c)) if skip_nulls else strict_sum(c)
