"""The same semantics as ``functions.arith``, as Spark SQL expression text.

Wide projections (the 22-measure pivot, the 85 derived measures, the classifiers)
are built from these strings and parsed by Spark in one call per column, instead of
one Python-to-JVM call per operator node.
"""

from __future__ import annotations


def q(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"


def ratio_sql(n: str, d: str) -> str:
    """IEEE division: ±inf for x/0, NaN for 0/0, NULL if either side is NULL."""
    return f"(CASE WHEN ({d}) = 0 THEN ({n}) * double('Infinity') ELSE ({n}) / ({d}) END)"


def comparable_sql(x: str) -> str:
    """The value with NaN turned into NULL."""
    return f"nanvl({x}, CAST(NULL AS DOUBLE))"


def steady_sum_sql(x: str) -> str:
    """Aggregate: a sum of doubles with the same bits in whatever order the rows are added.

    Values below 10^12 are added as exact decimals, which a double of 0.001 or more becomes
    without loss.  NaN, infinities and larger values are added as doubles beside them.
    """
    usual = f"abs({x}) < 1e12D"
    return (f"(CAST(sum(CAST(IF({usual}, {x}, 0D) AS DECIMAL(38, 20))) AS DOUBLE) "
            f"+ sum(IF({usual}, 0D, {x})))")


def strict_steady_sum_sql(x: str) -> str:
    """``steady_sum_sql``, but NULL as soon as one term of the group is NULL."""
    return f"(CASE WHEN count({x}) = count(1) THEN {steady_sum_sql(x)} END)"
