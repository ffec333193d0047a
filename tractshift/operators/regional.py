"""Regional totals: income per head as a ratio of sums, per region.

With no region columns the totals are one row, attached to every tract as one scalar
subquery (evaluated once, no join).  With region columns (one metro per region)
they are one row per region, and the lookup is broadcast: the number of metros is
fixed by the county lookup, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.config import BASE_SUFFIX as B, END_SUFFIX as E
from tractshift.functions.arith import ratio, strict_total


def regional_per_capita(panel: DataFrame, by: tuple[str, ...] = (),
                        skip_nulls: bool = False) -> DataFrame:
    """``reg_pci<t> = sum(n_agginc<t>) / sum(n_totpop<t>)`` and ``n_tracts`` per region.

    A sum that meets a NULL is NULL unless ``skip_nulls``.
    """
    return panel.groupBy(*by).agg(
        ratio(strict_total(f"n_agginc{B}", skip_nulls), strict_total(f"n_totpop{B}", skip_nulls)).alias(f"reg_pci{B}"),
        ratio(strict_total(f"n_agginc{E}", skip_nulls), strict_total(f"n_totpop{E}", skip_nulls)).alias(f"reg_pci{E}"),
        F.count(F.lit(1)).alias("n_tracts"),
    )


def attach_regional(df: DataFrame, totals: DataFrame, columns: list[str],
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Add the regional ``columns`` of ``totals`` to every row of its region."""
    if by:
        return df.join(F.broadcast(totals.select(*by, *columns)), list(by), "left")
    row = totals.select(F.struct(*columns).alias("_t")).scalar()
    return df.withColumns({c: row.getField(c) for c in columns})
