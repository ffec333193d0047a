"""Choosing the counties of a metro and restricting extracts to them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.functions.codes import pad_code, trim_ws


def build_fips_key(counties: DataFrame, state: str = "fipsstatecode",
                   county: str = "fipscountycode") -> DataFrame:
    """Add ``state_pad`` (2), ``county_pad`` (3) and ``countyfips`` = both joined."""
    sp, cp = pad_code(state, 2), pad_code(county, 3)
    return counties.withColumns({"state_pad": sp, "county_pad": cp, "countyfips": F.concat(sp, cp)})


def select_metro_counties(counties: DataFrame, cbsa_codes: Iterable[str] | None) -> DataFrame:
    """County rows of the given metro codes (compared as trimmed strings), with padded
    codes; every county of every metro when ``cbsa_codes`` is None."""
    sp, cp = pad_code("fipsstatecode", 2), pad_code("fipscountycode", 3)
    out = counties.withColumns({"cbsacode": trim_ws("cbsacode"), "state_pad": sp,
                                "county_pad": cp, "countyfips": F.concat(sp, cp)})
    if cbsa_codes is not None:
        out = out.where(F.col("cbsacode").isin([str(c).strip() for c in cbsa_codes]))
    return out


def metro_county_keys(counties: DataFrame, cbsa_codes: Iterable[str] | None,
                      tag: bool = False) -> DataFrame:
    """Distinct (state, county) pairs of the chosen metros, plus ``cbsacode`` if tagged.

    The county lookup has a fixed size (one row per county of the country), so this
    side is always safe to broadcast.
    """
    cols = (["cbsacode"] if tag else []) + ["state", "county"]
    return (select_metro_counties(counties, cbsa_codes)
            .select(F.col("cbsacode"), F.col("state_pad").alias("state"),
                    F.col("county_pad").alias("county"))
            .select(*cols).distinct())


def restrict_to_counties(rows: DataFrame, counties: DataFrame, tag: bool = False) -> DataFrame:
    """Keep extract rows of the given (state, county) pairs.

    Untagged, a broadcast left-semi join; tagged with ``cbsacode``, a broadcast inner
    join, so a county of several chosen metros feeds each of them as if alone.  On
    extracts stored partitioned by state, the join lets dynamic partition pruning skip
    the other states' files.
    """
    how = "inner" if tag else "left_semi"
    return rows.join(F.broadcast(counties), ["state", "county"], how)


def metro_states(counties: DataFrame, cbsa_codes: Iterable[str] | None) -> DataFrame:
    """Distinct padded state codes of the chosen metros' counties (column ``STATEFP``)."""
    return (select_metro_counties(counties, cbsa_codes)
            .select(F.col("state_pad").alias("STATEFP")).distinct())
