"""Geographic code cleaning.

Codes are strings of digits.  Lookup files lose leading zeros ("1" for "01"), and
hand-kept lists carry spaces, blanks and the text NA.  These expressions repair them
without ever truncating a value that is already long enough.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def pad_code(c: Column | str, width: int) -> Column:
    """Trim and left-pad with '0' to ``width``; longer values are kept whole."""
    t = trim_ws(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def clean_entry(c: Column | str) -> Column:
    """A trimmed list entry, NULL when it is empty or the text NA."""
    t = trim_ws(c)
    return F.when((t == "") | (t == "NA"), F.lit(None).cast("string")).otherwise(t)


def is_tract_id(c: Column | str) -> Column:
    """True when the value is exactly 11 ASCII digits (state 2, county 3, tract 6)."""
    c = _col(c)
    return F.coalesce(c.rlike(r"^[0-9]{11}\z"), F.lit(False))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone.

    Fetch times are stored as UTC wall-clock values, so cutoffs given as text are
    compared as UTC instants too.
    """
    ts = datetime.fromisoformat(str(text))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts)
