"""Column expressions shared by the operators: IEEE division, null-propagating sums,
NaN masking for comparisons, and code cleaning."""

from tractshift.functions.arith import (
    as_comparable, ratio, strict_sum, strict_total,
)
from tractshift.functions.codes import (
    clean_entry, is_tract_id, pad_code, trim_ws, utc_instant,
)

__all__ = [
    "as_comparable", "ratio", "strict_sum", "strict_total",
    "clean_entry", "is_tract_id", "pad_code", "trim_ws", "utc_instant",
]
