"""The five classifiers of economic change.

Each is a CASE expression: the first true branch wins, a comparison with NULL or NaN
counts as false (NaN inputs become NULL first, as Spark orders NaN above every
number), doubles are compared unrounded, and a catch-all branch means a label is
never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractshift.config import (
    CAT_A_LABELS, CAT_B_LABELS, CAT_C_LABELS, CAT_C_MIDDLE_CORRECTED, DEFAULT_CONFIG,
    NC_CATS_BR_LABELS, NC_CATS_LABELS, AnalysisConfig,
)
from tractshift.functions.sqltext import comparable_sql, q

LABEL_COLUMNS = ("nc_cats", "nc_cats_br", "catA_pci", "catB_pci", "catC_pci")


def _lit(label: str) -> str:
    return "'" + label.replace("'", "\\'") + "'"


def _case(branches: list[tuple[str, str]], otherwise: str) -> str:
    """CASE text: the first true condition wins; NULL conditions count as false."""
    whens = " ".join(f"WHEN {cond} THEN {_lit(label)}" for cond, label in branches)
    return f"CASE {whens} ELSE {_lit(otherwise)} END"


def _num(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def _trajectory(growth: str, share: str) -> tuple[str, str, str]:
    p, c, a = (comparable_sql(q(x)) for x in ("p_ov200pctpov", "c_u200pctpov", "a_u200pctpov"))
    decline = f"({p} <= -{growth} AND {c} >= {share})"
    expansion = f"({p} >= {growth} AND {c} <= -{share})"
    return decline, expansion, a


def nc_cats_sql(cfg: AnalysisConfig = DEFAULT_CONFIG) -> str:
    """Nine classes from the change in higher- and low-income population."""
    return change_class_sql(_num(cfg.growth), _num(cfg.share), _num(cfg.strong))


def change_class_sql(growth: str, share: str, s: str) -> str:
    """The nine classes with thresholds given as SQL, such as columns; ``s`` is that of strong change."""
    dec, exp, a = _trajectory(growth, share)
    ns = f"-{s}"
    L = NC_CATS_LABELS
    return _case([
        (f"{dec} AND {a} <= {ns}", L["decline_abandon_strong"]),
        (f"{dec} AND {a} < 0 AND {a} > {ns}", L["decline_abandon_moderate"]),
        (f"{dec} AND {a} >= {s}", L["decline_concentration_strong"]),
        (f"{dec} AND {a} > 0 AND {a} < {s}", L["decline_concentration_moderate"]),
        (f"{exp} AND {a} <= {ns}", L["expansion_displacement_strong"]),
        (f"{exp} AND {a} < 0 AND {a} > {ns}", L["expansion_displacement_moderate"]),
        (f"{exp} AND {a} > 0 AND {a} < {s}", L["expansion_growth_moderate"]),
        (f"{exp} AND {a} >= {s}", L["expansion_growth_strong"]),
    ], L["other"])


def nc_cats_br_sql(cfg: AnalysisConfig = DEFAULT_CONFIG) -> str:
    """Five classes, without strength."""
    dec, exp, a = _trajectory(_num(cfg.growth), _num(cfg.share))
    L = NC_CATS_BR_LABELS
    return _case([
        (f"{dec} AND {a} < 0", L["decline_abandon"]),
        (f"{dec} AND {a} > 0", L["decline_concentration"]),
        (f"{exp} AND {a} < 0", L["expansion_displacement"]),
        (f"{exp} AND {a} > 0", L["expansion_growth"]),
    ], L["other"])


def cat_a_pci_sql(cfg: AnalysisConfig = DEFAULT_CONFIG) -> str:
    """Movement of the relative income index ``y_pci``."""
    y = comparable_sql(q("y_pci"))
    return _case([(f"{y} <= {_num(-cfg.income_shift)}", CAT_A_LABELS["decline"]),
                  (f"{y} >= {_num(cfg.income_shift)}", CAT_A_LABELS["increase"])], CAT_A_LABELS["other"])


def _ranks() -> tuple[str, str]:
    return comparable_sql(q("r_n_pci00")), comparable_sql(q("r_n_pci19"))


def cat_b_pci_sql(cfg: AnalysisConfig = DEFAULT_CONFIG) -> str:
    """Stayed in the top or bottom 30% by per capita income rank."""
    r0, r1 = _ranks()
    hi, lo = _num(cfg.rank_high_b), _num(cfg.rank_low_b)
    return _case([(f"{r0} >= {hi} AND {r1} >= {hi}", CAT_B_LABELS["high"]),
                  (f"{r0} <= {lo} AND {r1} <= {lo}", CAT_B_LABELS["low"])], CAT_B_LABELS["other"])


def cat_c_pci_sql(cfg: AnalysisConfig = DEFAULT_CONFIG, corrected: bool = False) -> str:
    """Stayed below, between or above the 40th and 60th rank percentiles."""
    r0, r1 = _ranks()
    hi, lo = _num(cfg.rank_high_c), _num(cfg.rank_low_c)
    middle = CAT_C_MIDDLE_CORRECTED if corrected else CAT_C_LABELS["middle"]
    return _case([(f"{r0} <= {lo} AND {r1} <= {lo}", CAT_C_LABELS["low"]),
                  (f"{r0} >= {hi} AND {r1} >= {hi}", CAT_C_LABELS["high"]),
                  (f"{r0} > {lo} AND {r0} <= {hi} AND {r1} > {lo} AND {r1} <= {hi}", middle)],
                 CAT_C_LABELS["other"])


def nc_cats(cfg: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(nc_cats_sql(cfg))


def nc_cats_br(cfg: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(nc_cats_br_sql(cfg))


def cat_a_pci(cfg: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(cat_a_pci_sql(cfg))


def cat_b_pci(cfg: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(cat_b_pci_sql(cfg))


def cat_c_pci(cfg: AnalysisConfig = DEFAULT_CONFIG, corrected: bool = False) -> Column:
    return F.expr(cat_c_pci_sql(cfg, corrected))


def classify(df: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG, corrected: bool = False) -> DataFrame:
    """Add all five labels (one projection)."""
    return df.withColumns({
        "nc_cats": nc_cats(cfg),
        "nc_cats_br": nc_cats_br(cfg),
        "catA_pci": cat_a_pci(cfg),
        "catB_pci": cat_b_pci(cfg),
        "catC_pci": cat_c_pci(cfg, corrected),
    })
