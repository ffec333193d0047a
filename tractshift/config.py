"""Measure definitions, variable codes, thresholds and label texts.

The codes and labels below must equal those of the published method, so they are
stated once, plainly, and every formula in the library is generated from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 22 harmonized measure stems, in panel column order.
STEMS: tuple[str, ...] = (
    "totpop", "agginc", "totpoppov", "ov200pctpov", "50to99pctpov", "u50pctpov",
    "upov", "u200pctpov", "totpopraceth", "nlwt", "nlblk", "nlamin", "nlasi",
    "nlhp", "nlso", "nl2om", "lat", "blklat", "hu", "huten", "huown", "hurent",
)

# 2015-2019 five-year survey (acs5, 2019): stem -> variable code (19 codes).
SURVEY_CODES: dict[str, str] = {
    "totpop": "B01003_001",
    "agginc": "B19313_001",
    "totpoppov": "C17002_001",
    "ov200pctpov": "C17002_008",
    "50to99pctpov": "C17002_003",
    "u50pctpov": "C17002_002",
    "totpopraceth": "B03002_001",
    "nlwt": "B03002_003",
    "nlblk": "B03002_004",
    "nlamin": "B03002_005",
    "nlasi": "B03002_006",
    "nlhp": "B03002_007",
    "nlso": "B03002_008",
    "nl2om": "B03002_009",
    "lat": "B03002_012",
    "hu": "B25001_001",
    "huten": "B25003_001",
    "huown": "B25003_002",
    "hurent": "B25003_003",
}

# 2000 census sample file (sf3, 2000): stem -> variable code (20 codes).  The
# 50-99% poverty band comes in two parts that are added together.
DECENNIAL_CODES: dict[str, str] = {
    "totpop": "P001001",
    "agginc": "P083001",
    "totpoppov": "P088001",
    "ov200pctpov": "P088010",
    "x75to99pctpov": "P088004",
    "x50to74pctpov": "P088003",
    "u50pctpov": "P088002",
    "totpopraceth": "P007001",
    "nlwt": "P007003",
    "nlblk": "P007004",
    "nlamin": "P007005",
    "nlasi": "P007006",
    "nlhp": "P007007",
    "nlso": "P007008",
    "nl2om": "P007009",
    "lat": "P007010",
    "hu": "H001001",
    "huten": "H007001",
    "huown": "H007002",
    "hurent": "H007003",
}

# Measures derived from others in both periods, in the order they are computed:
# target -> (operator, left stem, right stem).
DERIVED_MEASURES: tuple[tuple[str, str, str, str], ...] = (
    ("upov", "+", "50to99pctpov", "u50pctpov"),
    ("u200pctpov", "-", "totpoppov", "ov200pctpov"),
    ("blklat", "+", "nlblk", "lat"),
)

# Base-period bands merged into one stem before the derived measures.
BASE_MERGED_BANDS: tuple[str, str, str] = ("50to99pctpov", "x50to74pctpov", "x75to99pctpov")

# Measure families: (universe stem, member stems).
POVERTY_UNIVERSE = "totpoppov"
POVERTY_STEMS = ("u50pctpov", "50to99pctpov", "upov", "u200pctpov", "ov200pctpov")
RACE_UNIVERSE = "totpopraceth"
RACE_STEMS = ("nlwt", "nlblk", "nlamin", "nlasi", "nlhp", "nlso", "nl2om", "lat", "blklat")
RACE_CHANGE_STEMS = ("nlwt", "nlblk", "nlasi", "lat", "blklat")
POPULATION_STEMS = ("totpop", "totpoppov", "totpopraceth")
HOUSING_STEMS = ("hu", "huten", "huown", "hurent")
TENURE_UNIVERSE = "huten"
TENURE_STEMS = ("huown", "hurent")

# Label texts of the five classifiers, exactly as the method publishes them.
NC_CATS_LABELS = {
    "decline_abandon_strong": "economic decline with abandonment - strong",
    "decline_abandon_moderate": "economic decline with abandonment - moderate",
    "decline_concentration_strong": "economic decline with low-income concentration - strong",
    "decline_concentration_moderate": "economic decline with low-income concentration - moderate",
    "expansion_displacement_strong": "economic expansion with displacement - strong",
    "expansion_displacement_moderate": "economic expansion with displacement - moderate",
    "expansion_growth_moderate": "economic expansion with overall growth - moderate",
    "expansion_growth_strong": "economic expansion with overall growth - strong",
    "other": "other",
}
NC_CATS_BR_LABELS = {
    "decline_abandon": "economic decline with abandonment",
    "decline_concentration": "economic decline with low income concentration",
    "expansion_displacement": "economic expansion with displacement",
    "expansion_growth": "economic expansion with overall growth",
    "other": "other",
}
CAT_A_LABELS = {
    "decline": "decline 10% or more",
    "increase": "increase 10% or greater",
    "other": "lt 10% change",
}
CAT_B_LABELS = {
    "high": "stayed 70% or over regional pci",
    "low": "stayed 30% or under regional pci",
    "other": "stayed between 30% & 70% regional pci",
}
CAT_C_LABELS = {
    "low": "stayed below 40th pctile of per capita income",
    "high": "stayed above 60th pctile of per capita income",
    "middle": "statyed between 40th and 60th percentile of per capita income",
    "other": "other",
}
# The middle-band label with its spelling corrected.
CAT_C_MIDDLE_CORRECTED = "stayed between 40th and 60th percentile of per capita income"

DEFAULT_METROS: tuple[str, ...] = ("47900",)
SURVEY_YEAR = 2019
DECENNIAL_YEAR = 2000
END_SUFFIX = "19"
BASE_SUFFIX = "00"
GIS_CRS = "EPSG:4269"


@dataclass(frozen=True)
class AnalysisConfig:
    """Thresholds of the classifiers and anomaly report, with the method's defaults."""

    growth: float = 0.095          # relative change in the higher-income population
    share: float = 0.045           # change in the low-income share
    strong: float = 700.0          # absolute change in the low-income population
    income_shift: float = 0.10     # change in the relative income index
    rank_low_b: float = 0.3
    rank_high_b: float = 0.7
    rank_low_c: float = 0.4
    rank_high_c: float = 0.6
    min_end_population: float = 1000.0
    min_base_population: float = 10.0
    rank_buckets: int = 256        # value ranges of the distributed exact rank
    metros: tuple[str, ...] = field(default=DEFAULT_METROS)


DEFAULT_CONFIG = AnalysisConfig()
