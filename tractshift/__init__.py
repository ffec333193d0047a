"""tractshift: neighborhood change between two census periods, as Spark jobs.

The library reads long-format census extracts (one row per tract and variable), keeps
the latest fetch of every cell, widens the cells into per-tract measures, moves the
base-period counts onto current tract boundaries through a weighted crosswalk, joins
the two periods into a panel, drops curated tracts, derives poverty, race, income and
housing change measures, ranks tracts by per capita income and labels each tract's
economic trajectory.  Every step is a DataFrame transformation, so Catalyst plans the
whole analysis as one job.
"""

from tractshift.config import AnalysisConfig, DEFAULT_CONFIG

__all__ = ["AnalysisConfig", "DEFAULT_CONFIG"]
