"""Readers for the stored inputs: census extracts, lookups, crosswalk, exclusion list,
variable catalog and tract polygons, each with its declared schema."""

from tractshift.sources.extracts import scan_decennial_counts, scan_survey_estimates
from tractshift.sources.tables import (
    SCHEMAS, Tables, read_table, scan_boundaries, scan_csv, scan_variable_catalog,
)

__all__ = ["SCHEMAS", "Tables", "read_table", "scan_boundaries", "scan_csv", "scan_decennial_counts",
           "scan_survey_estimates", "scan_variable_catalog"]
