"""Writers: delimited text for spreadsheets, partitioned Parquet for GIS use and
current-cell tables keyed by tract cell."""
