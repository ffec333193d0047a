"""Declared schemas and readers of the input tables.

Every table is read with an explicit schema, so no inference pass runs over the data,
codes stay strings (leading zeros kept) and column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractshift.functions.codes import clean_entry, utc_instant

SCHEMAS: dict[str, str] = {
    "acs_estimates": (
        "GEOID string, NAME string, variable string, estimate double, moe double, "
        "state string, county string, year int, survey string, fetched_at timestamp"
    ),
    "decennial_counts": (
        "GEOID string, NAME string, variable string, value double, state string, "
        "county string, year int, sumfile string, fetched_at timestamp"
    ),
    "tract_crosswalk": (
        "trtid00 string, trtid10 string, weight double, placefp10 string, "
        "cbsa10 string, metdiv10 string"
    ),
    "county_metro": (
        "cbsacode string, metrodivisioncode string, csacode string, cbsatitle string, "
        "metropolitanmicropolitanstatis string, countycountyequivalent string, "
        "statename string, fipsstatecode string, fipscountycode string, "
        "centraloutlyingcounty string"
    ),
    "variable_catalog": "name string, label string, concept string, dataset string, year int",
    "price_index": "year bigint, index double",
    "tract_exclusions": "geoid10 string",
    "tract_boundaries": (
        "GEOID string, STATEFP string, COUNTYFP string, TRACTCE string, NAMELSAD string, "
        "ALAND bigint, AWATER bigint, year int, geometry binary"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def deliveries(directory: str, name: str) -> str:
    """Path pattern of a table and its later deliveries, ``<name>-<anything>.parquet``."""
    return f"{directory.rstrip('/')}/{name}{{,-*}}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a table and its later deliveries with the declared schema."""
    return spark.read.schema(schema_of(name)).parquet(deliveries(directory, name))


def scan_csv(spark: SparkSession, path: str, schema: str | StructType,
             clean_codes: tuple[str, ...] = ()) -> DataFrame:
    """Read a delimited file with a header line, binding columns by name.

    Every column is first read as a string so nothing is inferred (leading zeros
    survive); columns of ``schema`` are then picked by header name and cast.  Columns
    in ``clean_codes`` are trimmed and their empty or NA entries become NULL.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("nullValue", "NA").option("mode", "PERMISSIVE").csv(path))
    cols = []
    for f in target.fields:
        c = F.col(f"`{f.name}`") if f.name in raw.columns else F.lit(None)
        if f.name in clean_codes:
            c = clean_entry(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def scan_variable_catalog(catalog: DataFrame, year: int, dataset: str) -> DataFrame:
    """Variables (name, label, concept) of one dataset and year of the catalog."""
    return (catalog.where((F.col("dataset") == F.lit(dataset)) & (F.col("year") == F.lit(year)))
            .select("name", "label", "concept"))


def scan_boundaries(boundaries: DataFrame, year: int = 2019,
                    states: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Tract polygons of one vintage, of the listed state codes when given (exact match,
    pushed into the scan); the whole country when ``states`` is None."""
    out = boundaries.where(F.col("year") == F.lit(year))
    if states is not None:
        out = out.where(F.col("STATEFP").isin(sorted(set(states))))
    return out


@dataclass(frozen=True)
class Tables:
    """The inputs of one analysis, as lazily read DataFrames."""

    acs: DataFrame
    decennial: DataFrame
    crosswalk: DataFrame
    county_metro: DataFrame
    catalog: DataFrame
    exclusions: DataFrame
    boundaries: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, directory: str) -> "Tables":
        def r(name: str) -> DataFrame:
            return read_table(spark, directory, name)

        return cls(
            acs=r("acs_estimates"),
            decennial=r("decennial_counts"),
            crosswalk=r("tract_crosswalk"),
            county_metro=r("county_metro"),
            catalog=r("variable_catalog"),
            exclusions=r("tract_exclusions"),
            boundaries=r("tract_boundaries"),
        )

    def fetched_until(self, cutoff) -> "Tables":
        """The same inputs as if the extracts held only rows fetched at or before ``cutoff``."""
        ts = utc_instant(cutoff)
        return Tables(
            acs=self.acs.where(F.col("fetched_at") <= ts),
            decennial=self.decennial.where(F.col("fetched_at") <= ts),
            crosswalk=self.crosswalk, county_metro=self.county_metro,
            catalog=self.catalog, exclusions=self.exclusions, boundaries=self.boundaries,
        )
