"""Publishing the finished dataset: delimited text, a GIS table and the list for review.

A release folder holds numbered releases.  Each is written aside and checked; one marker
file, created last, makes it current.  Readers take the highest release with a marker, so they
see the previous one whole until the next one is complete, and whatever a stopped run has
left behind is never read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tractshift.config import DEFAULT_METROS
from tractshift.operators.geography import metro_states
from tractshift.operators.geometry import attach_geometry, boundaries_for_states
from tractshift.operators.panel import exclude_tracts, flag_anomalous_tracts
from tractshift.operators.reshape import union_tables
from tractshift.plans import change as C
from tractshift.session import materialize, shared_path
from tractshift.sinks.files import create_marker, names_in
from tractshift.sinks.writers import sink_delimited, write_partitioned
from tractshift.sources.tables import Tables

ARTIFACTS = ("dataset", "gis", "review")
KEY = "geoid10"


def _numbers(names: list[str]) -> list[int]:
    return [int(name) for name in names if name.isdigit()]


def current_release(spark: SparkSession, release_dir: str) -> int | None:
    """The number of the release that readers find; None before the first one."""
    return max(_numbers(names_in(spark, f"{release_dir}/released")), default=None)


def read_artifact(spark: SparkSession, release_dir: str, number: int, artifact: str) -> DataFrame:
    """One artifact of a release; delimited ones come as text, and codes are never turned into numbers."""
    path = f"{release_dir}/{number}/{artifact}"
    if artifact != "gis":
        return spark.read.option("header", True).option("nullValue", "NA").csv(path)
    found = spark.read.parquet(path).schema
    return spark.read.schema(StructType([StructField(f.name, StringType()) if f.name == "state" else f for f in found])).parquet(path)


def check_keys(rows: DataFrame, artifact: str) -> None:
    """Raise ValueError if a row of ``artifact`` has no geoid10 or shares it with another row."""
    wrong = rows.groupBy(KEY).count().where(F.col(KEY).isNull() | (F.col("count") > 1)).select(KEY).first()
    if wrong is not None:
        raise ValueError(f"{artifact}: geoid10 {wrong[0]} is missing or repeated, so nothing is released")


def write_release(spark: SparkSession, release_dir: str, dataset: DataFrame, polygons: DataFrame, review: DataFrame) -> int:
    """Write and check all artifacts, then make them the current release; returns its number."""
    number = max(_numbers(names_in(spark, release_dir)), default=0) + 1
    path = f"{release_dir}/{number}"
    sink_delimited(dataset, f"{path}/dataset", mode="errorifexists")
    write_partitioned(attach_geometry(dataset, polygons).withColumn("state", F.substring(KEY, 1, 2)), f"{path}/gis", "state")
    sink_delimited(review, f"{path}/review", mode="errorifexists")
    for artifact in ARTIFACTS:
        check_keys(read_artifact(spark, release_dir, number, artifact), artifact)
    create_marker(spark, f"{release_dir}/released/{number}")
    return number


def release_summary(spark: SparkSession, release_dir: str) -> DataFrame:
    """Rows, columns and null values of each artifact of the current release."""
    number, parts = current_release(spark, release_dir), []
    for artifact in ARTIFACTS:
        rows = read_artifact(spark, release_dir, number, artifact)
        columns = [c for c in rows.columns if c != "state"]
        nulls = F.expr(" + ".join(f"count_if(`{c}` IS NULL)" for c in columns))
        parts.append(rows.agg(F.count("*").alias("n_rows"), nulls.alias("n_nulls")).select(
            F.lit(artifact).alias("artifact"), "n_rows", F.lit(len(columns)).alias("n_columns"), "n_nulls"))
    return union_tables(*parts)


def publish_change_release(spark: SparkSession, tables_dir: str, release_dir: str | None = None,
                           metros: Iterable[str] = DEFAULT_METROS) -> DataFrame:
    """Build the metro's finished dataset once and publish all of it as one release.

    ``dataset`` has one row per retained tract and 135 columns, ``gis`` the same with polygons,
    by state, and ``review`` the tracts with missing or implausibly small population.  Without
    ``release_dir`` a new folder under the session's checkpoint folder is used.
    """
    folder = release_dir.rstrip("/") if release_dir else shared_path(spark, "releases")
    t = Tables.from_dir(spark, tables_dir)
    panel = materialize(C.change_panel(t, metros), "panel")  # read by the review list as well
    dataset = materialize(C.finished_dataset(exclude_tracts(panel, t.exclusions)), "dataset")
    polygons = boundaries_for_states(t.boundaries, metro_states(t.county_metro, metros))
    write_release(spark, folder, dataset, polygons, flag_anomalous_tracts(panel))
    return release_summary(spark, folder)
