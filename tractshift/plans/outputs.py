"""Jobs that write tables: ingest with quarantine, late-cell upserts, incremental
label refresh, and exports for spreadsheets and GIS tools.

Each takes the input folder and an output folder; without one, a fresh folder under
the shared checkpoint folder (``spark.checkpoint.dir``) is used.  Each returns the
table it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractshift.config import DECENNIAL_YEAR, SURVEY_YEAR
from tractshift.functions.codes import utc_instant
from tractshift.operators.classify import LABEL_COLUMNS
from tractshift.operators.geometry import BOUNDS
from tractshift.operators.measures import row_measures
from tractshift.operators.panel import exclude_tracts, exclusion_keys
from tractshift.operators.reshape import arrange_columns
from tractshift.plans import change as C
from tractshift.plans import jobs
from tractshift.session import shared_path
from tractshift.sinks.writers import (
    read_delimited, read_partitioned, sink_delimited, sink_geo_table, write_partitioned,
)
from tractshift.sources.ingest import current_rows, split_rows
from tractshift.sources.tables import Tables

LATE_CUTOFF = "2026-04-01 00:00:00"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else shared_path(spark, name)


def _ingest(spark, extract: DataFrame, year: int, carry: tuple[str, ...], out: str,
            schema: str) -> DataFrame:
    good, bad = split_rows(extract)
    write_partitioned(bad, f"{out}/quarantine", "state")
    cells = current_rows(good, year, carry)
    # A partition value that is empty is read back as NULL, so the column itself is kept too.
    write_partitioned(cells.withColumn("in_state", F.col("state")), f"{out}/current", "in_state")
    return read_partitioned(spark, f"{out}/current", f"{schema}, in_state string")


def ingest_survey_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the 2019 survey extract and write one current row per tract cell,
    partitioned by state; bad rows go to ``quarantine`` with a reason."""
    out = _out(spark, out_dir, "ingest_survey_extract")
    schema = ("GEOID string, variable string, county string, estimate double, moe double, "
              "fetched_at timestamp, n_rows bigint, state string")
    cells = _ingest(spark, Tables.from_dir(spark, tables_dir).acs, SURVEY_YEAR,
                    ("state", "county", "estimate", "moe"), out, schema)
    return cells.select("GEOID", "variable", "state", "county", "fetched_at", "n_rows", "estimate", "moe")


def ingest_decennial_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the 2000 census extract and write one current row per tract cell."""
    out = _out(spark, out_dir, "ingest_decennial_extract")
    schema = ("GEOID string, variable string, county string, value double, "
              "fetched_at timestamp, n_rows bigint, state string")
    cells = _ingest(spark, Tables.from_dir(spark, tables_dir).decennial, DECENNIAL_YEAR,
                    ("state", "county", "value"), out, schema)
    return cells.select("GEOID", "variable", "state", "county", "fetched_at", "n_rows", "value")


# ---------------------------------------------------------------- late cells

CELL_SCHEMA = ("GEOID string, variable string, estimate double, fetched_at timestamp, "
               "first_estimate double, first_fetched_at timestamp")


def _cell_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("GEOID", "variable").agg(
        F.max_by("estimate", "fetched_at").alias("estimate"), F.max("fetched_at").alias("fetched_at"),
        F.min_by("estimate", "fetched_at").alias("first_estimate"),
        F.min("fetched_at").alias("first_fetched_at"))


def merge_cells(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of fetched rows into the current-cell table by (GEOID, variable).

    A cell keeps the latest fetch of either side and the earliest fetch of either
    side, so merging the same batch again changes nothing.
    """
    incoming = _cell_summary(batch)
    both = stored.join(incoming, ["GEOID", "variable"], "full")
    s, i = stored, incoming
    newer = F.coalesce(i["fetched_at"] > s["fetched_at"], i["fetched_at"].isNotNull())
    older = F.coalesce(i["first_fetched_at"] < s["first_fetched_at"], s["first_fetched_at"].isNull())
    return both.select(
        "GEOID", "variable",
        F.when(newer, i["estimate"]).otherwise(s["estimate"]).alias("estimate"),
        F.when(newer, i["fetched_at"]).otherwise(s["fetched_at"]).alias("fetched_at"),
        F.when(older, i["first_estimate"]).otherwise(s["first_estimate"]).alias("first_estimate"),
        F.when(older, i["first_fetched_at"]).otherwise(s["first_fetched_at"]).alias("first_fetched_at"))


def upsert_late_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Load survey cells fetched before ``cutoff``, then merge all later rows into the
    stored table; ``revised`` marks cells whose value differs from their first fetch."""
    out = _out(spark, out_dir, "upsert_late_cells")
    acs = Tables.from_dir(spark, tables_dir).acs.where(F.col("year") == SURVEY_YEAR)
    ts = utc_instant(cutoff)
    _cell_summary(acs.where(F.col("fetched_at") < ts)).write.mode("overwrite").parquet(f"{out}/v0")
    stored = spark.read.schema(CELL_SCHEMA).parquet(f"{out}/v0")
    merge_cells(stored, acs.where(F.col("fetched_at") >= ts)).write.mode("overwrite").parquet(f"{out}/v1")
    final = spark.read.schema(CELL_SCHEMA).parquet(f"{out}/v1")
    return final.select("GEOID", "variable", "estimate", "fetched_at",
                        (~F.col("estimate").eqNullSafe(F.col("first_estimate"))).alias("revised"))


# ---------------------------------------------------------------- labels refresh

def _fetched_through(t: Tables):
    """Column expression (a scalar subquery) of the latest fetch time in both extracts."""
    return (t.acs.select(F.max("fetched_at").alias("m"))
            .unionByName(t.decennial.select(F.max("fetched_at").alias("m")))
            .select(F.max("m")).scalar())


def _deliveries_seen(t: Tables) -> DataFrame:
    """Rows and latest fetch of every tract of either extract."""
    rows = (t.acs.select(F.lit("end").alias("extract"), "GEOID", "fetched_at")
            .unionByName(t.decennial.select(F.lit("base").alias("extract"), "GEOID", "fetched_at")))
    return rows.groupBy("extract", "GEOID").agg(F.count("*").alias("n_rows"), F.max("fetched_at").alias("latest"))


def store_labels(t: Tables, path: str, cutoff: str | None) -> None:
    """Store the measured panel and the labels as of ``cutoff`` (all rows when None),
    with the fetch time they are complete through and what was known of each tract."""
    src = t.fetched_until(cutoff) if cutoff else t
    spark = t.acs.sparkSession
    _deliveries_seen(src).write.mode("overwrite").parquet(f"{path}/seen")
    exclusion_keys(src.exclusions).write.mode("overwrite").parquet(f"{path}/excluded")
    row_measures(C.retained_panel(src)).write.mode("overwrite").parquet(f"{path}/panel")
    panel = spark.read.parquet(f"{path}/panel")
    labels = C.labels_from_measured(panel).withColumns(
        {"changed": F.lit(True), "fetched_through": _fetched_through(src)})
    labels.write.mode("overwrite").parquet(f"{path}/labels")


def refresh_labels(spark: SparkSession, t: Tables, stored_path: str, out_path: str) -> DataFrame:
    """Bring a stored panel and label table up to date with rows that arrived after it.

    A tract has new rows when their number or latest fetch differs from what was stored, so
    rows fetched long ago count as well.  Only the panel rows of tracts they touch are recomputed (from all rows
    feeding them) and merged into the stored panel by ``geoid10``; ranks, regional
    values and labels are then redone over the merged panel, which is tract-level and
    small next to the extracts.  ``changed`` marks tracts whose labels differ from the
    stored ones or that are new; tracts excluded since are removed, and those taken off the
    exclusion list since are computed again and return.  When nothing is new,
    the stored tables are copied unchanged, so a rerun is a no-op.
    """
    stored = spark.read.parquet(f"{stored_path}/labels")
    panel = spark.read.parquet(f"{stored_path}/panel")
    before = spark.read.parquet(f"{stored_path}/seen").select("extract", "GEOID", "n_rows", "latest")
    seen = _deliveries_seen(t)
    seen.write.mode("overwrite").parquet(f"{out_path}/seen")
    fresh_rows = spark.read.parquet(f"{out_path}/seen").join(before, ["extract", "GEOID", "n_rows", "latest"], "left_anti")
    retained = exclude_tracts(panel, t.exclusions)
    exclusion_keys(t.exclusions).write.mode("overwrite").parquet(f"{out_path}/excluded")
    excluded = spark.read.parquet(f"{out_path}/excluded")
    returned = spark.read.parquet(f"{stored_path}/excluded").join(excluded, "geoid10", "left_anti")
    if fresh_rows.isEmpty() and returned.isEmpty() and panel.join(retained, "geoid10", "left_anti").isEmpty():
        panel.write.mode("overwrite").parquet(f"{out_path}/panel")
        stored.write.mode("overwrite").parquet(f"{out_path}/labels")
        return spark.read.parquet(f"{out_path}/labels")
    touched = C.touched_tracts(t, fresh_rows.where("extract = 'end'"), fresh_rows.where("extract = 'base'"))
    touched = touched.union(returned).distinct()
    fresh = row_measures(C.panel_for_tracts(t, touched))
    merged = retained.join(touched, "geoid10", "left_anti").unionByName(fresh.select(*panel.columns))
    merged.write.mode("overwrite").parquet(f"{out_path}/panel")
    labels = C.labels_from_measured(spark.read.parquet(f"{out_path}/panel"))
    old = stored.select("geoid10", *[F.col(c).alias(f"_old_{c}") for c in LABEL_COLUMNS])
    differs = F.lit(False)
    for c in LABEL_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changed = F.col("_old_nc_cats").isNull() | differs
    (labels.join(old, "geoid10", "left")
     .select("geoid10", *LABEL_COLUMNS, changed.alias("changed"), _fetched_through(t).alias("fetched_through"))
     .write.mode("overwrite").parquet(f"{out_path}/labels"))
    return spark.read.parquet(f"{out_path}/labels")


def incremental_change_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Labels stored as of ``cutoff``, refreshed with every later row without
    rebuilding the panel of untouched tracts."""
    out = _out(spark, out_dir, "incremental_change_refresh")
    t = Tables.from_dir(spark, tables_dir)
    store_labels(t, f"{out}/stored", cutoff)
    refreshed = refresh_labels(spark, t, f"{out}/stored", f"{out}/refreshed")
    return refreshed.select("geoid10", *LABEL_COLUMNS, "changed")


# ---------------------------------------------------------------- exports

EXPORT_COLUMNS = ["geoid10", *LABEL_COLUMNS, "n_pci00", "n_pci19", "y_pci"]


def export_change_delimited(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            sep: str = ",") -> DataFrame:
    """Write the retained tracts' labels and per capita income as delimited text."""
    out = _out(spark, out_dir, "export_change_delimited")
    result = C.labels_and_incomes(Tables.from_dir(spark, tables_dir)).select(*EXPORT_COLUMNS)
    sink_delimited(result, out, sep)
    return read_delimited(spark, out, EXPORT_COLUMNS, sep)


GIS_SCHEMA = ("geoid10 string, crs string, nc_cats string, nc_cats_br string, catA_pci string, "
              "catB_pci string, catC_pci string, STATEFP string, COUNTYFP string, TRACTCE string, "
              "NAMELSAD string, ALAND bigint, AWATER bigint, geometry binary, west double, south double, "
              "east double, north double, state string")


def tract_change_gis_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the classified tracts with polygons, partitioned by state, for GIS tools."""
    out = _out(spark, out_dir, "tract_change_gis_export")
    sink_geo_table(jobs.attach_geometry(spark, tables_dir), out)
    return arrange_columns(read_partitioned(spark, out, GIS_SCHEMA), ["geoid10", "state", "crs"], drop=tuple(BOUNDS))


def read_map_window(spark: SparkSession, path: str, west: float, south: float, east: float, north: float) -> DataFrame:
    """The tracts of a written GIS table whose polygon's box touches a window, in degrees.

    Only row groups with such a box are read.  A window across the 180 degree meridian is two.
    """
    rows = read_partitioned(spark, path, GIS_SCHEMA)
    touches = (F.col("west") <= east) & (F.col("east") >= west) & (F.col("south") <= north) & (F.col("north") >= south)
    return arrange_columns(rows.where(touches), ["geoid10", "state", "crs"], drop=tuple(BOUNDS))
