"""Where change spreads over whole neighborhoods, and tiles to show it on a map.

As in ``plans.jobs``, each function takes a session and the folder of the input tables.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tractshift.config import NC_CATS_BR_LABELS
from tractshift.operators.classify import nc_cats, nc_cats_br
from tractshift.operators.geometry import boundaries_for_states, map_shapes
from tractshift.operators.nearby import areas_within, sums_within, tract_points
from tractshift.operators.ranking import percent_rank_exact
from tractshift.plans import change as C
from tractshift.session import materialize, shared_path
from tractshift.sinks.writers import read_partitioned
from tractshift.sources.tables import Tables


def change_clusters(spark: SparkSession, tables_dir: str, km: float = 2.0) -> DataFrame:
    """Areas of the country's tracts that share a broad change label and lie near one another.

    Tracts are linked if the middles of their polygons' bounding boxes are at most ``km``
    apart; an area is all that can be reached over such links, named by its smallest
    geoid10.  Tracts labelled "other" or without a valid polygon are left out.
    """
    t = Tables.from_dir(spark, tables_dir)
    labels = C.row_measured_panel(t, None).select("geoid10", nc_cats_br().alias("nc_cats_br"))
    changed = labels.where(F.col("nc_cats_br") != NC_CATS_BR_LABELS["other"]).join(tract_points(t.boundaries), "geoid10")
    areas = areas_within(changed, km, "nc_cats_br").select("geoid10", "nc_cats_br", "area_id")
    sizes = areas.groupBy("area_id").agg(F.count("*").alias("n_tracts"))
    return areas.join(sizes, "area_id").select("geoid10", "nc_cats_br", "area_id", "n_tracts")


@F.pandas_udf(DoubleType())
def two_sided_probability(z: pd.Series) -> pd.Series:
    """How likely a standard normal value lies at least as far from 0 as ``z``."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def low_income_hotspots(spark: SparkSession, tables_dir: str, km: float = 2.0, false_share: float = 0.05) -> DataFrame:
    """Tracts in whose surroundings the low-income share rose or fell by more than chance explains.

    ``z`` is the Getis-Ord Gi* score of the share's change over all tracts within ``km``.  Of
    the tracts called rising or falling, about ``false_share`` may be so by chance
    (Benjamini-Hochberg).  Tracts without a finite change or a valid polygon are left out.
    """
    t = Tables.from_dir(spark, tables_dir)
    changes = (C.row_measured_panel(t, None).select("geoid10", F.col("c_u200pctpov").alias("change"))
               .where(F.abs("change") < float("inf")))
    near = materialize(sums_within(changes.join(tract_points(t.boundaries), "geoid10"), km, "change"), "surroundings")
    n, mean, deviation = near.agg(F.count("*"), F.avg("change"), F.stddev_pop("change")).first()
    spread = (F.lit(deviation or 0.0) * F.sqrt(F.col("n_near") * (n - F.col("n_near")) / F.lit(float(max(n - 1, 1)))))
    z = F.when(spread > 0, (F.col("sum_near") - F.lit(mean) * F.col("n_near")) / F.nullif(spread, F.lit(0.0)))
    scored = near.select("geoid10", "n_near", z.alias("z"))
    scored = materialize(scored.select("*", two_sided_probability("z").alias("p"), F.abs("z").alias("far")), "scores")

    some = scored.where("z IS NOT NULL").count()
    below = F.coalesce(F.nanvl("r_far", F.lit(0.0)), F.lit(0.0)) * (some - 1)
    ranked = scored.where("z IS NOT NULL").join(percent_rank_exact(scored, ["far"]), "geoid10")
    least = ranked.where(F.col("p") <= false_share * (some - F.round(below)) / F.lit(float(max(some, 1)))).agg(F.max("p")).first()[0]
    significant = F.col("p") <= F.lit(-1.0 if least is None else least)
    return scored.select("geoid10", "n_near", "z", F.when(significant & (F.col("z") > 0), "rising")
                         .when(significant & (F.col("z") < 0), "falling").otherwise("none").alias("spot"))


TILE_SCHEMA = ("tile_x int, tile_y int, geoid10 string, nc_cats string, shape array<array<array<int>>>, "
               "zoom int, region string")
#: Tiles are stored together with the others of their tile at this zoom level.
REGION_ZOOM = 6


def _region(zoom: Column, x: Column, y: Column) -> Column:
    up = F.pow(F.lit(2.0), F.greatest(zoom - REGION_ZOOM, F.lit(0)))
    return F.concat_ws("-", *[F.floor(c / up).cast("string") for c in (x, y)])


def change_map_tiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     zooms: tuple[int, ...] = (6, 9, 12)) -> DataFrame:
    """Write the country's labelled tracts as map tiles, so that a map loads only what it shows.

    A tract is in every tile that the box around its polygon touches, with its whole shape in
    pixels.  The table is partitioned by zoom and region and sorted by tile; see ``read_tile``.
    """
    t = Tables.from_dir(spark, tables_dir)
    labels = C.row_measured_panel(t, None).select("geoid10", nc_cats().alias("nc_cats"))
    shapes = map_shapes(boundaries_for_states(t.boundaries, None), zooms).join(labels, "geoid10")
    tiles = (shapes.withColumn("tile_x", F.explode(F.sequence("west", "east")))
             .withColumn("tile_y", F.explode(F.sequence("north", "south")))
             .withColumn("region", _region(F.col("zoom"), F.col("tile_x"), F.col("tile_y"))))
    place = ["zoom", "region", "tile_x", "tile_y"]
    out = out_dir.rstrip("/") if out_dir else shared_path(spark, "change_map_tiles")
    (tiles.select("tile_x", "tile_y", "geoid10", "nc_cats", "shape", "zoom", "region")
     .repartitionByRange(*place, "geoid10").sortWithinPartitions(*place)
     .write.mode("overwrite").partitionBy("zoom", "region").parquet(out))
    return read_partitioned(spark, out, TILE_SCHEMA).select("zoom", "tile_x", "tile_y", "geoid10", "nc_cats", "shape")


def read_tile(spark: SparkSession, path: str, zoom: int, x: int, y: int) -> DataFrame:
    """The tracts of one tile, from the files of its region alone."""
    rows = read_partitioned(spark, path, TILE_SCHEMA)
    region = "-".join(str(c >> max(zoom - REGION_ZOOM, 0)) for c in (x, y))
    return (rows.where((F.col("zoom") == zoom) & (F.col("region") == region) & (F.col("tile_x") == x) & (F.col("tile_y") == y))
            .select("geoid10", "nc_cats", "shape"))
