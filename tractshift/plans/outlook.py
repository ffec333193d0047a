"""What the past change of tracts says about others that look alike.

As in ``plans.jobs``, each function takes a session and the folder of the input tables, and
covers the whole country as one region.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractshift.config import NC_CATS_BR_LABELS
from tractshift.operators.alike import nearest_elsewhere
from tractshift.operators.classify import nc_cats_br
from tractshift.operators.ranking import percent_rank_exact
from tractshift.plans import change as C
from tractshift.session import materialize
from tractshift.sources.tables import Tables

TRAITS = ("s_u200pctpov", "s_nlwt", "s_nlblk", "s_lat", "s_huown", "r_n_pci")


def _finite(*columns: str) -> Column:
    return F.forall(F.array(*columns), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def tract_traits(t: Tables) -> DataFrame:
    """geoid10, its broad change label, c_u200pctpov and the six ``TRAITS`` in both periods, written once."""
    shares = [f"{trait}{period}" for trait in TRAITS[:-1] for period in ("00", "19")]
    tracts = C.row_measured_panel(t, None).select(
        "geoid10", nc_cats_br().alias("nc_cats_br"), "c_u200pctpov", "n_pci00", "n_pci19", *shares)
    tracts = materialize(tracts, "tract_shares")
    return materialize(tracts.join(percent_rank_exact(tracts, ["n_pci00", "n_pci19"]), "geoid10", "left"), "tract_traits")


def displacement_risk(spark: SparkSession, tables_dir: str, penalty: float = 0.01) -> DataFrame:
    """How much each tract looks today like those that later expanded with displacement.

    A logistic regression on the traits of 2000, scaled over the tracts whose change is known,
    with ``penalty`` times the squared weights added to its mean loss, is applied to the traits
    of 2019.  If all past cases went the same way, that is every tract's risk.
    """
    tracts = tract_traits(Tables.from_dir(spark, tables_dir))
    before, now = ([f"{trait}{period}" for trait in TRAITS] for period in ("00", "19"))
    happened = (F.col("nc_cats_br") == NC_CATS_BR_LABELS["expansion_displacement"]).cast("double")
    cases = tracts.where(_finite("c_u200pctpov", *before)).select(happened.alias("label"), *before)
    facts = cases.agg(F.min("label"), F.max("label"), *[f(c) for c in before for f in (F.avg, F.stddev_pop)]).first()
    today = tracts.where(_finite(*now))
    if facts[0] == facts[1]:
        return today.select("geoid10", F.lit(facts[0]).cast("double").alias("risk"))

    def scaled(rows: DataFrame, columns: list[str], *keep: str) -> DataFrame:
        values = [((F.col(c) - facts[2 + 2 * i]) / facts[3 + 2 * i] if facts[3 + 2 * i] else F.lit(0.0)).alias(trait)
                  for i, (c, trait) in enumerate(zip(columns, TRAITS))]
        return VectorAssembler(inputCols=list(TRAITS), outputCol="features").transform(rows.select(*keep, *values))

    # Spark's penalty is half of regParam times the squared weights.
    model = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=500, tol=1e-10).fit(
        scaled(cases, before, "label"))
    weighted = sum((F.col(trait) * float(w) for trait, w in zip(TRAITS, model.coefficients)), F.lit(float(model.intercept)))
    return scaled(today, now, "geoid10").select("geoid10", (1 / (1 + F.exp(-weighted))).alias("risk"))


def peer_tracts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` tracts of other counties that were most like each tract in 2000, and how they changed.

    Distances are over the six traits, each scaled to mean 0 and standard deviation 1.  Tracts
    without all of them are left out.
    """
    before = [f"{trait}00" for trait in TRAITS]
    tracts = tract_traits(Tables.from_dir(spark, tables_dir)).where(_finite(*before)).select("geoid10", "nc_cats_br", *before)
    facts = tracts.agg(*[f(c) for c in before for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    scaled = []
    for i, c in enumerate(before):
        mean, deviation, least, most = facts[4 * i:4 * i + 4]
        scaled.append(F.lit(0.0) if least == most else (F.col(c) - mean) / deviation)
    points = tracts.select(F.col("geoid10").alias("id"), F.substring("geoid10", 1, 5).alias("place"), F.array(*scaled).alias("at"))
    became = tracts.select(F.col("geoid10").alias("peer"), F.col("nc_cats_br").alias("peer_nc_cats_br"))
    return (nearest_elsewhere(points, k).join(became, "peer")
            .select(F.col("id").alias("geoid10"), F.col("rank").alias("peer_rank"), F.col("peer").alias("peer_geoid10"),
                    "distance", "peer_nc_cats_br"))
