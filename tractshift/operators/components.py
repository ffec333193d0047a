"""Connected components of a graph, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.session import materialize


def _to_smallest(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Lead the neighbours ``v`` in ``edges`` to the smallest neighbour of their node ``u`` in ``near``."""
    least = near.groupBy("u").agg(F.min("v").alias("least")).withColumnRenamed("u", "of")
    return edges.join(least, F.col("u") == F.col("of")).select("u", "v", F.least("u", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for the nodes of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node sends its larger neighbours to
    its smallest one, then its smaller neighbours.  Trees become stars after about as many
    rounds as the logarithm of their size.  Loops and repeated edges do no harm.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u != v").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_smallest(both, both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v").distinct())
        small = _to_smallest(large, large)
        edges = materialize(small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                            .union(small.select("u", "least")).where("u != v").distinct(), "edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after
