"""Mixing sources to target weights along a training run.

Each source has a weight that changes over the run.  The integral of its schedule up to a
point of the run is the demand for its tokens by then; a document whose words begin at
some point of its source's supply belongs where the demand reaches that point.  Solving
for it gives every document its position, and sorting by position gives the training
order.  A source wanted beyond its size is gone through again, up to ``MAX_REPEATS`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractshift.llm.ids import document_id
from tractshift.session import materialize

MAX_REPEATS = 3
#: Slices of a source's supply that are summed on their own, so that no task orders a whole source.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """source, source_size, weight and target: how many words the mix takes of each source.

    ``sizes`` has source and size.  Sources in code-point order, null last, get ``weights``
    in turn.  They share the total size by weight, but none beyond ``MAX_REPEATS`` times
    its size; what that leaves is shared by the others in the same way.
    """
    every = Window.partitionBy(F.lit(0))  # one row for each source
    of = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    of = of.withColumn("weight", F.get(given, place % len(weights)))
    # A source is full when, with everyone at its own level or full below it, the total isn't used up.
    most = F.col("source_size") * float(MAX_REPEATS)
    by_level = every.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    lower = F.coalesce(F.sum(most).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(every)
    of = of.withColumn("full", lower + most / F.col("weight") * open_weight <= total)
    left = total - F.coalesce(F.sum(F.when(F.col("full"), most)).over(every), F.lit(0.0))
    level = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return of.withColumn("target", F.when(F.col("full"), most).otherwise(level * F.col("weight"))).drop("full")


def demand_reached(share: Column, slope: Column) -> Column:
    """The point of the run, 0 to 1, by which a schedule has asked for ``share`` of its tokens.

    The weight runs in a line from ``1 - slope`` to ``1 + slope`` times its mean, so demand
    by time t is (1 - slope) t + slope t^2; this is the solution for t.
    """
    return 2 * share / ((1 - slope) + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share))


def curriculum(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), whole: bool = False) -> DataFrame:
    """Plan which documents a mix takes, how often, and where in the run.

    All sources begin with the same weight, the mean of ``weights``, and change evenly so
    that each has its own weight on average (no weight may exceed twice that mean's slope
    limit: the slope is held within -1 and 1).  Returns one row for each row of ``docs``:
    doc_id, source, size in words, source_size, target (words wanted of its source), taken
    (words the mix takes of it, repeats counted) and positions, one number from 0 to 1 for
    each time it is used, rows sorted by the first of them.

    The document at which a target is reached is cut there; with ``whole`` it is used whole
    if at least half of it fits.  Its order within the source is a hash of doc_id, so
    reruns agree.  Null and empty texts have size 0 and are not taken; a null source is a
    source of its own; repeated rows are taken like other documents.
    """
    sizes = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                    word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights).withColumnRenamed("source", "of")
    mixed = F.xxhash64("doc_id", F.lit("order"))
    rows = sizes.withColumns({"order": mixed, "slice": F.pmod(F.shiftright(mixed, 40), F.lit(SLICES))})
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("slice_from", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
              .join(targets, F.col("source").eqNullSafe(F.col("of")))
              .select(F.col("source").alias("of"), F.col("slice").alias("part"),
                      "slice_from", "source_size", "weight", "target"))
    within = (Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("from", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
    start = F.col("slice_from") + F.col("from")

    def used(turn: int) -> Column:
        left = F.round("target") - (start + F.col("source_size") * turn)
        if whole:
            return F.when(left * 2 >= F.col("size"), F.col("size")).otherwise(0)
        return F.greatest(F.lit(0), F.least(left, F.col("size")))

    slope = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), 1 - F.lit(sum(weights) / len(weights)) / F.col("weight")))
    position = [F.when((F.col("size") > 0) & (used(turn) > 0),
                       demand_reached(F.least(F.lit(1.0), (start + F.col("source_size") * turn) / F.col("target")), slope))
                for turn in range(MAX_REPEATS)]
    return (rows.select("doc_id", "source", "size", "source_size", "target",
                        sum((used(turn) for turn in range(MAX_REPEATS)), F.lit(0)).cast("long").alias("taken"),
                        F.array_compact(F.array(*position)).alias("positions"))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The rows of ``docs`` that the mix uses, as often as it uses them, in training order.

    Documents stay whole.  Rows that share a doc_id are used alike, as are rows without one
    that share their text.
    """
    plan = (curriculum(docs.withColumn("doc_id", document_id()), weights, whole=True).groupBy("doc_id").agg(F.max("positions").alias("positions"))
            .select(F.col("doc_id").alias("of"), F.explode("positions").alias("position")))
    named = docs.select(F.struct(*docs.columns).alias("given"), document_id().alias("named"))
    return named.join(plan, F.col("named") == F.col("of")).orderBy("position", "of").select("given.*")
