"""Ids of documents that were delivered without one, or several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractshift.llm.shingle_join import pick_documents
from tractshift.session import materialize


def document_id() -> Column:
    """doc_id or, where it is null, a number made of the text; these lie from 2^62 on, behind other ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``document_id`` is not among the doc_id of ``ids``."""
    named = docs.select(F.struct(*docs.columns).alias("given"), document_id().alias("doc_id"))
    return pick_documents(named, ids, "left_anti").select("given.*")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row for each ``document_id``, that with the longest text.

    Only rows of repeated ids are shuffled and written.
    """
    repeated = docs.groupBy(document_id().alias("doc_id")).count().where("count > 1").select("doc_id")
    repeated = materialize(repeated, "repeated")
    if repeated.isEmpty():
        return docs
    named = docs.select(F.struct(*docs.columns).alias("row"), document_id().alias("doc_id"), "text")
    one = (pick_documents(named, repeated).groupBy("doc_id")
           .agg(F.max_by("row", F.struct(F.length("text"), F.col("text"))).alias("row")).select("row.*"))
    return without(docs, repeated).unionByName(materialize(one, "single"))
