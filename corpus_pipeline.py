"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and works on all that the one before it kept; its
result is written as Parquet and read again as the next one's ``docs``.  All but the last
return the columns of ``documents``.  Documents without a doc_id are told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tractshift.llm.ids import document_id, one_of_each, without
from tractshift.llm.labelled import remainder
from tractshift.llm.language import fit_language, in_no_language
from tractshift.llm.mixing import mix_documents
from tractshift.llm.packing import in_stored_order, pack_documents
from tractshift.llm.quality import fit_quality, score_quality
from tractshift.llm.shingle_join import shingle_components
from tractshift.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of poor quality, by a model of two thirds of ``labels``."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(remainder(3) != 1)
    named = docs.withColumn("doc_id", document_id())
    poor = score_quality(named, fit_quality(docs, labels)).where("predicted = 0")
    return without(docs, materialize(poor, "poor"))


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are in no language, or surely not in the one stated."""
    named = docs.withColumn("doc_id", document_id())
    unknown = in_no_language(named, fit_language(named.where(remainder(4) != 2)))
    return without(docs, materialize(unknown, "unknown"))


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its word 5-shingles, once."""
    docs = one_of_each(docs)
    others = shingle_components(docs.withColumn("doc_id", document_id())).where("doc_id != component_id")
    return without(docs, materialize(others, "others"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Use each source's documents as often as its weight asks, in training order."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the mixed documents into sequences of 1,024 tokens that keep the training order."""
    return pack_documents(in_stored_order(docs, "row"), order="row")


STAGES = [("quality", keep_good), ("language", keep_identified), ("near duplicates", keep_one_of_alike),
          ("source mix", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
