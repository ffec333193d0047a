"""Corpus operations applied to the tables of one folder.

Each function takes the session and the folder and returns a DataFrame over all rows of
the table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tractshift.llm.best_fit import pack_whole
from tractshift.llm.filter_audit import filter_interactions
from tractshift.llm.language import classify_language
from tractshift.llm.mixing import curriculum
from tractshift.llm.neighbours import nearest_neighbours
from tractshift.llm.packing import pack_documents
from tractshift.llm.perspectives import rotate_perspectives
from tractshift.llm.quality import classify_quality
from tractshift.llm.shingle_join import shingle_components
from tractshift.llm.target_sampling import resample_towards
from tractshift.llm.token_counts import token_counts
from tractshift.llm.url_filter import filter_urls


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a model of two thirds of ``labels``."""
    return classify_quality(read(spark, tables, "documents"), read(spark, tables, "labels"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the address of every page is allowed."""
    return filter_urls(read(spark, tables, "pages"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often and where in training a mix of sources weighted 1, 2, 3 in turn uses every document."""
    return curriculum(read(spark, tables, "documents"))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors to each one whose vec_id is divisible by 100."""
    vectors = read(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def dialogue_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation, rendered for training once for each of its speakers."""
    return rotate_perspectives(read(spark, tables, "conversations"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Exact token count of every document, and whether it exceeds 1,024."""
    return token_counts(read(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a network trained on three quarters of them."""
    return classify_language(read(spark, tables, "documents"))


def alike_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word 5-shingles."""
    return shingle_components(read(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents cut into training sequences of 1,024 tokens."""
    return pack_documents(read(spark, tables, "documents"))


def filter_effects(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return filter_interactions(read(spark, tables, "documents"), read(spark, tables, "labels"))


def whole_document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into few sequences of 2,048 tokens, cut only where they are longer."""
    return pack_whole(read(spark, tables, "documents"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A draw of 5% of the documents, likelier those that resemble the benchmark's texts."""
    return resample_towards(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
