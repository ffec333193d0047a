"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def sample_per_label(labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows (doc_id, ``label``) of each label, all of rarer ones.

    Rows are chosen by a hash of doc_id, so reruns agree.
    """
    sizes = labels.groupBy(label).agg(F.count("*").alias("size")).withColumnRenamed(label, "of")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000.0
    return (labels.join(F.broadcast(sizes), F.col(label) == F.col("of"))  # one row for each label
            .where(chance * F.col("size") < per_label).select("doc_id", label))
