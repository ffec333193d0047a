"""Choosing documents that resemble a target collection, by importance resampling.

Texts are described by their runs of one to three words, hashed to a fixed number of
buckets.  A bucket's gain is the logarithm of how much more common it is in the target
than in the corpus; a document weighs the sum of its features' gains, and random noise on
that weight makes taking the highest scores a draw without replacement.

Corpora repeat lines: boilerplate, quotes, copies.  For the corpus counts, texts are cut at
newlines, which separate words; each distinct line is counted once, times its occurrences,
and runs that cross a newline are added from the texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.llm.packing import in_stored_order
from tractshift.llm.words import blocks, word_spans
from tractshift.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 3

#: What each byte counts as: a-z, 0-9 and bytes of other than ASCII characters themselves, A-Z in lower case, others a space.
LETTER = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
LETTER[65:91] += 32

#: A CRC-32 register is moved on by tables: BYTE for one byte, ZEROS[n] for n zero bytes (one table for each of its bytes).
BYTE = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
SHORT = 32


def _zero_tables() -> np.ndarray:
    tables = np.zeros((SHORT + 1, 4, 256), np.uint32)
    tables[0] = [np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)]
    for n in range(SHORT):
        tables[n + 1] = BYTE[tables[n] & 255] ^ (tables[n] >> np.uint32(8))
    return tables


ZEROS = _zero_tables()


def _after_zeros(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The registers after ``lengths`` zero bytes each."""
    lengths = lengths.copy()
    while True:
        step = np.minimum(lengths, SHORT)
        registers = (ZEROS[step, 0, registers & 255] ^ ZEROS[step, 1, registers >> np.uint32(8) & 255]
                     ^ ZEROS[step, 2, registers >> np.uint32(16) & 255] ^ ZEROS[step, 3, registers >> np.uint32(24)])
        lengths -= step
        if not lengths.any():
            return registers


def _word_registers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The registers that begin at zero after the bytes of each word."""
    registers = np.zeros(len(starts), np.uint32)
    some = np.flatnonzero(lengths <= SHORT)
    for i in range(SHORT):
        some = some[lengths[some] > i]
        registers[some] = BYTE[(registers[some] ^ data[starts[some] + i]) & 255] ^ (registers[some] >> np.uint32(8))
    for i in np.flatnonzero(lengths > SHORT).tolist():
        registers[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]], 0xFFFFFFFF) ^ 0xFFFFFFFF
    return registers


def features(data: np.ndarray, offsets: np.ndarray, crossing: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text, bucket)`` of the runs of one, then two and three words of a block of texts.

    The bucket is the CRC-32 of the words joined by one space.  With ``crossing`` only runs
    with a newline between their words count.
    """
    letters = LETTER[data]
    starts, ends, first = word_spans(letters, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    at = np.arange(len(starts))
    if crossing:
        line = np.searchsorted(np.flatnonzero(data == 10), starts)
        last = np.minimum(at + LONGEST_RUN - 1, first[text + 1] - 1)
        near = np.flatnonzero(line != line[last])
        used = np.unique(np.concatenate([near + i for i in range(LONGEST_RUN)]))
        used = used[used < len(starts)]
        at, starts, ends, text, line = np.searchsorted(used, near), starts[used], ends[used], text[used], line[used]
    lengths = ends - starts
    words = _word_registers(letters, starts, lengths)
    registers = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for width in range(1, LONGEST_RUN + 1):
        own = at + width - 1
        inside = own < len(starts)
        inside[inside] = text[own[inside]] == text[at[inside]]
        at, own, registers = at[inside], own[inside], registers[inside]
        if width > 1:
            registers = BYTE[(registers ^ np.uint32(32)) & 255] ^ (registers >> np.uint32(8))
        registers = _after_zeros(registers, lengths[own]) ^ words[own]
        some = line[at] != line[own] if crossing else slice(None)
        yield text[at[some]], (~registers[some] % np.uint32(BUCKETS)).astype(np.int64)


def _counter(crossing: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts features by bucket over a task's (text, times)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            done, times = 0, batch.column(1).to_numpy()
            for data, offsets in blocks(batch.column(0)):
                for text, bucket in features(data, offsets, crossing):
                    counts += np.bincount(bucket, times[done + text], BUCKETS).astype(np.int64)
                done += len(offsets) - 1
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    return count


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of ``texts`` (column text) are in each bucket."""
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text != ''")
             .groupBy("text").agg(F.count("*").alias("times")))
    across = texts.where(F.contains("text", F.lit("\n"))).select("text", F.lit(1).cast("long").alias("times"))
    counts = np.zeros(BUCKETS, np.int64)
    found = (lines.mapInArrow(_counter(False), "bucket long, n long")
             .unionByName(across.mapInArrow(_counter(True), "bucket long, n long")).groupBy("bucket").agg(F.sum("n")))
    for bucket, n in found.collect():  # one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share of the target against that of the corpus, rounded down."""
    s_all, t_all = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigher(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            done = 0
            for data, offsets in blocks(batch.column(1)):
                own = sums[:, done:done + len(offsets) - 1]
                for width, (text, bucket) in enumerate(features(data, offsets)):
                    n = np.bincount(text, minlength=own.shape[1])
                    own[0] += n * (width == 0)
                    own[1] += n
                    total = np.concatenate([[0], np.cumsum(gains[bucket])])
                    ends = np.cumsum(n)
                    own[2] += total[ends] - total[ends - n]
                done += own.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents, likelier those that resemble the texts of ``target``.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and other than ASCII characters.
    Returns one row for each row of ``docs``: doc_id, n_features, weight, score and rank (from
    1, by highest score, then smallest doc_id; null for documents that aren't drawn).  Only
    documents of at least ``least_words`` words are drawn, and only they count for ``percent``.
    The noise is made from ``seed`` and doc_id, so reruns agree.

    A null text has no features and weight 0.  A row without doc_id has no score and isn't
    drawn; repeated rows are drawn one by one.  An empty target or corpus is a count of zero.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigher(gains), "doc_id long, n_words long, n_features long, weight long")
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((hashed.cast("double") + 0.5) / 4294967296.0)))
    rows = rows.withColumn("score", F.col("weight") + noise)
    rows = materialize(rows.withColumn("eligible", F.col("score").isNotNull() & (F.col("n_words") >= least_words)), "scores")
    drawn = rows.where("eligible").count() * percent // 100
    ranked = in_stored_order(materialize(rows.orderBy(F.desc("eligible"), F.desc("score"), "doc_id"), "by_score"), "before")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("before") < drawn, F.col("before") + 1).alias("rank"))
