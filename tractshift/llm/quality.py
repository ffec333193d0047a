"""Text quality by a generalised additive model with pairwise interactions.

A document's measures are put into bins.  The model is one lookup table for each measure
and one for each chosen pair of measures, learned by boosting: trees of a few leaves are
fitted to one measure after the other, in cycles, and each tree is added to its table.
A score is the sum of the table entries that a document's bins select.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.llm.labelled import remainder, sample_per_label
from tractshift.llm.words import blocks, mix, word_hashes, word_spans

MEASURES = ("log_words", "letters", "capitals", "digits", "sentence_marks", "symbols", "line_ends", "bars",
            "word_length", "long_words", "repeated_next", "distinct_words", "distinct_triples", "marked_words")
BINS = 32

_BYTE = np.arange(256)
_CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _CAPITAL | (_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SENTENCE = np.isin(_BYTE, list(b".,;:?'\"()-"))
_SYMBOL = (_BYTE > 32) & (_BYTE < 127) & ~(_LETTER | _DIGIT | _SENTENCE)


def measures(texts: pa.Array) -> np.ndarray:
    """The measures of each text, a row for each; all 0 for one without words."""
    found = []
    for data, offsets in blocks(texts):
        starts, ends, first = word_spans(data, offsets)
        hashes, lengths = word_hashes(data, starts, ends), ends - starts
        n_bytes, n_words = np.diff(offsets), np.diff(first)

        def share(mask: np.ndarray, at: np.ndarray, of: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
            return (sums[at[1:]] - sums[at[:-1]]) / np.maximum(of, 1)

        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        triples = np.zeros(len(hashes), np.uint64)
        triples[:-2] = mix(hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:])
        spans = list(zip(first[:-1].tolist(), first[1:].tolist()))
        last = data[ends - 1] if len(ends) else data[:0]
        rows = np.column_stack([
            np.log1p(n_words),
            *(share(kind[data], offsets, n_bytes) for kind in (_LETTER, _CAPITAL, _DIGIT, _SENTENCE, _SYMBOL)),
            share(data == 10, offsets, n_bytes), share(data == ord("|"), offsets, n_bytes),
            share(lengths, first, n_words), share(lengths > 20, first, n_words), share(again, first, n_words),
            [len(np.unique(hashes[a:b])) / max(b - a, 1) for a, b in spans],
            [len(np.unique(triples[a:b - 2])) / max(b - a - 2, 1) for a, b in spans],
            share(_SYMBOL[last], first, n_words)])
        found.append(np.where(n_words[:, None] > 0, rows, 0.0))
    return np.concatenate(found) if found else np.zeros((0, len(MEASURES)))


class AdditiveModel:
    """Lookup tables of single measures and pairs, and the bin edges they go by."""

    def __init__(self, rounds: int = 150, pairs: int = 8, rate: float = 0.1):
        self.rounds, self.n_pairs, self.rate = rounds, pairs, rate

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else c for c in x.T]
        share = (y.sum() + 1) / (len(y) + 2)
        self.base, self.single, self.double = float(np.log(share / (1 - share))), np.zeros((x.shape[1], BINS)), {}
        if len(np.unique(y)) < 2:
            return self
        bins, score = self._bins(x), np.full(len(y), self.base)
        for _ in range(self.rounds):
            for measure, column in enumerate(bins.T):
                step = self.rate * _tree(*_slopes(y, score, column, BINS))
                self.single[measure] += step
                score += step[column]
        places = {p: bins[:, p[0]] * BINS + bins[:, p[1]] for p in combinations(range(x.shape[1]), 2)}
        gains = {p: _corner(*_slopes(y, score, place, BINS * BINS))[1] for p, place in places.items()}
        chosen = sorted(gains, key=gains.get)[-self.n_pairs:]
        self.double = {p: np.zeros(BINS * BINS) for p in chosen}
        for _ in range(self.rounds // 2):
            for pair in chosen:
                step = self.rate * _corner(*_slopes(y, score, places[pair], BINS * BINS))[0]
                self.double[pair] += step
                score += step[places[pair]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = self._bins(x)
        total = self.base + self.single[np.arange(bins.shape[1]), bins].sum(1)
        for (a, b), table in self.double.items():
            total = total + table[bins[:, a] * BINS + bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _slopes(y: np.ndarray, score: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the log-likelihood, summed by bin."""
    p = 1 / (1 + np.exp(-score))
    return np.bincount(place, y - p, size), np.bincount(place, p * (1 - p), size)


def _value(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values by bin of the tree that splits a measure's bins best, ``depth`` levels deep."""
    if depth and len(g) > 1:
        left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left * _value(left, weight) + (g.sum() - left) * _value(g.sum() - left, h.sum() - weight)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g.sum() * _value(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), _value(g.sum(), h.sum()))


def _corner(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of the best split of two measures' bins into four quarters, and its gain."""

    def quarters(x: np.ndarray) -> np.ndarray:
        upper = np.zeros((BINS + 1, BINS + 1))
        upper[1:, 1:] = x.reshape(BINS, BINS).cumsum(0).cumsum(1)
        rows, columns, total = upper[:, -1:], upper[-1:, :], upper[-1, -1]
        return np.stack([upper, rows - upper, columns - upper, total - rows - columns + upper])

    g4, h4 = quarters(g), quarters(h)
    gain = (g4 * _value(g4, h4)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    value = _value(g4[:, i, j], h4[:, i, j])
    low, left = (np.arange(BINS) < i)[:, None], (np.arange(BINS) < j)[None, :]
    return np.where(low, np.where(left, value[0], value[1]), np.where(left, value[2], value[3])).ravel(), float(gain[i, j])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 10_000) -> AdditiveModel:
    """Fit the model on about ``per_label`` labelled documents of each label.

    ``labels`` has doc_id and quality (0 or 1; others are left out).  Only measures reach
    the driver, ``len(MEASURES)`` numbers a document.  Without both labels the model gives
    every document the same score.
    """
    chosen = sample_per_label(labels.where("quality in (0, 1)").select("doc_id", "quality").distinct(), "quality", per_label)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(measures(batch.column(2))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), values], ["doc_id", "quality", "x"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most two labels' samples
            .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
            .mapInArrow(measured, "doc_id long, quality int, x array<double>").toPandas().sort_values("doc_id"))
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(MEASURES))
    return AdditiveModel().fit(x, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) for each row of ``docs``.

    Null and empty texts are scored like others, all measures being 0.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(measures(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double, predicted int")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents by a model of two thirds of the labels; held_out marks the rest."""
    model = fit_quality(docs, labels.where(remainder(3) != 1))
    return score_quality(docs, model).select("doc_id", (remainder(3) == 1).alias("held_out"), "score", "predicted")
