"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of ``WINDOW`` bytes.  Filters over two, three and four bytes
run along a window; the largest answer of each goes into a softmax over the languages.  A
document's answer is the mean of its windows', each weighing as much as it has letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.llm.labelled import remainder, sample_per_label
from tractshift.llm.words import blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"
#: From the first score on an answer outweighs the language stated; below the second there is none.
SURE, UNCLEAR = 0.95, 0.6
#: Windows from which a language can be learned.
ENOUGH = 100

# Bytes are told apart as letters without case and as single bytes of other scripts;
# digits, marks and white space are all 0.
_BYTE = np.arange(256)
_KIND = np.where((_BYTE >= 97) & (_BYTE <= 122), _BYTE - 96, np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE - 64, 0))
_KIND = np.where(_BYTE >= 128, _BYTE - 101, _KIND).astype(np.uint8)
KINDS = 155


def windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(codes, document, n_documents)`` for blocks of texts: their windows and whose each is."""
    for data, offsets in blocks(texts):
        sizes = np.diff(offsets)
        n = -(-sizes // WINDOW)
        padded = np.zeros(int(n.sum()) * WINDOW, np.uint8)
        of = np.repeat(np.arange(len(sizes)), sizes)
        begin = np.concatenate([[0], np.cumsum(n)[:-1]]) * WINDOW
        padded[np.arange(len(data)) + (begin - offsets[:-1])[of]] = _KIND[data]
        yield padded.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), n), len(sizes)


class ByteNetwork:
    """The network's filters and output layer, trained by Adam on the cross-entropy."""

    def __init__(self, languages: list[str], filters: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages, self.n = languages, filters
        self.learned: list[str] = []  # those of the languages with enough examples to be told from others
        self.filters = [random.normal(0, 0.3, (w, KINDS, filters)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * filters, np.float32)
        self.out = random.normal(0, 0.1, (len(WIDTHS) * filters, len(languages))).astype(np.float32)
        self.out_bias = np.zeros(len(languages), np.float32)

    def _pooled(self, codes: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest answer of each filter in each window, and the place it comes from."""
        columns = np.ascontiguousarray(codes.T)
        best, places = [], []
        for width, tables in zip(WIDTHS, self.filters):
            top = np.full((len(codes), self.n), -np.inf, np.float32)
            place = np.zeros((len(codes), self.n), np.int64) if where else None
            for t in range(WINDOW - width + 1):
                answer = tables[0].take(columns[t], 0)
                for i in range(1, width):
                    answer += tables[i].take(columns[t + i], 0)
                if where:
                    place[answer > top] = t
                np.maximum(top, answer, out=top)
            best.append(top)
            places.append(place)
        return np.maximum(np.hstack(best) + self.bias, 0), np.hstack(places) if where else None

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.out + self.out_bias
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        return self._softmax(self._pooled(codes)[0])

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
        random = np.random.default_rng(11)
        weights = [*self.filters, self.bias, self.out, self.out_bias]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = random.permutation(len(codes))
            for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
                x, step = codes[chosen], step + 1
                pooled, place = self._pooled(x, where=True)
                error = self._softmax(pooled)
                error[np.arange(len(x)), labels[chosen]] -= 1
                error /= len(x)
                back = (error @ self.out.T) * (pooled > 0)
                slopes = [np.zeros_like(w) for w in self.filters] + [back.sum(0), pooled.T @ error, error.sum(0)]
                rows, columns = np.arange(len(x))[:, None], np.arange(self.n)[None, :]
                for k, width in enumerate(WIDTHS):
                    part = slice(k * self.n, (k + 1) * self.n)
                    for i in range(width):
                        np.add.at(slopes[k][i], (x[rows, place[:, part] + i], columns), back[:, part])
                for w, g, m, v in zip(weights, slopes, mean, square):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def fit_language(docs: DataFrame, per_language: int = 600, windows_each: int = 4) -> ByteNetwork:
    """Train on about ``per_language`` documents of each non-null lang.

    ``windows_each`` windows spread over a document are used.  Only they reach the driver.
    Without any labelled document the network knows no language.
    """
    chosen = sample_per_label(docs.where("lang is not null").select("doc_id", "lang").distinct(), "lang", per_language)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rows, found = 0, [], []
            for codes, of, n in windows(batch.column(2)):
                for doc in range(n):
                    own = codes[of == doc]
                    own = own[(own > 0).sum(1) > WINDOW // 8]
                    some = own[np.unique(np.linspace(0, len(own) - 1, windows_each).astype(int))] if len(own) else own
                    found += [w.tobytes() for w in some]
                    rows += [first + doc] * len(some)
                first += n
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(found, pa.binary())],
                                             ["doc_id", "lang", "codes"])

    ids = F.broadcast(chosen.withColumnRenamed("lang", "label"))  # a bounded sample of each language
    rows = (docs.select("doc_id", "text").join(ids, "doc_id").select(F.col("doc_id").cast("long"), "label", "text")
            .mapInArrow(cut, "doc_id long, lang string, codes binary").toPandas().sort_values(["doc_id", "codes"]))
    languages = sorted(rows["lang"].unique())
    codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(-1, WINDOW)
    network = ByteNetwork(languages)
    network.learned = [lang for lang in languages if (rows["lang"] == lang).sum() >= ENOUGH]
    return network.fit(codes, np.searchsorted(languages, rows["lang"])) if languages else network


def identify_language(docs: DataFrame, network: ByteNetwork, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each row of ``docs``, by its whole text, and the columns ``keep``.

    A null text or one without a letter is ``und`` with score 0, as is every text when the
    network knows no language.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*network.languages, UNDETERMINED]
        for batch in batches:
            sums = []
            for codes, of, n in windows(batch.column(1)):
                total = np.zeros((n, len(names)))
                letters = (codes > 0).sum(1)
                for part in (slice(i, i + 2048) for i in range(0, len(codes) if network.languages else 0, 2048)):
                    np.add.at(total[:, :-1], of[part], network.predict(codes[part]) * letters[part, None])
                sums.append(total)
            total = np.concatenate(sums) if sums else np.zeros((0, len(names)))
            for row, text in enumerate(batch.column(1)):
                text = text.as_py()
                if not total[row].any() or not any(map(str.isalpha, text)):
                    total[row] = 0
            weight, best = total.sum(1), total.argmax(1)
            score = np.where(weight > 0, total.max(1, initial=0) / np.maximum(weight, 1e-9), 0)
            best = np.where(weight > 0, best, len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[b] for b in best], pa.string()), pa.array(np.minimum(score, 1.0)), *batch.columns[2:]],
                ["doc_id", "lang_pred", "score", *keep])

    kept = "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(
        identified, "doc_id long, lang_pred string, score double" + kept)


def in_no_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id of the rows of ``docs`` (doc_id, text, lang) whose text isn't in the language stated, or in none.

    These are texts without a letter and, among those of ``WINDOW`` characters or more, as
    shorter ones say too little: texts surely in another language than ``lang``, and texts
    without a ``lang`` in which no language has a clear majority.  A language of
    which the network has seen little can't be contradicted.  If it knows none, only texts
    without a letter are returned.
    """
    if not network.languages:
        return docs.where(~F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False))).select("doc_id")
    found = identify_language(docs.withColumn("n_chars", F.length("text")), network, ("lang", "n_chars"))
    other = F.col("lang").isin(network.learned) & (F.col("lang") != F.col("lang_pred"))
    doubtful = (other & (F.col("score") >= SURE)) | (F.col("lang").isNull() & (F.col("score") < UNCLEAR))
    return found.where((F.col("lang_pred") == UNDETERMINED) | (doubtful & (F.col("n_chars") >= WINDOW))).select("doc_id")


def classify_language(docs: DataFrame) -> DataFrame:
    """Identify all documents by a network of three quarters of them; held_out marks the rest."""
    network = fit_language(docs.where(remainder(4) != 2))
    return identify_language(docs, network).select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score")
