"""Packing documents into as few training sequences as possible, without cutting them.

Sequences are planned from the number of pieces of each length, never from the pieces
themselves, so the plan is as small for any corpus.  It begins each sequence with the
longest piece left and looks up one, two or three lengths that fill the rest exactly; where
there are none, the piece that leaves the smallest gap goes in, and the lookup is repeated.
A combination is used as often as its lengths last.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.llm import word_encoder
from tractshift.llm.packing import in_stored_order
from tractshift.session import materialize

END = b"\0\0\0\0"


class LengthSums:
    """Which sums one, two and three of the available lengths have, as bit sets.

    ``left`` holds the number of pieces of each length.  Sums are indexed anew when a length
    has run out; until then some may no longer be available, which ``filling`` checks.
    """

    def __init__(self, left: list[int]):
        self.left, self.most = left, (1 << len(left)) - 1
        self.index()

    def index(self) -> None:
        self.lengths = [-n for n in range(len(self.left) - 1, 0, -1) if self.left[n]]  # longest first
        one = sum(1 << -n for n in self.lengths)
        self.sums = [one]
        for _ in range(2):
            more = 0
            for n in self.lengths:
                more |= self.sums[-1] << -n
            self.sums.append(more & self.most)

    def up_to(self, gap: int) -> Iterator[int]:
        """The available lengths up to ``gap``, longest first."""
        for at in range(bisect_left(self.lengths, -gap), len(self.lengths)):
            yield -self.lengths[at]

    def filling(self, gap: int, used: Counter) -> list[int] | None:
        """Up to three lengths that add up to ``gap``, as few and long ones as possible, beside those ``used``."""
        for parts in (1, 2, 3):
            if self.sums[parts - 1] >> gap & 1 and (found := self._pick(gap, parts, used)):
                return found
        return None

    def _pick(self, gap: int, parts: int, used: Counter) -> list[int] | None:
        if parts == 1:
            return [gap] if self.left[gap] > used[gap] else None
        for n in self.up_to(gap - 1):
            if self.sums[parts - 2] >> gap - n & 1 and self.left[n] > used[n]:
                used[n] += 1
                rest = self._pick(gap - n, parts - 1, used)
                used[n] -= 1
                if rest:
                    return [n, *rest]
        return None


def plan_sequences(counts: dict[int, int], window: int) -> list[tuple[list[int], int]]:
    """Combinations of piece lengths, each with the number of sequences that hold it.

    ``counts`` has the number of pieces of each length from 1 to ``window``; all are used.
    """
    left = [counts.get(n, 0) for n in range(window + 1)]
    sums, plan = LengthSums(left), []
    for longest in range(window, 0, -1):
        while left[longest]:
            held, used, gap = [longest], Counter([longest]), window - longest
            while gap:
                more = sums.filling(gap, used) or next(([n] for n in sums.up_to(gap) if left[n] > used[n]), None)
                if not more:
                    break
                held += more
                used.update(more)
                gap -= sum(more)
            used = +used  # without lengths that were only tried
            times = min(left[n] // k for n, k in used.items())
            for n, k in used.items():
                left[n] -= k * times
            if not all(left[n] for n in used):
                sums.index()
            plan.append((held, times))
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Where pieces go that are numbered by length: from which number on, first sequence and offset."""
    slots, sequence = [], 0
    for held, times in plan:
        offset = 0
        for n in held:
            slots.append((n, times, sequence, offset))
            offset += n
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    return np.stack([np.cumsum(slots[:, 1]) - slots[:, 1], slots[:, 2], slots[:, 3]])


def cut_documents(docs: DataFrame, window: int, tokenizer_path: str, keep_ids: bool) -> DataFrame:
    """The pieces of all documents: whole documents, but for those longer than ``window``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder.load(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + END
                for piece, at in enumerate(range(0, len(ids), 4 * window)):
                    own = ids[at:at + 4 * window]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own), own if keep_ids else None))
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def pack_whole(docs: DataFrame, window: int = 2048, tokenizer_path: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, as few as can be.

    A document's tokens are its text's ids, by default under ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names, followed by id 0.  Only longer documents are cut, into
    pieces of ``window``.  Returns one row per piece: doc_id, piece, start (the document's ids
    before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and
    offset in the sequence; with ``keep_ids`` also the ids in that form.

    A null text is packed as id 0 alone and a repeated row is packed again.  No documents give
    no pieces.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(cut_documents(docs, window, path, keep_ids), "pieces")
    counts = dict(map(tuple, pieces.groupBy("length").count().collect()))  # at most ``window`` rows
    first, sequences, offsets = _slots(plan_sequences(counts, window))
    numbered = in_stored_order(materialize(pieces.orderBy("length", "doc_id", "piece"), "by_length"), "number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(batch.num_columns - 1).to_numpy()
            slot = np.searchsorted(first, number, "right") - 1
            columns = [*batch.columns[:5], pa.array(sequences[slot] + number - first[slot]), pa.array(offsets[slot])]
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns[5:-1]], [*names, *["ids"] * keep_ids])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return numbered.select(*names[:5], *["ids"] * keep_ids, "number").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
        + ", ids binary" * keep_ids)
