"""Words and word shingles of Arrow text columns, as NumPy arrays.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D, with A-Z
lower-cased.  Words and shingles are held as 64-bit hashes.  Columns are worked through
in blocks of documents, so temporary arrays stay small whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd 64-bit constants: multiplying by one is a bijection.
_MIX = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
_HALF = np.uint64(32)
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _HALF)) * _MIX[0]
    x = (x ^ (x >> _HALF)) * _MIX[1]
    return x ^ (x >> _HALF)


def blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(data, offsets)`` of consecutive documents: their UTF-8 bytes and where each begins.

    A null text counts as empty.  A block holds about ``BLOCK_BYTES``, or one longer text.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, starts, data = texts.buffers()
    at = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each document's first word (and the end)."""
    inside = ~SPACE[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[:-1] < offsets[1:]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased word, taken eight bytes at a time."""
    padded = np.concatenate([LOWER[data], np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left, at = ends - starts, starts.copy()
    hashes = mix(left.astype(np.uint64) + _PLACES[0])
    some = np.arange(len(starts))
    while len(some):
        lane = eight[at[some]] & _TAIL[np.minimum(left[some], 8)]
        hashes[some] = mix(hashes[some] * _PLACES[1] + lane)
        at[some] += 8
        left[some] -= 8
        some = some[left[some] > 0]
    return hashes


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text of fewer words has its whole sequence as its only shingle; one without words
    has none.
    """
    for data, offsets in blocks(column):
        starts, ends, first = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        runs = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for place in range(width):
            runs += hashes[place:place + len(runs)] * _PLACES[place]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                some = hashes[a:b] * _PLACES[:b - a]
                yield mix(np.array([some.sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.empty(0, np.uint64)
