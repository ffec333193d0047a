"""Exact token counts of every prefix of a text.

Byte-level BPE tokenizes each word on its own, and a token sequence is what the encoder
would give exactly if each pair of neighbours is.  So the last token of every prefix
follows from those of shorter prefixes, and with it the count: one pass over a word gives
the counts of all its prefixes.  Words repeat, so each worker keeps the passes it has done.

The counts are stored as one signed byte for each character: the change of the count when
the character is added.  From these, "how many tokens has the text up to here" and "how
much of the text fits a budget" are sums, with nothing encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tractshift.llm import tokenizer

#: So many words, pieces of words and pairs of tokens are remembered, and only words and pieces of so many characters.
KEPT = 400_000
KEPT_LENGTH = 64
#: Beginnings of words of up to so many bytes are shared by many words and remembered, too.
SHARED = 7
#: A run of white space: how it is tokenized changes as it grows.
_RUN = regex.compile(r"\s\s")
_CONTRACTED = {"'re", "'ve", "'ll"}


class PrefixCounter:
    """Counts for the prefixes of texts under one tokenizer.

    What it remembers of earlier texts is bounded in number and length, so in bytes.
    """

    def __init__(self, path: str):
        self.bpe = tokenizer.load(path)
        self._ranks, self._split = self.bpe.ranks, regex.compile(tokenizer.SPLIT)
        self._tokens = {i: token for token, i in self._ranks.items()}
        self._longest = max(map(len, self._ranks))
        self._special = regex.compile("|".join(map(regex.escape, self.bpe.special)) or r"(?!)")
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._begun: dict[bytes, tuple[bytes, int]] = {}
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _neighbours(self, a: bytes, b: bytes) -> bool:
        """Whether the encoder leaves tokens ``a`` and ``b`` side by side."""
        known = self._pairs.get((a, b))
        if known is None:
            if len(self._pairs) >= KEPT:
                self._pairs.clear()
            ids = self.bpe.encoding._encode_single_piece(a + b)
            known = self._pairs[a, b] = ids == [self._ranks[a], self._ranks[b]]
        return known

    def _counts(self, data: bytes) -> list[int]:
        """Token count of each prefix of one word's bytes, the empty one first.

        Where a token of the whole word ends, the prefix has the same tokens.
        """
        ranks, longest, neighbours, begun = self._ranks, self._longest, self._neighbours, self._begun
        last, counts, at = [b""] * (len(data) + 1), [0] * (len(data) + 1), 0
        for n, token in enumerate(map(self._tokens.__getitem__, self.bpe.encoding._encode_single_piece(data)), 1):
            whole = at + len(token)
            for end in range(at + 1, whole):
                known = begun.get(data[:end]) if end <= SHARED else None
                if known:
                    last[end], counts[end] = known
                    continue
                for start in range(max(0, end - longest), end):
                    own = data[start:end]
                    if own in ranks and (not start or neighbours(last[start], own)):
                        last[end], counts[end] = own, counts[start] + 1
                        break
                if end <= SHARED:
                    if len(begun) >= KEPT // 4:
                        begun.clear()
                    begun[data[:end]] = last[end], counts[end]
            last[whole], counts[whole], at = token, n, whole
        return counts

    def _piece(self, piece: str) -> list[int]:
        """Token count of each prefix of one word, by characters."""
        data = piece.encode()
        counts = self._counts(data)
        if piece in _CONTRACTED:  # cut after its first letter it is a mark and a letter
            return [1, 2, counts[3]]
        if len(data) == len(piece):
            return counts[1:]
        return [counts[i + 1] for i in range(len(data)) if i + 1 == len(data) or data[i + 1] & 0xC0 != 0x80]

    def _piece_steps(self, piece: str) -> bytes:
        known = self._pieces.get(piece)
        if known is None:
            known = _steps(self._piece(piece))
            _remember(self._pieces, piece, known)
        return known

    def _with_runs(self, text: str) -> list[int]:
        """Token count of each prefix of a text that holds runs of white space.

        A prefix that ends in a run has that part of the run as its last word, though the
        whole text may split the run, its last space going to the next word.
        """
        counts: list[int] = []
        whole = 0  # tokens of the words so far
        run_from, run_end = 0, 0
        for found in self._split.finditer(text):
            own = self._piece(found[0])
            for i, char in enumerate(found[0]):
                at = found.start() + i
                if not char.isspace():
                    counts.append(whole + own[i])
                    continue
                if at >= run_end:
                    run_from = run_end = at
                    while run_end < len(text) and text[run_end].isspace():
                        run_end += 1
                    before, run = counts[-1] if counts else 0, self._piece(text[at:run_end])
                counts.append(before + run[at - run_from])
            whole += own[-1]
        return counts

    def _plain(self, text: str) -> bytes:
        """The steps of a text without special strings."""
        if _RUN.search(text):
            return _steps(self._with_runs(text))
        known, missing = self._pieces, self._piece_steps
        return b"".join([known.get(p) or missing(p) for p in self._split.findall(text)])

    def _word(self, word: str) -> bytes:
        """The steps of a word and the space before it."""
        known = self._words.get(word)
        if known is None:
            known = self._plain(" " + word)
            _remember(self._words, word, known)
        return known

    def _segment(self, text: str) -> bytes:
        if _RUN.search(text):
            return self._plain(text)
        first, *words = text.split(" ")
        known, missing = self._words, self._word
        return self._plain(first) + b"".join([known.get(w) or missing(w) for w in words])

    def steps(self, text: str) -> bytes:
        """For each character, the signed change of the token count when it is added."""
        if not text:
            return b""
        parts, at = [], 0
        for found in self._special.finditer(text):
            # Only its last character makes a special string one token.
            cut = self._segment(text[at:found.start()])
            before = _total(cut)
            partial = np.frombuffer(self._plain(text[at:found.end()])[:-1], np.int8).cumsum(dtype=np.int64)
            parts += [cut, _steps([before, *partial[len(cut):].tolist(), before + 1])[1:]]
            at = found.end()
        return b"".join([*parts, self._segment(text[at:])])


def _remember(known: dict[str, bytes], text: str, steps: bytes) -> None:
    if len(text) <= KEPT_LENGTH:
        if len(known) >= KEPT:
            known.clear()
        known[text] = steps


def _steps(counts: list[int]) -> bytes:
    return bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)])


def _total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


def tokens_up_to(steps: bytes, n_chars: int) -> int:
    """Tokens of a text's first ``n_chars`` characters."""
    return _total(steps[:n_chars])


def chars_within(steps: bytes, budget: int) -> int:
    """Length of the longest prefix of at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def token_counts(docs: DataFrame, budget: int = 1024, keep_steps: bool = False,
                 tokenizer_path: str | None = None) -> DataFrame:
    """Exact token count of every whole text, and how much of it fits ``budget`` tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens above ``budget``) and
    chars_within_budget, the length of the longest prefix that fits; with ``keep_steps``
    also prefix_steps, the stored counts that ``tokens_up_to`` and ``chars_within`` read.
    One row comes back for each row of ``docs``, repeated ones too, without a shuffle.  A
    null text counts as empty: 0 bytes, 0 tokens.  Other columns of ``docs`` are not read.
    """
    path = tokenizer_path or tokenizer.default_path()
    fields = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_within_budget long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            rows, tables = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                steps = counter.steps(text)
                n = _total(steps)
                rows.append((len(text.encode()), n, n > budget,
                             chars_within(steps, budget) if n > budget else len(text)))
                tables.append(steps if keep_steps else None)
            n_bytes, n_tokens, over, fits = zip(*rows) if rows else ((), (), (), ())
            arrays = [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                      pa.array(over, pa.bool_()), pa.array(fits, pa.int64())]
            names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_within_budget"]
            if keep_steps:
                arrays, names = [*arrays, pa.array(tables, pa.binary())], [*names, "prefix_steps"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        count, fields + (", prefix_steps binary" if keep_steps else ""))
