"""Token ids of texts under a tokenizer that drops white space and marks the ends of words.

Such a tokenizer never joins what white space separates, so a text's ids are those of its
words in a row, and each worker encodes a word that repeats only once.  Words of common
Latin letters run through tiktoken, several times faster than the tokenizers library, with
the file's own vocabulary; a test holds both against each other over every code point.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from tractshift.llm.tokenizer import byte_letters

#: Words are remembered up to so many bytes in all, twice over, and only words of up to so many characters.
KEPT_BYTES = 64 << 20
KEPT_LENGTH = 40
#: Bytes that a remembered word takes besides its characters and ids.
WORD_BYTES = 150
#: Python counts these as white space, tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_LATIN = re.compile("[!-~\xa1-ſ]+")
#: A byte that no text has stands for the end of a word.
END = b"\xff"
END_MARK = "</w>"


class WordEncoder:
    """Encodes texts by words; ids come as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        split = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._split = regex.compile(split)
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in described["added_tokens"]) or r"(?!)")
        letters, vocabulary = byte_letters(), described["model"]["vocab"]

        def token_bytes(token: str) -> bytes:
            letters_of, end = (token.removesuffix(END_MARK), END) if token.endswith(END_MARK) else (token, b"")
            return bytes(letters[c] for c in letters_of) + end

        # A word's last byte and its end are one symbol from the start, so they are joined before all else.
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        joined = [a + b for a, b in merges]
        single = [*letters, *[c + END_MARK for c in letters]]
        tokens = [*single, *dict.fromkeys(joined)]
        ranks = {token_bytes(token): rank for rank, token in enumerate(tokens, 1)} | {END: 0}
        self._ids = [b"", *[int(vocabulary[token]).to_bytes(4, "little") for token in tokens]]
        self._pieces = tiktoken.Encoding("words", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0

    def _encode(self, word: str) -> bytes:
        if _LATIN.fullmatch(word) and not self._special.search(word):
            encode, ids = self._pieces._encode_single_piece, self._ids
            return b"".join([ids[rank] for piece in self._split.findall(word.lower()) for rank in encode(piece.encode() + END)])
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        ids = self._older.get(word) or self._encode(word)
        if len(word) <= KEPT_LENGTH:
            self._held += len(word) + len(ids) + WORD_BYTES
            if self._held > KEPT_BYTES:  # words not met again since the last time are forgotten
                self._older, self._known, self._held = self._known, {}, 0
            self._known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, without begin, end or padding tokens."""
        words = re.split(r"[ \t\n\r]+", text) if _SEPARATORS.search(text) else text.split()
        known, missing = self._known.get, self._word
        return b"".join([known(word) or missing(word) for word in words])


@lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    """The encoder of a tokenizers ``.json`` file, made once per Python process."""
    return WordEncoder(path)
