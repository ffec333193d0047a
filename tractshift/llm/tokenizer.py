"""Byte-level BPE tokenizers read from a tokenizers ``.json`` file.

Encoding runs through tiktoken, several times faster than the tokenizers library, with
the file's own vocabulary; a test holds both against each other over every code point.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_path() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the file's vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary and its encoder; special strings in a text become their own token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        letters = byte_letters()
        self.ranks = {bytes(letters[c] for c in token): i
                      for token, i in described["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=self.ranks,
                                          special_tokens=self.special)
        self._path, self._allowed = path, set(self.special)

    def encode(self, text: str) -> np.ndarray:
        """Token ids, without begin, end or padding tokens."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())
        except ValueError:  # a run of white space too long for the regular expression engine
            plain = Tokenizer.from_file(self._path)
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The tokenizer of a file, read once per Python process."""
    return ByteBpe(path)
