"""Fingerprints that keep a fixed fraction of a document's word shingles.

Every shingle whose hash lies below a threshold is kept, whatever the document's length.
Fingerprints of parts therefore merge to that of the whole by a union, and a short text
inside a long one is found by how much of its own fingerprint the long one has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One in so many shingles is kept.
KEEP_ONE_IN = 4
WIDTH = 5


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, though it is used for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(text: Column, keep_one_in: int = KEEP_ONE_IN, width: int = WIDTH) -> Column:
    """Sorted distinct hashes, 8 hexadecimal digits each, of the shingles kept.

    Shingles are runs of ``width`` words, A-Z lower-cased; a shorter text is one shingle.
    Of a text with words the smallest hash is kept in any case, so only null texts and those
    without words have the empty fingerprint.  Equal texts have equal fingerprints.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_remove(F.split(plain, r"[\x20\x09-\x0D]+"), "")

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - width + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(words, i, width)), 1))

    def kept(hashes: Column) -> Column:
        return F.array_union(F.filter(hashes, lambda h: h < (1 << 63) // keep_one_in), F.array(F.array_min(hashes)))

    def written(words: Column) -> Column:
        some = F.transform(_bound(hashes(words), kept), lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0"))
        return F.when(F.size(words) == 0, "").otherwise(F.lower(F.array_join(F.array_sort(F.array_distinct(some)), "")))

    return _bound(words, written)


def kept_hashes(fingerprint: Column) -> Column:
    """The hashes of a fingerprint as an array."""
    return F.regexp_extract_all(fingerprint, F.lit("[0-9a-f]{8}"), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two documents, 0 to 1; 1 for two empty fingerprints."""
    shared = F.size(F.array_intersect(kept_hashes(a), kept_hashes(b)))
    return F.when(a == b, 1.0).otherwise(shared / (F.length(a) / 8 + F.length(b) / 8 - shared))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of document ``a`` that ``b`` holds, 0 to 1; 1 where ``a`` is empty."""
    return F.when(a == "", 1.0).otherwise(F.size(F.array_intersect(kept_hashes(a), kept_hashes(b))) / (F.length(a) / 8))


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two documents taken together, but for shingles that span both."""
    return F.array_join(F.array_sort(F.array_union(kept_hashes(a), kept_hashes(b))), "")
