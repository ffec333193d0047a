"""Exact join of documents whose sets of word 5-shingles are alike.

Signatures are those of PartEnum.  The hashes of all shingles are dealt into parts, and
each part into sub-parts; a signature is what a document has in a part when one sub-part
is left out.  Sets with few enough differences can't differ in every signature, so
documents that share none are not alike, and only documents that share one are compared.

Bounds are for Jaccard similarity of at least ``ALIKE``: sets of sizes m and n then differ
in at most (m + n) / 9 elements.  Sizes are put in bands of a power of two; a set close
enough to the next band to have a partner there has signatures for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.llm.words import mix, shingle_sets
from tractshift.operators.components import connected_components
from tractshift.session import materialize

ALIKE = (80, 100)
SUBPARTS = 2
#: So many of those that share a signature are compared with all others, in each round, the last for all later ones.
PIVOTS = (1, 8, 2048)
#: Sets are sketched in so many bytes, by parities, to bound how alike two of them can be.
COARSE_BYTES = 256
#: Pairs leave a task in batches of about so many.
PAIRS_HELD = 1 << 17
#: A task remembers up to so many sets whose signatures it has given.
SETS_SEEN = 1 << 20
#: Up to so many document ids are broadcast to pick documents; more are joined by shuffle.
BROADCAST_IDS = 4_000_000


def signatures(shingles: np.ndarray) -> np.ndarray:
    """The PartEnum signatures of a sorted set of shingle hashes.

    A part counts as often as it has sub-parts that hold something, twice at most: if two
    sets share no signature of it, they differ in so many of its elements.  Parts are
    taken in order until they count for more than the differences allowed; a set whose
    parts never do has a signature for each shingle as well.
    """
    size, found = len(shingles), []
    if not size:
        return shingles
    partner = size * ALIKE[1] // ALIKE[0]
    band = size.bit_length()
    for tag in (band, band + 1) if partner.bit_length() > band else (band,):
        most = (1 << tag) - 1
        differ = (size + min(partner, most)) * (ALIKE[1] - ALIKE[0]) // (ALIKE[1] + ALIKE[0])
        parts = most // 8 + 2
        part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        place = part * SUBPARTS + (shingles % np.uint64(SUBPARTS)).astype(np.int64)
        held = np.bincount(place, minlength=parts * SUBPARTS).reshape(parts, SUBPARTS)
        sums = np.zeros(parts * SUBPARTS, np.uint64)
        np.add.at(sums, place, mix(shingles))
        sums = sums.reshape(parts, SUBPARTS)
        counts = np.cumsum(np.minimum((held > 0).sum(1), 2))
        enough = int(np.searchsorted(counts, differ, "right")) + 1
        rest = (sums.sum(1, keepdims=True) - sums)[:enough]
        some = (held.sum(1, keepdims=True) - held)[:enough] > 0
        name = np.arange(rest.size, dtype=np.uint64).reshape(rest.shape) * np.uint64(64) + np.uint64(tag)
        found.append(mix(rest + mix(name + np.uint64(1)))[some])
        if counts[-1] <= differ:
            found.append(mix(shingles + np.uint64(tag)))
    return np.concatenate(found)


def _keys(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    size = np.uint64(len(shingles))
    sums = np.array([mix(shingles).sum() + size, mix(shingles ^ np.uint64(0x5BF0363546C4A1D3)).sum() + size], np.uint64)
    a, b = mix(sums).view(np.int64).tolist()
    return a, b


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), *_keys(s)) for s in shingle_sets(batch.column(1))]
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "key", "key2"])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of each set, mostly once for each task, however many documents have it."""
    seen: set[int] = set()
    for batch in batches:
        signed, keys = [], []
        for shingles in shingle_sets(batch.column(0)):
            key = _keys(shingles)[0]
            if len(shingles) and key not in seen:
                if len(seen) >= SETS_SEEN:
                    seen.clear()
                seen.add(key)
                signed.append(signatures(shingles))
                keys.append(key)
                if len(keys) == 500:
                    yield _pairs(signed, keys)
                    signed, keys = [], []
        if keys:
            yield _pairs(signed, keys)


def _pairs(signed: list[np.ndarray], keys: list[int]) -> pa.RecordBatch:
    repeated = np.repeat(np.array(keys, np.int64), [len(s) for s in signed])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(signed).view(np.int64)), pa.array(repeated)],
                                      ["signature", "key"])


def _with_pivots(signed: DataFrame, pivots: int) -> DataFrame:
    """Pair the keys of each signature (signature, key) with its first ``pivots`` keys.

    Where weight, root, size and ``coarse`` sketch are given as well, those of most weight are
    first, and keys of one root are not paired, nor are those that sizes and sketches tell apart.
    Works on the sorted stream of a partition, holds no signature's keys together and passes
    pairs on as they grow in number.  ``later`` marks keys beyond the first ``pivots``, which are
    returned in any case, beside themselves if they have no other pair.  One that is alone
    there has nothing left to be compared with and is mostly not marked.
    """

    sketched = "coarse" in signed.columns
    order = ["signature", F.desc("weight"), "key"] if sketched else ["signature", "key"]
    names = ["signature", "key", "pivot", "later"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4 if sketched else 2), np.int64)  # the last signature's first keys
        held_sketches = np.empty((0, COARSE_BYTES // 8), np.uint64)
        for batch in batches:
            rows = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns[:held.shape[1]]])])
            other = np.ones(len(rows), bool)
            other[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
            new = (np.arange(len(rows)) >= len(held))[other]
            rows = rows[other]
            if not len(rows):
                continue
            if sketched:
                sketches = np.concatenate([held_sketches, _stacked(batch.column(4))])[other]
            first = np.ones(len(rows), bool)
            first[1:] = rows[1:, 0] != rows[:-1, 0]
            start = np.flatnonzero(first)[np.cumsum(first) - 1]
            place = np.arange(len(rows)) - start
            # The batches before and after may hold more of the first and of the last signature.
            some = (place > pivots) | (start < len(held))
            some[:-1] |= ~first[1:]
            some[-1] = True
            later = (place >= pivots) & some
            alone, found, waiting = new & later, [], 0
            for pivot in range(min(pivots, int(place.max()))):
                at = np.flatnonzero((place > pivot) & new)
                of = start[at] + pivot
                if sketched:
                    at, of = (x[rows[at, 2] != rows[of, 2]] for x in (at, of))
                    differ = np.bitwise_count(sketches[at] ^ sketches[of]).sum(1, dtype=np.int64)
                    at, of = (x[_may_be_alike(differ, rows[at, 3] + rows[of, 3])] for x in (at, of))
                alone[at] = False
                found.append((at, of))
                waiting += len(at)
                if waiting >= PAIRS_HELD:
                    yield _paired(rows, later, found, names)
                    found, waiting = [], 0
            found.append((np.flatnonzero(alone),) * 2)
            yield _paired(rows, later, found, names)
            held = rows[start[-1]:start[-1] + pivots]
            if sketched:
                held_sketches = sketches[start[-1]:start[-1] + pivots]

    return (signed.repartition("signature").sortWithinPartitions(*order)
            .select("signature", "key", *(["root", "size", "coarse"] if sketched else []))
            .mapInArrow(pair, "signature long, key long, pivot long, later boolean"))


def _paired(rows: np.ndarray, later: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]], names: list[str]) -> pa.RecordBatch:
    at, of = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(rows[at, 0]), pa.array(rows[at, 1]), pa.array(rows[of, 1]), pa.array(later[at])], names)


def parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of hashes, a power of two, whether an odd number of ``shingles`` is in it.

    Shingles that two sets share cancel out, so the sets differ in at least as many
    elements as these bits do.  The classes go by the upper half of a hash: hashes that are
    near one another by their lower bits would share a few classes and cancel out.
    """
    odd = np.bincount(((shingles >> np.uint64(32)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool))


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The parities of fewer classes, in ``size`` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), 0)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size of each document's set and its parities: a few, and for large sets also about four for each shingle."""
    for batch in batches:
        sizes, coarse, fine = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            bits = max(8 * COARSE_BYTES, 1 << (2 * len(shingles)).bit_length())
            sketch = parities(shingles, bits)
            sizes.append(len(shingles))
            coarse.append(_folded(sketch, COARSE_BYTES).tobytes())
            fine.append(sketch.tobytes() if len(sketch) > COARSE_BYTES else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(coarse, pa.binary()),
                                          pa.array(fine, pa.binary())], ["doc", "size", "coarse", "fine"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc", "shingles"])


def _stacked(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(-1, COARSE_BYTES // 8)


def _may_be_alike(differ: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets that differ in at least ``differ`` elements and have ``sizes`` together can be alike."""
    return differ * (ALIKE[1] + ALIKE[0]) <= sizes * (ALIKE[1] - ALIKE[0])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those of the pairs (a, b, size_a, size_b, sketch_a, sketch_b) that may be alike."""
    for batch in batches:
        differ = []
        for a, b in zip(batch.column(4), batch.column(5)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b))
            size = min(len(a), len(b))
            differ.append(int(np.bitwise_count((_folded(a, size) ^ _folded(b, size)).view(np.uint64)).sum()))
        sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
        may = _may_be_alike(np.array(differ, np.int64), sizes)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(may))


def pick_documents(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (or isn't, with "left_anti").

    Texts are not shuffled while the ids fit a broadcast of ``BROADCAST_IDS``.
    """
    ids = ids.select("doc_id")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def shingle_components(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by alike sets of word 5-shingles, directly or in a chain.

    Words are lower-cased (A-Z) runs of characters other than ASCII white space; a text of
    one to four words is one shingle.  Two documents are linked when their sets have a
    Jaccard similarity of ``ALIKE`` or more, without exception.  Returns one row for each
    row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id of its
    group.  Null texts and texts without words have no shingles and are linked with nothing.

    Equal sets are one node, whatever their number.  Among sets that share a signature all
    are compared with a few; only where that leaves several groups are others compared.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    facts = materialize(docs.mapInArrow(_described, "doc_id long, n_shingles long, key long, key2 long"), "sets")
    classes = (facts.where("n_shingles > 0").groupBy("key", "key2").agg(F.min("doc_id").alias("class")))
    signed = docs.select("text").mapInArrow(_signed, "signature long, key long")
    pivots, *more = PIVOTS
    shared = materialize(_with_pivots(signed, pivots), "shared")

    keys = shared.select("key").union(shared.select("pivot")).distinct()
    members = materialize(classes.join(keys, "key").select("key", F.col("class").alias("doc_id")), "members")
    sketched = materialize(pick_documents(docs, members).mapInArrow(_sketched, "doc long, size long, coarse binary, fine binary"), "sketched")
    sketches = sketched.select("doc", "size", F.coalesce("fine", "coarse").alias("sketch"))
    links, roots = None, members.select("doc_id", F.col("doc_id").alias("root")).limit(0)
    while True:
        pairs = (shared.where("key != pivot").select("key", "pivot").distinct()
                 .join(members.toDF("key", "a"), "key").join(members.toDF("pivot", "b"), "pivot")
                 .join(sketches.toDF("a", "size_a", "sketch_a"), "a").join(sketches.toDF("b", "size_b", "sketch_b"), "b")
                 .select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(_possible, "a long, b long"))
        pairs = materialize(pairs, "pairs")
        ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        sets = pick_documents(docs, ids).mapInArrow(_sets, "doc long, shingles array<long>")
        both = F.size(F.array_intersect("set_a", "set_b"))
        alike = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                 .where(both * ALIKE[1] >= (F.size("set_a") + F.size("set_b") - both) * ALIKE[0]).select("a", "b"))
        alike = materialize(alike, "links")
        if not alike.isEmpty():
            links = alike if links is None else links.union(alike)
            found = connected_components(links)
            roots = materialize(found.union(found.select("root", "root")).distinct().toDF("doc_id", "root"), "roots")

        # Keys that share a signature, but aren't in one group and haven't been compared.
        rooted = members.join(roots, "doc_id", "left").select("key", F.coalesce("root", "doc_id").alias("root"))
        rest = shared.where("later").select("signature", "key").distinct().join(rooted, "key")
        apart = rest.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        rest = materialize(rest.join(apart, "signature", "left_semi"), "rest")
        if rest.isEmpty():
            break
        # The text that others are copies of shares most signatures; it links them soonest.
        weights = rest.groupBy("key").agg(F.count("*").alias("weight"))
        pivots, *more = more or [pivots]
        rest = (rest.join(weights, "key").join(members, "key").join(sketched.drop("fine").withColumnRenamed("doc", "doc_id"), "doc_id"))
        shared = materialize(_with_pivots(rest, pivots), "shared")

    grouped = (classes.join(roots.withColumnRenamed("doc_id", "class"), "class", "left")
               .select("key", "key2", F.coalesce("root", "class").alias("component_id")))
    return (facts.join(grouped, ["key", "key2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
