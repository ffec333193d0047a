"""Packing documents into training sequences of fixed length and steady mixture.

Deficit round-robin over one queue of documents per source: each round credits a source
with its share of one window of tokens, and its queue gives up documents in small portions,
each in the round in which the credit covers it.  The stream so formed is cut into windows,
so every window has the target proportions to within a portion, however long a document is.
Credit that a source hasn't used, or has overdrawn, is its deficit; it carries over from
window to window and from one block of documents to the next, so proportions hold throughout.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractshift.llm import tokenizer
from tractshift.session import materialize

END_ID = 0
#: The mixture of ordered documents is followed in stretches of so many windows.
STRETCH = 32
#: Ordered documents are dealt to blocks in slices, about so many for each block.
SLICES = 64
PIECES = ("doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def in_stored_order(docs: DataFrame, name: str = "row") -> DataFrame:
    """``docs`` with the number of each row, from 0, in the order in which a table was written.

    A column that is already called ``name`` gives way to the number.
    Spark reads the files of a table in any order; their names and the rows' places in them
    keep the order of the write.  Rows that aren't read from Parquet files are written first.
    """
    kept, places = [c for c in docs.columns if c != name], ["_metadata.file_name", "_metadata.row_index"]
    try:
        rows = docs.select(F.struct(*kept).alias("given"), *places)
    except AnalysisException:
        rows = materialize(docs, "ordered").select(F.struct(*kept).alias("given"), *places)
    earlier = Window.orderBy(F.length("file_name"), "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file_name").agg((F.max("row_index") + 1).alias("size"))  # one row for each file
    files = files.select(F.col("file_name").alias("file"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(files), F.col("file_name") == F.col("file"))
            .select("given.*", (F.col("before") + F.col("row_index")).alias(name)))


def encode_documents(docs: DataFrame, tokenizer_path: str, order: str = "doc_id") -> DataFrame:
    """doc_id, source, n_tokens, the ids, two little-endian bytes each if they fit, with ``END_ID``, and ``order`` as place."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer.load(tokenizer_path)
        kind = _id_type(bpe)
        for batch in batches:
            ids = [np.append(bpe.encode(text.as_py() or ""), END_ID).astype(kind) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary()), batch.column(3)], ["doc_id", "source", "n_tokens", "ids", "place"])

    return docs.select(F.col("doc_id").cast("long"), "source", "text", F.col(order).cast("long").alias("place")).mapInArrow(
        encode, "doc_id long, source string, n_tokens long, ids binary, place long")


def follow_order(tokens: DataFrame, total: int, n_blocks: int) -> DataFrame:
    """``tokens`` with their block: each holds a range of places, with about as many tokens as the others."""
    low, high = tokens.agg(F.min("place"), F.max("place")).first()
    width = ((high or 0) - (low or 0)) // (SLICES * n_blocks) + 1
    of = F.expr(f"(coalesce(place, {high or 0}) - {low or 0}) div {width}")
    earlier = F.sum("size").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = tokens.groupBy(of.alias("slice")).agg(F.sum("n_tokens").alias("size")).withColumn("before", F.coalesce(earlier, F.lit(0)))
    slices = materialize(slices.selectExpr("slice", f"before div {-(-total // n_blocks) or 1} block"), "slices")
    return tokens.withColumn("slice", of).join(slices, "slice").drop("slice")


def _id_type(bpe: tokenizer.ByteBpe) -> str:
    return "<u2" if max([*bpe.ranks.values(), *bpe.special.values()]) < 1 << 16 else "<u4"


def portions(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents cut into portions of ``most`` tokens, the last one shorter: their document, start and length."""
    n = -(-lengths // most)
    document = np.repeat(np.arange(len(lengths)), n)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(n) - n, n)) * most
    return document, start, np.minimum(most, lengths[document] - start)


def round_robin(sources: np.ndarray, lengths: np.ndarray, quantum: np.ndarray, credit: np.ndarray) -> np.ndarray:
    """The order in which deficit round-robin serves portions of documents.

    ``sources`` numbers each portion's queue, whose portions leave in the given order;
    ``quantum`` and ``credit`` hold each queue's tokens per round and at the start.  A
    portion is served in the first round whose credit covers its queue up to its end.
    """
    queued = np.argsort(sources, kind="stable")
    total = np.cumsum(lengths[queued])
    first = np.searchsorted(sources[queued], np.arange(len(quantum)))
    before = np.concatenate([[0], total])[first]
    of = sources[queued]
    due = np.ceil((total - before[of] - credit[of]) / quantum[of])
    return queued[np.lexsort((np.arange(len(queued)), of, np.maximum(due, 0)))]


def by_stretch(sources: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The order of round-robin within each stretch of ``STRETCH`` windows, by the stretch's own proportions."""
    stretch = (np.cumsum(lengths) - lengths) // (STRETCH * window)
    found = []
    for rows in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(stretch)) + 1):
        held = np.bincount(sources[rows], lengths[rows])
        quantum = np.maximum(held / held.sum(), 1e-9) * window
        found.append(rows[round_robin(sources[rows], lengths[rows], quantum, np.zeros(len(held)))])
    return np.concatenate(found)


def sequence_lengths(total: int, window: int) -> np.ndarray:
    """Full windows, then the rest in powers of two, which need no padding."""
    rest = total % window
    return np.array([window] * (total // window) + [1 << b for b in reversed(range(window.bit_length())) if rest >> b & 1],
                    np.int64)


def pack_documents(docs: DataFrame, window: int = 1024, weights: dict[str, float] | None = None,
                   block_tokens: int = 1 << 22, tokenizer_path: str | None = None, order: str | None = None,
                   portion: int = 64) -> DataFrame:
    """Cut the tokens of all documents into sequences of ``window`` tokens.

    A document's tokens are its text's ids followed by id 0.  ``weights`` gives the target
    proportion of each source; by default it is the source's share of all tokens, with
    which all queues run dry together.  Sources take turns after ``portion`` tokens or more, so
    each window has its proportions to within about as many tokens.

    Returns one row per piece: doc_id, source, start (the document's ids before the piece),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and
    offset in the sequence.  Every id lies in exactly one piece; sequences are full but for each
    block's last ones, whose lengths are powers of two.

    Documents are dealt to blocks of about ``block_tokens`` tokens by a hash of their id,
    so a source of any size spreads over all of them; one task packs one block.  All rows
    of one id are in one block.

    ``order`` names a column of whole numbers without large gaps, such as row numbers, that
    the sequences shall follow.  Blocks then hold ranges of it, and queues are in its order.
    Without ``weights`` the proportions are also those of the order: each source's share is
    that of the next ``STRETCH`` windows, so a mixture that changes over the run still does,
    and the copies of a repeated document stay as far apart as they were.

    A null text is packed as its end id alone, a null source is a source of its own, and a
    repeated row is packed again.  No documents give no pieces.
    """
    path = tokenizer_path or tokenizer.default_path()
    tokens = materialize(encode_documents(docs, path, order or "doc_id"), "tokens")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    n_blocks = -(-total // block_tokens) or 1
    if order:
        tokens = follow_order(tokens, total, n_blocks)
    else:
        tokens = tokens.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))

    queues = tokens.groupBy("block", "source").agg(F.sum("n_tokens").alias("queue_tokens"))
    blocks = queues.groupBy("block").agg(F.sum("queue_tokens").alias("block_tokens"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("block_tokens") % window
    blocks = blocks.withColumns({  # one row for each block
        "before": F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)),
        "first_sequence": F.coalesce(
            F.sum(F.expr(f"block_tokens div {window}") + F.bit_count(rest)).over(earlier), F.lit(0))})
    shares = queues.groupBy("source").agg(F.sum("queue_tokens").alias("goal"))
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        shares = shares.withColumn("goal", F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0)))
    shares = shares.withColumn("share", F.col("goal") / F.sum("goal").over(Window.partitionBy(F.lit(0))))
    served = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    credits = (queues.join(blocks, "block")
               .join(shares.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
               .select("block", "source", "share", "first_sequence",
                       (F.col("share") * F.col("before")
                        - F.coalesce(F.sum("queue_tokens").over(served), F.lit(0))).alias("credit")))
    credits = materialize(credits, "credits")

    def pack(docs: pa.Table, credits: pa.Table) -> pa.Table:
        docs = docs.sort_by([("place", "ascending"), ("doc_id", "ascending"), ("n_tokens", "ascending")]).combine_chunks()
        queue = {s: i for i, s in enumerate(credits["source"].to_pylist())}
        of = np.array([queue[s] for s in docs["source"].to_pylist()])
        lengths = docs["n_tokens"].to_numpy()
        document, begins, sizes = portions(lengths, portion)
        if order and not weights:
            served = by_stretch(of[document], sizes, window)
        else:
            quantum = np.maximum(credits["share"].to_numpy(), 1e-9) * window
            served = round_robin(of[document], sizes, quantum, credits["credit"].to_numpy())
        document, begins, sizes = document[served], begins[served], sizes[served]
        ends = np.cumsum(sizes)
        held = sequence_lengths(int(ends[-1]), window)
        cuts = np.cumsum(held)
        # Portions of one document that follow one another are one piece.
        parted = np.ones(len(ends), bool)
        parted[:-1] = (document[1:] != document[:-1]) | (begins[1:] != begins[:-1] + sizes[:-1])
        stops = np.union1d(ends[parted], cuts)
        starts = np.concatenate([[0], stops[:-1]])
        place = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right")
        row = document[place]
        start = begins[place] + starts - (ends - sizes)[place]
        length = stops - starts
        kind = _id_type(tokenizer.load(path))
        every = memoryview(np.frombuffer(b"".join(docs["ids"].to_pylist()), kind).astype("<u4").tobytes())
        first = 4 * ((np.cumsum(lengths) - lengths)[row] + start)
        crcs = [zlib.crc32(every[a:a + n]) for a, n in zip(first.tolist(), (4 * length).tolist())]
        return pa.table({
            "doc_id": docs["doc_id"].take(pa.array(row)), "source": docs["source"].take(pa.array(row)),
            "start": start, "length": length, "ids_crc32": pa.array(crcs, pa.int64()), "doc_tokens": lengths[row],
            "sequence_id": sequence + credits["first_sequence"][0].as_py(), "offset": starts - (cuts - held)[sequence]})

    return tokens.groupBy("block").cogroup(credits.groupBy("block")).applyInArrow(pack, PIECES)
