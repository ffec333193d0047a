"""The most alike rows of other places, found exactly without comparing all pairs.

Rows are cut into blocks of near values.  The rows of its own block give each row a bound on
how far its peers can be; it then visits only the blocks whose value ranges come that near.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.session import materialize

# Python workers need no copy of the library on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECIMALS = 6
_FOUND = "id string, distance double, peer string"


def halving_cuts(x: np.ndarray, levels: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the axis and the value at which each of its cells is halved: the middle of the widest axis."""
    cell, cuts = np.zeros(len(x), int), []
    for level in range(levels):
        axis, value = np.zeros(1 << level, int), np.zeros(1 << level)
        for one in np.unique(cell):
            own = x[cell == one]
            axis[one] = np.ptp(own, axis=0).argmax()
            value[one] = np.median(own[:, axis[one]])
        cuts.append((axis, value))
        cell = 2 * cell + (x[np.arange(len(x)), axis[cell]] > value[cell])
    return cuts


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = rows["at"]
    return (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy().reshape(len(rows), -1)


def nearest_of_block(asked: pa.Table, held: pa.Table, k: int) -> list[tuple[str, float, str]]:
    """(id, distance, peer) of the ``k`` rows of ``held`` nearest to each row of ``asked`` and of another place."""
    held = held.sort_by("id")  # equal distances go by id
    x, y, peers = _matrix(asked), _matrix(held), held["id"].to_pylist()
    places = np.unique(asked["place"].to_pylist() + held["place"].to_pylist(), return_inverse=True)[1]
    here, there, found = places[:len(x)], places[len(x):], []
    for start in range(0, len(x), 256):
        some = x[start:start + 256]
        squares = np.zeros((len(some), len(y)))
        for axis in range(x.shape[1]):
            squares += (some[:, axis, None] - y[None, :, axis]) ** 2
        far = np.round(np.sqrt(squares), DECIMALS)
        far[here[start:start + 256, None] == there[None, :]] = np.inf
        for name, row in zip(asked["id"][start:start + 256].to_pylist(), far):
            near = np.flatnonzero((row <= np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]) & (row < np.inf))
            near = near[np.argsort(row[near], kind="stable")[:k]]
            found += [(name, float(row[i]), peers[i]) for i in near]
    return found


def nearest_elsewhere(points: DataFrame, k: int, block_rows: int = 4096, sample: int = 8192) -> DataFrame:
    """The ``k`` rows of other places nearest to each row of ``points`` (id, place, at: array of finite doubles).

    Returns id, rank from 1, peer and distance, rounded to 6 decimals; equal distances go by
    the smaller peer.  A row has fewer peers only if all other places together have fewer.
    At most ``sample`` rows decide where blocks are cut, which affects the speed alone; many
    equal rows are dealt over several blocks.  The driver holds one value range per block.
    """
    spark = points.sparkSession
    points = points.select("id", "place", "at")
    some = points.orderBy(F.xxhash64("id"), "id").limit(sample).select("at").toPandas()["at"].tolist()
    if not some:
        return spark.createDataFrame([], "id string, rank int, peer string, distance double")
    levels = max(0, int(np.ceil(np.log2(points.count() / block_rows))))
    cell = F.lit(0)
    if levels:
        cuts = F.array(*[F.struct(F.lit(axis).alias("axis"), F.lit(value).alias("value")) for axis, value in halving_cuts(np.array(some), levels)])
        cell = F.aggregate(cuts, cell, lambda c, cut: 2 * c + (
            F.get("at", F.get(cut["axis"], c).cast("int")) > F.get(cut["value"], c)).cast("int"))
    celled = materialize(points.withColumn("cell", cell), "cells")
    blocks = celled.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    placed = materialize(celled.join(blocks, "cell").select(
        "id", "place", "at", F.concat_ws("-", "cell", F.pmod(F.xxhash64("id"), "blocks")).alias("block")), "blocks")

    def first_bound(rows: pa.Table) -> pa.Table:
        found: dict[str, list[float]] = {}
        for name, distance, _ in nearest_of_block(rows, rows, k):
            found.setdefault(name, []).append(distance)
        bound = [found[i][-1] if len(found.get(i, ())) == k else np.inf for i in rows["id"].to_pylist()]
        return rows.append_column("bound", pa.array(bound, pa.float64()))

    fields = "id string, place string, at array<double>, block string"
    bounded = placed.groupBy("block").applyInArrow(first_bound, f"{fields}, bound double")
    size = len(some[0])
    ranges = placed.groupBy("block").agg(*[f(F.get("at", F.lit(i))) for f in (F.min, F.max) for i in range(size)]).collect()
    names = np.array([r[0] for r in ranges], object)
    low, high = (np.array([r[1 + s:1 + s + size] for r in ranges], float) for s in (0, size))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                x = _matrix(batch)[:, None, :]
                gap = np.sqrt((np.maximum(0, np.maximum(low - x, x - high)) ** 2).sum(2))
                # Distances are rounded, so a block may hold an equal one slightly beyond the bound.
                row, block = np.nonzero(gap <= batch["bound"].to_numpy()[:, None] + 2 * 10.0 ** -DECIMALS)
                kept = batch.select(["id", "place", "at"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names[block], pa.string())], ["id", "place", "at", "block"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = nearest_of_block(asked, held, k) if len(asked) and len(held) else []
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.string()))], ["id", "distance", "peer"])

    found = (bounded.mapInArrow(visits, fields).groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(search, _FOUND))
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("distance", "peer"))), 1, k)
    return (found.groupBy("id").agg(nearest.alias("nearest")).select("id", F.posexplode("nearest").alias("place", "one"))
            .select("id", (F.col("place") + 1).alias("rank"), "one.peer", "one.distance"))
