"""Approximate nearest neighbours over learned partitions.

A bounded sample of vectors is joined to a graph of near neighbours, the graph is cut into
parts of equal size that sever few edges, and a small classifier learns which parts hold a
vector's neighbours.  It puts every vector into its likeliest part and sends a query to
several; the vectors found there are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractshift.session import materialize

RESULT = "query_id long, vec_id long, score double"


def near_graph(x: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest other rows of each row."""
    squares, found = (x * x).sum(1), []
    for at in range(0, len(x), 256):
        far = squares[None, :] - 2 * x[at:at + 256] @ x.T
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        found.append(np.argpartition(far, degree - 1, 1)[:, :degree].copy())  # not a view that keeps the whole block
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 20) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of nearly equal size.

    Halves along the widest direction are a start.  Then nodes move to the part that most
    of their neighbours are in, those who gain most first, while it has room.
    """
    of = np.zeros(len(x), int)
    for _ in range(parts.bit_length() - 1):
        upper = np.zeros(len(x), int)
        for part in range(of.max() + 1):
            own = np.flatnonzero(of == part)
            centred = x[own] - x[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            upper[own[np.argsort(along, kind="stable")[len(own) // 2:]]] = 1
        of = 2 * of + upper
    room = int(1.05 * len(x) / parts) + 1
    for _ in range(sweeps):
        votes = neighbour_parts(graph, of, parts)
        gain = votes.max(1) - votes[np.arange(len(x)), of]
        sizes, moved = np.bincount(of, minlength=parts), 0
        for node in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            to = int(votes[node].argmax())
            if sizes[to] < room:
                sizes[of[node]] -= 1
                sizes[to] += 1
                of[node], moved = to, moved + 1
        if not moved:
            break
    return of


def neighbour_parts(graph: np.ndarray, of: np.ndarray, parts: int) -> np.ndarray:
    """How many of each node's neighbours each part holds."""
    rows = np.repeat(np.arange(len(graph)), graph.shape[1])
    return np.bincount(rows * parts + of[graph.ravel()], minlength=len(graph) * parts).reshape(-1, parts).astype(float)


class Router:
    """A network of one hidden layer that gives the probability of each part for a vector."""

    def __init__(self, size: int, parts: int, hidden: int = 128):
        random = np.random.default_rng(5)
        self.weights = [random.normal(0, size ** -0.5, (size, hidden)), np.zeros(hidden),
                        random.normal(0, hidden ** -0.5, (hidden, parts)), np.zeros(parts)]
        self.centre, self.scale = np.zeros(size), 1.0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
        logits = hidden @ self.weights[2] + self.weights[3]
        e = np.exp(logits - logits.max(1, keepdims=True))
        return hidden, e / e.sum(1, keepdims=True)

    def fit(self, x: np.ndarray, goal: np.ndarray, epochs: int = 30, rate: float = 0.003) -> Router:
        random, step = np.random.default_rng(6), 0
        self.centre, self.scale = x.mean(0), float(x.std()) or 1.0
        x = (x - self.centre) / self.scale
        mean, square = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for _ in range(epochs):
            order = random.permutation(len(x))
            for some in (order[i:i + 128] for i in range(0, len(x), 128)):
                step += 1
                hidden, given = self._forward(x[some])
                error = (given - goal[some]) / len(some)
                back = (error @ self.weights[2].T) * (hidden > 0)
                for w, g, m, v in zip(self.weights, (x[some].T @ back, back.sum(0), hidden.T @ error, error.sum(0)), mean, square):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def route(self, x: np.ndarray) -> np.ndarray:
        return self._forward((x - self.centre) / self.scale)[1]


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, all components finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))


def fit_router(vectors: DataFrame, parts: int, sample: int = 16384, degree: int = 10) -> Router:
    """Learn the partition from at most ``sample`` vectors, chosen by a hash of vec_id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toPandas()
    x = np.array(rows["embedding"].tolist(), float)
    graph = near_graph(x, min(degree, len(x) - 1))
    of = balanced_parts(x, graph, parts)
    goal = neighbour_parts(graph, of, parts) + np.eye(parts)[of]
    return Router(x.shape[1], parts).fit(x, goal / goal.sum(1, keepdims=True))


def once(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and ids without repeats of an id with the same vector."""
    if len(np.unique(ids)) == len(ids):
        return rows, ids
    _, first = np.unique(np.column_stack([ids.astype(np.int64), rows.view(np.int64)]), axis=0, return_index=True)
    return rows[first], ids[first]


def nearest(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """ids and exact distances of the ``k`` rows nearest to each query, ties to smaller ids.

    Squared distances by products pick the candidates, with room for their rounding.
    """
    squares, found = (rows * rows).sum(1), []
    for at in range(0, len(queries), 256):
        some = queries[at:at + 256]
        own_square = (some * some).sum(1)
        rough = own_square[:, None] + squares[None, :] - 2 * some @ rows.T
        for i, far in enumerate(rough):
            far[ids == own[at + i]] = np.inf
            last = min(k, len(far)) - 1
            near = np.flatnonzero((far <= np.partition(far, last)[last] + 1e-9 * (own_square[i] + squares.max())) & (far < np.inf))
            exact = np.sqrt(((rows[near] - some[i]) ** 2).sum(1))
            order = np.lexsort((ids[near], exact))[:k]
            found.append((ids[near][order], exact[order]))
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, mass: float = 0.95,
                       part_rows: int = 4096, block_rows: int = 16384, query_rows: int = 65536) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries`` (vec_id, embedding).

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id, and a query's own id is no answer.  A query
    goes to its likeliest parts until they hold ``mass`` of the probability and enough rows
    for an answer.  There is a part for each ``part_rows`` rows, from 2 to 256; a part with
    more than ``block_rows`` rows is searched in several blocks, and no more than about
    ``query_rows`` queries meet a block at once.

    Vectors that are null, zero or hold null or non-finite components take no part, nor
    does one of another length than most.  Repeated rows are one.  No usable vectors give
    no rows.
    """
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable(F.col("embedding")))

    sizes = clean(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return empty
    same = F.size("embedding") == sizes["size"]
    parts = 1 << max(1, min(8, int(np.log2(max(1, sizes["count"] / part_rows)))))
    router = fit_router(clean(vectors).where(same), parts)

    def routed(batches: Iterator[pa.RecordBatch], wanted: float, held: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Each vector once for its likeliest part and for those after it, until they have ``wanted`` of the probability and enough of ``held``."""
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            given = router.route(x)
            order = np.argsort(-given, 1, kind="stable")
            before = np.cumsum(np.take_along_axis(given, order, 1), 1) - np.take_along_axis(given, order, 1)
            rows_before = np.cumsum(held[order], 1) - held[order]
            row, place = np.nonzero((before < wanted) | (rows_before < min(enough, held.sum())) | (np.arange(parts) == 0))
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(order[row, place])],
                                             ["vec_id", "embedding", "part"])

    fields = "vec_id long, embedding array<double>, part long"
    enough = 2 * (k + 1)  # the numbers of different ids are estimates
    none = np.zeros(parts, int)
    placed = materialize(clean(vectors).where(same).mapInArrow(lambda b: routed(b, 0.0, none), fields), "placed")
    counted = placed.groupBy("part").agg(F.count("*"), F.approx_count_distinct("vec_id")).collect()  # one row for each part
    ids_held = none.copy()
    for part, _, ids in counted:
        ids_held[part] = ids
    counts = F.broadcast(vectors.sparkSession.createDataFrame([(p, -(-n // block_rows)) for p, n, _ in counted], "part long, blocks long"))
    # A hundredth of the rows of a part, or a common vector, may be anything: both sides are dealt out, by hashes of their ids.
    groups = max(1, -(-queries.count() // query_rows))
    held = (placed.join(counts, "part").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
            .select("part", "block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "vec_id", "embedding"))
    asked = (clean(queries).where(same).mapInArrow(lambda b: routed(b, mass, ids_held), fields).join(counts, "part")
             .select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                     F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(groups)).cast("int").alias("group"), "vec_id", "embedding"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            return table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

        if not len(queries) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        own = queries["vec_id"].to_numpy()
        held, ids = once(matrix(rows), rows["vec_id"].to_numpy())
        found = nearest(matrix(queries), held, own, ids, k)
        return pa.table({"query_id": np.repeat(own, [len(ids) for ids, _ in found]),
                         "vec_id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([s for _, s in found])})

    found = asked.groupBy("part", "block", "group").cogroup(held.groupBy("part", "block", "group")).applyInArrow(search, RESULT)
    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)  # k for each part and block
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "one"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score"))
