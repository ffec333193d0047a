"""How quality filters interact: what each removes in every order of applying them.

Which documents a chain of filters removes depends only on which filters are in it.  So
documents are counted once by the set of filters they fail, and from that follows what each
coalition of filters removes.  Differences between coalitions are the counts of every step
of every order; a filter's Shapley value, its mean removal over all orders, solves a
constrained least-squares problem over the coalitions.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractshift.llm.mixing import WORD
from tractshift.session import materialize

#: Filters in the order of their bits; the last one, copies of an earlier text, needs all documents.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def shapley_weights(n: int) -> list[list[int]]:
    """Integers w with ``sum(w[i][s] * value[s]) / n!`` the Shapley value of player ``i``.

    ``s`` runs over all coalitions as bit sets.  The values are those of the additive game
    that comes closest to the given one, coalitions weighted by the Shapley kernel, among
    those that share out the whole coalition's value.  With the constraint's multiplier that
    is a system of n + 1 linear equations; it is solved in rationals for all coalitions at once.
    """
    every = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, every)}
    rows = []
    for i in range(n):
        normal = [sum(w for s, w in kernel.items() if s >> i & 1 and s >> j & 1) for j in range(n)]
        rows.append([*normal, Fraction(1), *[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(every + 1)]])
    rows.append([*[Fraction(1)] * n, Fraction(0), *[Fraction(s == every) for s in range(every + 1)]])
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [[int(x * factorial(n)) for x in rows[i][n + 1:]] for i in range(n)]


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part, a key of the text, and the filters it fails as bits, without that for copies."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                       text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    fails = [words < 50, 100 * distinct < 65 * words,
             100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    bits = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    return rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_key"), bits.alias("fails"))


def coalition_removals(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, its documents (``total``) and how many each coalition of filters removes.

    ``removed``, ``good`` and ``toxic`` are arrays over all coalitions as bit sets: all
    documents, those labelled of good quality and those labelled toxic.
    """
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kinds = ["part", "fails", "good", "toxic"]
    rows = (failed_filters(docs).join(labels, "doc_id", "left").fillna(0, ["good", "toxic"])
            .groupBy("text_key", *kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    rows = materialize(rows, "failed_filters")
    # Every document counts as a copy, and the first one of each text is then put right.
    firsts = rows.groupBy("text_key").agg(F.min(F.struct(F.col("first").isNull(), "first", *kinds)).alias("of")).select("of.*")
    as_copy = F.col("fails").bitwiseOR(F.lit(COPY)).alias("fails")
    others = [F.col(c) for c in ("good", "toxic")]
    counts = (rows.select("part", as_copy, *others, "n")
              .unionByName(firsts.select("part", as_copy, *others, F.lit(-1).alias("n")))
              .unionByName(firsts.select(*kinds, F.lit(1).alias("n"))))

    def removed(n: str) -> str:
        return "array(" + ", ".join(f"sum(if(fails & {s} != 0, {n}, 0))" for s in range(1 << len(FILTERS))) + ")"

    return counts.groupBy("part").agg(F.sum("n").alias("total"), F.expr(removed("n")).alias("removed"),
                                      F.expr(removed("n * good")).alias("good"), F.expr(removed("n * toxic")).alias("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes at each step of every order of applying them.

    A document fails A with under 50 words, B if fewer than 65% of its words are distinct, C
    if over 5% of its characters are A-Z, D if it holds one of ``#$%&*|``, and E if a document
    with a smaller doc_id, removed or not, has the same text.  Returns a row for each part (a
    source), filter_order and step: kept, removed, redundant (failing, but removed before),
    unique_fails (failing this filter alone), good_lost, toxic_lost, and shapley, the filter's
    removals summed over all orders.

    A null text counts as empty and a null source as ''.  Of rows that share text and doc_id one
    counts as the first, the others as copies.  A document without label is neither good nor
    toxic.  No documents give no rows.
    """
    n, every = len(FILTERS), (1 << len(FILTERS)) - 1
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(FILTERS[j] for j in order), "step": step, "i": i,
                          "own": 1 << i, "before": before, "after": before | 1 << i, "others": every ^ 1 << i})
            before |= 1 << i
    fields = "array<struct<filter_order string, step int, i int, own int, before int, after int, others int>>"
    shares = ", ".join(" + ".join(f"{w} * removed[{s}]" for s, w in enumerate(row) if w) for row in shapley_weights(n))
    parts = coalition_removals(docs, labels).withColumn("shapley", F.expr(f"array({shares})"))
    return parts.select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), fields))).selectExpr(
        "part", "filter_order", "step", "total - removed[after] kept", "removed[after] - removed[before] removed",
        "removed[own] - (removed[after] - removed[before]) redundant", f"removed[{every}] - removed[others] unique_fails",
        "good[after] - good[before] good_lost", "toxic[after] - toxic[before] toxic_lost", "shapley[i] shapley")
