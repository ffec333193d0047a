"""Shingle join and vector search against brute force; fingerprints against set arithmetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tractshift.llm import shingle_join
from tractshift.llm.fingerprints import containment, fingerprint, likeness, merge
from tractshift.llm.neighbours import nearest_neighbours
from tractshift.llm.words import shingle_sets
from tractshift.operators.components import connected_components


def _groups(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest id linked to each document, by comparing all of them."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return root


def test_components_of_alike_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PIVOTS", (1, 2, 8))
    random.seed(3)
    vocabulary, texts = [f"w{i}" for i in range(900)], []
    for _ in range(45):  # copies with a few words changed, added or left out
        base = random.choices(vocabulary, k=random.choice([3, 5, 6, 9, 12, 20, 60, 150]))
        for _ in range(random.choice([1, 2, 5])):
            copy = list(base)
            for _ in range(random.randint(0, len(base) // 25 + 1)):
                at = random.randrange(len(copy))
                copy[at:at + random.randint(0, 1)] = random.choices(vocabulary, k=random.randint(0, 1)) or copy[at:at + 1]
            texts.append(" ".join(copy))
    chain = random.choices(vocabulary, k=100)
    for _ in range(12):
        chain = chain[3:] + random.choices(vocabulary, k=3)
        texts.append(" ".join(chain))
    passage = random.choices(vocabulary, k=50)
    texts += [" ".join(passage + random.choices(vocabulary, k=12)) for _ in range(20)]
    texts += [None, "", " \t", "a b", "A  B", "a b", "one two three four five six", "ONE two three four five six"]
    ids = random.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, component_id int")
    found = {r.doc_id: r.component_id for r in shingle_join.shingle_components(docs).collect()}
    assert found == _groups(dict(zip(ids, texts)))


def test_no_documents_and_no_alike_documents(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.shingle_components(docs).collect())) == [(1, 1, 1), (2, 1, 2)]
    assert shingle_join.shingle_components(docs.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids_keep_their_groups(spark):
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join(words[:59])
    rows = [(4, text), (4, text), (2, near), (7, "other words"), (7, None), (None, "no id"), (None, None)]
    found = shingle_join.shingle_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (4, 56, 2), (4, 56, 2), (2, 55, 2), (7, 1, 7), (7, 0, 7), (None, 1, None), (None, 0, None)]))


def test_only_keys_with_others_to_meet_are_compared_again(spark):
    random.seed(9)
    groups = {s: sorted(random.sample(range(1000), random.choice([1, 2, 2, 3, 9]))) for s in range(400)}
    rows = [(s, k) for s, keys in groups.items() for k in keys for _ in range(random.choice([1, 2]))]
    signed = spark.createDataFrame(rows, "signature long, key long")
    paired = {(s, k, keys[0]) for s, keys in groups.items() for k in keys[1:]}
    needed = {(s, k) for s, keys in groups.items() if len(keys) > 2 for k in keys[1:]}
    for rows_held in (10_000, 3):  # groups end within a batch, or go on in others
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_held)
        try:
            found = shingle_join._with_pivots(signed, 1).collect()
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        later = {(r.signature, r.key) for r in found if r.later}
        assert {(r.signature, r.key, r.pivot) for r in found} - {(s, k, k) for s, k in later} == paired
        assert needed <= later
        assert rows_held == 3 or len(later) < len(needed) + 20


def test_alike_sets_share_a_signature():
    random.seed(4)
    for size in [*range(1, 40), 63, 64, 127, 128, 200, 900]:
        for _ in range(20):
            a = {random.getrandbits(64) for _ in range(size)}
            b = set(a)
            while True:  # as many changes as keep them alike
                c = set(b)
                c.discard(next(iter(c & a), None)) if random.random() < 0.5 else c.add(random.getrandbits(64))
                if not c or 100 * len(a & c) < 80 * len(a | c):
                    break
                b = c
            signed = [set(shingle_join.signatures(np.array(sorted(s), np.uint64)).tolist()) for s in (a, b)]
            assert signed[0] & signed[1], (size, len(b))


def test_shingles_do_not_depend_on_the_batch():
    texts = ["A b  c d e f", None, "", "x", "a b c d e\tF", "z" * 3000 + " b"]
    whole = [s.tolist() for s in shingle_sets(pa.array(texts))]
    assert whole == [s.tolist() for t in texts for s in shingle_sets(pa.array([t], pa.string()))]
    assert whole[0] == whole[4] and len(whole[0]) == 2 and whole[1] == whole[2] == [] and len(whole[3]) == 1


def test_components_of_a_long_path_with_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(7, 7), (50, 60), (60, 50), (3, 30)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {60: 50}


def test_vector_search_against_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.normal(0, 1, (12, 16))
    x = (centres[random.integers(0, 12, 3000)] + random.normal(0, 0.4, (3000, 16))).astype(np.float32)
    x[100:140] = x[100]  # a common vector: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] + [1.0] * 15), (5300, [None] + [1.0] * 15), (5400, [1.0])]
    repeated = [rows[101]] * 30  # one row delivered often is one answer
    vectors = spark.createDataFrame(rows + repeated + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), part_rows=400, block_rows=200, query_rows=7).collect()
    hits, exact = 0, x.astype(float)
    for query in range(0, 3000, 100):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        far = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        assert np.allclose([r.score for r in own], far[[r.vec_id for r in own]], atol=1e-12)
        best = [i for i in np.lexsort((np.arange(3000), far)) if i != query][:10]
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 300 and {r.query_id for r in found} == set(range(0, 3000, 100))
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 100] == list(range(101, 111))
    assert nearest_neighbours(vectors.where("vec_id > 4999"), vectors).count() in (0, 1)


def test_few_vectors_are_all_answers(spark):
    x = np.random.default_rng(8).normal(size=(15, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert nearest_neighbours(vectors, vectors).count() == 150
    few = vectors.where("vec_id < 4")
    assert sorted((r.query_id, r.vec_id) for r in nearest_neighbours(few, few).collect()) == [(a, b) for a in range(4) for b in range(4) if a != b]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == nearest_neighbours(vectors, vectors.limit(0)).count() == 0


def test_fingerprints(spark):
    random.seed(6)
    words = [f"w{i}" for i in range(4000)]
    long = random.choices(words, k=3000)
    pairs = [(" ".join(long[:300]), " ".join(long)), ("a B c", "A b C"), ("x y", "p q"), (None, ""), ("", "x"),
             (" ".join(long[:1000]), " ".join(long[500:1500]))]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")).select(
        "a", "b", likeness(F.col("a"), F.col("b")).alias("like"), containment(F.col("a"), F.col("b")).alias("within"),
        merge(F.col("a"), F.col("b")).alias("both")).collect()
    assert rows[0].within == 1.0 and rows[0].like < 0.2 and rows[0].both == rows[0].b
    assert [r.like for r in rows[1:5]] == [1.0, 0.0, 1.0, 0.0]
    assert rows[3].a == rows[3].b == "" and rows[2].a != ""
    assert abs(rows[5].like - 1 / 3) < 0.08


def test_pairs_of_near_copies_grow_with_their_number(spark, monkeypatch):
    written, write = [], shingle_join.materialize

    def counted(df, name):
        out = write(df, name)
        if name == "shared":
            written.append(out.where("key != pivot").count())
        return out

    monkeypatch.setattr(shingle_join, "materialize", counted)
    random.seed(7)
    vocabulary = [f"w{i}" for i in range(5000)]
    base, copies, rows = random.choices(vocabulary, k=200), [], []
    for i in range(600):  # most pairs of copies are just not alike
        copy = list(base)
        for _ in range(random.randint(1, 8)):
            copy[random.randrange(200)] = random.choice(vocabulary)
        copies.append((i, " ".join(copy)))
    for n in (300, 600):
        written.clear()
        shingle_join.shingle_components(spark.createDataFrame(copies[:n], "doc_id long, text string"))
        rows.append(sum(written))
    assert rows[1] < 3 * rows[0] and rows[1] < 100 * 600


def test_parities_bound_the_difference():
    random.seed(8)
    for size in (1, 5, 200, 3000):
        a = {random.getrandbits(64) for _ in range(size)}
        b = set(list(a)[size // 4:]) | {random.getrandbits(64) for _ in range(size // 5)}
        fine, coarse = ([shingle_join.parities(np.array(sorted(s), np.uint64), bits) for s in (a, b)] for bits in (8192, 2048))
        odd = [int(np.bitwise_count(x ^ y).sum()) for x, y in (fine, coarse)]
        assert odd[1] <= odd[0] <= len(a ^ b) and odd[0] >= 0.8 * len(a ^ b)
        assert (shingle_join._folded(fine[0], 256) == coarse[0]).all()
