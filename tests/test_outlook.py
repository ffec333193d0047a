"""Label probabilities and displacement risk against slower calculations of the same."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tractshift.operators.alike import nearest_elsewhere
from tractshift.plans import outlook, robustness
from tractshift.sources.tables import Tables


def _simulated(higher00, all00, higher, higher_error, all19, all_error, n=200_000):
    draw = np.random.default_rng(1)
    v = higher + higher_error * draw.standard_normal(n)
    t = all19 + all_error * draw.standard_normal(n)
    with np.errstate(all="ignore"):
        p = (v - higher00) / np.float64(higher00)
        c = (t - v) / t - np.float64(all00 - higher00) / np.float64(all00)
        a = (t - v) - (all00 - higher00)
    down, up = (p <= -0.095) & (c >= 0.045), (p >= 0.095) & (c <= -0.045)
    return [(some & side).mean() for some in (down, up) for side in (a < 0, a > 0)]


def test_label_probabilities_match_a_simulation():
    random.seed(2)
    cases = [(random.uniform(0, 3000), random.uniform(3000, 5000), random.uniform(0, 3000), random.choice([0, 50, 400]),
              random.uniform(2500, 5000), random.choice([0, 50, 400])) for _ in range(60)]
    cases += [(0, 3000, 500, 100, 3000, 100), (0, 0, 500, 100, 900, 100), (3000, 3000, 1000, 200, 30, 60), (900, 2000, 0, 0, 0, 0),
              (1000, 3000, 30, 40, 60, 90), (2000, 3000, 1000, 0, 3000, 0), (100, 100, 10, 30, 5, 30)]
    for case in cases:
        assert np.allclose(robustness.label_probabilities(*case), _simulated(*case), atol=0.01), case


def test_certainty_covers_all_tracts(spark, root):
    directory = str(root / "sf0.01")
    rows = robustness.change_label_certainty(spark, directory).collect()
    names = {"economic decline with abandonment": 2, "economic decline with low income concentration": 3,
             "economic expansion with displacement": 4, "economic expansion with overall growth": 5, "other": 6}
    sure = [r for r in rows if r.prob_other is not None]
    assert 0.8 * len(rows) < len(sure) < len(rows) and all((r[2] is None) == (r.prob_other is None) for r in rows)
    assert all(abs(sum(r[2:]) - 1) < 1e-9 and min(r[2:]) >= 0 for r in sure)
    assert sum(r[names[r.nc_cats_br]] > 0.5 for r in sure) > 0.8 * len(sure)


def test_displacement_risk_is_the_least_penalized_loss(spark, root):
    directory = str(root / "sf0.01")
    tracts = outlook.tract_traits(Tables.from_dir(spark, directory)).toPandas().set_index("geoid10")
    before, now = ([f"{t}{y}" for t in outlook.TRAITS] for y in ("00", "19"))
    cases = tracts[np.isfinite(tracts[[*before, "c_u200pctpov"]].astype(float)).all(axis=1)]
    x = cases[before].to_numpy(float)
    mean, deviation = x.mean(0), x.std(0)
    x = np.column_stack([np.ones(len(x)), (x - mean) / deviation])
    y = (cases["nc_cats_br"] == "economic expansion with displacement").to_numpy(float)
    w, penalty = np.zeros(7), np.diag([0] + [0.02] * 6)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ w)
    today = tracts[np.isfinite(tracts[now].astype(float)).all(axis=1)]
    wanted = dict(zip(today.index, 1 / (1 + np.exp(-(w[0] + (today[now].to_numpy(float) - mean) / deviation @ w[1:])))))
    found = {r.geoid10: r.risk for r in outlook.displacement_risk(spark, directory).collect()}
    assert found.keys() == wanted.keys() and all(math.isclose(found[k], wanted[k], abs_tol=1e-5) for k in found)


def _peers(ids, places, x, k):
    found = set()
    for i, name in enumerate(ids):
        far = np.round(np.sqrt(((x - x[i]) ** 2).sum(1)), 6)
        near = sorted((d, other) for d, other, place in zip(far, ids, places) if place != places[i])[:k]
        found |= {(name, rank, other, round(float(d), 5)) for rank, (d, other) in enumerate(near, 1)}
    return found


def test_nearest_elsewhere_matches_all_pairs(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(900, 3)).round(1)
    x[:300] = x[0]  # a third of all rows are equal
    ids, places = [f"{i:04d}" for i in range(900)], [f"p{i}" for i in draw.integers(0, 4, 900)]
    places[:250] = ["p0"] * 250
    points = spark.createDataFrame(list(zip(ids, places, x.tolist())), "id string, place string, at array<double>")
    found = {(r.id, r.rank, r.peer, round(r.distance, 5)) for r in nearest_elsewhere(points, 4, block_rows=50).collect()}
    assert found == _peers(ids, places, x, 4)
    few = points.where("id < '0002' OR id = '0899'").withColumn("place", F.col("id"))
    assert nearest_elsewhere(few, 4).count() == 6
    assert nearest_elsewhere(few.withColumn("place", F.lit("p")), 4).count() == 0
    assert nearest_elsewhere(points.limit(0), 4).count() == 0


def test_peer_tracts_are_the_nearest_of_other_counties(spark, root):
    directory = str(root / "sf0.01")
    tracts = outlook.tract_traits(Tables.from_dir(spark, directory)).toPandas()
    x = tracts[[f"{t}00" for t in outlook.TRAITS]].astype(float)
    kept = np.isfinite(x).all(axis=1)
    tracts, x = tracts[kept], x[kept].to_numpy()
    rows = outlook.peer_tracts(spark, directory).collect()
    ids = tracts["geoid10"].tolist()
    wanted = _peers(ids, [i[:5] for i in ids], (x - x.mean(0)) / x.std(0), 5)
    assert {(r.geoid10, r.peer_rank, r.peer_geoid10, round(r.distance, 5)) for r in rows} == wanted and len(rows) == len(wanted)
    labels = dict(zip(ids, tracts["nc_cats_br"]))
    assert all(r.peer_nc_cats_br == labels[r.peer_geoid10] for r in rows)
