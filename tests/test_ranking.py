"""Distributed percent ranks against a brute-force statement of the rank."""

import math
import random

import pytest

from tractshift.operators.ranking import percent_rank_approx, percent_rank_exact, percent_rank_window


def brute_rank(values):
    valid = [v for v in values if v is not None and not math.isnan(v)]
    out = []
    for v in values:
        if v is None or math.isnan(v):
            out.append(None)
        elif len(valid) == 1:
            out.append(float("nan"))
        else:
            out.append(sum(1 for x in valid if x < v) / (len(valid) - 1))
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "geoid10 string, g string, a double, b double")


def _rows(seed, n, groups=("x", "y")):
    rnd = random.Random(seed)
    pool = [10.0, 20.0, 20.0, 40.0, float("inf"), float("-inf"), float("nan"), None, 0.0, -0.0]
    rows = []
    for i in range(n):
        a = rnd.choice(pool) if rnd.random() < 0.3 else float(rnd.randint(0, 50))
        b = rnd.random() * 1000 if rnd.random() < 0.8 else rnd.choice(pool)
        rows.append((f"t{i:05d}", rnd.choice(groups), a, b))
    return rows


def _same(x, y):
    if x is None or y is None:
        return x is None and y is None
    if math.isnan(x) or math.isnan(y):
        return math.isnan(x) and math.isnan(y)
    return abs(x - y) < 1e-12


@pytest.mark.parametrize("by", [(), ("g",)])
@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_exact_rank_matches_brute_force(spark, by, buckets):
    rows = _rows(7, 400)
    got = {(r["geoid10"]): (r["r_a"], r["r_b"])
           for r in percent_rank_exact(_frame(spark, rows), ["a", "b"], by=by, buckets=buckets).collect()}
    groups = {}
    for row in rows:
        groups.setdefault(row[1] if by else "", []).append(row)
    for members in groups.values():
        for col, idx in (("a", 2), ("b", 3)):
            want = brute_rank([m[idx] for m in members])
            for m, w in zip(members, want):
                assert _same(got[m[0]][0 if col == "a" else 1], w), (m, col, w)


def test_spec_example(spark):
    # 10, 20, 20, 40, NULL, NaN -> 0, 1/3, 1/3, 1, NULL, NULL; a lone value -> NaN.
    vals = [10.0, 20.0, 20.0, 40.0, None, float("nan")]
    rows = [(f"t{i}", "x", v, 5.0 if i == 0 else None) for i, v in enumerate(vals)]
    out = {r["geoid10"]: (r["r_a"], r["r_b"]) for r in percent_rank_exact(_frame(spark, rows), ["a", "b"]).collect()}
    assert [out[f"t{i}"][0] for i in range(4)] == [0.0, 1 / 3, 1 / 3, 1.0]
    assert out["t4"][0] is None and out["t5"][0] is None
    assert math.isnan(out["t0"][1]) and out["t1"][1] is None


def test_window_rank_agrees(spark):
    df = _frame(spark, _rows(11, 300))
    a = {r["geoid10"]: (r["r_a"], r["r_b"]) for r in percent_rank_exact(df, ["a", "b"], by=("g",)).collect()}
    b = {r["geoid10"]: (r["r_a"], r["r_b"]) for r in percent_rank_window(df, ["a", "b"], by=("g",)).collect()}
    assert a.keys() == b.keys()
    assert all(_same(a[k][i], b[k][i]) for k in a for i in range(2))


def test_approx_rank_within_bound_and_monotone(spark):
    rnd = random.Random(3)
    rows = [(f"t{i:06d}", "x", float(rnd.lognormvariate(10, 1)) if i % 50 else 25000.0,
             rnd.choice([None, float("nan"), 1.0]) if i % 97 == 0 else rnd.random()) for i in range(20000)]
    df = _frame(spark, rows)
    exact = {r["geoid10"]: (r["r_a"], r["r_b"]) for r in percent_rank_exact(df, ["a", "b"]).collect()}
    approx = {r["geoid10"]: (r["r_a"], r["r_b"])
              for r in percent_rank_approx(df, ["a", "b"], buckets=1024, rel_error=1e-4).collect()}
    for k, (ea, eb) in exact.items():
        for e, a in ((ea, approx[k][0]), (eb, approx[k][1])):
            if e is None or math.isnan(e):
                assert _same(e, a)
            else:
                assert 0.0 <= a <= 1.0 and abs(a - e) <= 0.001
    by_value = sorted((r[2], approx[r[0]][0]) for r in rows)
    assert all(x[1] <= y[1] + 1e-15 for x, y in zip(by_value, by_value[1:]))
