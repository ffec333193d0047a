"""Row-set comparison of a Spark result with reference SQL run in DuckDB."""

import math


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "quantize"):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        out.append(f"{v:.6e}" if isinstance(v, float) else str(v))
    return tuple(out)


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(spark_df, duck_rel, check_columns=True):
    if check_columns:
        assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_rel.columns]
    got = sorted((tuple(r) for r in spark_df.collect()), key=_key)
    want = sorted(duck_rel.fetchall(), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
