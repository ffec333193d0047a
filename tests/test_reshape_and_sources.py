"""Pivoting, stacking, aliasing and delimited lookups (inputs made up for the test)."""

import tempfile

import pytest

from tractshift.operators.reshape import alias_variables, arrange_columns, pivot_wide, union_tables
from tractshift.sources.tables import scan_csv


def test_pivot_wide_missing_and_duplicate_cells(spark):
    long = spark.createDataFrame([("t1", "A", 1.0), ("t1", "B", 2.0), ("t2", "A", 3.0)],
                                 "GEOID string, variable string, value double")
    got = {r["GEOID"]: (r["a"], r["b"]) for r in pivot_wide(long, "GEOID", {"a": "A", "b": "B"}).collect()}
    assert got == {"t1": (1.0, 2.0), "t2": (3.0, None)}
    dup = long.unionByName(spark.createDataFrame([("t2", "A", 4.0)], long.schema))
    with pytest.raises(Exception, match="duplicate cell"):
        pivot_wide(dup, "GEOID", {"a": "A"}).collect()


def test_pivot_ignores_row_order(spark):
    rows = [(f"t{i % 7}", code, float(i)) for i, code in enumerate(["A", "B", "C"] * 7)]
    a = pivot_wide(spark.createDataFrame(rows, "GEOID string, variable string, value double"),
                   "GEOID", {"c": "C", "a": "A"}, strict=False)
    b = pivot_wide(spark.createDataFrame(list(reversed(rows)), "GEOID string, variable string, value double"),
                   "GEOID", {"c": "C", "a": "A"}, strict=False)
    assert a.columns == b.columns == ["GEOID", "c", "a"]
    assert sorted(a.collect()) == sorted(b.collect())


def test_union_tables(spark):
    a = spark.createDataFrame([("11", "x")], "STATEFP string, GEOID string")
    b = spark.createDataFrame([("y", "24", 5)], "GEOID string, STATEFP string, ALAND int")
    out = sorted(union_tables(a, b, a).collect(), key=lambda r: r["GEOID"])
    assert [tuple(r) for r in out] == [("11", "x", None), ("11", "x", None), ("24", "y", 5)]


def test_arrange_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    out = arrange_columns(df, ["c", "a"], drop=("b",), rename={"c": "key"})
    assert out.columns == ["key", "a", "d"] and tuple(out.first()) == (3, 1, 4)
    assert arrange_columns(df, []).columns == df.columns


def test_alias_variables(spark):
    long = spark.createDataFrame([("B01003_001",), ("B99999_001",)], "variable string")
    assert [r[0] for r in alias_variables(long, {"totpop": "B01003_001"}).collect()] == ["totpop", None]


def test_scan_csv_keeps_codes(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ex.csv"
    with open(path, "w", newline="") as f:
        f.write("geoid10\r\n01001020100\r\nNA\r\n  24031700101  \r\n")
    got = [r[0] for r in scan_csv(spark, path, "geoid10 string", clean_codes=("geoid10",)).collect()]
    assert got == ["01001020100", None, "24031700101"]
    lookup = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cbsa.csv"
    with open(lookup, "w") as f:
        f.write("fipscountycode,cbsacode,fipsstatecode\n001,47900,01\n")
    row = scan_csv(spark, lookup, "cbsacode string, fipsstatecode string, fipscountycode string").collect()[0]
    assert tuple(row) == ("47900", "01", "001")
