"""A release is published whole or not at all; first writes count only once complete."""

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tractshift.functions.sqltext import steady_sum_sql, strict_steady_sum_sql
from tractshift.operators.crosswalk import reallocate
from tractshift.plans import outputs, release
from tractshift.sources.tables import Tables


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_readers_keep_the_old_release_until_the_new_one_is_complete(spark, root, monkeypatch):
    folder, directory = _fresh(), str(root / "sf0.001")
    first = release.publish_change_release(spark, directory, folder).collect()
    assert [(r.artifact, r.n_columns) for r in first] == [("dataset", 135), ("gis", 142), ("review", 3)]

    def stop(*_):
        raise KeyboardInterrupt  # stands for a run that is stopped before the switch

    for step in ("create_marker", "write_partitioned"):
        with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
            stopped.setattr(release, step, stop)
            release.publish_change_release(spark, directory, folder, metros=None)
        assert release.current_release(spark, folder) == 1
        assert release.release_summary(spark, folder).collect() == first
    again = release.publish_change_release(spark, directory, folder).collect()
    assert again == first and release.current_release(spark, folder) == 4
    states = release.read_artifact(spark, folder, 4, "gis").select("geoid10", "state").collect()
    assert states and all(r.state == r.geoid10[:2] for r in states)


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_missing_or_repeated_keys_are_not_released(spark, keys):
    folder = _fresh()
    rows = spark.createDataFrame([(k, 1.0) for k in keys], "geoid10 string, x double")
    good = spark.createDataFrame([("a", 1.0)], "geoid10 string, x double")
    polygons = spark.createDataFrame([], "geoid10 string, geometry binary")
    release.write_release(spark, folder, good, polygons, good)
    for dataset, review in ((rows, good), (good, rows)):
        with pytest.raises(ValueError):
            release.write_release(spark, folder, dataset, polygons, review)
    assert release.current_release(spark, folder) == 1


def test_sums_do_not_depend_on_order(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("plain", x * 0.3) for x in range(1, 400)] + [("one", 41.099999999999994), ("nan", nan), ("nan", 1.0), ("inf", inf), ("inf", 2.5)]
    rows += [("both", inf), ("both", -inf), ("null", None), ("null", 1.0), ("large", 3e15), ("large", 0.5)]
    df = spark.createDataFrame(rows, "k string, x double")
    found = []
    for n in (1, 3, 200):
        sums = df.repartition(n, F.rand(n)).groupBy("k").agg(F.expr(strict_steady_sum_sql("x")).alias("s"), F.expr(steady_sum_sql("x")).alias("t"))
        found.append({r.k: (repr(r.s), repr(r.t)) for r in sums.collect()})
    assert found[0] == found[1] == found[2]
    assert {k: s for k, (s, _) in found[0].items()} == {
        "plain": repr(0.3 * 79800), "one": "41.099999999999994", "nan": "nan", "inf": "inf", "both": "nan", "null": "None", "large": repr(3e15 + 0.5)}
    assert found[0]["null"][1] == "1.0"


def test_reallocation_does_not_depend_on_partitions(spark):
    source = spark.createDataFrame([(str(i), i * 1.7) for i in range(300)], "GEOID string, m double")
    edges = spark.createDataFrame([(str(i), str(i % 7), 0.1 + i / 1000) for i in range(300)], "trtid00 string, trtid10 string, weight double")
    found = [sorted(map(tuple, reallocate(source.repartition(n, F.rand(n)), edges.repartition(n), ["m"]).collect())) for n in (1, 200)]
    assert found[0] == found[1] and len(found[0]) == 7


def test_tracts_return_when_they_leave_the_exclusion_list(spark, root):
    t, out = Tables.from_dir(spark, str(root / "sf0.001")), _fresh()
    every = {r.geoid10 for r in outputs.C.retained_panel(t).select("geoid10").collect()}
    one, other = sorted(every)[:2]
    excluded = t.exclusions.union(spark.createDataFrame([(one,)], "geoid10 string"))
    outputs.store_labels(replace(t, exclusions=excluded), f"{out}/0", None)
    back = {r.geoid10: r.changed for r in outputs.refresh_labels(spark, t, f"{out}/0", f"{out}/1").collect()}
    assert set(back) == every and back[one]
    now = replace(t, exclusions=t.exclusions.union(spark.createDataFrame([(other,)], "geoid10 string")))
    assert {r.geoid10 for r in outputs.refresh_labels(spark, now, f"{out}/1", f"{out}/2").collect()} == every - {other}
