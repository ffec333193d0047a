"""Properties of reallocation, shares and classes on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tractshift.config import NC_CATS_BR_LABELS, NC_CATS_LABELS
from tractshift.operators.classify import classify
from tractshift.operators.crosswalk import reallocate
from tractshift.operators.measures import poverty_columns, with_measures

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Splits of one source tract into up to three targets, as numerators over a power of two
# so that the weights and sums are exact in binary.
split = st.lists(st.integers(1, 8), min_size=1, max_size=3)


@SETTINGS
@given(sources=st.lists(st.tuples(st.integers(0, 5000), split), min_size=1, max_size=8))
def test_reallocation_conserves_totals(spark, sources):
    rows, edges = [], []
    for i, (pop, parts) in enumerate(sources):
        src = f"s{i}"
        rows.append((src, float(pop)))
        total = sum(parts)
        # Weights k/total rounded to multiples of 1/1024, the last taking the rest.
        ws = [round(k / total * 1024) / 1024 for k in parts[:-1]]
        ws.append(1.0 - sum(ws))
        for j, w in enumerate(ws):
            edges.append((src, f"t{(i + j) % 5}", w))
    df = spark.createDataFrame(rows, "GEOID string, totpop double")
    x = spark.createDataFrame(edges, "trtid00 string, trtid10 string, weight double")
    out = reallocate(df, x, ["totpop"])
    assert out.select(F.sum("totpop")).first()[0] == sum(float(p) for p, _ in sources)


@SETTINGS
@given(cells=st.lists(st.tuples(st.integers(1, 10000), st.integers(0, 10000),
                                st.integers(1, 10000), st.integers(0, 10000)), min_size=1, max_size=10))
def test_low_and_higher_income_shares_sum_to_one(spark, cells):
    rows = []
    for u00, o00, u19, o19 in cells:
        t00, t19 = float(u00 + o00), float(u19 + o19)
        rows.append((t00, float(o00), t00 - o00, t19, float(o19), t19 - o19))
    df = spark.createDataFrame(rows, "n_totpoppov00 double, n_ov200pctpov00 double, n_u200pctpov00 double, "
                                     "n_totpoppov19 double, n_ov200pctpov19 double, n_u200pctpov19 double")
    cols = {k: v for k, v in poverty_columns().items()
            if k in ("s_u200pctpov00", "s_ov200pctpov00", "s_u200pctpov19", "s_ov200pctpov19")}
    for r in with_measures(df, cols).collect():
        assert abs(r["s_u200pctpov00"] + r["s_ov200pctpov00"] - 1) < 1e-12
        assert abs(r["s_u200pctpov19"] + r["s_ov200pctpov19"] - 1) < 1e-12


finite = st.floats(-2.0, 2.0, allow_nan=False)
special = st.sampled_from([float("nan"), float("inf"), float("-inf"), None])


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(finite, special), st.one_of(finite, special),
                               st.one_of(st.floats(-2000, 2000, allow_nan=False), special)),
                     min_size=1, max_size=20))
def test_detailed_and_broad_classes_agree(spark, rows):
    df = spark.createDataFrame([(p, c, a, None, None, None) for p, c, a in rows],
                               "p_ov200pctpov double, c_u200pctpov double, a_u200pctpov double, "
                               "y_pci double, r_n_pci00 double, r_n_pci19 double")
    broad_of = {
        NC_CATS_LABELS["decline_abandon_strong"]: NC_CATS_BR_LABELS["decline_abandon"],
        NC_CATS_LABELS["decline_abandon_moderate"]: NC_CATS_BR_LABELS["decline_abandon"],
        NC_CATS_LABELS["decline_concentration_strong"]: NC_CATS_BR_LABELS["decline_concentration"],
        NC_CATS_LABELS["decline_concentration_moderate"]: NC_CATS_BR_LABELS["decline_concentration"],
        NC_CATS_LABELS["expansion_displacement_strong"]: NC_CATS_BR_LABELS["expansion_displacement"],
        NC_CATS_LABELS["expansion_displacement_moderate"]: NC_CATS_BR_LABELS["expansion_displacement"],
        NC_CATS_LABELS["expansion_growth_moderate"]: NC_CATS_BR_LABELS["expansion_growth"],
        NC_CATS_LABELS["expansion_growth_strong"]: NC_CATS_BR_LABELS["expansion_growth"],
        NC_CATS_LABELS["other"]: NC_CATS_BR_LABELS["other"],
    }
    for r in classify(df).collect():
        assert r["nc_cats"] is not None and r["nc_cats_br"] is not None
        assert broad_of[r["nc_cats"]] == r["nc_cats_br"]
