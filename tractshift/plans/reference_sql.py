"""Reference SQL of the change analysis, for checking the Spark plans.

Plain SQL over views named like the input tables (acs_estimates, decennial_counts,
tract_crosswalk, county_metro, tract_exclusions, tract_boundaries, variable_catalog),
written for DuckDB.  Each constant states one result in SQL, independently of the
DataFrame code: windows and GROUP BY instead of distributed ranks and partial sums.
Division follows IEEE (x/0 is ±inf, 0/0 is NaN), NaN is masked to NULL before
comparisons, and totals are NULL when any term is NULL.
"""

from __future__ import annotations

from tractshift.config import (
    CAT_A_LABELS, CAT_B_LABELS, CAT_C_LABELS, CAT_C_MIDDLE_CORRECTED, DECENNIAL_CODES,
    HOUSING_STEMS, NC_CATS_BR_LABELS, NC_CATS_LABELS, POPULATION_STEMS, POVERTY_STEMS,
    RACE_CHANGE_STEMS, RACE_STEMS, STEMS, SURVEY_CODES, TENURE_STEMS,
)
from tractshift.operators.measures import RESULT_DERIVED_COLUMNS

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _q(name: str) -> str:
    return f'"{name}"'


def _pad(c: str, width: int) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN length({t}) < {width} THEN lpad({t}, {width}, '0') ELSE {t} END"


def _div(n: str, d: str) -> str:
    return f"({n}) / ({d})"


def _nn(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _strict_sum(x: str) -> str:
    return f"CASE WHEN count({x}) = count(*) THEN sum({x}) END"


def _strict_sum_over(x: str, window: str) -> str:
    return (f"CASE WHEN count({x}) OVER ({window}) = count(*) OVER ({window}) "
            f"THEN sum({x}) OVER ({window}) END")


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def metro_counties_cte(metros, tag: bool) -> str:
    where = "" if metros is None else f"WHERE {_TRIM.format(c='cbsacode')} IN ({_in_list(metros)})"
    cb = f"{_TRIM.format(c='cbsacode')} AS cbsacode, " if tag else ""
    return (f"mc AS (SELECT DISTINCT {cb}{_pad('fipsstatecode', 2)} AS state, "
            f"{_pad('fipscountycode', 3)} AS county FROM county_metro {where})")


def _snapshot_ctes(metros, tag: bool, cutoff: str | None = None) -> str:
    """CTEs e19 (end period, 2010 tracts) and b00 (base period reallocated)."""
    k = "cbsacode, " if tag else ""
    scoped = metros is not None or tag
    join_mc = "JOIN mc USING (state, county)" if scoped else ""
    mc = metro_counties_cte(metros, tag) + ",\n" if scoped else ""
    until = f" WHERE fetched_at <= TIMESTAMP '{cutoff}'" if cutoff else ""
    acs = f"(SELECT * FROM acs_estimates{until}) a" if cutoff else "acs_estimates"
    dec = f"(SELECT * FROM decennial_counts{until}) d" if cutoff else "decennial_counts"
    s_codes = _in_list(SURVEY_CODES.values())
    d_codes = _in_list(DECENNIAL_CODES.values())
    e_piv = ",\n  ".join(
        f"max(v) FILTER (WHERE variable = '{code}') AS {_q(stem)}" for stem, code in SURVEY_CODES.items())
    d_piv = ",\n  ".join(
        f"max(v) FILTER (WHERE variable = '{code}') AS {_q(stem)}" for stem, code in DECENNIAL_CODES.items())

    def harmonized(alias: str, merge: bool, suffix: str, keys: str) -> str:
        cols = []
        for s in STEMS:
            if s == "50to99pctpov":
                expr = '("x50to74pctpov" + "x75to99pctpov")' if merge else '"50to99pctpov"'
            elif s == "upov":
                b = '("x50to74pctpov" + "x75to99pctpov")' if merge else '"50to99pctpov"'
                expr = f'({b} + "u50pctpov")'
            elif s == "u200pctpov":
                expr = '("totpoppov" - "ov200pctpov")'
            elif s == "blklat":
                expr = '("nlblk" + "lat")'
            else:
                expr = _q(s)
            name = f"n_{s}{suffix}" if suffix else s
            cols.append(f"{expr} AS {_q(name)}")
        return f"SELECT {keys}" + ", ".join(cols) + f" FROM {alias}"

    wsum = ",\n  ".join(
        f"{_strict_sum(_q(s) + ' * x.weight')} AS n_{s}00" for s in STEMS)
    return f"""{mc}acs_cur AS (
  SELECT {k}GEOID, variable, arg_max_null(estimate, fetched_at) AS v
  FROM {acs} {join_mc}
  WHERE year = 2019 AND variable IN ({s_codes})
  GROUP BY ALL),
e_w AS (SELECT {k}GEOID, {e_piv} FROM acs_cur GROUP BY ALL),
e19 AS ({harmonized('e_w', False, '19', k + 'GEOID AS geoid10, ')}),
dec_cur AS (
  SELECT {k}GEOID, variable, arg_max_null(value, fetched_at) AS v
  FROM {dec} {join_mc}
  WHERE year = 2000 AND variable IN ({d_codes})
  GROUP BY ALL),
d_w AS (SELECT {k}GEOID, {d_piv} FROM dec_cur GROUP BY ALL),
d_h AS ({harmonized('d_w', True, '', k + 'GEOID, ')}),
b00 AS (
  SELECT {k}x.trtid10 AS geoid10, {wsum.replace('n_', 'n_')}
  FROM d_h JOIN tract_crosswalk x ON x.trtid00 = d_h.GEOID
  GROUP BY ALL)"""


def _panel_select(tag: bool) -> str:
    k = "cbsacode, " if tag else ""
    cols = [f"n_{s}19" for s in STEMS] + [f"n_{s}00" for s in STEMS]
    return f"SELECT {k}geoid10, " + ", ".join(_q(c) for c in cols)


def panel_ctes(metros=("47900",), tag: bool = False, cutoff: str | None = None) -> str:
    """CTEs up to ``panel`` (full join) and ``retained`` (exclusions removed)."""
    using = "cbsacode, geoid10" if tag else "geoid10"
    return f"""WITH {_snapshot_ctes(metros, tag, cutoff)},
panel AS ({_panel_select(tag)} FROM e19 FULL JOIN b00 USING ({using})),
excl AS (
  SELECT DISTINCT g AS geoid10 FROM (
    SELECT {_TRIM.format(c='geoid10')} AS g FROM tract_exclusions)
  WHERE g <> '' AND g <> 'NA'),
retained AS (SELECT * FROM panel WHERE geoid10 NOT IN (SELECT geoid10 FROM excl))"""


def _share(m, t, u):
    return _div(f'"n_{m}{t}"', f'"n_{u}{t}"')


def measures_cte(tag: bool, corrected: bool) -> str:
    """CTE ``measured``: the retained panel with every derived measure and rank."""
    k = "cbsacode" if tag else None
    part = f"PARTITION BY {k}" if k else ""
    cols = []
    for m in POVERTY_STEMS:
        for t in ("00", "19"):
            cols.append(f"{_share(m, t, 'totpoppov')} AS s_{m}{t}")
    for m in RACE_STEMS:
        for t in ("00", "19"):
            if m == "nlso" and t == "19" and not corrected:
                cols.append(f"{_div(chr(34) + 'n_nlso00' + chr(34), chr(34) + 'n_totpopraceth19' + chr(34))} AS s_nlso19")
            elif m == "blklat":
                cols.append(f"""{_div(f'("n_nlblk{t}" + "n_lat{t}")', f'"n_totpopraceth{t}"')} AS s_blklat{t}""")
            else:
                cols.append(f"{_share(m, t, 'totpopraceth')} AS s_{m}{t}")
    for m in (*POPULATION_STEMS, *HOUSING_STEMS, *POVERTY_STEMS, *[r for r in RACE_CHANGE_STEMS]):
        cols.append(f'("n_{m}19" - "n_{m}00") AS a_{m}')
    for m in TENURE_STEMS:
        for t in ("00", "19"):
            cols.append(f"{_share(m, t, 'huten')} AS s_{m}{t}")
    for t in ("00", "19"):
        cols.append(f'{_div(chr(34) + "n_agginc" + t + chr(34), chr(34) + "n_totpop" + t + chr(34))} AS n_pci{t}')
    m1 = "SELECT *, " + ", ".join(cols) + " FROM retained"

    cols2 = []
    for m in (*POVERTY_STEMS, *RACE_CHANGE_STEMS, *TENURE_STEMS):
        cols2.append(f"(s_{m}19 - s_{m}00) AS c_{m}")
    for m in (*POVERTY_STEMS, *RACE_CHANGE_STEMS, *POPULATION_STEMS[1:], *HOUSING_STEMS):
        if m == "blklat" and not corrected:
            cols2.append("(a_blklat / a_blklat) AS p_blklat")
        elif m == "huten" and not corrected:
            cols2.append('(a_huten / "n_hu00") AS p_huten')
        else:
            cols2.append(f'(a_{m} / "n_{m}00") AS p_{m}')
    cols2.append("(n_pci19 - n_pci00) AS a_pci")
    for t in ("00", "19"):
        reg = (f"({_strict_sum_over(chr(34) + 'n_agginc' + t + chr(34), part)}) / "
               f"({_strict_sum_over(chr(34) + 'n_totpop' + t + chr(34), part)})")
        cols2.append(f"n_pci{t} / ({reg}) AS x_pci{t}")
        v = _nn(f"n_pci{t}")
        by = f"{k}, " if k else ""
        win = f"PARTITION BY {by}({v} IS NULL)"
        cols2.append(
            f"CASE WHEN {v} IS NULL THEN NULL "
            f"WHEN count(*) OVER ({win}) = 1 THEN 'nan'::DOUBLE "
            f"ELSE (rank() OVER ({win} ORDER BY {v}) - 1)::DOUBLE / (count(*) OVER ({win}) - 1) END "
            f"AS r_n_pci{t}")
    m2 = "SELECT *, " + ", ".join(cols2) + " FROM m1"
    return f"m1 AS ({m1}),\nm2 AS ({m2}),\nmeasured AS (SELECT *, x_pci19 - x_pci00 AS y_pci FROM m2)"


def _labels_select(corrected: bool) -> str:
    p, c, a = _nn("p_ov200pctpov"), _nn("c_u200pctpov"), _nn("a_u200pctpov")
    dec = f"({p} <= -0.095 AND {c} >= 0.045)"
    exp = f"({p} >= 0.095 AND {c} <= -0.045)"
    L, BR = NC_CATS_LABELS, NC_CATS_BR_LABELS
    nc = f"""CASE
      WHEN {dec} AND {a} <= -700 THEN '{L["decline_abandon_strong"]}'
      WHEN {dec} AND {a} < 0 AND {a} > -700 THEN '{L["decline_abandon_moderate"]}'
      WHEN {dec} AND {a} >= 700 THEN '{L["decline_concentration_strong"]}'
      WHEN {dec} AND {a} > 0 AND {a} < 700 THEN '{L["decline_concentration_moderate"]}'
      WHEN {exp} AND {a} <= -700 THEN '{L["expansion_displacement_strong"]}'
      WHEN {exp} AND {a} < 0 AND {a} > -700 THEN '{L["expansion_displacement_moderate"]}'
      WHEN {exp} AND {a} > 0 AND {a} < 700 THEN '{L["expansion_growth_moderate"]}'
      WHEN {exp} AND {a} >= 700 THEN '{L["expansion_growth_strong"]}'
      ELSE 'other' END"""
    br = f"""CASE
      WHEN {dec} AND {a} < 0 THEN '{BR["decline_abandon"]}'
      WHEN {dec} AND {a} > 0 THEN '{BR["decline_concentration"]}'
      WHEN {exp} AND {a} < 0 THEN '{BR["expansion_displacement"]}'
      WHEN {exp} AND {a} > 0 THEN '{BR["expansion_growth"]}'
      ELSE 'other' END"""
    y = _nn("y_pci")
    ca = (f"CASE WHEN {y} <= -0.10 THEN '{CAT_A_LABELS['decline']}' "
          f"WHEN {y} >= 0.10 THEN '{CAT_A_LABELS['increase']}' ELSE '{CAT_A_LABELS['other']}' END")
    r0, r1 = _nn("r_n_pci00"), _nn("r_n_pci19")
    cb = (f"CASE WHEN {r0} >= 0.7 AND {r1} >= 0.7 THEN '{CAT_B_LABELS['high']}' "
          f"WHEN {r0} <= 0.3 AND {r1} <= 0.3 THEN '{CAT_B_LABELS['low']}' ELSE '{CAT_B_LABELS['other']}' END")
    mid = CAT_C_MIDDLE_CORRECTED if corrected else CAT_C_LABELS["middle"]
    cc = (f"CASE WHEN {r0} <= 0.4 AND {r1} <= 0.4 THEN '{CAT_C_LABELS['low']}' "
          f"WHEN {r0} >= 0.6 AND {r1} >= 0.6 THEN '{CAT_C_LABELS['high']}' "
          f"WHEN {r0} > 0.4 AND {r0} <= 0.6 AND {r1} > 0.4 AND {r1} <= 0.6 THEN '{mid}' "
          f"ELSE 'other' END")
    return f"{nc} AS nc_cats, {br} AS nc_cats_br, {ca} AS catA_pci, {cb} AS catB_pci, {cc} AS catC_pci"


def labels_sql(metros=("47900",), tag: bool = False, corrected: bool = False,
               extra: str = "", cutoff: str | None = None) -> str:
    """Everything up to ``labelled``; ``extra`` is the final SELECT over it."""
    return (panel_ctes(metros, tag, cutoff) + ",\n" + measures_cte(tag, corrected)
            + f",\nlabelled AS (SELECT *, {_labels_select(corrected)} FROM measured)\n" + extra)


_LABELS = "geoid10, nc_cats, nc_cats_br, catA_pci, catB_pci, catC_pci"
_COUNTS = ("SELECT classifier, label, count(*) AS n_tracts FROM ("
           + " UNION ALL ".join(f"SELECT '{c}' AS classifier, {c} AS label FROM labelled"
                                for c in ("nc_cats", "nc_cats_br", "catA_pci", "catB_pci", "catC_pci"))
           + ") GROUP BY ALL")

SNAPSHOT_2019_SQL = "WITH " + _snapshot_ctes(("47900",), False) + "\nSELECT * FROM e19"
SNAPSHOT_2000_ON_2010_SQL = "WITH " + _snapshot_ctes(("47900",), False) + "\nSELECT * FROM b00"
CHANGE_PANEL_SQL = panel_ctes() + "\nSELECT * FROM panel"
RETAINED_PANEL_SQL = panel_ctes() + "\nSELECT * FROM retained"
NATIONAL_CHANGE_PANEL_SQL = panel_ctes(None) + "\nSELECT * FROM panel"
MULTI_METRO_CHANGE_PANEL_SQL = panel_ctes(None, tag=True) + "\nSELECT * FROM panel"
ANOMALOUS_TRACTS_SQL = panel_ctes() + """
SELECT geoid10, n_totpop19, n_totpop00 FROM panel
WHERE n_totpop19 IS NULL OR n_totpop00 IS NULL OR isnan(n_totpop19) OR isnan(n_totpop00)
   OR n_totpop19 < 1000 OR n_totpop00 < 10"""
REGIONAL_PER_CAPITA_SQL = panel_ctes() + f"""
SELECT ({_strict_sum('n_agginc00')}) / ({_strict_sum('n_totpop00')}) AS reg_pci00,
       ({_strict_sum('n_agginc19')}) / ({_strict_sum('n_totpop19')}) AS reg_pci19,
       count(*) AS n_tracts
FROM retained"""
METRO_REGIONAL_PER_CAPITA_SQL = panel_ctes(None, tag=True) + f"""
, totals AS (
  SELECT cbsacode, ({_strict_sum('n_agginc00')}) / ({_strict_sum('n_totpop00')}) AS reg_pci00,
         ({_strict_sum('n_agginc19')}) / ({_strict_sum('n_totpop19')}) AS reg_pci19,
         count(*) AS n_tracts
  FROM retained GROUP BY cbsacode)
SELECT m.cbsacode, reg_pci00, reg_pci19, coalesce(n_tracts, 0) AS n_tracts
FROM (SELECT DISTINCT {_TRIM.format(c='cbsacode')} AS cbsacode FROM county_metro) m
LEFT JOIN totals USING (cbsacode)"""
PER_CAPITA_INCOME_MEASURES_SQL = labels_sql(
    extra="SELECT geoid10, n_pci00, n_pci19, a_pci, x_pci00, x_pci19, y_pci FROM labelled")
INCOME_PERCENT_RANK_SQL = labels_sql(extra="SELECT geoid10, r_n_pci00, r_n_pci19 FROM labelled")
METRO_INCOME_RANK_SQL = labels_sql(None, tag=True, extra=(
    "SELECT cbsacode, geoid10, n_pci00, n_pci19, y_pci, r_n_pci00, r_n_pci19 FROM labelled"))
METRO_RANK_MOVERS_SQL = labels_sql(None, tag=True, extra="""
SELECT cbsacode, geoid10, r_n_pci00, r_n_pci19, r_n_pci19 - r_n_pci00 AS rank_change,
       row_number() OVER (PARTITION BY cbsacode
                          ORDER BY abs(r_n_pci19 - r_n_pci00) DESC, geoid10) AS mover_rank
FROM labelled
WHERE r_n_pci00 IS NOT NULL AND r_n_pci19 IS NOT NULL AND NOT isnan(r_n_pci00) AND NOT isnan(r_n_pci19)
QUALIFY mover_rank <= 10""")
POVERTY_MEASURES_SQL = labels_sql(extra="SELECT geoid10, " + ", ".join(
    [f"s_{m}{t}" for m in POVERTY_STEMS for t in ("00", "19")]
    + [f"{p}_{m}" for p in ("a", "c", "p") for m in POVERTY_STEMS]) + " FROM labelled")
_RACE_COLS = ", ".join([f"s_{m}{t}" for m in RACE_STEMS for t in ("00", "19")]
                       + [f"{p}_{m}" for p in ("a", "c", "p") for m in RACE_CHANGE_STEMS])
RACE_MEASURES_SQL = labels_sql(extra=f"SELECT geoid10, {_RACE_COLS} FROM labelled")
RACE_MEASURES_CORRECTED_SQL = labels_sql(corrected=True, extra=f"SELECT geoid10, {_RACE_COLS} FROM labelled")
_POPHOU_COLS = ", ".join(
    [f"a_{m}" for m in POPULATION_STEMS] + [f"p_{m}" for m in POPULATION_STEMS[1:]]
    + [f"a_{m}" for m in HOUSING_STEMS] + [f"p_{m}" for m in HOUSING_STEMS]
    + [f"s_{m}{t}" for m in TENURE_STEMS for t in ("00", "19")] + [f"c_{m}" for m in TENURE_STEMS])
POPULATION_HOUSING_CHANGE_SQL = labels_sql(extra=f"SELECT geoid10, {_POPHOU_COLS} FROM labelled")
POPULATION_HOUSING_CHANGE_CORRECTED_SQL = labels_sql(
    corrected=True, extra=f"SELECT geoid10, {_POPHOU_COLS} FROM labelled")
CLASSIFY_CHANGE_SQL = labels_sql(extra="SELECT geoid10, nc_cats FROM labelled")
CLASSIFY_CHANGE_BROAD_SQL = labels_sql(extra="SELECT geoid10, nc_cats_br FROM labelled")
CLASSIFY_INCOME_SHIFT_SQL = labels_sql(extra="SELECT geoid10, catA_pci FROM labelled")
CLASSIFY_RANK_30_70_SQL = labels_sql(extra="SELECT geoid10, catB_pci FROM labelled")
CLASSIFY_RANK_40_60_SQL = labels_sql(extra="SELECT geoid10, catC_pci FROM labelled")
CLASSIFY_RANK_40_60_CORRECTED_SQL = labels_sql(corrected=True, extra="SELECT geoid10, catC_pci FROM labelled")
CHANGE_LABELS_SQL = labels_sql(extra=f"SELECT {_LABELS} FROM labelled")
CHANGE_LABELS_CORRECTED_SQL = labels_sql(corrected=True, extra=f"SELECT {_LABELS} FROM labelled")
NATIONAL_LABELS_SQL = labels_sql(None, extra=f"SELECT {_LABELS} FROM labelled")
CHANGE_CLASS_COUNTS_SQL = labels_sql(extra=_COUNTS)
NATIONAL_CLASS_COUNTS_SQL = labels_sql(None, extra=_COUNTS)
METRO_CLASS_COUNTS_SQL = labels_sql(None, tag=True, extra="""
SELECT cbsacode, nc_cats, count(*) AS n_tracts,
       count(*) / sum(count(*)) OVER (PARTITION BY cbsacode) AS share
FROM labelled GROUP BY cbsacode, nc_cats""")
CLASS_TRANSITION_MATRIX_SQL = labels_sql(extra="""
SELECT catB_pci, nc_cats_br, count(*) AS n_tracts, count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY catB_pci, nc_cats_br""")
COUNTY_CHANGE_SUMMARY_SQL = labels_sql(extra=f"""
SELECT substr(geoid10, 1, 5) AS countyfips, count(*) AS n_tracts,
       {_strict_sum('n_totpop00')} AS totpop00, {_strict_sum('n_totpop19')} AS totpop19,
       {_strict_sum('n_agginc00')} AS agginc00, {_strict_sum('n_agginc19')} AS agginc19,
       ({_strict_sum('n_agginc00')}) / ({_strict_sum('n_totpop00')}) AS pci00,
       ({_strict_sum('n_agginc19')}) / ({_strict_sum('n_totpop19')}) AS pci19,
       count(*) FILTER (WHERE starts_with(nc_cats, 'economic expansion')) AS n_expansion,
       count(*) FILTER (WHERE starts_with(nc_cats, 'economic decline')) AS n_decline
FROM labelled GROUP BY 1""")
PANEL_PERIOD_COVERAGE_SQL = panel_ctes() + """
SELECT CASE WHEN n_totpop19 IS NOT NULL AND n_totpop00 IS NOT NULL THEN 'both'
            WHEN n_totpop19 IS NOT NULL THEN '2019 only'
            WHEN n_totpop00 IS NOT NULL THEN '2000 only' ELSE 'neither' END AS coverage,
       geoid10 IN (SELECT geoid10 FROM excl) AS excluded,
       count(*) AS n_tracts
FROM panel GROUP BY ALL"""

CHANGE_LABELS_AS_OF_SQL = labels_sql(cutoff="2026-04-01 00:00:00", extra=f"SELECT {_LABELS} FROM labelled")
INCREMENTAL_CHANGE_REFRESH_SQL = f"""
SELECT f.*, (o.geoid10 IS NULL OR f.nc_cats IS DISTINCT FROM o.nc_cats
             OR f.nc_cats_br IS DISTINCT FROM o.nc_cats_br OR f.catA_pci IS DISTINCT FROM o.catA_pci
             OR f.catB_pci IS DISTINCT FROM o.catB_pci OR f.catC_pci IS DISTINCT FROM o.catC_pci) AS changed
FROM ({CHANGE_LABELS_SQL}) f LEFT JOIN ({CHANGE_LABELS_AS_OF_SQL}) o USING (geoid10)"""

_METRO_COUNTY_ROWS = f"""
SELECT {_pad('fipsstatecode', 2)} || {_pad('fipscountycode', 3)} AS countyfips,
       {_TRIM.format(c='cbsacode')} AS cbsacode, {_pad('fipsstatecode', 2)} AS state_pad,
       {_pad('fipscountycode', 3)} AS county_pad, countycountyequivalent
FROM county_metro WHERE {_TRIM.format(c='cbsacode')} IN ('47900')"""
METRO_COUNTIES_SQL = _METRO_COUNTY_ROWS
VARIABLE_LOOKUP_SQL = "SELECT name, label, concept FROM variable_catalog WHERE dataset = 'acs5' AND year = 2019"
_BFS = f"""SELECT GEOID AS geoid10, STATEFP, COUNTYFP, TRACTCE, NAMELSAD, ALAND, AWATER, geometry
FROM tract_boundaries WHERE STATEFP IN (SELECT state_pad FROM ({_METRO_COUNTY_ROWS}))"""
BOUNDARIES_FOR_STATES_SQL = _BFS
_POLY = "STATEFP, COUNTYFP, TRACTCE, NAMELSAD, ALAND, AWATER, geometry"
ATTACH_GEOMETRY_SQL = labels_sql(extra=f"""
SELECT {_LABELS}, {_POLY} FROM labelled LEFT JOIN ({_BFS}) b USING (geoid10)""")
ATTACH_GEOMETRY_MATCHED_SQL = labels_sql(None, extra=f"""
SELECT {_LABELS}, {_POLY} FROM labelled JOIN tract_boundaries b ON b.GEOID = labelled.geoid10""")
TRACTS_WITHOUT_BOUNDARY_SQL = panel_ctes() + f""",
bfs AS ({_BFS})
SELECT geoid10, 'no_polygon' AS side FROM retained WHERE geoid10 NOT IN (SELECT geoid10 FROM bfs)
UNION ALL
SELECT geoid10, 'no_tract' FROM bfs
WHERE geoid10 NOT IN (SELECT geoid10 FROM retained)
  AND substr(geoid10, 1, 5) IN (SELECT substr(geoid10, 1, 5) FROM retained)"""
CROSSWALK_WEIGHT_AUDIT_SQL = """
SELECT trtid00, count(*) AS n_edges, sum(weight) AS weight_sum FROM tract_crosswalk
GROUP BY trtid00 HAVING abs(sum(weight) - 1) > 0.0001"""
DUPLICATE_CELL_CONFLICTS_SQL = """
SELECT year, GEOID, variable, count(*) AS n_rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
       arg_min_null(value, fetched_at) AS first_value, arg_max_null(value, fetched_at) AS last_value
FROM (SELECT year, GEOID, variable, estimate AS value, fetched_at FROM acs_estimates
      UNION ALL SELECT year, GEOID, variable, value, fetched_at FROM decennial_counts)
GROUP BY ALL HAVING count(*) > 1"""


def _completeness(table: str, value: str, year: int, codes) -> str:
    return f"""
SELECT {year} AS year, GEOID, count(*) FILTER (WHERE variable IN ({_in_list(codes)}) AND v IS NOT NULL) AS n_present,
       {len(codes)} AS n_required
FROM (SELECT GEOID, variable, arg_max_null({value}, fetched_at) AS v FROM {table}
      WHERE year = {year} GROUP BY ALL)
GROUP BY GEOID HAVING n_present < {len(codes)}"""


EXTRACT_COMPLETENESS_SQL = (_completeness("acs_estimates", "estimate", 2019, list(SURVEY_CODES.values()))
                            + "\nUNION ALL" + _completeness("decennial_counts", "value", 2000,
                                                            list(DECENNIAL_CODES.values())))
_BASE_TRACTS = """SELECT state, county, GEOID,
       arg_max_null(value, fetched_at) FILTER (WHERE variable = 'P001001') AS totpop
FROM decennial_counts WHERE year = 2000 GROUP BY ALL"""
UNMATCHED_BASE_TRACTS_SQL = f"""
SELECT GEOID, totpop FROM (SELECT GEOID, arg_max_null(value, fetched_at) FILTER (WHERE variable = 'P001001') AS totpop
                          FROM decennial_counts WHERE year = 2000 GROUP BY GEOID)
WHERE GEOID NOT IN (SELECT trtid00 FROM tract_crosswalk)"""
REALLOCATION_CONSERVATION_SQL = f"""
WITH t AS ({_BASE_TRACTS}),
before AS (SELECT state, county, {_strict_sum('totpop')} AS pop_before,
                  count(*) FILTER (WHERE GEOID NOT IN (SELECT trtid00 FROM tract_crosswalk)) AS n_unmatched
           FROM t GROUP BY ALL),
after AS (SELECT state, county, {_strict_sum('x.weight * t.totpop')} AS pop_after
          FROM t JOIN tract_crosswalk x ON x.trtid00 = t.GEOID GROUP BY ALL)
SELECT state, county, pop_before, pop_after, n_unmatched FROM before LEFT JOIN after USING (state, county)"""
EXCLUSION_LIST_AUDIT_SQL = panel_ctes(None) + f"""
SELECT g AS geoid10, count(*) AS n_listed, coalesce(g IN (SELECT geoid10 FROM panel), false) AS in_panel
FROM (SELECT CASE WHEN {_TRIM.format(c='geoid10')} IN ('', 'NA') THEN NULL
                  ELSE {_TRIM.format(c='geoid10')} END AS g FROM tract_exclusions)
GROUP BY g"""
REALLOCATE_VARIABLE_SQL = f"""
WITH cur AS (SELECT GEOID, variable, arg_max_null(value, fetched_at) AS v
             FROM decennial_counts WHERE year = 2000 GROUP BY ALL)
SELECT x.trtid10 AS geoid10, variable, {_strict_sum('v * x.weight')} AS value,
       count(DISTINCT GEOID) AS n_sources
FROM cur JOIN tract_crosswalk x ON x.trtid00 = cur.GEOID GROUP BY ALL"""
_GOOD_GEOID = "regexp_full_match(GEOID, '[0-9]{11}')"
INGEST_SURVEY_EXTRACT_SQL = f"""
SELECT GEOID, variable, arg_max_null(state, fetched_at) AS state, arg_max_null(county, fetched_at) AS county,
       max(fetched_at) AS fetched_at, count(*) AS n_rows,
       arg_max_null(estimate, fetched_at) AS estimate, arg_max_null(moe, fetched_at) AS moe
FROM acs_estimates
WHERE {_GOOD_GEOID} AND coalesce(estimate >= 0, true) AND year = 2019
GROUP BY GEOID, variable"""
INGEST_DECENNIAL_EXTRACT_SQL = f"""
SELECT GEOID, variable, arg_max_null(state, fetched_at) AS state, arg_max_null(county, fetched_at) AS county,
       max(fetched_at) AS fetched_at, count(*) AS n_rows, arg_max_null(value, fetched_at) AS value
FROM decennial_counts
WHERE {_GOOD_GEOID} AND coalesce(value >= 0, true) AND year = 2000
GROUP BY GEOID, variable"""
UPSERT_LATE_CELLS_SQL = """
SELECT GEOID, variable, arg_max_null(estimate, fetched_at) AS estimate, max(fetched_at) AS fetched_at,
       arg_max_null(estimate, fetched_at) IS DISTINCT FROM arg_min_null(estimate, fetched_at) AS revised
FROM acs_estimates WHERE year = 2019 GROUP BY GEOID, variable"""
STREAM_CURRENT_CELLS_SQL = """
SELECT GEOID, variable, arg_max_null(estimate, fetched_at) AS estimate, max(fetched_at) AS fetched_at,
       count(*) AS n_rows
FROM acs_estimates WHERE year = 2019 GROUP BY GEOID, variable"""


def _result_columns() -> str:
    panel = ["geoid10"] + [f"n_{s}19" for s in STEMS] + [f"n_{s}00" for s in STEMS]
    return ", ".join(_q(c) for c in panel + RESULT_DERIVED_COLUMNS
                     + ["nc_cats", "nc_cats_br", "catA_pci", "catB_pci", "catC_pci"])


NEIGHBORHOOD_CHANGE_SQL = labels_sql(extra=f"SELECT {_result_columns()} FROM labelled")
NEIGHBORHOOD_CHANGE_CORRECTED_SQL = labels_sql(corrected=True, extra=f"SELECT {_result_columns()} FROM labelled")

METRO_ANOMALOUS_TRACTS_SQL = panel_ctes(None, tag=True) + """
SELECT cbsacode, geoid10, n_totpop19, n_totpop00 FROM panel
WHERE n_totpop19 IS NULL OR n_totpop00 IS NULL OR isnan(n_totpop19) OR isnan(n_totpop00)
   OR n_totpop19 < 1000 OR n_totpop00 < 10"""
LABEL_POPULATION_SUMMARY_SQL = labels_sql(extra=f"""
SELECT nc_cats, count(*) AS n_tracts,
       {_strict_sum('n_totpop00')} AS pop00, {_strict_sum('n_totpop19')} AS pop19,
       {_strict_sum('n_u200pctpov00')} AS low_income00, {_strict_sum('n_u200pctpov19')} AS low_income19,
       {_strict_sum('n_ov200pctpov00')} AS higher_income00, {_strict_sum('n_ov200pctpov19')} AS higher_income19
FROM labelled GROUP BY nc_cats""")

PERSISTENT_LOW_INCOME_TRACTS_SQL = labels_sql(extra=f"""
SELECT geoid10, s_u200pctpov00, s_u200pctpov19 FROM labelled
WHERE {_nn('s_u200pctpov00')} > 0.4 AND {_nn('s_u200pctpov19')} > 0.4""")
INFLATION_ADJUSTED_PER_CAPITA_INCOME_SQL = labels_sql(extra=f"""
SELECT geoid10, n_rpci00, n_rpci19, n_rpci19 - n_rpci00 AS a_rpci, {_div('n_rpci19 - n_rpci00', 'n_rpci00')} AS p_rpci
FROM (SELECT geoid10, {_div('n_pci00 * p19', 'p99')} AS n_rpci00, {_div('n_pci19 * p19', 'p19')} AS n_rpci19
      FROM labelled, (SELECT max("index") FILTER (year = 2019) AS p19, max("index") FILTER (year = 1999) AS p99
                      FROM price_index))""")
CHANGE_SIGNIFICANCE_SQL = labels_sql(extra=f"""
SELECT geoid10, nc_cats, a_ov200pctpov, h AS moe_ov200pctpov, abs({_nn('a_ov200pctpov')}) > h AS sig_ov200pctpov,
       a_u200pctpov, sqrt(u * u + h * h) AS moe_u200pctpov, abs({_nn('a_u200pctpov')}) > sqrt(u * u + h * h) AS sig_u200pctpov
FROM labelled LEFT JOIN (
    SELECT GEOID, max(moe) FILTER (variable = 'C17002_008' AND moe >= 0) AS h,
           max(moe) FILTER (variable = 'C17002_001' AND moe >= 0) AS u
    FROM (SELECT DISTINCT GEOID, variable, moe FROM acs_estimates WHERE year = 2019
          QUALIFY rank() OVER (PARTITION BY GEOID, variable ORDER BY fetched_at DESC) = 1)
    GROUP BY GEOID) ON GEOID = geoid10""")


def _group_pair(name: str, x: str, y: str) -> str:
    known = " AND ".join(f"n_{m}{t} IS NOT NULL" for m in (x, y) for t in ("00", "19"))
    apart = ", ".join(f"sum(abs(n_{x}{t} / nullif(x{t}, 0) - n_{y}{t} / nullif(y{t}, 0))) / 2 AS d{t}" for t in ("00", "19"))
    sums = ", ".join(f"sum(n_{m}{t}) OVER (PARTITION BY cbsacode) AS {side}{t}"
                     for side, m in (("x", x), ("y", y)) for t in ("00", "19"))
    return f"""
SELECT m.cbsacode, '{name}' AS pair, count(p.cbsacode) AS n_tracts, d00: any_value(d00), d19: any_value(d19)
FROM (SELECT DISTINCT trim(cbsacode) AS cbsacode FROM county_metro) m
LEFT JOIN (SELECT *, {apart.replace(") / 2 AS", ") OVER (PARTITION BY cbsacode) / 2 AS")}
           FROM (SELECT *, {sums} FROM retained WHERE {known})) p ON p.cbsacode = m.cbsacode
GROUP BY m.cbsacode"""


METRO_SEGREGATION_CHANGE_SQL = panel_ctes(None, tag=True) + " UNION ALL ".join((
    _group_pair("black_white", "nlblk", "nlwt"), _group_pair("latino_white", "lat", "nlwt"),
    _group_pair("low_higher_income", "u200pctpov", "ov200pctpov")))


def _residents(m: str, universe: str) -> str:
    known = " AND ".join(f"n_{s}{t} IS NOT NULL" for s in (m, universe) for t in ("00", "19"))
    n, u = ({t: f"coalesce(sum(n_{s}{t}) FILTER ({known}), 0)" for t in ("00", "19")} for s in (m, universe))
    return f"""
SELECT nc_cats_br, '{m}' AS measure, count(*) FILTER ({known}) AS n_tracts, {n['00']} AS n00, {n['19']} AS n19,
       {_div(n['00'], u['00'])} AS s00, {_div(n['19'], u['19'])} AS s19
FROM labelled GROUP BY nc_cats_br"""


RACE_TENURE_BY_CHANGE_CLASS_SQL = labels_sql(extra=" UNION ALL ".join(
    [_residents(m, "totpopraceth") for m in ("nlwt", "nlblk", "nlamin", "nlasi", "nlhp", "nlso", "nl2om", "lat")]
    + [_residents(m, "huten") for m in ("huown", "hurent")]))
PLACE_CHANGE_SUMMARY_SQL = labels_sql(extra=f"""
SELECT left(geoid10, 2) AS state, placefp10, count(*) AS n_tracts,
       {_strict_sum('n_totpop00')} AS totpop00, {_strict_sum('n_totpop19')} AS totpop19,
       count(*) FILTER (nc_cats_br = 'economic decline with abandonment') AS n_abandonment,
       count(*) FILTER (nc_cats_br = 'economic decline with low income concentration') AS n_concentration,
       count(*) FILTER (nc_cats_br = 'economic expansion with displacement') AS n_displacement,
       count(*) FILTER (nc_cats_br = 'economic expansion with overall growth') AS n_growth,
       count(*) FILTER (nc_cats_br = 'other') AS n_other
FROM labelled LEFT JOIN (
    SELECT trtid10, placefp10 FROM tract_crosswalk WHERE placefp10 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trtid10 ORDER BY weight DESC, trtid00) = 1) ON trtid10 = geoid10
GROUP BY ALL""")


def _profile(c: str) -> str:
    value = _q(c)
    return f"""
SELECT '{c}' AS column_name, count(*) FILTER (isfinite({value})) AS n_finite, count(*) - count({value}) AS n_null,
       count(*) FILTER (NOT isfinite({value})) AS n_nonfinite, min({value}) FILTER (isfinite({value})) AS min_value,
       median({value}) FILTER (isfinite({value})) AS median_value, max({value}) FILTER (isfinite({value})) AS max_value
FROM labelled"""


DATASET_PROFILE_SQL = labels_sql(extra=" UNION ALL ".join(
    _profile(c) for c in [*(f"n_{stem}{t}" for t in ("19", "00") for stem in STEMS), *RESULT_DERIVED_COLUMNS]))


def _threshold_label(growth: str, share: str, strong: str) -> str:
    """The nine-class CASE of ``labels_sql`` with other thresholds."""
    usual = _labels_select(False).split(" AS nc_cats,")[0]
    return usual.replace("0.095", growth).replace("0.045", share).replace("700", strong)


THRESHOLD_SENSITIVITY_SQL = labels_sql(None, extra=f"""
SELECT growth, share, strong, label AS nc_cats, count(*) AS n_tracts, count(*) FILTER (label = nc_cats) AS n_same
FROM (SELECT growth, share, strong, l.nc_cats, {_threshold_label('growth', 'share', 'strong')} AS label
      FROM labelled l, (SELECT unnest([0.05, 0.075, 0.095, 0.1, 0.15]::DOUBLE[]) AS growth) g,
           (SELECT unnest([0.025, 0.045, 0.05, 0.075]::DOUBLE[]) AS share) s,
           (SELECT unnest([500, 700, 1000]::DOUBLE[]) AS strong) t)
GROUP BY ALL""")


def _revised_cells(table: str, value: str, year: int, codes, geoid: str, weight: str, join: str) -> str:
    known = "fetched_at <= TIMESTAMP '2026-04-01 00:00:00'"
    return f"""
SELECT {geoid} AS geoid10, {year} AS year, c.GEOID AS source_geoid, variable, old_value, new_value, {weight} AS weight
FROM (SELECT GEOID, variable, arg_max_null({value}, fetched_at) FILTER ({known}) AS old_value,
             arg_max_null({value}, fetched_at) AS new_value
      FROM {table} WHERE year = {year} AND variable IN ({_in_list(codes)}) GROUP BY ALL) c {join}
WHERE old_value IS DISTINCT FROM new_value"""


REVISION_IMPACT_SQL = f"""
SELECT r.*, b.nc_cats AS nc_cats_before, n.nc_cats
FROM ({_revised_cells('acs_estimates', 'estimate', 2019, SURVEY_CODES.values(), 'c.GEOID', '1.0::DOUBLE', '')}
      UNION ALL
      {_revised_cells('decennial_counts', 'value', 2000, DECENNIAL_CODES.values(), 'x.trtid10', 'x.weight',
                      'JOIN tract_crosswalk x ON x.trtid00 = c.GEOID')}) r
JOIN ({labels_sql(None, extra='SELECT geoid10, nc_cats FROM labelled')}) n USING (geoid10)
LEFT JOIN ({labels_sql(None, cutoff='2026-04-01 00:00:00', extra='SELECT geoid10, nc_cats FROM labelled')}) b USING (geoid10)"""


def _artifact_sql(name: str, columns: list[str], rows: str) -> str:
    nulls = " + ".join(f"count(*) - count({_q(c)})" for c in columns)
    return f"SELECT '{name}' AS artifact, count(*) AS n_rows, {len(columns)} AS n_columns, {nulls} AS n_nulls FROM ({rows})"


_FINISHED = [c.strip('"') for c in _result_columns().split(", ")]
PUBLISH_CHANGE_RELEASE_SQL = " UNION ALL ".join((
    _artifact_sql("dataset", _FINISHED, NEIGHBORHOOD_CHANGE_SQL),
    _artifact_sql("gis", [*_FINISHED, *_POLY.split(", ")], f"SELECT * FROM ({NEIGHBORHOOD_CHANGE_SQL}) LEFT JOIN ({_BFS}) USING (geoid10)"),
    _artifact_sql("review", ["geoid10", "n_totpop19", "n_totpop00"], ANOMALOUS_TRACTS_SQL)))
