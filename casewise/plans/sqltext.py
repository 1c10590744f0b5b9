"""SQL text (DuckDB dialect) restating what the lake and study cleaning rules compute.

These statements are independent, plain-SQL definitions of the jobs' results over the same
source tables; the test suite runs them in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from casewise import presets as P

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
DEC = r"'^[+-]?[0-9]+(\.[0-9]*)?$'"


def q(name: str) -> str:
    return '"' + name + '"'


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def num(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, {NUM}) THEN TRY_CAST({s} AS DOUBLE) END)"


def whole_trunc(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_matches({s}, {DEC}) THEN "
            f"TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)")


def whole_exact(x: str) -> str:
    d = num(x)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def lake_value(c: str) -> str:
    t = f"trim({q(c)})"
    v = f"(CASE WHEN lower({t}) IN {in_list(P.LAKE_MARKERS)} THEN NULL ELSE {t} END)"
    if c == "edad":
        d = num(f"replace({v}, ',', '.')")
        v = f"(CASE WHEN {d} >= 0 THEN {d} END)"
    return v


def study_value(c: str) -> str:
    x = q(c)
    v = f"(CASE WHEN upper({strip(x)}) IN {in_list(P.STUDY_MARKERS)} THEN NULL ELSE {x} END)"
    if c == "edad":
        return num(v)
    if c == "pac_hos":
        return f"CAST({whole_exact(v)} AS INTEGER)"
    if c == "year":
        return whole_exact(v)
    if c == "sexo":
        up = f"upper({strip(x)})"
        return f"(CASE WHEN {up} IN ('M', 'F') THEN {up} END)"
    return v


def lake_silver_sql() -> str:
    cols = ", ".join(f"{lake_value(c)} AS {q(c)}" for c in P.CASE_COLUMNS)
    any_value = " OR ".join(f"{q(c)} IS NOT NULL" for c in P.CASE_COLUMNS)
    critical = " AND ".join(f"{q(c)} IS NOT NULL" for c in P.LAKE_CRITICAL)
    return (f"SELECT DISTINCT * FROM (SELECT {cols} FROM case_reports) "
            f"WHERE ({any_value}) AND {critical}")


def study_silver_sql() -> str:
    cols = ", ".join(f"{study_value(c)} AS {q(c)}" for c in P.CASE_COLUMNS)
    critical = " AND ".join(f"{q(c)} IS NOT NULL" for c in P.STUDY_CRITICAL)
    return (f"SELECT DISTINCT * FROM (SELECT {cols} FROM case_reports) "
            f"WHERE pac_hos IN (1, 2) AND {critical}")


def study_summary_sql() -> str:
    return f"""
WITH s AS ({study_silver_sql()}),
g AS (
  SELECT comuna, year, count(id) AS total_casos,
         count_if(pac_hos = 1) AS total_hospitalizados, avg(edad) AS e,
         count_if(sexo = 'M') AS casos_masculino, count_if(sexo = 'F') AS casos_femenino
  FROM s GROUP BY comuna, year)
SELECT comuna, year, CAST(total_casos AS BIGINT) AS total_casos,
       CAST(total_hospitalizados AS BIGINT) AS total_hospitalizados,
       round_even(e * 10.0, 0) / 10.0 AS edad_promedio,
       CAST(casos_masculino AS BIGINT) AS casos_masculino,
       CAST(casos_femenino AS BIGINT) AS casos_femenino,
       CASE WHEN total_casos = 0 THEN NULL ELSE
         round_even((CAST(total_hospitalizados AS DOUBLE) / total_casos) * 100.0 * 10.0, 0)
         / 10.0 END AS pct_hospitalizados
FROM g"""


def factor_score(reader) -> str:
    return " + ".join(f"coalesce({reader(q(c))}, 0)" for c in P.RISK_FLAGS)
