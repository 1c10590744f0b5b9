"""Gold tables: per-area summaries and the per-case risk profile.

Summaries are one grouped aggregation (partial aggregation on the map side, so a dominant
area costs no more than others); risk profiles are a single projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.functions.numeric import round_half_even, round_half_up, safe_ratio
from casewise.functions.text import (
    ident,
    lit_sql,
    parse_double_sql,
    parse_whole,
    parse_whole_sql,
    strip_ws_sql,
)

#: The Silver columns that the area summaries read.
SUMMARY_INPUTS = ("id", "comuna", "year", "pac_hos", "edad", "sexo")


def area_summary(silver: DataFrame, keys: Sequence[str] = ("comuna", "year")) -> DataFrame:
    """Study summary per area and year.

    total_casos counts non-null ids while hospitalisations count rows, so a rate may pass 100
    when ids are missing.  Mean age and percent are rounded to one decimal, ties to even.
    """
    agg = silver.groupBy(*keys).agg(
        F.count("id").alias("total_casos"),
        F.count_if(F.col("pac_hos") == 1).alias("total_hospitalizados"),
        F.avg("edad").alias("_edad"),
        F.count_if(F.col("sexo") == "M").alias("casos_masculino"),
        F.count_if(F.col("sexo") == "F").alias("casos_femenino"),
    )
    pct = safe_ratio(F.col("total_hospitalizados"), F.col("total_casos")) * F.lit(100.0)
    return agg.select(
        *keys, "total_casos", "total_hospitalizados",
        round_half_even(F.col("_edad"), 1).alias("edad_promedio"),
        "casos_masculino", "casos_femenino",
        round_half_even(pct, 1).alias("pct_hospitalizados"),
    )


def area_summary_coded(silver: DataFrame, keys: Sequence[str] = ("comuna", "year"),
                       male_code: str = "1", female_code: str = "2") -> DataFrame:
    """Lake summary per area and year, with the lake's literal arithmetic.

    The outcome codes are summed as numbers (1 yes, 2 no), so the percent may pass 100; sex
    codes are parameters because the lake counts codes rather than letters.  Sorted by year,
    then area.
    """
    agg = silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_casos"),
        F.try_sum(parse_whole("pac_hos")).alias("total_hospitalizados"),
        F.avg("edad").alias("edad_promedio"),
        F.count_if(F.col("sexo") == male_code).alias("casos_masculino"),
        F.count_if(F.col("sexo") == female_code).alias("casos_femenino"),
    )
    pct = safe_ratio(F.col("total_hospitalizados"), F.col("total_casos")) * F.lit(100.0)
    return agg.select(
        *keys, "total_casos", "total_hospitalizados",
        round_half_up(pct, 2).alias("pct_hospitalizados"),
        "edad_promedio", "casos_masculino", "casos_femenino",
    ).orderBy("year", "comuna")


def factor_score(cols: Sequence[str], reader=parse_whole_sql) -> Column:
    """Sum of the numeric codes in ``cols``; null or unparsable values count 0.  Null where the
    sum is too large."""
    if not cols:
        return F.lit(0)
    codes = [f"coalesce({reader(ident(c))}, 0)" for c in cols]
    return F.expr(reduce(lambda total, code: f"try_add({total}, {code})", codes))


def score_level(score: Column, cuts: Sequence[float] = P.RISK_CUTS,
                labels: Sequence[str] = P.RISK_LABELS,
                lower: float | None = None, upper: float | None = None) -> Column:
    """Band a score: labels[i] up to cuts[i], the last label above; outside (lower, upper] null."""
    expr = None
    for cut, label in zip(cuts, labels):
        cond = score <= cut
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(labels[len(cuts)])
    if lower is not None or upper is not None:
        inside = F.lit(True)
        if lower is not None:
            inside = inside & (score > lower)
        if upper is not None:
            inside = inside & (score <= upper)
        expr = F.when(inside, expr)
    return expr


def first_active_flag(cols: Sequence[str], default: str = "no_especificado") -> Column:
    """Name of the first column whose value reads as 1, else ``default``."""
    whens = " ".join(f"WHEN ({parse_whole_sql(ident(c))}) = 1 THEN {lit_sql(c)}" for c in cols)
    return F.expr(f"CASE {whens} ELSE {lit_sql(default)} END") if cols else F.lit(default)


def risk_profile_lake(silver: DataFrame, flags: Sequence[str] = P.RISK_FLAGS,
                      methods: Sequence[str] = P.METHOD_FLAGS) -> DataFrame:
    """Lake per-case profile: raw code score, level and first recorded method."""
    present_flags = [c for c in flags if c in silver.columns]
    present_methods = [c for c in methods if c in silver.columns]
    out = silver.withColumns({
        "puntaje_riesgo": factor_score(present_flags).try_cast("int"),
        "metodo_intento": first_active_flag(present_methods),
    })
    out = out.withColumn("nivel_riesgo", score_level(F.col("puntaje_riesgo")))
    return out.select(*[c for c in P.LAKE_PROFILE_COLUMNS if c in out.columns])


def risk_profile_study(silver: DataFrame, flags: Sequence[str] = P.RISK_FLAGS) -> DataFrame:
    """Study per-case profile: summed codes and a level for scores in (-1, 100]."""
    present = [c for c in flags if c in silver.columns]
    score = factor_score(present, reader=parse_double_sql).try_cast("int")
    out = silver.withColumn("puntaje_riesgo", score)
    out = out.withColumn("nivel_riesgo",
                         score_level(F.col("puntaje_riesgo"), lower=-1, upper=100))
    return out.select("id", "edad", "sexo", "comuna", "year", "pac_hos", "puntaje_riesgo",
                      "nivel_riesgo")


def yes_count(cols: Sequence[str], yes: str = "1") -> Column:
    """How many of ``cols`` hold exactly ``yes`` once stripped of white space."""
    if not cols:
        return F.lit(0)
    return F.expr(" + ".join(
        f"coalesce(CAST({strip_ws_sql(ident(c))} = {lit_sql(yes)} AS INT), 0)" for c in cols))


def risk_profile_yes_count(silver: DataFrame, flags: Sequence[str] = P.RISK_FLAGS) -> DataFrame:
    """Per-case count of risk factors answered yes, banded bajo/medio/alto."""
    out = silver.withColumn("yes_count", yes_count(flags).cast("int"))
    return out.select("id", "comuna", "year", "pac_hos", "yes_count",
                      score_level(F.col("yes_count")).alias("nivel_riesgo"))


def sales_metrics(orders: DataFrame) -> DataFrame:
    """Per city: total sales amount (nulls ignored) and number of order rows."""
    return orders.groupBy("city").agg(
        F.sum("amount").alias("total_sales"),
        F.count(F.lit(1)).alias("num_orders"),
    )
