"""Analytic reports over the Gold tables.

Reports read the small Gold summary rather than Silver, so each is an aggregation over a table
with one row per area-year.  Sorts that feed a limit carry the group key as a tie-break, and a
sort followed by a limit plans as a top-k (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.numeric import round_half_up, safe_ratio


def top_area_years(summary: DataFrame, n: int = 20) -> DataFrame:
    """Area-years with most cases, latest year first; one global list of ``n`` rows."""
    return (summary.select("comuna", "year", "total_casos", "total_hospitalizados",
                           "pct_hospitalizados", "edad_promedio")
            .orderBy(F.col("year").desc(), F.col("total_casos").desc(), F.col("comuna").asc())
            .limit(n))


def sex_share_by_year(summary: DataFrame) -> DataFrame:
    """Male and female totals per year and their percent of all cases (one decimal, half up)."""
    agg = summary.groupBy("year").agg(
        F.sum("casos_masculino").alias("total_masculino"),
        F.sum("casos_femenino").alias("total_femenino"),
        F.sum("total_casos").alias("_total"),
    )
    return agg.select(
        "year", "total_masculino", "total_femenino",
        round_half_up(safe_ratio(F.col("total_masculino") * 100, F.col("_total")), 1)
        .alias("pct_masculino"),
        round_half_up(safe_ratio(F.col("total_femenino") * 100, F.col("_total")), 1)
        .alias("pct_femenino"),
    ).orderBy("year")


def risk_level_distribution(profile: DataFrame) -> DataFrame:
    """Per risk level: patients, mean age, hospitalised count and percent."""
    agg = profile.groupBy("nivel_riesgo").agg(
        F.count(F.lit(1)).alias("total_pacientes"),
        F.avg("edad").alias("edad_promedio"),
        F.count_if(F.col("pac_hos") == 1).alias("hospitalizados"),
    )
    return agg.select(
        "nivel_riesgo", "total_pacientes", "edad_promedio", "hospitalizados",
        round_half_up(safe_ratio(F.col("hospitalizados") * 100, F.col("total_pacientes")), 1)
        .alias("pct_hospitalizados"),
    ).orderBy(F.col("nivel_riesgo").asc_nulls_first())


def top_rate_areas(summary: DataFrame, min_cases: int = 20, n: int = 10) -> DataFrame:
    """Areas with at least ``min_cases`` cases, ranked by their rounded hospitalisation rate."""
    agg = summary.groupBy("comuna").agg(
        F.sum("total_casos").alias("total_casos"),
        F.sum("total_hospitalizados").alias("total_hospitalizados"),
    ).filter(F.col("total_casos") >= min_cases)
    rate = round_half_up(
        safe_ratio(F.col("total_hospitalizados") * 100, F.col("total_casos")), 1)
    return (agg.select("comuna", "total_casos", "total_hospitalizados",
                       rate.alias("tasa_hospitalizacion"))
            .orderBy(F.col("tasa_hospitalizacion").desc(), F.col("comuna").asc())
            .limit(n))


def annual_trend(summary: DataFrame) -> DataFrame:
    """Per year: cases, hospitalised and the unweighted mean of area mean ages."""
    agg = summary.groupBy("year").agg(
        F.sum("total_casos").alias("casos_total"),
        F.sum("total_hospitalizados").alias("hospitalizados_total"),
        F.avg("edad_promedio").alias("_mean_age"),
    )
    return agg.select("year", "casos_total", "hospitalizados_total",
                      round_half_up(F.col("_mean_age"), 1).alias("edad_promedio_global")
                      ).orderBy("year")


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a stated order: ``order_by`` first, then every other column,
    ascending with nulls first, so the answer is fixed."""
    first = list(order_by or [])
    rest = [c for c in df.columns if c not in first]
    keys = [F.col(c).asc_nulls_first() for c in first + rest]
    return df.orderBy(*keys).limit(n)
