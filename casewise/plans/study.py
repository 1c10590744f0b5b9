"""Study jobs: Silver by the study rules, its Gold tables, the analytic reports and the
exploratory tables behind the study's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.operators import clean, explore, gold, quality, reports
from casewise.plans import sqltext
from casewise.plans.common import bronze_cases, case_reports, cut_lineage, layer_path
from casewise.plans.lake import build_silver_lake, publish_silver
from casewise.sources.sinks import write_parquet


def study_silver(spark: SparkSession, tables_dir: str, *only: str) -> DataFrame:
    """Study Silver as a plan (not written), of each row all columns or ``only`` those named."""
    return clean.silver_study(bronze_cases(spark, tables_dir), only=only or None)


def study_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.area_summary(study_silver(spark, tables_dir, *gold.SUMMARY_INPUTS))


def build_silver_study(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    return publish_silver(bronze_cases(spark, tables_dir), clean.silver_study,
                          clean.study_row_kept(), layer_path(spark, tables_dir, "silver_study"),
                          "silver_study")


def silver_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the notifications by the study rules, write Silver and return it read back."""
    return build_silver_study(spark, tables_dir)[0]


def gold_area_summary_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study Gold summary per (area, year), written as Parquet."""
    return write_parquet(study_summary(spark, tables_dir),
                         layer_path(spark, tables_dir, "gold_area_summary_study"))


def gold_risk_profile_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study per-case risk profile, written as Parquet."""
    return write_parquet(gold.risk_profile_study(study_silver(spark, tables_dir)),
                         layer_path(spark, tables_dir, "gold_risk_profile_study"))


def top_rate_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw notifications to the ten areas (20+ cases) with the highest hospitalisation rate."""
    return reports.top_rate_areas(study_summary(spark, tables_dir))


def top_area_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_area_years(study_summary(spark, tables_dir))


def sex_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sex_share_by_year(study_summary(spark, tables_dir))


def risk_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_level_distribution(
        gold.risk_profile_study(study_silver(spark, tables_dir)))


def annual_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.annual_trend(study_summary(spark, tables_dir))


def risk_profile_yes_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.risk_profile_yes_count(study_silver(spark, tables_dir))


def value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["sexo", "year", "pac_hos", "tip_cas"]
    return explore.value_counts(study_silver(spark, tables_dir, *columns), columns)


def top_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.top_values(study_silver(spark, tables_dir, "comuna"), "comuna", 10)


def years_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.distinct_values(study_silver(spark, tables_dir, "year"), "year")


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.histogram(cut_lineage(study_silver(spark, tables_dir, "edad")), "edad", 25)


def age_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = study_silver(spark, tables_dir, "edad", "year")
    return explore.describe_numeric(silver, ["edad", "year"])


def age_box_by_hospitalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = cut_lineage(study_silver(spark, tables_dir, "edad", "pac_hos"))
    return explore.box_stats(silver, "edad", "pac_hos")


def age_outlier_capping(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = cut_lineage(study_silver(spark, tables_dir, "id", "edad"))
    return explore.cap_outliers(silver, "edad", ["id"])


def hospitalisation_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = study_silver(spark, tables_dir, "sexo", "edad", "pac_hos").withColumn(
        "grupo_etario", explore.age_band(F.col("edad")))
    return explore.crosstab_share(silver, ["sexo", "grupo_etario"], "pac_hos")


def flag_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = study_silver(spark, tables_dir)
    ind = explore.flag_indicators(P.FACTOR_FLAGS)
    ind["hospitalised"] = F.coalesce((F.col("pac_hos") == 1).cast("int"), F.lit(0))
    ind["edad"] = F.col("edad")
    variables = silver.select(*[v.alias(k) for k, v in ind.items()])
    return explore.pairwise_correlations(variables, list(ind))


def approx_age_quantiles(spark: SparkSession, tables_dir: str,
                         accuracy: int = 10000) -> DataFrame:
    """Age quartiles and 90th percentile per year and overall, by ``percentile_approx``.

    With ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group size, well inside
    a 1% rank tolerance; the sketch is a bounded-size aggregate, merged across partitions.
    """
    silver = study_silver(spark, tables_dir, "edad", "year").filter(F.col("edad").isNotNull())
    qs = [0.25, 0.5, 0.75, 0.9]
    by_year = silver.groupBy("year").agg(F.percentile_approx("edad", qs, accuracy).alias("v"))
    overall = silver.agg(F.percentile_approx("edad", qs, accuracy).alias("v")).select(
        F.lit(None).cast("bigint").alias("year"), "v")
    both = by_year.unionByName(overall)
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("edad"))
    return both.select("year", F.inline(pairs)).select("year", "q", "edad")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_columns(case_reports(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_table(case_reports(spark, tables_dir), list(P.CASE_COLUMNS))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_ids(case_reports(spark, tables_dir), list(P.CASE_COLUMNS))


def layer_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts through the layers: Bronze, both Silver variants and both Gold summaries.

    Each Silver is written once and read for its Gold summary; a Silver stage with no rows stops
    the audit before anything is written.
    """
    lake, lake_audit = build_silver_lake(spark, tables_dir)
    study, study_audit = build_silver_study(spark, tables_dir)
    n_bronze = lake_audit["rows_in"]
    n_gold_lake = gold.area_summary_coded(lake).count()
    n_gold_study = gold.area_summary(study).count()
    rows = [
        ("bronze", n_bronze, n_bronze, 0),
        ("silver_lake", n_bronze, lake_audit["rows_out"], lake_audit["removed"]),
        ("silver_study", n_bronze, study_audit["rows_out"], study_audit["removed"]),
        ("gold_summary_lake", lake_audit["rows_out"], n_gold_lake, None),
        ("gold_summary_study", study_audit["rows_out"], n_gold_study, None),
    ]
    return spark.createDataFrame(rows, "stage string, rows_in bigint, rows_out bigint, "
                                       "removed bigint")


# DuckDB statements stating the same results over the source tables.
SILVER_STUDY_SQL = sqltext.study_silver_sql()
GOLD_AREA_SUMMARY_STUDY_SQL = sqltext.study_summary_sql()
TOP_RATE_AREAS_SQL = f"""
WITH g AS ({sqltext.study_summary_sql()}),
a AS (SELECT comuna, CAST(sum(total_casos) AS BIGINT) AS total_casos,
             CAST(sum(total_hospitalizados) AS BIGINT) AS total_hospitalizados
      FROM g GROUP BY comuna HAVING sum(total_casos) >= 20)
SELECT comuna, total_casos, total_hospitalizados,
       round((CAST(total_hospitalizados * 100 AS DOUBLE) / total_casos) * 10.0) / 10.0
         AS tasa_hospitalizacion
FROM a ORDER BY tasa_hospitalizacion DESC, comuna ASC LIMIT 10"""
TOP_AREA_YEARS_SQL = f"""
SELECT comuna, year, total_casos, total_hospitalizados, pct_hospitalizados, edad_promedio
FROM ({sqltext.study_summary_sql()})
ORDER BY year DESC, total_casos DESC, comuna ASC LIMIT 20"""
SEX_SHARE_BY_YEAR_SQL = f"""
WITH a AS (SELECT year, CAST(sum(casos_masculino) AS BIGINT) AS total_masculino,
                  CAST(sum(casos_femenino) AS BIGINT) AS total_femenino,
                  sum(total_casos) AS t
           FROM ({sqltext.study_summary_sql()}) GROUP BY year)
SELECT year, total_masculino, total_femenino,
       CASE WHEN t = 0 THEN NULL ELSE
         round((CAST(total_masculino * 100 AS DOUBLE) / t) * 10.0) / 10.0 END AS pct_masculino,
       CASE WHEN t = 0 THEN NULL ELSE
         round((CAST(total_femenino * 100 AS DOUBLE) / t) * 10.0) / 10.0 END AS pct_femenino
FROM a ORDER BY year"""
ANNUAL_TREND_SQL = f"""
SELECT year, CAST(sum(total_casos) AS BIGINT) AS casos_total,
       CAST(sum(total_hospitalizados) AS BIGINT) AS hospitalizados_total,
       round(avg(edad_promedio) * 10.0) / 10.0 AS edad_promedio_global
FROM ({sqltext.study_summary_sql()}) GROUP BY year ORDER BY year"""
TOP_AREAS_SQL = f"""
SELECT comuna, CAST(count(*) AS BIGINT) AS n FROM ({sqltext.study_silver_sql()})
GROUP BY comuna ORDER BY n DESC, comuna ASC LIMIT 10"""
YEARS_AVAILABLE_SQL = f"""
SELECT DISTINCT year FROM ({sqltext.study_silver_sql()}) WHERE year IS NOT NULL ORDER BY year"""
RISK_PROFILE_YES_COUNT_SQL = f"""
SELECT id, comuna, year, pac_hos, yes_count,
       CASE WHEN yes_count <= 2 THEN 'bajo' WHEN yes_count <= 5 THEN 'medio' ELSE 'alto' END
         AS nivel_riesgo
FROM (SELECT *, CAST({" + ".join(
    f"coalesce(CAST({sqltext.strip(sqltext.q(c))} = '1' AS INTEGER), 0)" for c in P.RISK_FLAGS)}
    AS INTEGER) AS yes_count FROM ({sqltext.study_silver_sql()}))"""
TABLE_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows, 49 AS n_columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_reports)) AS BIGINT)
         AS duplicate_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(
           sqltext.q(c) for c in P.CASE_COLUMNS)} FROM case_reports)) AS BIGINT)
         AS duplicate_content_rows
FROM case_reports"""
