"""Lake jobs: quality gate, Silver by the lake rules, Gold summary and risk profile, rejects,
registration, current cases and compaction."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.functions.text import parse_whole
from casewise.operators import clean, explore, gold, quality, reports
from casewise.plans import sqltext
from casewise.plans.common import bronze_cases, case_reports, layer_path
from casewise.sources.folders import read_folder
from casewise.sources.sinks import (register_external_table, write_parquet, write_partitioned,
                                    write_run_metadata)
from casewise.sources.tables import read_table

log = logging.getLogger(__name__)


class EmptyLayerError(RuntimeError):
    """Raised before a write that would publish an empty layer."""


def publish_silver(bronze: DataFrame, clean_rows: Callable[[DataFrame], DataFrame], kept: Column,
                   path: str, stage: str) -> tuple[DataFrame, dict]:
    """Clean ``bronze`` and write the result to ``path``; returns it read back, with its audit.

    The rows are cleaned and written once; Parquet files know how many they hold.  When no row passes
    ``kept``, the filter that cleaning applies, the job fails before it touches the layer that
    is there; the search for such a row ends at the first.
    """
    if bronze.filter(kept).isEmpty():
        raise EmptyLayerError(f"{stage}: no rows remain after cleaning; nothing written")
    written = write_parquet(clean_rows(bronze), path)
    audit = quality.row_audit(bronze.count(), written.count(), stage)
    log.info("row audit: %s", audit)
    return written, audit


def build_silver_lake(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    return publish_silver(bronze_cases(spark, tables_dir), clean.silver_lake,
                          clean.lake_row_kept(), layer_path(spark, tables_dir, "silver_lake"),
                          "silver_lake")


def silver_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the notifications into lake Silver, write it and return it read back."""
    return build_silver_lake(spark, tables_dir)[0]


def gold_area_summary_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake Gold summary per (area, year), written as Parquet."""
    silver = clean.silver_lake(bronze_cases(spark, tables_dir), only=gold.SUMMARY_INPUTS)
    summary = gold.area_summary_coded(silver)
    written = write_parquet(summary, layer_path(spark, tables_dir, "gold_area_summary"))
    return written.orderBy("year", "comuna")


def gold_risk_profile_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake per-case risk profile, written as Parquet."""
    silver = clean.silver_lake(bronze_cases(spark, tables_dir))
    return write_parquet(gold.risk_profile_lake(silver),
                         layer_path(spark, tables_dir, "gold_risk_profile"))


def gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten rows of the lake risk profile, by id and then every other column."""
    profile = gold.risk_profile_lake(clean.silver_lake(bronze_cases(spark, tables_dir)))
    return reports.preview(profile, 10, ["id"])


def method_by_risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent attempt method within each risk level."""
    profile = gold.risk_profile_lake(clean.silver_lake(bronze_cases(spark, tables_dir)))
    out = explore.mode_by_group(profile, "nivel_riesgo", "metodo_intento")
    return out.select("nivel_riesgo", "metodo_intento", "n_level", "n_method", "share")


def case_quality_gate(spark: SparkSession, tables_dir: str, on_fail: str = "warn") -> DataFrame:
    """The ten expectations on the raw notifications, written with their summary, then gated.

    ``on_fail="raise"`` stops the run naming the failed expectations; the default records the
    failure and continues, as the lake's orchestration does.
    """
    results = quality.run_suite(case_reports(spark, tables_dir))
    written = write_parquet(results, layer_path(spark, tables_dir, "quality_results"))
    gate = quality.gate_summary(written)
    write_run_metadata(spark, gate, layer_path(spark, tables_dir, "quality_gate"))
    quality.enforce_gate(gate, on_fail)
    return written


def quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten expectations per delivered batch, with the delivery's file name and arrival."""
    results = quality.quality_by_group(case_reports(spark, tables_dir), "batch_id")
    batches = read_table(spark, tables_dir, "intake_batches").select(
        "batch_id", "file_name", "received_at")
    out = results.join(batches, "batch_id", "left")
    return out.select("batch_id", "file_name", "received_at", "expectation", "passed_rows",
                      "total_rows", "ratio", "success")


def silver_rejects_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the lake rules remove, with the first rule that removed them, written beside Silver."""
    rejects = clean.lake_rejects(case_reports(spark, tables_dir))
    return write_parquet(rejects, layer_path(spark, tables_dir, "silver_rejects"))


def approx_distinct_cases_by_area_year(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct case ids per (area, year) with HyperLogLog++ (``rsd`` target)."""
    silver = clean.silver_lake(bronze_cases(spark, tables_dir), only=("comuna", "year", "id"))
    return silver.groupBy("comuna", "year").agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("distinct_ids"))


def register_gold_tables(spark: SparkSession, tables_dir: str,
                         prefix: str = "") -> DataFrame:
    """Write Silver and both Gold tables, declare them in the catalog if absent, and list the
    declared columns with their read-back types."""
    silver, _ = build_silver_lake(spark, tables_dir)
    silver_path = layer_path(spark, tables_dir, "silver_lake")
    summary_path = layer_path(spark, tables_dir, "gold_area_summary")
    profile_path = layer_path(spark, tables_dir, "gold_risk_profile")
    write_parquet(gold.area_summary_coded(silver), summary_path)
    write_parquet(gold.risk_profile_lake(silver), profile_path)
    names = {f"{prefix}silver_cases": silver_path, f"{prefix}gold_area_summary": summary_path,
             f"{prefix}gold_risk_profile": profile_path}
    rows = []
    for name, path in names.items():
        register_external_table(spark, name, path)
        for pos, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string")


def silver_retention_compaction(spark: SparkSession, tables_dir: str, keep_years: int = 10,
                                max_year: int = 2030, files_per_year: int = 2) -> DataFrame:
    """Rewrite lake Silver by year, keeping the latest ``keep_years`` years up to ``max_year``,
    with at most ``files_per_year`` files per year folder.

    The retained years are found from a small distinct-year aggregate; the rewrite replaces
    the whole target, so folders of years outside the window disappear.
    """
    silver = clean.silver_lake(bronze_cases(spark, tables_dir))
    silver = silver.withColumn("year_part", parse_whole("year").try_cast("int"))
    years = (silver.select("year_part").filter(F.col("year_part") <= max_year).distinct()
             .orderBy(F.col("year_part").desc()).limit(keep_years))
    kept_years = [r[0] for r in years.collect()]
    retained = silver.filter(F.col("year_part").isin(kept_years))
    path = layer_path(spark, tables_dir, "silver_by_year")
    return write_partitioned(retained, path, ["year_part"], max_files=files_per_year).select(
        *P.CASE_COLUMNS, "year_part")


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deliveries with their arrival time."""
    return read_table(spark, tables_dir, "intake_batches").select("batch_id", "received_at")


def delivered(cases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The rows of ``deliveries`` that lake Silver keeps, copies included, with ``received_at``."""
    kept = cases.select(*P.CASE_COLUMNS, "batch_id").filter(clean.lake_row_kept())
    return clean.lake_clean_values(kept).join(deliveries, "batch_id")


def delivered_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that lake Silver keeps, copies included, with its delivery and arrival time."""
    return delivered(case_reports(spark, tables_dir), registry(spark, tables_dir))


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per case id: the version from the latest delivery.

    Latest means greatest (received_at, batch_id); within that delivery the greatest row wins.
    This is one aggregation of a struct per id, so any id, however many versions it has, is
    reduced map-side.  Replaying a delivery gives the same maximum, so merges are idempotent.
    """
    latest = rows.groupBy("id").agg(F.max(F.struct(
        "received_at", "batch_id", *P.CASE_COLUMNS)).alias("v"))
    return latest.select(*[F.col(f"v.{c}").alias(c) for c in P.CASE_COLUMNS],
                         F.col("v.batch_id").alias("batch_id"),
                         F.col("v.received_at").alias("received_at"))


def current_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every delivered case."""
    return latest_versions(delivered_cases(spark, tables_dir))


# DuckDB statements stating the same results over the source tables.
SILVER_LAKE_SQL = sqltext.lake_silver_sql()
GOLD_AREA_SUMMARY_LAKE_SQL = f"""
WITH s AS ({sqltext.lake_silver_sql()}),
g AS (SELECT comuna, year, count(*) AS total_casos,
             sum({sqltext.whole_trunc('pac_hos')}) AS h, avg(edad) AS edad_promedio,
             count_if(sexo = '1') AS m, count_if(sexo = '2') AS f
      FROM s GROUP BY comuna, year)
SELECT comuna, year, CAST(total_casos AS BIGINT) AS total_casos,
       CAST(h AS BIGINT) AS total_hospitalizados,
       round((CAST(h AS DOUBLE) / total_casos) * 100.0 * 100.0) / 100.0 AS pct_hospitalizados,
       edad_promedio, CAST(m AS BIGINT) AS casos_masculino, CAST(f AS BIGINT) AS casos_femenino
FROM g ORDER BY year, comuna"""
GOLD_RISK_PROFILE_LAKE_SQL = f"""
WITH s AS ({sqltext.lake_silver_sql()}),
p AS (SELECT *, CAST({sqltext.factor_score(sqltext.whole_trunc)} AS INTEGER) AS puntaje_riesgo,
             CASE {" ".join(f"WHEN {sqltext.whole_trunc(sqltext.q(c))} = 1 THEN '{c}'"
                            for c in P.METHOD_FLAGS)} ELSE 'no_especificado' END
               AS metodo_intento
      FROM s)
SELECT id, edad, sexo, comuna, year,
       CASE WHEN puntaje_riesgo <= 2 THEN 'bajo' WHEN puntaje_riesgo <= 5 THEN 'medio'
            ELSE 'alto' END AS nivel_riesgo,
       puntaje_riesgo, metodo_intento, intentos, pac_hos, inten_prev, gp_psiquia, psiquiatri,
       trab_socia
FROM p"""


def files_to_silver(spark: SparkSession, folder: str, silver_path: str) -> DataFrame:
    """Load every delimited case file below ``folder`` into lake Silver at ``silver_path``.

    Files may differ in separator and column order.  Loading a folder again replaces Silver.
    """
    cases = read_folder(spark, folder, P.CASE_COLUMNS)
    return publish_silver(cases, clean.silver_lake, clean.lake_row_kept(), silver_path, "files")[0]
