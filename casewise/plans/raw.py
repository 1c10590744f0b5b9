"""Jobs over delivered raw files: delimiter sniffing, parsing to Bronze, and the lake run end
to end from raw lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from casewise import presets as P
from casewise.operators import clean, gold, quality
from casewise.plans.common import layer_path
from casewise.sources.delimited import parse_batches, sniff_batches
from casewise.sources.sinks import register_external_table, write_parquet
from casewise.sources.tables import read_table

log = logging.getLogger(__name__)


def raw_batch_sniff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: delimiter, normalised columns, readability and data line count."""
    return sniff_batches(read_table(spark, tables_dir, "raw_lines"))


def raw_lines_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable delivered files parsed into Bronze rows under the case column names."""
    lines = read_table(spark, tables_dir, "raw_lines")
    return parse_batches(lines, sniff_batches(lines), P.CASE_COLUMNS)


def medallion_from_raw_files(spark: SparkSession, tables_dir: str,
                             on_fail: str = "warn") -> DataFrame:
    """Raw files to registered Silver and Gold tables in one run.

    Unreadable files are listed and skipped; the quality results are written and gated (a
    failure is recorded and the run continues unless ``on_fail="raise"``); Silver, the Gold
    summary and the risk profile are written, each replacing its previous version, and
    declared in the catalog.  Returns the Gold summary.
    """
    lines = read_table(spark, tables_dir, "raw_lines")
    sniffed = sniff_batches(lines)
    root = ("raw",)
    rejected = write_parquet(sniffed.filter("NOT readable").select("batch_id", "sep",
                                                                    "n_columns"),
                             layer_path(spark, tables_dir, *root, "rejected_files"))
    log.info("rejected single-column files: %d", rejected.count())
    bronze = write_parquet(parse_batches(lines, sniffed, P.CASE_COLUMNS),
                           layer_path(spark, tables_dir, *root, "bronze"))
    cases = bronze.select(*P.CASE_COLUMNS)
    results = write_parquet(quality.run_suite(cases),
                            layer_path(spark, tables_dir, *root, "quality_results"))
    gate = quality.quality_gate(results, on_fail)
    log.info("quality gate: %s", gate)
    silver_path = layer_path(spark, tables_dir, *root, "silver")
    silver = write_parquet(clean.silver_lake(cases), silver_path)
    summary_path = layer_path(spark, tables_dir, *root, "gold_area_summary")
    profile_path = layer_path(spark, tables_dir, *root, "gold_risk_profile")
    summary = write_parquet(gold.area_summary_coded(silver), summary_path)
    write_parquet(gold.risk_profile_lake(silver), profile_path)
    tag = "raw_"
    register_external_table(spark, f"{tag}silver_cases", silver_path)
    register_external_table(spark, f"{tag}gold_area_summary", summary_path)
    register_external_table(spark, f"{tag}gold_risk_profile", profile_path)
    return summary
