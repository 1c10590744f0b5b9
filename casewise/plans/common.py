"""Shared plumbing of the jobs: source tables, layer locations and lineage cuts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from casewise import presets as P
from casewise.session import lake_root, shared_root
from casewise.sources.tables import read_table


def case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def bronze_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 48 case columns of the delivered notifications (the delivery id dropped)."""
    return case_reports(spark, tables_dir).select(*P.CASE_COLUMNS)


def layer_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Location of a published layer for the lake built from ``tables_dir``."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([lake_root(spark), f"lake-{tag}", *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder, so later actions reuse it and a
    lost executor does not force recomputation from the sources."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
