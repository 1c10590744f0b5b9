"""Layers that grow by steps, so that a job takes only what it has not taken before.

A step's tables are written to a folder of its own.  Then one row enters the folder in the
layer's ledger.  A run that stops before that leaves a folder that nobody reads, and the next run
takes the same deliveries again.  One job at a time may add steps to a layer.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of the layer's finished steps, in order."""
    try:
        ledger = spark.read.schema("step int, folder string").parquet(f"{path}/ledger")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [f"{path}/{row['folder']}" for row in ledger.orderBy("step").collect()]


def add_step(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` as the layer's next step."""
    folder = f"step-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{folder}/{name}")
    step = len(folders(spark, path)) + 1
    spark.createDataFrame([(step, folder)], "step int, folder string").coalesce(1).write.mode(
        "append").parquet(f"{path}/ledger")


def read_steps(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """The rows that all steps have in table ``name``; None before the first step."""
    found = [f"{folder}/{name}" for folder in folders(spark, path)]
    return spark.read.parquet(*found) if found else None


def not_merged(spark: SparkSession, path: str, deliveries: DataFrame) -> DataFrame:
    """``deliveries`` whose ``batch_id`` is in no step's table ``merged``."""
    merged = read_steps(spark, path, "merged")
    return deliveries if merged is None else deliveries.join(merged, "batch_id", "left_anti")
