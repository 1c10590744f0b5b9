"""Reading the source tables of a case lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Scan one Parquet table ``<tables_dir>/<name>.parquet``.

    A scan splits only at Parquet row groups, so a small table written as one row group is
    read by one task.  With ``spread`` the rows of such a scan are dealt out, so the per-row
    cleaning that follows uses every core; a large table already scans in many tasks and is left
    alone.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return ensure_parallelism(df) if spread else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` out evenly when it has fewer partitions than the default parallelism.

    Rows are dealt by their number.  A round-robin repartition would first sort the whole rows of
    each partition in memory.  No partition count is given, so that Spark sizes the tasks that
    follow by their data.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        numbered = df.withColumn("_row_number", F.monotonically_increasing_id())
        return numbered.repartition("_row_number").drop("_row_number")
    return df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a layer written by one of the jobs."""
    return spark.read.parquet(path)
