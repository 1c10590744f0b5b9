"""Writers for lake layers, reports and run metadata, and catalog registration."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Replace the layer at ``path`` with ``df`` and return the written data read back.

    Writes run in parallel, one file per task; ``files`` asks for a fixed file count.
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str] | tuple[str, ...],
                      max_files: int | None = None) -> DataFrame:
    """Replace ``path`` with ``df`` laid out as one folder per value of ``by``.

    Rows are shuffled on the partition columns first so that each folder gets few files; a
    value with very many rows, such as null, is split over several tasks;
    with ``max_files`` each value is spread over at most that many files by a salt.
    """
    from pyspark.sql import functions as F

    cols = list(by)
    if max_files and max_files > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(max_files))
        out = df.repartition(*[F.col(c) for c in cols], salt)
    else:
        out = df.hint("rebalance", *cols)
    out.write.mode("overwrite").partitionBy(*cols).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> DataFrame:
    """Export a small report as CSV with a header (one file)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.option("header", True).csv(path)


def write_run_metadata(spark: SparkSession, record: dict, path: str) -> DataFrame:
    """Write one run-metadata record as JSON and return it read back."""
    rdd = spark.sparkContext.parallelize([json.dumps(record)], 1)
    spark.read.json(rdd).write.mode("overwrite").json(path)
    return spark.read.json(path)


def register_external_table(spark: SparkSession, name: str, path: str,
                            comments: dict[str, str] | None = None,
                            partitioned: bool = False) -> bool:
    """Declare ``name`` over the Parquet at ``path`` unless it already exists.

    The schema is taken from the written files.  A table that exists is refreshed, as its files
    may have been replaced.  Returns True when the table was created.
    """
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        return False
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    for column, text in (comments or {}).items():
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT {json.dumps(text)}")
    return True
