"""Folders of delimited files that differ in separator and column order."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.sources.delimited import normalised_name, separator_expr, split_fields

log = logging.getLogger(__name__)


def sniff_files(spark: SparkSession, folder: str) -> DataFrame:
    """(``path``, ``sep``, ``header``, ``columns``) for every file below ``folder`` that has a
    line: the separator that its first line has most of, its fields, and these as column names."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"),
        # A file may be read in several splits; within one, lines are numbered in order.
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
        .alias("place"))
    first = lines.groupBy("path").agg(F.min_by("value", "place").alias("line"))
    header = split_fields(F.col("line"), F.col("sep"))
    return first.withColumn("sep", separator_expr(F.col("line"))).select(
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path"), "sep",
        header.alias("header"), F.transform(header, normalised_name).alias("columns"))


def read_folder(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """The rows of all delimited files below ``folder`` as text under ``columns``.

    Every file is read by its own separator and header.  Quoted values may hold separators,
    doubled quotes, backslashes and line breaks.  Columns that a file lacks are null, others are
    left out, and of repeated names the first counts.  Files that read as a single column are
    logged and left out.
    """
    kinds = sniff_files(spark, folder).groupBy("sep", "header", "columns").agg(
        F.collect_list("path").alias("paths")).collect()  # file names, one row for each layout
    found = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    for kind in kinds:
        header, names = kind["header"], kind["columns"]
        if len(names) <= 1:
            log.warning("files that read as one column are left out: %s", kind["paths"])
            continue
        distinct = len({h.lower() for h in header}) == len(header) and all(header)
        fields = header if distinct else [f"_c{i}" for i in range(len(header))]
        schema = ", ".join(f"`{f.replace('`', '``')}` string" for f in fields)
        rows = spark.read.csv(kind["paths"], schema=schema, sep=kind["sep"], header=True,
                              multiLine=True, quote='"', escape='"').toDF(
            *[f"_{i}" for i in range(len(fields))])
        found = found.unionByName(rows.select(*[
            F.col(f"_{names.index(c)}").alias(c) if c in names else
            F.lit(None).cast("string").alias(c) for c in columns]))
    return found
