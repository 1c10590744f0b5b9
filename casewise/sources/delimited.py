"""Delimited text: files on storage, and delivered files held as one row per text line.

Delivered files do not declare their delimiter.  The header decides it: whichever of
semicolon, comma, pipe and tab occurs most often, ties going in that order.  Quoted fields may
hold the delimiter, and every value stays text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.text import WHITESPACE, lit_sql

# Candidate delimiters in tie-break order.
SEPARATORS = (";", ",", "|", "\t")


def read_delimited(spark: SparkSession, path: str, sep: str = ";", infer: bool = False,
                   header: bool = True) -> DataFrame:
    """Read delimited text with a header; all columns text unless ``infer`` is set."""
    return spark.read.csv(path, header=header, sep=sep, inferSchema=infer)


def choose_separator(header: str) -> str:
    """The most frequent candidate delimiter in ``header`` (ties in candidate order)."""
    counts = [header.count(s) for s in SEPARATORS]
    return SEPARATORS[counts.index(max(counts))]


def read_sniffed(spark: SparkSession, path: str) -> DataFrame:
    """Read a delimited file whose delimiter is taken from its first line.

    Only the first line reaches the driver.  A file that reads as a single column fails.
    """
    first = spark.read.text(path).first()
    if first is None:
        raise ValueError(f"{path}: empty file")
    sep = choose_separator(first[0])
    df = read_delimited(spark, path, sep)
    if len(df.columns) <= 1:
        raise ValueError(f"{path}: the file reads as one column; delimiter not recognised")
    return df


def separator_expr(line: Column) -> Column:
    """Per-row delimiter choice over a header column (most frequent, ties in order)."""
    counts = [F.length(line) - F.length(F.replace(line, F.lit(s), F.lit(""))) for s in SEPARATORS]
    best = F.greatest(*counts)
    expr = None
    for s, c in zip(SEPARATORS, counts):
        expr = F.when(c == best, F.lit(s)) if expr is None else expr.when(c == best, F.lit(s))
    return expr


def split_fields(line: Column, sep: Column) -> Column:
    """The fields of ``line``, split on the per-row ``sep``: an array, empty fields included.

    A field in double quotes may hold ``sep``, and doubled quotes stand for one; a quote that is
    never closed runs to the end of the line.
    """
    quoted, plain = F.lit(']("(?:[^"]++|"")*+"?[^'), F.lit("]*|[^")
    pattern = F.concat(F.lit("["), sep, quoted, sep, plain, sep, F.lit("]*)"))
    # With a separator before the first field, every field starts with one.
    fields = F.regexp_extract_all(F.concat(sep, line), pattern, F.lit(1))
    return F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"')))
        .otherwise(f))


def normalised_name(field: Column) -> Column:
    """Strip, lower-case and turn inner spaces into '_'."""
    return F.replace(F.lower(F.trim(field, F.lit(WHITESPACE))), F.lit(" "), F.lit("_"))


def sniff_batches(lines: DataFrame, batch_col: str = "batch_id", line_no_col: str = "line_no",
                  line_col: str = "line") -> DataFrame:
    """One row per delivered file: delimiter, normalised header columns, readability and
    the count of non-empty data lines.

    The header is the line with the smallest line number, found by one aggregation.
    """
    per_file = lines.groupBy(batch_col).agg(
        F.min_by(F.col(line_col), F.col(line_no_col)).alias("header"),
        F.min(line_no_col).alias("header_line_no"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col(line_col) != "").alias("_non_empty"),
    )
    per_file = per_file.withColumn("sep", separator_expr(F.col("header"))).withColumn(
        "columns", F.transform(split_fields(F.col("header"), F.col("sep")), normalised_name))
    columns = F.col("columns")
    header_empty = (F.col("header") != "").cast("int")
    return per_file.select(
        batch_col, "sep",
        F.size(columns).cast("int").alias("n_columns"),
        "columns",
        (F.size(columns) > 1).alias("readable"),
        (F.col("_non_empty") - header_empty).cast("bigint").alias("data_lines"),
    )


def parse_batches(lines: DataFrame, sniffed: DataFrame, out_columns: Sequence[str],
                  batch_col: str = "batch_id", line_no_col: str = "line_no",
                  line_col: str = "line") -> DataFrame:
    """Parse the data lines of readable files into rows with ``out_columns`` (text), plus the
    file id and line number.

    Field i belongs to the file's i-th header column; a short line gets nulls, extra fields
    are dropped and an empty field is null.  Each file's header is joined to its lines on the
    file id (one small row per file).
    """
    readable = sniffed.filter("readable").select(batch_col, "sep", "columns")
    header_no = lines.groupBy(batch_col).agg(F.min(line_no_col).alias("_header_no"))
    data = (lines.join(header_no, batch_col)
            .filter((F.col(line_no_col) > F.col("_header_no")) & (F.col(line_col) != ""))
            .join(readable, batch_col))
    parsed = data.select(batch_col, line_no_col, "columns",
                         split_fields(F.col(line_col), F.col("sep")).alias("_fields"))
    values = {}
    for name in out_columns:
        pos = F.array_position(F.col("columns"), F.lit(name))
        values[name] = F.when(pos > 0, F.nullif(
            F.try_element_at(F.col("_fields"), pos.cast("int")), F.lit("")))
    return parsed.select(*[v.alias(k) for k, v in values.items()],
                         F.col(batch_col).cast("bigint").alias(batch_col),
                         F.col(line_no_col).cast("int").alias(line_no_col))


__all__ = ["SEPARATORS", "choose_separator", "lit_sql", "parse_batches", "read_delimited",
           "read_sniffed", "sniff_batches"]
