"""Helpers shared by the corpus operators: table access, shared folders, ASCII lower case."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.session import shared_root, table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, below the shared checkpoint folder."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back, so that later steps
    neither repeat the work nor depend on one executor."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shielded(docs: DataFrame, used: Collection[str],
             step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``docs``, with the columns of ``docs``.  Those not ``used`` are packed into
    one meanwhile, so that their names can't clash with columns that the step adds."""
    others = [c for c in docs.columns if c not in used]
    if not others:
        return step(docs).select(*docs.columns)
    packed = F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")
    found = step(docs.select(*[c for c in docs.columns if c in used], packed))
    return found.select(*[F.col(f"_others.`{c}`").alias(c) if c in others else F.col(c)
                          for c in docs.columns])


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; the quick built-in serves all-ASCII texts."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def local_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small constant table built from literals inside the plan."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def list_column(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).ravel()))
