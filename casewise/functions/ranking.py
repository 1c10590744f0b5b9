"""Exact running sums and order statistics without a single-task window.

A window ordered over a whole group puts that group on one task, and a model's or a class's
rows are a large share of a table.  Here rows are first reduced to one row per distinct
order value, cut into order-preserving buckets at approximate quantiles of the order key,
and totalled per bucket.  The bucket totals form a small table whose prefix sums give each
bucket's offset; within a bucket an ordinary window finishes the running sum.  Every step is
exact: the quantiles only decide where the buckets are cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_buckets(df: DataFrame, order_col: str, buckets: int = 256) -> DataFrame:
    """Add ``_bucket``: a non-decreasing function of ``order_col`` with roughly equal counts."""
    probs = [i / buckets for i in range(1, buckets)]
    key = "_order_key"
    keyed = df.withColumn(key, F.col(order_col).cast("double"))
    splits = sorted({s for s in keyed.approxQuantile(key, probs, 1.0 / (4 * buckets))
                     if s is not None and not math.isnan(s)})
    edges = [-math.inf, *splits, math.inf]
    bucketizer = Bucketizer(splits=edges, inputCol=key, outputCol="_bucket",
                            handleInvalid="keep")
    return bucketizer.transform(keyed).drop(key)


def running_sums(df: DataFrame, group_cols: Sequence[str], order_col: str,
                 value_cols: Sequence[str], descending: bool = False,
                 buckets: int = 256) -> DataFrame:
    """For rows unique per (group, order value), add ``<v>_through``: the sum of ``v`` over the
    group's rows at or before this row in the order (ascending unless ``descending``)."""
    group = list(group_cols)
    bucketed = order_buckets(df, order_col, buckets)
    totals = bucketed.groupBy(*group, "_bucket").agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = (Window.partitionBy(*group).orderBy(border)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group, "_bucket", *[
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
        for v in value_cols])
    joined = bucketed.join(offsets, [*group, "_bucket"])
    oorder = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = (Window.partitionBy(*group, "_bucket").orderBy(oorder)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumns({
        f"{v}_through": F.col(f"_off_{v}") + F.sum(v).over(within) for v in value_cols})
    return out.drop("_bucket", *[f"_off_{v}" for v in value_cols])


def kth_by_order(df: DataFrame, group_cols: Sequence[str], order_col: str,
                 target: DataFrame, target_col: str) -> DataFrame:
    """Per group, the distinct ``order_col`` value holding 0-based position ``target_col``
    (from ``target``, one row per group) and the count of rows strictly before that value.

    Returns (group..., ``order_col``, ``_before``).
    """
    group = list(group_cols)
    counts = df.groupBy(*group, order_col).agg(F.count(F.lit(1)).alias("_n"))
    sums = running_sums(counts, group, order_col, ["_n"])
    hit = sums.join(target.select(*group, target_col), group)
    hit = hit.filter((F.col("_n_through") - F.col("_n") <= F.col(target_col))
                     & (F.col(target_col) < F.col("_n_through")))
    return hit.select(*group, order_col, (F.col("_n_through") - F.col("_n")).alias("_before"))
