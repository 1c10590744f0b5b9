"""How far the values of recent rows differ from those of the months before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A month is compared with so many months before it.
MONTHS_BEFORE = 12


def monthly_drift(rows: DataFrame, month: str, features: Sequence[str],
                  months_before: int = MONTHS_BEFORE) -> DataFrame:
    """Per month with rows and feature: ``n`` and ``n_before``, the rows of the month and of the
    months before; ``drift``, half the sum of the differences between the values' shares; and
    ``unseen``, the share of rows whose value is absent before.

    Null is a value.  Rows are counted per value and month at once, so later steps hold at most one
    row for each of these.  As shares add up to 1 on both sides, the values whose share has
    grown make up half of all differences; only values of the month itself are needed.  Shares
    are compared as whole numbers over a common denominator, so equal ones differ by exactly 0.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                       for f in features])
    number = (F.year(month) * 12 + F.month(month)).alias("at")
    counts = rows.select(F.col(month).alias("month"), number, F.inline(values)).groupBy(
        "feature", "value", "month", "at").agg(F.count(F.lit(1)).alias("n"))

    def before(*keys: str):
        span = Window.partitionBy(*keys).orderBy("at").rangeBetween(-months_before, -1)
        return F.coalesce(F.sum("n").over(span), F.lit(0)).cast("decimal(18,0)")

    totals = counts.groupBy("feature", "month", "at").agg(F.sum("n").alias("n")).select(
        "feature", "month", F.col("n").alias("all"), before("feature").alias("all_before"))
    now = F.col("n").cast("decimal(18,0)") * F.col("all_before")
    past = F.col("n_before") * F.col("all").cast("decimal(18,0)")
    both = F.col("n").cast("double") * F.col("all_before").cast("double")
    return (counts.withColumn("n_before", before("feature", "value"))
            .join(totals, ["feature", "month"])
            .groupBy("month", "feature", F.col("all").alias("n"), "all_before").agg(
                F.sum(F.greatest(now - past, F.lit(0))).cast("double").alias("grown"),
                F.sum(F.when(F.col("n_before") == 0, now).otherwise(0)).cast("double").alias("new"))
            .select("month", "feature", "n", F.col("all_before").cast("bigint").alias("n_before"),
                    F.try_divide("grown", both).alias("drift"),
                    F.try_divide("new", both).alias("unseen")))
