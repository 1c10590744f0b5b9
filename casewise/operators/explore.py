"""Exploratory statistics: value counts, histograms, describe, box plots, cross-tabs and
correlations, as tables rather than charts.

Exact quantiles use Spark's ``percentile`` aggregate, which keeps a count per distinct value
(partial aggregation merges them), so its memory follows the number of distinct values, which
is small for ages and years.  Global statistics are computed as one aggregate row and applied
as literals; per-group statistics are joined back on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.functions.numeric import round_half_even, safe_ratio
from casewise.functions.text import flag_yes


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and share of each non-null value of each column (values as text)."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("cell")).select("cell.*").filter(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "n", (F.col("n") / total).alias("share"))


def top_values(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent values of ``col``, ties by value ascending."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col(col).asc()).limit(n))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of ``col``."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col)


def histogram(df: DataFrame, col: str, bins: int = 25) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins included, with the median.

    The range and median are one aggregate row; the bin counts are a second aggregation keyed
    by bin number, left-joined from the fixed list of bins.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                     F.median("x").alias("med")).first()
    lo, hi, med = stats["lo"], stats["hi"], stats["med"]
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    bin_expr = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    counts = vals.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.lit(med).cast("double").alias("median_age"),
    ).orderBy("bin")


def describe_numeric(df: DataFrame, cols: Sequence[str], digits: int = 2) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
        for c in cols])).alias("cell")).select("cell.*")
    agg = cells.groupBy("column_name").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.percentile("x", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("x").alias("max"),
    )

    def r(c: Column) -> Column:
        return round_half_even(c, digits)

    return agg.select(
        "column_name", F.col("count").cast("bigint"), r(F.col("mean")).alias("mean"),
        r(F.col("std")).alias("std"), r(F.col("min")).alias("min"),
        r(F.col("_q")[0]).alias("p25"), r(F.col("_q")[1]).alias("p50"),
        r(F.col("_q")[2]).alias("p75"), r(F.col("max")).alias("max"),
    )


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles per group, whiskers at the last values within 1.5 IQR, and outlier counts.

    ``by`` is a coded column: its few values are broadcast to the rows.
    """
    quart = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(col, [0.25, 0.5, 0.75]).alias("_q"),
    ).select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = df.select(by, col).join(F.broadcast(quart.select(by, "q1", "q3", "iqr")), by)
    x = F.col(col)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
        F.max(F.when(x <= hi_fence, x)).alias("whisker_high"),
    )
    outliers = joined.join(F.broadcast(whiskers), by).groupBy(by).agg(
        F.count_if((x < F.col("whisker_low")) | (x > F.col("whisker_high"))).alias("n_outliers"))
    return (quart.join(whiskers, by).join(outliers, by)
            .select(by, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low",
                    "whisker_high", F.col("n_outliers").cast("bigint")))


def cap_outliers(df: DataFrame, col: str, key_cols: Sequence[str] = ("id",)) -> DataFrame:
    """Cap ``col`` at the box-plot fences computed over all rows; flag the rows outside."""
    q = df.agg(F.percentile(col, [0.25, 0.75]).alias("q")).first()["q"]
    if q is None:
        lo = hi = None
    else:
        iqr = q[1] - q[0]
        lo, hi = q[0] - 1.5 * iqr, q[1] + 1.5 * iqr
    x = F.col(col)
    capped = F.least(F.greatest(x, F.lit(lo)), F.lit(hi)) if lo is not None else x
    return df.select(*key_cols, col, F.when(x.isNotNull(), capped).alias(f"{col}_capped"),
                     F.when(x.isNotNull(), (x < F.lit(lo)) | (x > F.lit(hi)))
                     .alias("is_outlier"))


def age_band(c: Column, edges: Sequence[float] = P.AGE_EDGES,
             labels: Sequence[str] = P.AGE_LABELS, include_lowest: bool = False,
             open_ends: bool = False) -> Column:
    """Right-closed band label for ``c``; outside the edges null (or open-ended on request)."""
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond_lo = (c >= lo) if (include_lowest and i == 0) else (c > lo)
        if open_ends and i == 0:
            cond_lo = F.lit(True)
        cond_hi = F.lit(True) if (open_ends and i == len(labels) - 1) else (c <= hi)
        cond = c.isNotNull() & cond_lo & cond_hi
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def crosstab_share(df: DataFrame, row_cols: Sequence[str], col: str) -> DataFrame:
    """Counts per (row_cols, col) with the percent within each row_cols combination."""
    counts = df.groupBy(*row_cols, col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*row_cols))
    return counts.select(*row_cols, col, "n", (F.col("n") * F.lit(100.0) / total).alias("pct"))


def flag_indicators(flags: Sequence[str], yes: str = "1") -> dict[str, Column]:
    """One 0/1 indicator per flag: 1 when the stripped text is exactly ``yes``."""
    return {c: flag_yes(c, yes) for c in flags}


def pairwise_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair (alphabetical), null for a constant variable.

    All pairs are computed in one aggregation pass; the result is unpivoted to one row per pair.
    """
    names = sorted(variables)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = [F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_c{i}")
            for i, (a, b) in enumerate(pairs)]
    agg = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                     F.when(~F.isnan(F.col(f"_c{i}")), F.col(f"_c{i}")).alias("corr"))
            for i, (a, b) in enumerate(pairs)]
    return agg.select(F.inline(F.array(*rows)))


def mode_by_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Most frequent value per group (ties to the smallest), with group size and share."""
    counts = df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(group_col).agg(
        F.sum("n").alias("n_level"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col(value_col).alias("v"))).alias("_best"),
    )
    return best.select(
        group_col, F.col("_best.v").alias(value_col), F.col("n_level").cast("bigint"),
        (-F.col("_best.neg")).cast("bigint").alias("n_method"),
        (-F.col("_best.neg") / F.col("n_level")).alias("share"))
