"""Mixing sources to target weights by iterative proportional fitting.

Documents are totalled into cells of source, language and topic.  The cells' token weights are
raked: scaled in turn so that the totals by source, by language and by topic meet their
targets, until all three hold.  Each document is then sampled with the probability that its
cell's weight calls for.  Where a cell has too few tokens for its target, all its documents
stay and ``weight`` says how often each has to count; the sampled table repeats them so often.

Null sources or languages form values of their own.  A table without tokens keeps every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.common import shielded, stored, table

DIMENSIONS = ("source", "lang", "topic")
#: Targets are the present shares to this power: below 1, small values gain.
EVENNESS = 0.7
#: Tokens to keep, as a share of all.
KEEP = 0.5
SWEEPS = 6


def topic_of(text: Column) -> Column:
    """A coarse topic by what a text mentions."""
    low = F.lower(text)
    return (F.when(low.contains("license") | low.contains("rights reserved"), "legal")
            .when(low.contains("http") | low.contains("@"), "contact").otherwise("prose"))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_source``, ``_lang``, ``_topic``, ``_tokens`` and the hashed ``_cell``."""
    words = F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    none = F.lit("(none)")
    return docs.withColumns({
        "_source": F.coalesce("source", none), "_lang": F.coalesce("lang", none),
        "_topic": topic_of(F.coalesce("text", F.lit(""))),
        "_tokens": F.coalesce(words, F.lit(0)).cast("double"),
    }).withColumn("_cell", F.xxhash64("_source", "_lang", "_topic"))


def rake(cells: DataFrame, evenness: float = EVENNESS, sweeps: int = SWEEPS) -> DataFrame:
    """``cells`` (``_source``, ``_lang``, ``_topic``, ``_tokens``) with ``_share``, their fitted
    share of all tokens."""
    everything = Window.partitionBy(F.lit(0))
    fitted = cells.withColumn("_share", F.col("_tokens"))
    for name in DIMENSIONS:
        by = Window.partitionBy(f"_{name}")
        total = F.sum("_tokens").over(by)
        fitted = fitted.withColumn(f"_want_{name}", F.pow(total, F.lit(evenness)))
        # Each value's target counts once, however many cells have the value.
        once = F.col(f"_want_{name}") * F.try_divide(F.col("_tokens"), total)
        fitted = fitted.withColumn(f"_want_{name}", F.coalesce(F.try_divide(
            F.col(f"_want_{name}"), F.sum(once).over(everything)), F.lit(0.0)))
    fitted = stored(fitted, "mixing-cells")
    for sweep in range(sweeps):
        for name in DIMENSIONS:
            total = F.sum("_share").over(Window.partitionBy(f"_{name}"))
            fitted = fitted.withColumn("_share", F.coalesce(
                F.try_divide(F.col("_share") * F.col(f"_want_{name}"), total), F.lit(0.0)))
        if sweep % 2:
            fitted = stored(fitted, "mixing-cells")
    return fitted


def mix(docs: DataFrame, keep: float = KEEP, evenness: float = EVENNESS, seed: int = 42,
        sweeps: int = SWEEPS) -> DataFrame:
    """``docs`` with ``_topic``, ``_tokens``, ``_probability``, ``_weight``, ``_kept`` and
    ``_copies``, how often the row is in the sample.

    The draw depends on id, text and ``seed`` only, so repeated rows share their fate.
    """
    rows = measured(docs)
    cells = rows.groupBy("_cell", "_source", "_lang", "_topic").agg(
        F.sum("_tokens").alias("_tokens"))
    fitted = rake(cells, evenness, sweeps)
    wanted = keep * F.sum("_tokens").over(Window.partitionBy(F.lit(0))) * F.col("_share")
    fitted = stored(fitted.select("_cell", F.coalesce(
        F.try_divide(wanted, F.col("_tokens")), F.lit(1.0)).alias("_rate")), "mixing-rates")
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    whole = F.floor("_rate")
    return (rows.join(fitted, "_cell").withColumns({
        "_probability": F.least("_rate", F.lit(1.0)),
        "_weight": F.greatest("_rate", F.lit(1.0)),
        "_copies": (whole + (draw < F.col("_rate") - whole).cast("long")).cast("int")})
        .withColumn("_kept", draw < F.col("_probability"))
        .select(*docs.columns, "_topic", "_tokens", "_probability", "_weight", "_kept",
                "_copies"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probability of being sampled and whether it is."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    return mix(docs).select(
        "doc_id", "source", "lang", F.col("_topic").alias("topic"),
        F.col("_tokens").cast("long").alias("n_tokens"), F.col("_probability").alias(
            "probability"), F.col("_weight").alias("weight"), F.col("_kept").alias("kept"))


def keep_sampled(docs: DataFrame) -> DataFrame:
    """The sampled rows of ``docs``, repeated where their cell has too few tokens."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("_copies")))
    return shielded(docs, ("doc_id", "source", "lang", "text"),
                    lambda rows: mix(rows).withColumn("_copy", copies))
