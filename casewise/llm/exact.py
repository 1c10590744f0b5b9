"""Exact de-duplication through an extendible-hash index kept on shared files.

The index maps each distinct text to the document that stays.  A directory of hash prefixes
doubles until no bucket holds more than its capacity of distinct texts; splits are local, so
only overfull buckets use longer prefixes.  Copies are merged before anything is shuffled by
text, so one text with very many copies is one index entry.  Texts that share a hash form a
chain; they are told apart by comparing their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.common import ascii_lower, stored, table

#: Longest hash prefix of the directory: it has at most 2 ** MAX_DEPTH slots.
MAX_DEPTH = 16


def slot_of(hashed: Column) -> Column:
    """The first ``MAX_DEPTH`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(hashed, 64 - MAX_DEPTH).cast("int")


def directory(entries: DataFrame, capacity: int) -> DataFrame:
    """(``slot``, ``bucket``) for every slot in use: the shortest prefix, at most ``MAX_DEPTH``
    bits, under which at most ``capacity`` entries lie."""
    slots = entries.groupBy(slot_of(F.col("hash")).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"))
    levels = slots.select("slot", "n", F.explode(
        F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    prefix = F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)")
    levels = levels.withColumn("prefix", prefix)
    sizes = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("size"))
    fits = (F.col("size") <= capacity) | (F.col("depth") == MAX_DEPTH)
    return (levels.join(sizes.filter(fits), ["depth", "prefix"]).groupBy("slot")
            .agg(F.min(F.struct("depth", "prefix")).alias("bucket")))


def build_index(docs: DataFrame, text: Column, capacity: int = 50_000) -> DataFrame:
    """The stored index of ``docs``: one row per distinct ``text`` with ``hash``, ``digest``,
    ``keep_id`` (largest id), ``group_size`` and its ``bucket``."""
    texts = docs.select("doc_id", text.alias("text"))
    chains = (texts.groupBy(F.xxhash64("text").alias("hash"), "text")  # compares the bytes
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"))
    entries = stored(chains, "exact-entries")
    slots = directory(entries, capacity)
    placed = entries.join(F.broadcast(slots), slot_of(F.col("hash")) == F.col("slot"))
    return stored(placed.drop("slot").repartition("bucket").sortWithinPartitions(
        "bucket", "hash", "digest"), "exact-index")


def mark_copies(docs: DataFrame, text: Column, capacity: int = 50_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of ``text``.

    Rows repeated with the same id and text are one document: all are marked alike.  An id
    that is null is smaller than any other and stays only where no other row has the text.
    """
    index = build_index(docs, text, capacity)
    asked = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    found = asked.join(index.withColumnRenamed("digest", "text_sha256"), ["hash", "text_sha256"])
    return found.select("doc_id", "keep_id", F.col("group_size").cast("long"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups ``documents`` whose texts are equal but for the case of A-Z."""
    docs = table(spark, tables_dir, "documents")
    return mark_copies(docs, ascii_lower(F.coalesce("text", F.lit(""))))
