"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is written as Parquet and
read back as the next stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.llm import bpe, jaccard, language, lines, mixing
from casewise.llm.common import stored, table

#: Pieces of text that are encoded together: few, as earlier stages leave executors less memory.
BLOCK_PIECES = 1_000_000


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that is recognised."""
    return language.keep_identified(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame,
                              tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return lines.keep_fresh_text(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target weights."""
    return mixing.keep_sampled(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, bpe.default_ranks(), block_pieces=BLOCK_PIECES)


STAGES = [
    ("identify language", identified),
    ("drop repeated passages", without_repeated_passages),
    ("drop near copies", without_near_copies),
    ("mix sources", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
