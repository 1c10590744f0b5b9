"""License scanning by diagonal voting.

Every pair of neighbouring words of a text is joined, by hash and then by its bytes, to the
places where known license phrases have it.  A copy of a phrase shows as many hits on one
diagonal (place in the text less place in the phrase).  Added or missing words move the rest of
a copy to a neighbouring diagonal, so diagonals close to each other are merged.  The span that they
cover is then verified: its share of the phrase counts each pair of the phrase once, and only
pairs that follow each other as in the phrase.  A phrase of the base list counts only where all its
pairs lie on one diagonal, that is where its words stand consecutively.

A null text has no words.  Ids may be null or repeated: each input row gives one output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.common import ascii_lower, local_table, table

#: What stands between words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that are reported wherever they stand in full.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl",
                "all rights reserved": "reserved"}
#: Opening words of public licenses and notices, matched approximately.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution": "cc-by",
}
#: Diagonals at most this far apart are one copy with words added or missing.
NEAR = 2
#: Least share of a notice's pairs that makes a label.
LEAST_SHARE = 0.7
END = ""


def phrase_pairs(spark: SparkSession, base: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(``phrase``, ``label``, ``is_base``, ``pairs``, ``pair``, ``at``): where phrases have each
    pair of words; and the mark that ends every text, as phrase -1."""
    rows = [(-1, "", False, 1, END, 0)]
    for n, (phrase, label) in enumerate([*base.items(), *notices.items()]):
        words = phrase.split()
        rows += [(n, label, n < len(base), len(words) - 1, " ".join(words[i:i + 2]), i)
                 for i in range(len(words) - 1)]
    names = ["phrase", "label", "is_base", "pairs", "pair", "at"]
    return local_table(spark, rows, names).withColumn("hash", F.xxhash64("pair"))


def joined(labels: Column) -> Column:
    """The distinct labels of a group, sorted, with commas between."""
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def scan(docs: DataFrame, base: dict[str, str] = BASE_PHRASES,
         notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): number of words, places of base phrases, their
    labels, all labels, and the largest share of a phrase that was found."""
    words = F.filter(F.split(ascii_lower(F.coalesce("text", F.lit(""))), BETWEEN),
                     lambda w: w != "")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        words.alias("words")).withColumn("count", F.size("words"))
    pairs = F.expr("""concat(transform(slice(words, 1, greatest(count - 1, 0)),
        (w, i) -> concat(w, ' ', words[i + 1])), array(''), if(count > 0, array(''), array()))""")
    places = texts.select("row", "doc_id", F.posexplode_outer(pairs).alias("place", "pair"))
    known = phrase_pairs(docs.sparkSession, base, notices)
    hits = (places.withColumn("hash", F.xxhash64("pair"))
            .join(F.broadcast(known), ["hash", "pair"]))
    of_copy = ["row", "doc_id", "phrase", "label", "is_base", "pairs"]
    # A diagonal has each pair of the phrase at most once.
    diagonals = hits.groupBy(*of_copy, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_list("at").alias("ats"))
    of_phrase = Window.partitionBy("row", "phrase").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(of_phrase) > NEAR
    bands = diagonals.withColumn("band", F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(
        of_phrase))
    votes = F.size("ats")
    exact = F.when(F.col("is_base") & (votes == F.col("pairs")) & (F.col("at") == 0),
                   F.col("diagonal"))
    found = bands.withColumn("at", F.explode("ats")).groupBy(*of_copy, "band", "at").agg(
        F.min(F.col("diagonal") + F.col("at")).alias("place"), F.max(votes).alias("votes"),
        F.count(exact).alias("exact"), F.min(exact).alias("first"), F.max(exact).alias("final"),
        F.max("diagonal").alias("end"))
    bands = found.groupBy(*of_copy, "band").agg(
        F.array_sort(F.collect_list(F.struct("at", "place"))).alias("span"),
        F.max("votes").alias("votes"), F.sum("exact").alias("exact"),
        F.min("first").alias("first"), F.max("final").alias("final"), F.max("end").alias("end"))
    in_order = F.size(F.expr("filter(span, (x, i) -> i = 0 or x.place > span[i - 1].place)"))
    bands = bands.withColumn("share", F.greatest("votes", in_order) / F.col("pairs"))
    base_label = F.when(F.col("exact") > 0, F.col("label"))
    close = (F.col("phrase") >= 0) & ~F.col("is_base") & (F.col("share") >= LEAST_SHARE)
    return bands.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("phrase") < 0, F.col("end"))).cast("long").alias("n_words"),
        F.sum("exact").cast("long").alias("n_base"),
        F.min("first").cast("long").alias("first_word"),
        F.max("final").cast("long").alias("last_word"),
        joined(base_label).alias("base_labels"),
        joined(F.when(close, F.col("label")).otherwise(base_label)).alias("labels"),
        F.coalesce(F.max(F.when((F.col("exact") > 0) | (F.col("phrase") >= 0)
                                & ~F.col("is_base"), F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans every whole text of ``documents``."""
    return scan(table(spark, tables_dir, "documents"))
