"""Removal of passages that repeat across documents, found as runs of whole lines.

Each line starts one run that goes on to the line with its fiftieth word, and ends one that
reaches back as far.  Every shared passage of fifty words or more is covered by such runs, however
short its lines are and whatever stands around it.  Shorter passages are found in content-defined
chunks: a rolling hash over the hashes of neighbouring lines decides where chunks end, so the same
passage is cut alike wherever it stands.

Of a run or a chunk of several lines that repeats anywhere in the table, the first occurrence
(smallest id, then position) stays and the lines of the others are removed.  Repeats are found by
the MD5 digest of a run and removed where their bytes equal those of the first occurrence.  At least
one copy of every line is left.

Single short lines stay, blank chunks stay, and other text keeps its bytes.  Null texts stay
null.  Rows repeated with the same id and text are one document and are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.common import shielded, stored, table

#: A chunk ends after each line with probability 1 / CUT_EVERY.
CUT_EVERY = 2
#: A passage of so many words is removed wherever it repeats.
LONG_WORDS = 50
#: Bits that mark documents whose texts are needed; documents that share one only cost time.
MARKS = 1 << 26
#: For each line the text from its start to the end of the line with its last needed word; empty
#: where the line is blank or too few words follow.
RUNS = rf"(?md)^(?=([^\S\n]*+(?:\S++\s++){{{LONG_WORDS - 1}}}+\S++[^\n]*+|))"


def chunked(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_count``, its number of lines, and ``_chunks`` (``at``, the first line, and
    ``text``)."""
    lines = docs.withColumn("_lines", F.split("text", "\n", -1))
    marks = F.transform("_lines", lambda line: F.struct(
        F.xxhash64(line).alias("hash"),
        (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) >= LONG_WORDS - 1)
        .alias("long")))
    lines = lines.withColumns({"_marks": marks, "_count": F.size("_lines")})
    starts = F.expr(f"""filter(sequence(0, _count - 1), i -> i = 0
        or _marks[i].long or _marks[i - 1].long
        or pmod(xxhash64(_marks[i - 1].hash, _marks[i].hash), {CUT_EVERY}) = 0)""")
    lines = lines.withColumn("_starts", starts)
    chunks = F.expr("""transform(_starts, (s, k) -> named_struct('back', false, 'at', s, 'text',
        array_join(slice(_lines, s + 1, coalesce(get(_starts, k + 1), _count) - s), '\n')))""")
    return lines.withColumn("_chunks", chunks).drop("_lines", "_marks", "_starts")


def passages(docs: DataFrame) -> DataFrame:
    """(``_key``, ``doc_id``, ``digest``, ``start``, ``n``): the runs of ``n`` lines from line
    ``start`` on that are removed where they repeat.  ``_key`` is id and text hashed."""
    def runs(text, back: bool):
        found = F.regexp_extract_all(text, F.lit(RUNS), F.lit(1))
        return F.transform(found, lambda run, i: F.struct(
            F.lit(back).alias("back"), i.alias("at"), run.alias("text")))

    found = chunked(docs.select("doc_id", "text")).select(
        F.xxhash64("doc_id", "text").alias("_key"), "doc_id", "_count",
        # The outer form keeps Spark from repeating the work in a filter on the array's size.
        F.explode_outer(F.concat(
            F.filter("_chunks", lambda c: c["text"].contains("\n")), runs(F.col("text"), False),
            # Read backwards, the runs that end with each line are found in the same way.
            F.filter(runs(F.reverse("text"), True), lambda r: r["text"].contains("\n"))))
        .alias("run"))
    text = F.col("run.text")
    found = found.filter(F.trim(text) != "").withColumn(
        "n", F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)
    start = F.when(F.col("run.back"), F.col("_count") - F.col("run.at") - F.col("n")).otherwise(
        F.col("run.at"))
    return found.select("_key", "doc_id", F.unhex(F.md5(text)).alias("digest"),
                        start.alias("start"), "n")


def owners(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(``_key``, ``text``) of the rows of ``docs`` whose ``_key`` is in the one column of ``keys``.

    One bit per hashed key, ``MARKS`` in all, rules out most other texts before they are shuffled.
    """
    spot = F.pmod(F.col(keys.columns[0]), F.lit(MARKS)) + 1  # Spark's bitmaps count from 1
    bits = keys.select(spot.alias("at")).groupBy(
        F.bitmap_bucket_number("at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_bits"))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_key"), "text").withColumn(
        "_at", F.pmod("_key", F.lit(MARKS)) + 1)
    place = "bitmap_bit_position(_at)"
    marked = F.expr(f"""shiftright(cast(conv(hex(substring(
        _bits, cast({place} div 8 as int) + 1, 1)), 16, 10) as int), cast({place} % 8 as int)) % 2 = 1""")
    return keyed.withColumn("_bucket", F.bitmap_bucket_number("_at")).join(
        F.broadcast(bits), "_bucket").filter(marked).select("_key", "text").dropDuplicates(["_key"])


def repeats(docs: DataFrame) -> DataFrame:
    """(``_key``, ``_repeats``): what each document may lose.

    A repeat has ``runs`` (``start``, ``n``) that have the digests of runs in an earlier place, and
    ``lines``, the lines that stand there, the first of them against line ``start``.
    """
    found = stored(passages(docs), "passages")
    first = F.min(F.struct("doc_id", "_key", "start"))
    repeated = found.groupBy("digest").agg(
        first.alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    later = ~((F.col("first._key") == F.col("_key")) & (F.col("first.start") == F.col("start")))
    # Runs that are as far from their first occurrence are compared with one stretch of lines.
    runs = stored(found.join(repeated.drop("times"), "digest").filter(later).groupBy(
        "_key", F.col("first._key").alias("_first"),
        (F.col("first.start") - F.col("start")).alias("shift")).agg(
        F.collect_set(F.struct("start", "n")).alias("runs"), F.min("start").alias("start"),
        F.max(F.col("start") + F.col("n")).alias("end")), "repeats")
    firsts = owners(docs, runs.select("_first")).select(
        F.col("_key").alias("_first"), F.split("text", "\n", -1).alias("_lines"))
    there = F.slice("_lines", F.col("start") + F.col("shift") + 1, F.col("end") - F.col("start"))
    return runs.join(firsts, "_first").select(
        "_key", F.struct("start", "runs", there.alias("lines")).alias("repeat")).groupBy(
        "_key").agg(F.collect_list("repeat").alias("_repeats"))


#: The numbers of the lines in those runs whose bytes are the same in both places.
REMOVED = """array_distinct(flatten(transform(_repeats, r -> flatten(transform(
    filter(r.runs, x -> slice(_lines, x.start + 1, x.n) = slice(r.lines, x.start - r.start + 1, x.n)),
    x -> sequence(x.start, x.start + x.n - 1))))))"""


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, ``text`` without the repeated passages, and
    ``_removed_chunks``, how many stretches of lines were removed.  ``n_chars``, where present,
    follows the text."""
    marked = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(
        repeats(docs), "_key", "left").withColumn("_lines", F.split("text", "\n", -1))
    marked = marked.withColumn("_removed", F.expr(REMOVED)).withColumn(
        "_removed", F.when(F.size("_removed") > 0, F.col("_removed")))
    left = F.expr("""transform(array_except(sequence(0, size(_lines) - 1), _removed),
        i -> _lines[i])""")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    out = marked.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(
            F.col("_removed").isNull(), F.col("n_chars")).otherwise(changed))
    # A stretch starts with each removed line that doesn't follow another.
    stretches = F.size(F.expr("array_except(_removed, transform(_removed, i -> i + 1))"))
    removed = F.when(F.col("_removed").isNull(), 0).otherwise(stretches)
    return out.select(*docs.columns, removed.alias("_removed_chunks"))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    found = drop_repeated_passages(table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("_removed_chunks", "removed_chunks")


def keep_fresh_text(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, and without documents that lose all text by it."""
    fresh = (F.col("_removed_chunks") == 0) | (F.trim("text") != "")
    return shielded(docs, ("doc_id", "text", "n_chars"),
                    lambda rows: drop_repeated_passages(rows).filter(fresh))
