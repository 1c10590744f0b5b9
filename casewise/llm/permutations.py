"""Near-duplicate vectors through an index of pivot permutations.

Every vector is described by its nearest reference points (pivots).  Similar vectors have most
of them in common, others hardly any.  The inverted lists of the index belong to sets of three
pivots, so the vectors that meet in a list are those whose shared-pivot count is at least three;
the cosine of each such pair is then worked out.  Pivots are a bounded sample, but every vector
is indexed, every list is compared in full, and long lists are dealt over many tasks in blocks.

Links are exact where found.  Pairs whose cosine just reaches 0.95 share three of eight pivots in
99 of 100 cases among a thousand pivots and in 93 among the most there can be; closer pairs do so
practically always.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.common import list_column, stored, table
from casewise.llm.components import components
from casewise.llm.pivots import matrix

#: Reference points at most; below that their number grows with the root of the vectors.
MOST_PIVOTS = 16384
#: Reference points that are more alike than this would split groups of near copies.
PIVOT_COSINE = 0.8
NEAREST = 8
SHARED = 3
#: Vectors compared with all pivots in one step.
SLICE = 512
#: Vectors of a long list that travel together.
BLOCK = 1024
#: Rows compared with the rest of their list in one step.
STEP = 128
#: Rows in one task, on average.
TASK_ROWS = 20_000


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length 1; zeros stay."""
    rows = matrix(column, width)
    largest = np.abs(rows).max(1, initial=0)[:, None]
    rows = rows / np.where(largest > 0, largest, 1)  # squares of huge components stay finite
    length = np.sqrt((rows ** 2).sum(1))[:, None]
    return rows / np.where(length > 0, length, 1)


def choose_pivots(distinct: DataFrame, rows: int, width: int) -> np.ndarray:
    """Reference points of a bounded sample by hash, no two of them alike."""
    wanted = min(MOST_PIVOTS, math.ceil(4 * math.sqrt(rows)))
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(wanted).toArrow()
    points = unit_rows(sample["vector"], width)
    kept: list[int] = []
    for i, point in enumerate(points):
        if not kept or (points[kept] @ point).max() < PIVOT_COSINE:
            kept.append(i)
    return points[kept]


def list_keys(near: np.ndarray) -> np.ndarray:
    """One number for each row of ascending pivot numbers."""
    key = np.zeros(near.shape[:-1], np.int64)
    for place in range(near.shape[-1]):
        key = key * MOST_PIVOTS + near[..., place]
    return key


def build_index(distinct: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """``distinct`` with unit vectors, their nearest pivots in ascending order (``near``) and
    the inverted lists that they belong to (``lists``)."""
    size = min(NEAREST, len(pivots))
    sets = list(itertools.combinations(range(size), min(SHARED, size)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit_rows(batch.column("vector"), width)
            near = np.concatenate([
                np.argpartition(-(points[at:at + SLICE] @ pivots.T), size - 1, axis=1)[:, :size]
                for at in range(0, len(points), SLICE)] or [np.empty((0, size), np.int64)])
            near.sort(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("at"), batch.column("first"), batch.column("copies"),
                 list_column(points), list_column(near.astype(np.int32)),
                 list_column(list_keys(near[:, sets]))],
                names=["at", "first", "copies", "unit", "near", "lists"])

    return stored(distinct.select("at", "first", "copies", "vector").mapInArrow(
        describe, "at long, first long, copies long, unit array<double>, near array<int>, "
                  "lists array<long>"), "permutation-index")


def lowest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points the lowest one that the links a-b lead to."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def first_shared(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The list of the first ``count`` pivots that rows of ``a`` and ``b`` have in common."""
    apart = ~(a[:, :, None] == b[:, None, :]).any(2)
    return list_keys(np.take_along_axis(a, np.argsort(apart, axis=1, kind="stable")[:, :count], 1))


def link(least: float, width: int, size: int):
    """Compares the vectors of whole lists, or of two blocks of one list."""
    count = min(SHARED, size)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("list", "ascending"), ("low", "ascending"), ("high", "ascending")])
        key, low, high, part = (rows[c].to_numpy() for c in ("list", "low", "high", "part"))
        units = matrix(rows["unit"], width)
        near = matrix(rows["near"], size).astype(np.int64)
        copies = rows["copies"].to_numpy()
        edge = np.flatnonzero((np.diff(key) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0))
        spot = np.zeros(len(key), np.int64)
        spot[edge + 1] = 1
        spot = np.cumsum(spot)
        ends = np.searchsorted(spot, spot, side="right")
        links, stars = np.zeros(len(key), np.int64), [np.empty((2, 0), np.int64)]
        for at in range(0, len(key), STEP):
            to = min(at + STEP, len(key))
            mine, others = np.arange(at, to), np.arange(at, ends[to - 1])
            a, b = np.nonzero((units[mine] @ units[others].T >= least)
                              & (spot[mine][:, None] == spot[others])
                              & (mine[:, None] < others))
            a, b = mine[a], others[b]
            # Two blocks meet for the pairs between them; pairs within one have their own turn.
            # A pair that meets in several lists counts in the first of them.
            fresh = (low[a] == high[a]) | (part[a] != part[b])
            a, b = a[fresh], b[fresh]
            fresh = first_shared(near[a], near[b], count) == key[a]
            a, b = a[fresh], b[fresh]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            label = lowest(len(others), a - at, b - at)
            moved = np.flatnonzero(label != np.arange(len(label)))
            stars.append(np.stack([moved + at, label[moved] + at]))
        label = lowest(len(key), *np.concatenate(stars, axis=1))
        linked = np.flatnonzero(links)
        first = rows["first"].to_numpy()
        return pa.table({"at": rows["at"].to_numpy()[linked], "links": links[linked],
                         "a": first[linked], "b": first[label[linked]]})

    return compare


def find_links(index: DataFrame, least: float, width: int, size: int) -> DataFrame:
    """(``at``, ``links``, ``a``, ``b``): how many vectors each one links with in a task, and an
    edge that connects its id with theirs."""
    entries = index.select("at", F.explode("lists").alias("list"))
    sizes = stored(entries.groupBy("list").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"),
                   "permutation-lists")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = sizes.agg(F.sum(F.col("n") * blocks)).first()[0] or 0
    tasks = math.ceil(rows / TASK_ROWS) or 1
    placed = entries.join(sizes, "list").select(
        "at", "list", F.pmod(F.xxhash64("at"), blocks).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    placed = placed.select("at", "list", "part", F.least("part", "other").alias("low"),
                           F.greatest("part", "other").alias("high"))
    met = placed.join(index.drop("lists"), "at").withColumn(
        "task", F.pmod(F.xxhash64("list", "low", "high"), F.lit(tasks)))
    return stored(met.groupBy("task").applyInArrow(
        link(least, width, size), "at long, links long, a long, b long"), "permutation-links")


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Groups of vectors that are linked by a cosine of ``least`` or more.

    ``vectors`` has ``vec_id`` and ``vector``, an array of numbers; its other columns are not
    returned.  There is one row for each input row: ``vec_id``, ``n_links`` (other rows linked
    directly, copies included), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own).

    Vectors that are null, zero or hold null or non-finite components link with nothing, and
    neither do rows without an id, whose ``component_id`` stays null and which are kept.  Rows
    that repeat an id with another vector share its component.  Vectors of different lengths
    are compared as if the shorter one ended in zeros.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf")))) & F.exists("vector", lambda x: x != 0)
    vector = F.when(usable & F.col("vec_id").isNotNull(),
                    F.transform("vector", lambda x: x.cast("double")))
    # 128 bits stand for a vector where rows and their distinct vectors are joined again.
    marks = [F.xxhash64("vector").alias("mark"),
             F.xxhash64(F.lit(1), F.reverse("vector")).alias("mark2")]
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                 vector.alias("vector")), "permutation-vectors")
    distinct = stored(rows.filter("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn(
        "at", F.monotonically_increasing_id()), "permutation-distinct")
    shape = distinct.agg(F.count(F.lit(1)).alias("n"),
                         F.max(F.size("vector")).alias("width")).first()
    if not shape["n"]:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = choose_pivots(distinct, shape["n"], shape["width"])
    index = build_index(distinct, pivots, shape["width"])
    found = find_links(index, least, shape["width"], min(NEAREST, len(pivots)))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "first")
    links = found.groupBy("at").agg(F.sum("links").alias("links"))
    about = distinct.select("at", "first", "copies", *marks).join(links, "at", "left").join(
        groups, "first", "left").select(
        "mark", "mark2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"), F.lit(True).alias("usable")).filter(
        "n_links > 0 or component_id <> first")
    joined = rows.select("vec_id", *marks, F.col("vector").isNotNull().alias("usable")).join(
        about, ["mark", "mark2", "usable"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"),
                         component.eqNullSafe(F.col("vec_id")).alias("kept"))


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with the groups of near copies that they belong to."""
    return near_duplicates(table(spark, tables_dir, "embeddings").select(
        "vec_id", F.col("embedding").alias("vector")))
