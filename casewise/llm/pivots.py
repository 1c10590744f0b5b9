"""Exact top-k inner-product search with a pivot-distance index.

Vectors get one more component that makes all of them equally long; then the largest inner
product belongs to the nearest vector, and distances obey the triangle inequality.  The index
keys each vector by its nearest pivot and its distance from it, in rings of equal width.  A
query first visits the ring it would lie in itself, which gives a lower limit for its k-th best
score.  It then visits every other ring that its distance from the pivot leaves within reach of
that limit, and no others.

Pivots come from a bounded sample; every vector is indexed, and results are exact whatever the
pivots are.  Rings with many vectors are split into blocks, and so are the queries, so no task
gets a whole hot ring.  Null vectors, and vectors with null or non-finite components, take no
part; of vectors of different lengths, only components that both have count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.common import stored, table

PIVOTS = 32
#: Rings per pivot at most.
RINGS = 64
#: Vectors and queries that meet in one step.
BLOCK = 4096


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


@dataclass
class Pivots:
    points: np.ndarray
    radius: float  # length of all vectors after the added component
    ring: float    # width of a ring

    def distances(self, vectors: np.ndarray, as_query: bool = False) -> np.ndarray:
        """Distance of each vector from each pivot.  A query's added component is 0."""
        def added(x: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(self.radius ** 2 - (x ** 2).sum(1), 0))

        own = (vectors ** 2).sum(1) if as_query else np.full(len(vectors), self.radius ** 2)
        inner = vectors @ self.points.T
        if not as_query:
            inner = inner + np.outer(added(vectors), added(self.points))
        return np.sqrt(np.maximum(own[:, None] + self.radius ** 2 - 2 * inner, 0))


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x); null unless all are finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def choose_pivots(vectors: DataFrame, width: int, radius: float) -> Pivots:
    """A bounded sample of distinct vectors, chosen by hash."""
    sample = (vectors.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS)
              .toArrow())
    return Pivots(matrix(sample["vector"], width), radius, 2 * radius / RINGS or 1.0)


def build_index(vectors: DataFrame, pivots: Pivots, width: int) -> DataFrame:
    """``vectors`` (``vec_id``, ``vector``) with ``pivot``, ``distance`` and ``ring``, stored in
    that order."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = pivots.distances(matrix(batch.column("vector"), width))
            nearest = far.argmin(1)
            distance = far[np.arange(len(far)), nearest]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest, pa.int32()), pa.array(distance),
                 pa.array((distance / pivots.ring).astype(np.int32))],
                names=[*batch.schema.names, "pivot", "distance", "ring"])

    keyed = vectors.mapInArrow(
        key, "vec_id long, vector array<bigint>, pivot int, distance double, ring int")
    return stored(keyed.repartitionByRange("pivot", "distance").sortWithinPartitions(
        "pivot", "distance"), "pivot-index")


def visit(wanted: DataFrame, index: DataFrame, rings: list, groups: int, k: int,
          width: int) -> DataFrame:
    """The k best (``query_id``, ``vec_id``, ``score``) of each query in each ring block of
    ``wanted`` (``query_id``, ``vector``, ``pivot``, ``ring``)."""
    blocks = F.create_map(*[F.lit(v) for r in rings for v in (
        r["pivot"] * RINGS * 2 + r["ring"], -(-r["n"] // BLOCK))])
    spot = F.col("pivot") * RINGS * 2 + F.col("ring")
    sides = []
    for side, own, other, share in ((wanted, "group", "part", F.lit(groups)),
                                    (index, "part", "group", blocks[spot])):
        name = "query_id" if side is wanted else "vec_id"
        dealt = F.pmod(F.xxhash64(name), share)
        spread = blocks[spot] if side is wanted else F.lit(groups)
        sides.append(side.select(F.col(name).alias("id"), "vector", spot.alias("spot"),
                                 dealt.cast("int").alias(own), F.explode(
            F.sequence(F.lit(0), (spread - 1).cast("int"))).alias(other)))

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        asked, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
        out = [np.empty((3, 0), np.int64)]
        if len(asked) and len(ids):
            order = np.argsort(ids, kind="stable")
            ids, points = ids[order], matrix(vectors["vector"], width)[order]
            for at in range(0, len(asked), 256):
                mine = asked[at:at + 256]
                scores = matrix(queries["vector"].slice(at, 256), width) @ points.T
                scores[mine[:, None] == ids] = -np.inf
                # Ids are in order, so a stable sort leaves ties to the smaller id.
                limit = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                row, col = np.nonzero((scores >= limit[:, None]) & np.isfinite(scores))
                first = np.lexsort((col, -scores[row, col], row))
                row, col = row[first], col[first]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                row, col = row[rank < k], col[rank < k]
                out.append(np.stack([mine[row], ids[col], scores[row, col].astype(np.int64)]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(out, axis=1))))

    keys = ("spot", "group", "part")
    return sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys)).applyInArrow(
        best, "query_id long, vec_id long, score long")


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the k largest inner products of each
    query with the rows of ``vectors`` that have another id, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.  Rows repeated with
    the same id and vector count once.
    """
    spark = vectors.sparkSession
    usable = stored(vectors.filter("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector").distinct(), "pivot-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    shape = usable.agg(F.max(F.size("vector")).alias("width"), F.max(squares).alias("top")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not shape["width"]:
        return spark.createDataFrame([], schema)
    width, radius = shape["width"], float(np.sqrt(shape["top"])) or 1.0
    pivots = choose_pivots(usable, width, radius)
    index = build_index(usable, pivots, width)
    rings = index.groupBy("pivot", "ring").agg(
        F.count(F.lit(1)).alias("n"), F.min("distance").alias("low"),
        F.max("distance").alias("high")).collect()  # at most PIVOTS * RINGS * 2 rows
    spots = np.array([(r["pivot"], r["ring"], r["low"], r["high"]) for r in rings]).T
    asked = queries.filter("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("long").alias("query_id"), "vector").distinct()
    asked = stored(asked, "pivot-queries")
    groups = max(-(-asked.count() // BLOCK), 1)

    def reach(first: bool):
        """Rings to visit: the one that is nearest, or all others that the limit leaves."""
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = matrix(batch.column("vector"), width)
                far = pivots.distances(points, as_query=True)[:, spots[0].astype(int)]
                gap = np.maximum(np.maximum(far - spots[3], spots[2] - far), 0)
                most = ((points ** 2).sum(1)[:, None] + radius ** 2 - gap ** 2) / 2
                nearest = np.arange(len(rings)) == np.argmax(most - 1e-9 * far, axis=1)[:, None]
                if not first:
                    limit = batch.column("limit").to_numpy(zero_copy_only=False)
                    limit = np.where(np.isnan(limit), -np.inf, limit)
                    # Half a unit covers rounding: scores are whole numbers.
                    nearest = ~nearest & (most + 0.5 >= limit[:, None])
                row, ring = np.nonzero(nearest)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("query_id").take(pa.array(row)),
                     batch.column("vector").take(pa.array(row)),
                     pa.array(spots[0][ring].astype(np.int32)),
                     pa.array(spots[1][ring].astype(np.int32))],
                    names=["query_id", "vector", "pivot", "ring"])
        return choose

    wanted = "query_id long, vector array<bigint>, pivot int, ring int"
    near = stored(visit(asked.mapInArrow(reach(True), wanted), index, rings, groups, k, width),
                  "pivot-near")
    limits = near.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.element_at(F.sort_array(
            F.collect_list("score"), asc=False), k)).cast("double").alias("limit"))
    rest = asked.join(limits, "query_id", "left").mapInArrow(reach(False), wanted)
    found = near.unionByName(visit(rest, index, rings, groups, k, width))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(
        F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = table(spark, tables_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)
