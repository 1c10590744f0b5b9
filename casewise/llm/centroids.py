"""Centroid clustering of whole-number vectors with scalar lookup tables.

A whole-number component takes few values, so the squared difference between each value that
occurs and each centroid is worked out once, for every dimension.  The distance of a vector is
then a sum of looked-up numbers.  Everything is exact in whole numbers: equal input gives equal
clusters, however it is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.common import list_column, local_table, stored, table
from casewise.llm.pivots import matrix, whole_numbers

#: Larger components would make squared distances too large for 64 bits.
LARGEST = 2 ** 26

RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
          "centroid_sha256 string")


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and the squared distance from it."""
    far = np.zeros((len(points), len(centroids)), np.int64)
    for values, centres in zip(points.T, centroids.T):
        occurring, place = np.unique(values, return_inverse=True)
        far += ((occurring[:, None] - centres) ** 2)[place]
    cluster = far.argmin(1)
    return cluster, far[np.arange(len(far)), cluster]


def whole_rows(column: pa.Array, width: int) -> np.ndarray:
    return matrix(column, width).astype(np.int64)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes, in the order of these."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; unused ones stay.

    A task sends one row of sums for each centroid, however many vectors it reads.
    """
    k, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            points = whole_rows(batch.column("vector"), width)
            cluster, _ = nearest(points, centroids)
            counts += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                sums[c] += points[cluster == c].sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k), pa.int32()), pa.array(counts), list_column(sums)],
            names=["cluster", "n", "sums"])

    totals = vectors.mapInArrow(add_up, "cluster int, n long, sums array<long>").groupBy(
        "cluster").agg(F.sum("n").alias("n"), F.array(*[
            F.sum(F.col("sums")[d].cast("decimal(38,0)")) for d in range(width)]).alias("sums"))
    out = centroids.copy()
    for row in totals.filter("n > 0").collect():
        out[row["cluster"]] = [int(s) // row["n"] for s in row["sums"]]
    return out


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64,
            seed: int = 1) -> DataFrame:
    """Every vector's cluster after ``rounds`` rounds of moving ``k`` centroids.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; its other columns are
    not returned.  Only vectors of ``width`` components, none null or beyond ``LARGEST`` in
    size, take part.  Repeated rows count each time, and rows without an id are clustered too,
    but start no cluster while others can.  With fewer than ``k`` vectors there are fewer
    centroids, and without any the result is empty.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (sums of ``distance`` over the cluster and over all; null where too large for 64 bits) and
    ``centroid_sha256``, a digest of the centroid's components.
    """
    spark = vectors.sparkSession
    usable = (F.size("vector") == width) & F.forall(
        "vector", lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))
    points = stored(vectors.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"),
                                                  "vector"), "cluster-vectors")
    centroids = first_centroids(points, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    for _ in range(rounds):
        centroids = moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(whole_rows(batch.column("vector"), width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found, pa.int32()), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    assigned = stored(points.mapInArrow(assign, "vec_id long, cluster int, distance long"),
                      "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def as_long(total: int) -> int | None:
        return total if total < 2 ** 63 else None

    facts = [(c, as_long(total), as_long(sum(inertia.values())),
              hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, total in sorted(inertia.items())]
    names = ["cluster", "cluster_inertia", "inertia", "centroid_sha256"]
    about = local_table(spark, facts, names).select(
        F.col("cluster").cast("int"), F.col("cluster_inertia").cast("long"),
        F.col("inertia").cast("long"), "centroid_sha256")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters, components counted in 64ths."""
    return cluster(table(spark, tables_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector")))
