"""Whitening of vectors with a bidiagonal qd solver.

Principal directions are found without forming a covariance matrix, which would square the
rounding errors: centred rows are reduced to one small triangle by QR factorisations, block by
block and then in a tree.  The triangle is made bidiagonal by reflections, differential qd steps
find its singular values, and a twisted factorisation for each value gives its direction.  The
triangle has one row and column per dimension, whatever the number of vectors.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.common import list_column, stored, table
from casewise.llm.pivots import matrix, whole_numbers

#: Triangles that are merged in one task, or in the end on the driver.
FAN_IN = 32
EPS = float(np.finfo(float).eps)
#: Directions with a deviation below this share of the largest one count as constant.
FLAT = 1e-12
#: Values with a smaller relative gap have their directions made orthogonal.
CLOSE = 1e-3

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def triangle(rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The triangular factor of the rows of ``vector`` minus ``centre``."""
    width = len(centre)

    def as_batch(part: int, factor: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(factor), pa.int64()), list_column(factor)],
            names=["part", "row"])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        factor = np.empty((0, width))
        for batch in batches:
            block = matrix(batch.column("vector"), width) - centre
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        yield as_batch(TaskContext.get().partitionId(), factor)

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([as_batch(key[0].as_py(), np.linalg.qr(
            matrix(rows["row"], width), mode="r"))])

    schema = "part long, row array<double>"
    factors = stored(rows.select("vector").mapInArrow(reduce, schema), "triangles")
    while (factors.agg(F.max("part")).first()[0] or 0) >= FAN_IN:
        factors = stored(factors.groupBy(F.floor(F.col("part") / FAN_IN).alias("merged"))
                         .applyInArrow(merge, schema), "triangles")
    rows = np.array([r["row"] for r in factors.select("row").collect()]).reshape(-1, width)
    return np.linalg.qr(np.vstack([rows, np.zeros((width, width))]), mode="r")


def mirror(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection moves ``x`` onto the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / (np.linalg.norm(v) or 1.0)


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U'aV for rotations U and V, and V."""
    a, right = a.copy(), np.eye(len(a))
    for i in range(len(a)):
        v = mirror(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 1 < len(a):
            v = mirror(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list, list, float]:
    """One differential qd step.  Also returns a lower bound of the smallest value, which holds
    for a step without shift, and is negative if the shift was too large."""
    new_q, new_e, inverse = [], [], 0.0
    d = q[0] - shift
    for i, off in enumerate([*e, None]):
        if d < 0:
            return q, e, -1.0
        inverse += 1 / d if d else float("inf")
        if off is None:
            new_q.append(d)
        else:
            new_q.append(d + off)
            ratio = q[i + 1] / new_q[-1]
            new_e.append(off * ratio)
            d = d * ratio - shift
    return new_q, new_e, 1 / inverse


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, each to high relative
    accuracy."""
    found, blocks = [], [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        cut = next((i for i in reversed(range(len(e)))
                    if e[i] <= EPS ** 2 * (moved + min(q[i], q[i + 1]))), None)
        if len(q) == 1:
            found.append(moved + q[0])
        elif cut is not None:
            blocks += [(q[:cut + 1], e[:cut], moved), (q[cut + 1:], e[cut + 1:], moved)]
        else:
            q, e, shift = qd_step(q, e, 0.0)
            while shift > EPS * moved:
                stepped = qd_step(q, e, shift)
                if stepped[2] >= 0:
                    q, e, moved = stepped[0], stepped[1], moved + shift
                    break
                shift /= 2  # rounding made the bound too large
            blocks.append((q, e, moved))
    return np.sort(found)[::-1]


def direction(diagonal: np.ndarray, upper: np.ndarray, value: float,
              near: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of B'B for ``value``, orthogonal to those in ``near``.

    B'B - value is factorised from the top and from the bottom; the vector starts where the two
    meet with the smallest remainder.
    """
    n, least = len(diagonal), EPS * value
    q, e, both = diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    top, bottom = np.full(n, -value), np.full(n, q[-1] - value)
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    for i in range(n - 1):
        pivot = q[i] + top[i] or least
        down[i] = both[i] / pivot
        top[i + 1] = e[i] * top[i] / pivot - value
    for i in reversed(range(n - 1)):
        pivot = e[i] + bottom[i + 1] or least
        up[i] = both[i] / pivot
        bottom[i] = bottom[i + 1] * q[i] / pivot - value
    best = None
    for k in np.argsort(np.abs(top + bottom + value)):
        z = np.zeros(n)
        z[k] = 1.0
        for i in reversed(range(k)):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in near:
                z -= (z @ other) * other
        left = np.linalg.norm(z)
        if best is None or left > best[0]:
            best = left, z / (left or 1.0)
        if left > 0.1:
            break
    return best[1]


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to ``count`` largest squared singular values, their right directions as columns, and
    the sum of all squared values.  Directions that are constant but for rounding are left out."""
    scale = np.abs(factor).max() or 1.0
    diagonal, upper, right = bidiagonal(factor / scale)
    values = squared_values(diagonal, upper)
    kept = values[:count][values[:count] > FLAT ** 2 * max(values[0], EPS)]
    found: list[np.ndarray] = []
    for i, value in enumerate(kept):
        near = [z for z, other in zip(found, kept[:i]) if other - value < CLOSE * other]
        found.append(direction(diagonal, upper, value, near))
    vectors = right @ np.array(found).T if found else np.empty((len(factor), 0))
    return kept * scale ** 2, vectors, float(values.sum()) * scale ** 2


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """Each vector's scores on the ``count`` main directions, scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; its other columns are
    not returned.  Null vectors take no part; shorter ones count as filled with zeros.  Mean and
    directions come from the distinct vectors, so copies do not shift them; every row gets
    scores, also repeated ones and those without an id.  Directions in which the vectors do not
    differ cannot be scaled and give no rows, so equal vectors or an empty table give none.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (squared
    distance of n times the vector from the sum of all; null where too large for 64 bits),
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error``, the
    largest difference between the measured covariance of the scores and the identity.
    """
    spark = vectors.sparkSession
    usable = stored(vectors.filter("vector is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector"), "whitening-vectors")
    distinct = stored(usable.select("vector").distinct(), "whitening-distinct")
    n = distinct.count()
    sums = distinct.select(F.posexplode("vector")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()
    if not sums:
        return spark.createDataFrame([], RESULT)
    totals = [int(r["total"]) for r in sums]
    centre = np.array([total / n for total in totals])
    width = len(centre)
    values, directions, all_values = principal_directions(triangle(distinct, centre), count)
    if not len(values):
        return spark.createDataFrame([], RESULT)
    scaled = directions / np.sqrt(values / n)
    wrapped = np.array([total % 2 ** 64 for total in totals], np.uint64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"), width)
            rough = ((n * points - n * centre) ** 2).sum(1)
            # Exact modulo 2^64, so right wherever the result fits.
            exact = np.uint64(n) * points.astype(np.int64).view(np.uint64) - wrapped
            exact = (exact * exact).sum(1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(exact, pa.int64(), mask=rough >= 2.0 ** 63),
                 list_column((points - centre) @ scaled)],
                names=["vec_id", "deviation", "scores"])

    schema = "vec_id long, deviation long, scores array<double>"
    fitted = distinct.select(F.lit(None).cast("long").alias("vec_id"), "vector").mapInArrow(
        project, schema)
    pairs = list(itertools.combinations_with_replacement(range(len(values)), 2))
    measured = fitted.agg(*[F.covar_pop(F.col("scores")[i], F.col("scores")[j])
                            for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for (i, j), c in zip(pairs, measured))
    explained = F.array(*[F.lit(float(v / all_values)) for v in values])
    return usable.mapInArrow(project, schema).select(
        "vec_id", "deviation", F.posexplode("scores").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        "deviation", "whitened", explained[F.col("place")].alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all embeddings on their four main directions, components in 256ths."""
    return whiten(table(spark, tables_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding"), 256).alias("vector")))
