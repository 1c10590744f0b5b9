"""Operators on vectors against brute force, on small rows made up for the tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.llm import centroids, permutations, whitening
from casewise.llm.common import table
from casewise.llm.pivots import whole_numbers

ODD = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]


def vectors(spark, rows, scale=None):
    """Vectors with a column that has the name of a helper column of the operators."""
    df = spark.createDataFrame([(i, v, "extra") for i, v in rows],
                               "vec_id long, vector array<double>, cluster string")
    return df if scale is None else df.withColumn("vector", whole_numbers(F.col("vector"), scale))


def random_rows(n, width, seed):
    rng = np.random.default_rng(seed)
    return [(i, [float(x) for x in rng.normal(i % 3, 1, width).round(2)]) for i in range(n)]


def test_clusters_equal_plain_rounds(spark):
    rows = random_rows(90, 8, 1)
    rows += [(200 + i, rows[0][1]) for i in range(30)] + rows[:2]  # copies and repeated rows
    short = [(300, [1.0] * 7), (301, [2.0 ** 40] * 8), (302, [])]
    got = sorted(tuple(r) for r in centroids.cluster(
        vectors(spark, rows + short + ODD, 64), k=5, rounds=3, width=8).collect())

    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:5]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(3):
        found = [(nearest(v)[1], v) for _, v in whole]
        for n in range(5):
            mine = [v for c, v in found if c == n]
            if mine:
                centres[n] = [sum(column) // len(mine) for column in zip(*mine)]
    final = [(i, *nearest(v)[::-1]) for i, v in whole]
    inertia = [sum(d for _, c, d in final if c == n) for n in range(5)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert got == sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in final)


def test_clusters_of_few_rows(spark):
    assert centroids.cluster(vectors(spark, ODD, 64), width=8).count() == 0
    same = centroids.cluster(vectors(spark, [(None, [1.0]), (1, [1.0]), (2, [3.0])], 64), width=1)
    assert sorted(r["distance"] for r in same.collect()) == [0, 0, 0]


def test_whitened_scores_equal_eigenvectors(spark):
    rows = random_rows(300, 8, 2)
    copies = [(400 + i, rows[0][1]) for i in range(200)]
    got = whitening.whiten(vectors(spark, rows + copies + ODD, 256), 4).collect()
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total, centre = len(fit), fit.sum(0), fit.mean(0)
    values, directions = np.linalg.eigh((fit - centre).T @ (fit - centre) / n)
    whole = dict(zip([i for i, _ in rows], x)) | {i: x[0] for i, _ in copies}
    assert len(got) == 4 * len(whole) and {r["n"] for r in got} == {n}
    for r in got:
        v, at = whole[r["vec_id"]], -r["component"]
        assert r["deviation"] == sum((n * v - total) ** 2)
        assert r["explained"] == pytest.approx(values[at] / values.sum(), rel=1e-9)
        want = (v - centre) @ directions[:, at] / np.sqrt(values[at])
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-8)
        assert r["identity_error"] < 1e-9


def test_triangles_merge_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rows = vectors(spark, random_rows(40, 3, 3)).repartition(7)
    factor = whitening.triangle(rows, np.ones(3))
    plain = np.array([v for _, v in random_rows(40, 3, 3)]) - 1
    assert np.allclose(factor.T @ factor, plain.T @ plain)


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(4).normal(size=(50, 12)),
    np.vstack([np.eye(6), -np.eye(6)]),                          # one value, six times
    np.random.default_rng(5).normal(size=(4, 9)),                # fewer rows than columns
    np.random.default_rng(6).normal(size=(60, 9)) * 10.0 ** -np.arange(9),
])
def test_directions_are_singular_vectors(matrix):
    factor = np.linalg.qr(np.vstack([matrix, np.zeros((matrix.shape[1],) * 2)]), mode="r")
    values, found, total = whitening.principal_directions(factor, 6)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, want[:len(values)], rtol=1e-10) and np.isclose(total, want.sum())
    assert np.allclose(matrix.T @ (matrix @ found), found * values, atol=1e-10 * want[0])
    assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-10)


def test_whitening_needs_differing_vectors(spark):
    assert whitening.whiten(vectors(spark, ODD, 256)).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [2.0, 3.0]), (2, [2.0, 3.0])], 256)).count() == 0
    two = whitening.whiten(vectors(spark, [(1, [2.0, 3.0]), (None, [3.0, 3.0])], 256)).collect()
    assert sorted(round(r["whitened"], 9) for r in two) == [-1, 1]


def plain_groups(rows, least):
    """(links, smallest reachable id) of each row, by comparing all pairs."""
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows])
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    label = np.array([i for i, _ in rows])
    while True:
        after = np.array([min([label[i], *label[linked[i]]]) for i in range(len(rows))])
        if (after == label).all():
            return sorted((i, int(linked[n].sum()), int(label[n]), bool(label[n] == i))
                          for n, (i, _) in enumerate(rows))
        label = after


@pytest.mark.parametrize("block, step", [(1024, 128), (8, 3)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block, step):
    monkeypatch.setattr(permutations, "BLOCK", block)
    monkeypatch.setattr(permutations, "STEP", step)
    monkeypatch.setattr(permutations, "TASK_ROWS", 500)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(150, 16))
    rows = [(3 * i + 5, v) for i, v in enumerate(base)]
    rows += [(1000 - i, base[0] + 0.05 * rng.normal(size=16)) for i in range(60)]  # a large group
    rows += [(2000 + i, base[i] * 3 + 0.2 * rng.normal(size=16)) for i in range(40)]
    rows += [(3000 + i, base[7]) for i in range(20)]                            # exact copies
    rows = [(i, [float(x) for x in v]) for i, v in rows]
    got = permutations.near_duplicates(vectors(spark, rows + ODD + [(904, [0.0] * 16)]), 0.95)
    want = plain_groups(rows, 0.95) + [(i, 0, i, True) for i in range(900, 905)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_near_copies_of_odd_tables(spark):
    assert permutations.near_duplicates(vectors(spark, [])).count() == 0
    none = permutations.near_duplicates(vectors(spark, ODD[:1] + [(None, [1.0]), (7, [0.0])]))
    assert {tuple(r) for r in none.collect()} == {
        (900, 0, 900, True), (None, 0, None, True), (7, 0, 7, True)}
    huge = permutations.near_duplicates(vectors(spark, [(2, [1e300, 1.0]), (1, [1.0, 0.0])]))
    assert {tuple(r) for r in huge.collect()} == {(2, 1, 1, False), (1, 1, 1, True)}


def test_near_copies_at_the_limit_are_recalled(spark, data_dir):
    """Pairs made up with a cosine just over the limit: nine of ten at least must be found."""
    rng = np.random.default_rng(8)
    rows = table(spark, f"{data_dir}/sf0.1", "embeddings").select("embedding").limit(1000)
    base = np.array([r[0] for r in rows.collect()])
    base /= np.linalg.norm(base, axis=1)[:, None]
    turn = rng.normal(size=base.shape)
    turn -= (turn * base).sum(1)[:, None] * base
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    near = 0.951 * base + math.sqrt(1 - 0.951 ** 2) * turn
    both = [(i, [float(x) for x in v]) for i, v in enumerate(np.vstack([base, near]))]
    got = permutations.near_duplicates(vectors(spark, both)).filter("n_links > 0").count()
    assert got >= 0.9 * len(both)
