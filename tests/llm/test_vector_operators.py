"""Whitening and hard negatives against plain computations over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakegrid.llm import hard_negatives, jobs, whitening

VECTORS = "vec_id long, embedding array<float>, label int, point string"
ODD = [None, [1.0, None, 0.0], [1.0, float("nan"), 0.0], [1.0, float("inf"), 2.0], [1.0], []]


def table(spark, vectors, labels=None):
    labels = labels or [0] * len(vectors)
    return spark.createDataFrame([(i, v, label, "kept aside") for i, (v, label) in enumerate(zip(vectors, labels))], VECTORS)


def test_contour_integration_finds_every_eigenpair():
    draw = np.random.default_rng(5)
    for size, rank in [(1, 1), (3, 3), (64, 64), (40, 7)]:
        factors = draw.standard_normal((size, rank)) * draw.uniform(0.1, 3, rank)
        symmetric = factors @ factors.T
        values, vectors = np.linalg.eigh(symmetric)
        for count in {1, min(16, size), size}:
            low = whitening.lower_end(symmetric, count)
            found, directions = whitening.eigenpairs_between(symmetric, low, 1.01 * np.trace(symmetric))
            assert len(found) == min(count, rank) == whitening.eigenvalues_above(symmetric, low)
            assert np.allclose(found, values[::-1][:len(found)], rtol=1e-10)
            same = np.abs((directions * vectors[:, ::-1][:, :len(found)]).sum(axis=0))
            assert np.allclose(same, 1, atol=1e-9)
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert len(whitening.eigenpairs_between(np.eye(20), whitening.lower_end(np.eye(20), 3), 21.0)[0]) == 20


def test_whitened_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").collect()
    points = np.floor(np.array([r.embedding for r in rows], dtype=float) * 64).astype(int) + 1_000_000
    fit = np.unique(points, axis=0)
    away = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(fit))
    found = jobs.whitened_vectors(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(found) == 16 * len(rows) and set(found.n) == {len(fit)} and found.identity_error.max() < 1e-12
    sums = fit.sum(axis=0)
    exact = {r.vec_id: sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(p, sums)) for r, p in zip(rows, points)}
    assert dict(zip(found.vec_id, found.deviation)) == exact
    scores = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r.vec_id for r in rows]].to_numpy()
    expected = (points - fit.mean(axis=0)) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.allclose(scores * np.sign((scores * expected).sum(axis=0)), expected, atol=1e-8)
    explained = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, values[::-1][:16] / values.sum(), rtol=1e-10)


def test_whitening_of_odd_rows(spark):
    vectors = ODD + [[1.0, 0.0, 2.0]] * 5 + [[0.0, 1.0, 2.0], [3.0, 1.0, 2.0]]
    points = whitening.grid_points(table(spark, vectors))
    fitted = whitening.fit_whitening(points)
    # Five equal rows count once in the fit, and one dimension never changes.
    assert fitted.count == 3 and len(fitted.eigenvalues) == 2
    found = whitening.whitened_rows(points, fitted).collect()
    assert sorted(r.vec_id for r in found) == list(range(6, 13)) and all(len(r.whitened) == 2 for r in found)
    for few in (vectors[6:11], []):
        points = whitening.grid_points(table(spark, few))
        assert whitening.fit_whitening(points) is None and whitening.whitened_rows(points, None).count() == 0


def expected_negatives(rows, is_anchor, positives=5, negatives=3):
    """Every pair scored in whole numbers, one by one."""
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = []
    for anchor in filter(is_anchor, whole):
        own, label = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, (v, _) in whole.items() if i != anchor)
        for positive, positive_id in [pair for pair in scores if whole[pair[1]][1] == label][:positives]:
            fitting = [(score, i) for score, i in scores if whole[i][1] != label and 50 * -positive <= 100 * -score <= 95 * -positive]
            found += [(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i) in enumerate(fitting[:negatives], 1)]
    return found


def test_hard_negatives_of_the_table(spark, data_dir, monkeypatch):
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label)
            for r in spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").collect()]
    expected = sorted(expected_negatives(rows, lambda i: i % 50 == 0))
    assert expected and sorted(map(tuple, jobs.hard_negatives(spark, f"{data_dir}/sf0.01").collect())) == expected
    # Small blocks, so that candidates and anchors meet in many tasks.
    monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 3)
    assert sorted(map(tuple, jobs.hard_negatives(spark, f"{data_dir}/sf0.01").collect())) == expected


def test_hard_negatives_of_odd_rows(spark):
    draw = np.random.default_rng(1)
    vectors = [v for v in ODD if v is None or len(v) != 1] + [[0.0] * 11] + (draw.integers(-3, 4, (120, 11)) / 2).tolist()
    labels = draw.integers(0, 3, len(vectors)).tolist()
    rows = table(spark, vectors, labels)
    rows = rows.unionByName(rows.where("vec_id < 40")).unionByName(rows.where("vec_id = 9").withColumn("label", F.lit(None).cast("int")))
    usable = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels)) if v and len(v) == 11]
    found = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 4 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected_negatives(usable, lambda i: i % 4 == 0))
    assert hard_negatives.mine_hard_negatives(rows.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0


@pytest.mark.parametrize("largest", [1, 200, 100_000])
def test_looked_up_scores_are_exact(largest):
    draw = np.random.default_rng(2)
    rows, anchors = (draw.integers(-largest, largest, (n, 13)) for n in (50, 7))
    scores = hard_negatives.exact_scores(hard_negatives.bit_planes(rows), anchors)
    assert (scores == rows @ anchors.T).all()
