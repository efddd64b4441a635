"""Links of close vectors against all cosines, on made-up vectors."""

import numpy as np
import pytest

from emporia.llm import embedding_links
from emporia.llm.embedding_links import cross_polytope_buckets, hadamard, near_duplicate_vectors, rotations_for


def test_hadamard_keeps_lengths():
    rows = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose((hadamard(rows) ** 2).sum(axis=1), 16 * (rows ** 2).sum(axis=1))


def test_matches_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 40)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 24))
    hot = rng.normal(size=24)
    vectors = np.concatenate([vectors, vectors[:100] + rng.normal(size=(100, 24)) * 0.2, hot + rng.normal(size=(200, 24)) * 0.2,
                              np.tile(hot, (50, 1)), vectors[100:103] * 3]).astype(np.float32)
    ids = rng.permutation(len(vectors)) + 5
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = ids.copy()
    for _ in range(50):
        label = np.where(linked, label[None, :], 10 ** 9).min(axis=1)
    expected = {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [1.0, float("nan")]), (1004, [None, 1.0]),
           (1005, [float("inf"), 1.0]), (1006, [1.0, 2.0]), (1007, [2.0, 4.0])]
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "0 AS id", "1 AS copies")
    found = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()}
    expected |= {k: (0, k, True) for k, _ in odd} | {1006: (1, 1006, True), 1007: (1, 1006, False)}
    assert sum(found[k] == v for k, v in expected.items()) >= 0.99 * len(expected)
    assert all(found[k][0] <= v[0] for k, v in expected.items()) and len(found) == len(expected)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def _unit(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@pytest.mark.parametrize("size, count", [(64, 10 ** 4), (64, 10 ** 9), (256, 10 ** 6), (768, 10 ** 9)])
def test_pairs_just_above_the_threshold_share_a_bucket(size, count):
    rng = np.random.default_rng(7)
    vectors, other = (_unit(rng.normal(size=(2000, size))) for _ in range(2))
    across = _unit(other - (other * vectors).sum(axis=1, keepdims=True) * vectors)
    close = 0.951 * vectors + np.sqrt(1 - 0.951 ** 2) * across
    rotations = rotations_for(count, size)
    shared = (cross_polytope_buckets(vectors, rotations)[:, :, None] == cross_polytope_buckets(close, rotations)[:, None, :]).any(axis=(1, 2))
    assert shared.mean() >= 0.95


def test_more_rotations_make_smaller_buckets():
    vectors = _unit(np.random.default_rng(8).normal(size=(40_000, 16)))
    met = []
    for rotations in (2, rotations_for(40_000, 16)):
        sizes = np.unique(cross_polytope_buckets(vectors, rotations), return_counts=True)[1]
        met.append((sizes * (sizes - 1)).sum())
    assert rotations_for(10 ** 9, 16) > rotations_for(40_000, 16) > 2 and met[1] < met[0] / 2
