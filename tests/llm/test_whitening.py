"""Whitening against exact sums of products in Python integers and a plain eigendecomposition."""

import math
import random

import numpy as np
import pytest

from pitwall.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("top, rows", [(3, 1), (200, 64), (5_000, 333), (1 << 40, 70), ((1 << 62) - 1, 5)])
def test_bit_planes_give_exact_products(top, rows):
    draw = random.Random(top)
    x = [[draw.randint(-top, top) for _ in range(7)] for _ in range(rows)]
    sums, cross = whitening.products(np.array(x, np.int64))
    assert list(sums) == [sum(column) for column in zip(*x)]
    assert cross.tolist() == [[sum(a * b for a, b in zip(i, j)) for j in zip(*x)] for i in zip(*x)]


def expected(vectors):
    """Per usable row: deviation and the absolute whitened components, with the shares of variance."""
    usable = {k: v for k, v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = {k: [math.floor(256 * c) for c in v] for k, v in usable.items()}
    fit = np.array(sorted(set(map(tuple, x.values()))), float)
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-variance)[:4]
    rows = {}
    for k, own in x.items():
        white = np.abs((np.array(own) - fit.mean(axis=0)) @ axes[:, order] / np.sqrt(variance[order]))
        rows[k] = (sum((n * c - s) ** 2 for c, s in zip(own, sums)), white)
    return n, rows, variance[order] / variance.sum()


def compare(frame, vectors):
    n, rows, shares = expected(vectors)
    found = frame.collect()
    assert len(found) == 4 * len(rows)
    for r in found:
        deviation, white = rows[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(white[r.component - 1], abs=1e-7)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-6)
        assert 0 <= r.identity_error < 1e-6


def test_query_on_odd_embeddings(spark, data_dir):
    folder = f"{data_dir}/odd"
    vectors = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    different = dict(vectors)
    compare(queries.whiten_embeddings(spark, folder).dropDuplicates(["vec_id", "component"]), different.items())


def test_unusable_vectors_take_no_part(spark):
    draw = random.Random(4)
    rows = [(k, [draw.gauss(0, s) for s in (1, 3, 2)]) for k in range(50)]
    odd = [(90, None), (91, [1.0, None, 2.0]), (92, [float("nan"), 0.0, 0.0]), (93, [0.0, float("-inf"), 0.0]), (94, [1.0])]
    frame = whitening.fixed_point(spark.createDataFrame([*rows, rows[0], *odd], SCHEMA))
    model = whitening.fit(frame)
    white = whitening.whiten(frame, model).collect()
    assert model.n == 50 and sorted(r.id for r in white) == sorted([0, *range(50)])
    values = np.array([r.whitened for r in {r.id: r for r in white}.values()])
    assert np.cov(values.T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        frame = whitening.fixed_point(spark.createDataFrame(rows, SCHEMA))
        assert [r.whitened for r in whitening.whiten(frame, whitening.fit(frame)).collect()] == [[] for _ in rows]
