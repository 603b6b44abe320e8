"""Whiten embeddings: uncorrelated components of unit variance, from exact sums.

Entries are turned into fixed-point integers. For the sums of products, each
dimension of a block of rows is shifted to start at zero and cut into bit
planes, which are packed into 64-bit words across the rows. Two planes have as
many ones in common as the words of their AND hold; weighted by their places
in the numbers, these counts add up to the exact sum of products. The
covariance is centred in integers too, before it meets floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

ROWS = 4096  # rows that are packed at a time
WORDS = 1 << 20  # words that are compared at a time
LONG = 1 << 63


@dataclass(frozen=True)
class Whitening:
    """How to whiten fixed-point vectors; everything is as small as the number of dimensions squared."""

    n: int  # distinct vectors it was fitted to
    sums: np.ndarray  # exact sum of each dimension (Python integers)
    axes: np.ndarray  # one column per component, over the root of its eigenvalue
    explained: np.ndarray  # share of the total variance of each component
    identity_error: float = 0.0


def fixed_point(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, x): each vector as the integers floor(scale * entry).

    Vectors that are null or hold null, NaN or infinite entries are left out,
    as are those with another length than most (the longer one of two equally
    frequent lengths).
    """
    values = vectors.select(
        vectors[f"`{id}`"].alias("id"), vectors[f"`{vector}`"].cast("array<double>").alias("values")
    )
    finite = F.forall("values", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("values", lambda c: F.floor(c * scale).cast("long"))
    rows = stored(values.where(F.col("values").isNotNull() & finite).select("id", whole.alias("x")), "fixed-point")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == lengths["size"]) if lengths else rows


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each dimension and of the products of each two dimensions, as Python integers."""
    low = x.min(axis=0)
    shifted = x.astype(np.uint64) - low.astype(np.uint64)
    bits, dims = int(shifted.max()).bit_length(), x.shape[1]
    padded = np.zeros((dims, -(-len(x) // 64) * 64), np.uint64)
    padded[:, : len(x)] = shifted.T
    planes = [np.packbits((padded >> np.uint64(p)).astype(np.uint8) & 1, axis=1).view(np.uint64) for p in range(bits)]
    kind = np.int64 if 2 * bits + len(x).bit_length() < 63 else object
    sums, cross = np.zeros(dims, kind), np.zeros((dims, dims), kind)
    step = max(1, WORDS // max(1, padded.shape[1] // 64 * dims))
    for p, one in enumerate(planes):
        sums += np.bitwise_count(one).sum(axis=1, dtype=np.int64).astype(kind) * (1 << p)
        for q, other in enumerate(planes[: p + 1]):
            both = [
                np.bitwise_count(one[k : k + step, None] & other[None]).sum(axis=2, dtype=np.int64)
                for k in range(0, dims, step)
            ]
            common = np.concatenate(both).astype(kind) * (1 << (p + q))
            cross += common if p == q else common + common.T
    low, sums, n = low.astype(object), sums.astype(object), len(x)
    cross = cross.astype(object) + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return sums + n * low, cross


def scatter(distinct: DataFrame) -> DataFrame:
    """(i, j, value): exact sums of x[i] * x[j]; of x[i] where j is -1; the number of rows where both are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, cross = 0, 0, 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                x = _matrix(batch.column(0).slice(first, ROWS))
                if x.shape[1]:
                    sums, both = products(x)
                    n, total, cross = n + len(x), total + sums, cross + both
        if n:
            i, j = np.triu_indices(len(total))
            values = [n, *total, *cross[i, j]]
            i = np.concatenate([[-1], np.arange(len(total)), i])
            j = np.concatenate([np.full(len(total) + 1, -1), j])
            exact = pa.array([Decimal(v) for v in values], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), exact], names=["i", "j", "value"])

    found = distinct.select("x").mapInArrow(run, "i int, j int, value decimal(38,0)")
    return found.groupBy("i", "j").agg(F.sum("value").alias("value"))


def fit(rows: DataFrame, components: int = 4) -> Whitening:
    """The main components of fixed-point vectors, each distinct vector counted once.

    Components are unit eigenvectors of the covariance (divisor n), largest
    eigenvalue first. Those without variance cannot be whitened and are left
    out, so one vector alone has none. Sums of products hold up to 38 digits.
    """
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    found = {(r.i, r.j): int(r.value) for r in scatter(distinct).collect()}  # as many as pairs of dimensions
    n = found.pop((-1, -1), 0)
    dims = sum(j == -1 for _, j in found)
    if not n:
        return Whitening(0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0))
    sums = np.array([found[i, -1] for i in range(dims)], object)
    centred = [[n * found[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(dims)] for i in range(dims)]
    covariance = np.array([[v / (n * n) for v in row] for row in centred])
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    real = variance > 1e-12 * max(np.trace(covariance), 1e-300)
    variance, axes = variance[real], axes[:, real]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variance))])
    model = Whitening(n, sums, axes / np.sqrt(variance), variance / np.trace(covariance))
    return Whitening(n, sums, model.axes, model.explained, _identity_error(distinct, model))


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = range(model.axes.shape[1])
    if not len(k):
        return 0.0
    white = whiten(distinct.withColumn("id", F.lit(0)), model).select(*[F.col("whitened")[i].alias(f"w{i}") for i in k])
    pairs = [(i, j) for i in k for j in k if i <= j]
    found = white.agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def _deviation(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum of (n * x - sums) ** 2 of each row, exactly; null where it exceeds a long."""
    largest = model.n * max(int(x.max()), -int(x.min())) + max(abs(s) for s in model.sums)
    kind = np.int64 if largest**2 * x.shape[1] < LONG else object
    apart = model.n * x.astype(kind) - model.sums.astype(kind)
    return [int(v) if v < LONG else None for v in (apart * apart).sum(axis=1)]


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened) of each row of (id, x): squared distance from the mean times n, and the components.

    Without a fitted component ``whitened`` is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([s / model.n for s in model.sums], float)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                white = (x - mean) @ model.axes
                bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))
                exact = pa.array(_deviation(x, model) if x.shape[1] else [0] * len(x), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), exact, lists], names=["id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "x").mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")
