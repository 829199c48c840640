"""Whitening of embeddings: uncorrelated leading components of unit variance.

The covariance is summed over all vectors by Spark.  Only that matrix, whose
size is the dimension squared, is solved centrally: Householder reflections make
it tridiagonal, bisection on Sturm counts finds its leading eigenvalues, and
inverse iteration their components, made orthogonal again within clusters of
close eigenvalues.  The components are then broadcast and applied to every row.

Vectors are fixed-point integers, so that sums over any number of rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
SLICE = 4096


@dataclass(frozen=True)
class Whitening:
    """A fit over ``n`` vectors with per-dimension ``sums``; components are columns, leading first."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; whole parts cancel as integers, before anything is rounded."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return (x - whole).astype(float) - rest

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squared length of ``n * x - sums`` per row."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        y = x - whole
        largest = self.n * (int(np.abs(y).max(initial=0)) + 1)
        if largest * largest * len(self.sums) >= 1 << 63:
            y, rest = y.astype(object), rest.astype(object)
        return ((self.n * y - rest) ** 2).sum(1).tolist()


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    a, reflections = a.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v) or 1.0
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * (v @ a[k + 1 :, k]) * v
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(d: np.ndarray, e: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, each bisected on its Sturm count."""
    n, squares = len(d), np.append(0.0, e * e)
    reach = np.abs(np.append(0.0, e)) + np.abs(np.append(e, 0.0))
    low, high = np.full(k, (d - reach).min()), np.full(k, (d + reach).max())
    tiny = np.finfo(float).tiny ** 0.5
    target = n - np.arange(k)
    for _ in range(200):
        mid = (low + high) / 2
        below, q = np.zeros(k, int), np.ones(k)
        for i in range(n):
            q = d[i] - mid - squares[i] / np.where(np.abs(q) < tiny, tiny, q)
            below += q < 0
        # At least ``target`` eigenvalues below mid: the wanted one lies there too.
        low, high = np.where(below >= target, low, mid), np.where(below >= target, mid, high)
        if np.all(high - low <= 2 * np.finfo(float).eps * np.maximum(np.abs(low), np.abs(high))):
            break
    return (low + high) / 2


def solve_shifted(d: np.ndarray, e: np.ndarray, shift: float, b: np.ndarray, smallest: float) -> np.ndarray:
    """Solve (T - shift) x = b for tridiagonal T, exchanging rows where the pivot is the smaller."""
    n = len(d)
    rows = np.zeros((n, 3))
    x, current = b.copy(), [d[0] - shift, e[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [e[i], d[i + 1] - shift, e[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            x[i], x[i + 1] = x[i + 1], x[i]
        current[0] = current[0] if abs(current[0]) > smallest else smallest
        f = below[0] / current[0]
        rows[i] = current
        x[i + 1] -= f * x[i]
        current = [below[1] - f * current[1], below[2] - f * current[2], 0.0]
    current[0] = current[0] if abs(current[0]) > smallest else smallest
    rows[n - 1] = current
    for i in range(n - 1, -1, -1):
        later = sum(rows[i, j] * x[i + j] for j in (1, 2) if i + j < n)
        x[i] = (x[i] - later) / rows[i, 0]
    return x


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above rounding noise, and their unit eigenvectors as columns."""
    d, e, reflections = tridiagonal(covariance)
    values = leading_eigenvalues(d, e, min(k, len(d)))
    size = max(np.abs(d).max(initial=0), np.abs(e).max(initial=0))
    values = values[values > len(d) * np.finfo(float).eps * size]
    found: list[np.ndarray] = []
    start = np.random.default_rng(1)
    for i, value in enumerate(values):
        cluster = [found[j] for j in range(i) if values[j] - value <= 1e-3 * size]
        x = start.standard_normal(len(d))
        for _ in range(5):
            for _ in range(2):
                for other in cluster:
                    x -= (other @ x) * other
            x = solve_shifted(d, e, value, x / np.linalg.norm(x), np.finfo(float).eps * size)
            x /= np.linalg.norm(x)
        for _ in range(2):
            for other in cluster:
                x -= (other @ x) * other
        found.append(x / np.linalg.norm(x))
    vectors = np.array(found).reshape(-1, len(d)).T
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values, vectors


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for lo in range(0, batch.num_rows, SLICE):
        part = batch.slice(lo, SLICE)
        flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
        yield part, flat.reshape(part.num_rows, -1)


def _summed_rows(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the matrix that ``prepare`` makes of a block of them.

    Each task sends one partial matrix, row by row; a row's parts are added where
    they meet, so the driver receives a single matrix.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in _matrices(batch):
                total = prepare(x) if total is None else total + prepare(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "v"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, v in zip(batch.column("i").to_pylist(), batch.column("v")):
                v = v.values.to_numpy(zero_copy_only=False)
                rows[i] = rows[i] + v if i in rows else v.copy()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array(list(rows.values()))], ["i", "v"])

    schema = f"i int, v array<{kind}>"
    parts = vectors.select("vector").mapInArrow(partial, schema).repartition("i").mapInArrow(merged, schema)
    return np.array([r.v for r in sorted(parts.collect(), key=lambda r: r.i)])


def _moments(y: np.ndarray) -> np.ndarray:
    """Count, sums and products of a block's columns in one matrix."""
    y = np.column_stack([np.ones(len(y)), y])
    return y.T @ y


def _covariance(moments: np.ndarray) -> np.ndarray:
    mean = moments[0, 1:] / moments[0, 0]
    return moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` has the commonest length (of equally common ones the longest)."""
    sizes = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("vector") == (top["size"] if top else -1))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit over every row of ``vector`` (array<long>, equal lengths, no nulls); None without rows."""
    sums = _summed_rows(vectors, lambda x: np.append(len(x), x.sum(0))[None], "bigint")
    if not len(sums):
        return None
    n, *sums = (int(s) for s in sums[0])
    unfit = Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), 0.0)
    covariance = _covariance(_summed_rows(vectors, lambda x: _moments(unfit.centred(x)), "double"))
    values, found = leading_components(covariance, components)
    return Whitening(n, sums, found, values, float(np.trace(covariance)))


def whitened_covariance(vectors: DataFrame, fit: Whitening) -> np.ndarray:
    """Covariance of the whitened rows, measured on them; the identity up to rounding."""
    return _covariance(_summed_rows(vectors, lambda x: _moments(fit.apply(x)), "double"))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one value per component) of every row.

    ``deviation`` is the exact squared distance from the mean, times n squared.
    Repeated rows stay repeated, and other columns are ignored.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _matrices(batch):
                exact = pa.array([str(v) for v in shared.value.deviations(x)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), exact, pa.array(list(shared.value.apply(x)), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"],
                )

    rows = vectors.select(F.col("vec_id").cast("long"), "vector")
    out = rows.mapInArrow(run, "vec_id long, deviation string, whitened array<double>")
    return out.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def fixed_point(embeddings: DataFrame, scale: int, offset: int) -> DataFrame:
    """``vec_id`` and ``vector``: each entry c as floor(scale * c) + offset.

    Rows are dropped whose embedding is null or holds entries that are null, not
    finite or beyond the range of a long.
    """
    entry = lambda c: F.floor(c.cast("double") * scale)
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * scale) < 2.0**62, F.lit(False)))
    kept = embeddings.where(F.col("embedding").isNotNull() & finite)
    return kept.select("vec_id", F.transform("embedding", lambda c: entry(c) + F.lit(offset)).alias("vector"))


def whitened_components(embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000, components: int = COMPONENTS) -> DataFrame:
    """One row per embedding and component, numbered from 1 by falling variance.

    ``explained`` is the component's share of the total variance, and
    ``identity_error`` the largest entry by which the covariance of the whitened
    rows differs from the identity.  Components without variance are left out, so
    an empty table or one whose rows are all equal gives no rows.  Embeddings of
    another length than the commonest take no part.
    """
    vectors = usable(fixed_point(embeddings, scale, offset))
    fit = fit_whitening(vectors, components)
    if fit is None or not len(fit.eigenvalues):
        fit = Whitening(1, [0], np.empty((1, 0)), np.empty(0), 1.0)
        vectors = vectors.where("false")
        error = 0.0
    else:
        error = float(np.abs(whitened_covariance(vectors, fit) - np.eye(len(fit.eigenvalues))).max())
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.eigenvalues]).cast("array<double>")
    rows = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
