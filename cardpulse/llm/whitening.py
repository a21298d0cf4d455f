"""Whitening of embeddings: centred vectors on the leading components of their
covariance, each scaled to variance one.

Vectors count in steps of 1/256, so that equal ones are equal to the bit, and
each distinct vector counts once: texts copied a thousandfold do not bend the
components. The covariance comes from sums that tasks make of their own rows,
and only that table of dimension x dimension numbers reaches Spark's driver.
There it is split by spectral divide and conquer: the polar factor of the
covariance less a shift tells the components above the shift from those below,
and each side is split again until single components remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.staging import stage

#: Vectors are counted in this fraction of one.
STEPS = 256
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    ``low`` bounds the least singular value of x from below; the weights follow from it, so that six or
    seven steps do even where that value is near the rounding error. Later steps are plain Halley steps."""
    eye = np.eye(len(a))
    x, low = a / np.linalg.norm(a), _EPS
    for _ in range(50):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square / square)
        r = np.sqrt(1 + d)
        p = r + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * r))) / 2
        q = (p - 1) ** 2 / 4
        w = p + q - 1
        if w > 100:  # products of x alone would lose digits here
            both, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, eye]))
            step = both[:len(a)] @ both[len(a):].T / np.sqrt(w)
        else:
            step = np.linalg.solve(eye + w * x.T @ x, x.T).T
        new = q / w * x + (p - q / w) * step
        new = (new + new.T) / 2
        change, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (p + q * square) / (1 + w * square))
        if change < 1e-10 and low > 1 - 1e-10:
            break
    return x


def components(cov: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    random, size = np.random.default_rng(0), np.linalg.norm(cov)

    def halves(a: np.ndarray) -> tuple[np.ndarray, int]:
        """An orthonormal basis whose first columns span the eigenvectors above a shift, and how many those are."""
        k = len(a)
        middle, best = np.trace(a) / k, None
        spread = np.linalg.norm(a - middle * np.eye(k)) / np.sqrt(k)
        for off in (0, 0.05, -0.05, 0.15, -0.15):  # a shift that meets an eigenvalue leaves it on neither side
            above = (polar_factor(a - (middle + off * spread) * np.eye(k)) + np.eye(k)) / 2
            rank = int(np.clip(np.rint(np.trace(above)), 1, k - 1))
            basis = np.linalg.qr(above @ random.standard_normal((k, rank)), mode="complete")[0]
            basis = np.linalg.qr(np.hstack([above @ basis[:, :rank], basis[:, rank:] - above @ basis[:, rank:]]))[0]
            rest = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
            if best is None or rest < best[0]:
                best = rest, basis, rank
            if rest <= 8 * k * _EPS * size:
                break
        return best[1], best[2]

    def split(a: np.ndarray, basis: np.ndarray, wanted: int) -> list[tuple[float, np.ndarray]]:
        k = len(a)
        if k == 1 or np.linalg.norm(a - np.trace(a) / k * np.eye(k)) <= k * _EPS * size:
            return [(a[i, i], basis[:, i]) for i in range(k)]
        turn, rank = halves(a)
        out = []
        for part in (turn[:, :rank], turn[:, rank:]):
            if len(out) < wanted:
                inner = part.T @ a @ part
                out += split((inner + inner.T) / 2, basis @ part, wanted - len(out))
        return out

    found = sorted(split(cov, np.eye(len(cov)), most), key=lambda c: -c[0])[:most] if len(cov) else []
    vectors = np.column_stack([v for _, v in found]) if found else np.empty((len(cov), 0))
    return np.array([e for e, _ in found]), vectors / np.linalg.norm(vectors, axis=0)


class Whitening(NamedTuple):
    """What was learnt from the distinct vectors: their number, their sums, the leading components as columns,
    the variance along each, the variance of all dimensions, and how far whitened vectors are from uncorrelated."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float | None = None

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors in steps, NaN along components without variance."""
        spread = np.where(self.variances > len(self.sums) * _EPS * self.total, self.variances, np.nan)
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(spread)


def in_steps(vector: str) -> Column:
    """The vector as whole steps, or null if it is null or any entry is null or not finite."""
    def finite(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    steps = F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS))
    return F.when(F.forall(vector, finite), steps)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _summed(rows: DataFrame, size: int, term: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of ``term``, which gives ``size`` numbers for a matrix of vectors."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(term(_matrix(b, "x")) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [total.ravel()]})

    parts = rows.select("x").mapInArrow(own, f"part array<{kind}>").select(F.posexplode("part").alias("at", "v"))
    out = np.zeros(size, np.int64 if kind == "bigint" else float)
    for r in parts.groupBy("at").agg(F.sum("v").alias("v")).collect():
        out[r["at"]] = r["v"]
    return out


def fit(rows: DataFrame, most: int = 4) -> Whitening:
    """Learn up to ``most`` components from the distinct vectors in ``x``, all of one length."""
    distinct = stage(rows.select("x").distinct(), "distinct-vectors")
    n, size = distinct.agg(F.count("x"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not n or not size:
        return Whitening(n, np.zeros(size, np.int64), np.empty((size, 0)), np.empty(0), 0.0)
    sums = _summed(distinct, size, lambda x: x.sum(axis=0), "bigint")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    cov = _summed(distinct, size * size, products).reshape(size, size) / n
    variances, vectors = components((cov + cov.T) / 2, most)
    found = Whitening(n, sums, vectors, variances, float(np.trace(cov)))

    def white_products(x: np.ndarray) -> np.ndarray:
        white = found.project(x)
        return np.hstack([white.T @ white, white.sum(axis=0)[:, None]])

    k = len(variances)
    white = _summed(distinct, k * (k + 1), white_products).reshape(k, k + 1) / n
    gap = np.abs(white[:, :k] - np.outer(white[:, k], white[:, k]) - np.eye(k))
    return found._replace(identity_error=None if np.isnan(gap).all() else float(np.nanmax(gap)))


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of (n * x - sums) ** 2 of each vector, null where it exceeds 64 bits."""
    about = ((n * x.astype(float) - sums) ** 2).sum(axis=1)
    with np.errstate(over="ignore"):
        exact = ((n * x - sums) ** 2).sum(axis=1)
    return pa.array(exact, mask=about > 9.2e18)


def whiten(rows: DataFrame, most: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whiten the vectors of ``rows``: for each row, one row a component with ``key``, component (from 1, by falling
    variance), n (distinct vectors), deviation (the exact squared distance from the mean, in steps and times n
    squared), whitened, explained (the component's share of all variance) and identity_error (the largest entry by
    which the whitened vectors' covariance differs from the identity).

    Rows whose vector is null, empty or has a null or infinite entry or NaN are left out, and so are vectors of
    another length than the most frequent one (of equally frequent ones, the longest). Where all vectors agree there
    is no variance: whitened is null, and so is explained if no dimension has any. A deviation beyond 64 bits is null.
    Rows that repeat a key each count; other columns are ignored."""
    valid = rows.select(F.col(key).alias("id"), in_steps(vector).alias("x")).where("size(x) > 0")
    usual = valid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    valid = valid.where(F.size("x") == (usual["size"] if usual else 0))
    found = fit(valid, most)
    k = len(found.variances)
    explained = pa.array(found.variances / found.total if found.total else [None] * k, pa.float64())
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, m = _matrix(batch, "x"), batch.num_rows
            row, part = np.repeat(np.arange(m), k), np.tile(np.arange(k), m)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(part + 1, pa.int32()), pa.array(np.full(m * k, found.n)),
                 _deviation(x, found.n, found.sums).take(pa.array(row)), pa.array(found.project(x).ravel(), from_pandas=True),
                 explained.take(pa.array(part)), pa.array([found.identity_error] * (m * k), pa.float64())], names)

    kind = rows.schema[key].dataType.simpleString()
    return valid.mapInArrow(apply, f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
                                   "identity_error double").withColumnRenamed("id", key)
