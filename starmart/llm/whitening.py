"""Whitening of embeddings by an eigendecomposition that grows vector by vector.

Entries are scaled to whole numbers; every distinct vector counts once in the fit.

1. Each task keeps the eigenvalues and eigenvectors of the vectors it has seen.
   A new vector, less their mean, is a rank-one update: the new eigenvalues are
   the roots of the secular equation, after entries that change nothing and
   repeated eigenvalues are set aside (deflation).
2. Two tasks' spectra combine the same way, one update per eigenvector of the
   smaller one and one for the distance of the means, in a tree of tasks.
3. The leading eigenvectors span a small space in which the covariance is worked
   out anew over all vectors (Rayleigh-Ritz), until nothing of it points outside.

A task holds one square matrix of the vector length, whatever the number of rows,
and the driver gets one matrix. An update costs the cube of the length.

Vectors that are NULL, hold a NULL or non-finite entry, or have another length
than most, take no part in fit or result. Repeated rows each get their result; a
NULL id stays NULL. Scaled entries beyond 2**28 count as 2**28. Directions in
which all vectors agree are no components, so a table without two different
vectors gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.vector_blocks import finite_vector, matrices
from starmart.sources.tables import new_root, read_stored, write_table

COMPONENTS = 4
SCALE = 256
MOST = 1 << 28
#: Further eigenvectors that the refinement looks at besides those wanted.
GUARDS = 8
#: The refinement ends when what points outside its space is below this share of the largest eigenvalue.
CLOSE_ENOUGH = 1e-13
MOST_REFINEMENTS = 8
#: Steps towards a root square its error, so one of this share of the distance is the last.
SETTLED = 1e-8
_EPSILON = np.finfo(float).eps

WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - root)), one behind each pole, and the matrix of poles less roots.

    Each root is sought as its distance from the closer pole, which keeps small distances exact. Steps follow the
    two neighbouring poles; a step that would leave the known interval halves it instead.
    """
    k = len(poles)
    ends = np.r_[poles[1:], poles[-1] + weights.sum()]
    half = (ends - poles) / 2
    left = np.tri(k, dtype=float)
    middle = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1)
    near_left = (middle >= 0) | (np.arange(k) == k - 1)
    origin = np.where(near_left, poles, ends)
    distance = poles - origin[:, None]
    here, there = poles - origin, ends - origin
    low = np.where(near_left, np.where(middle >= 0, 0.0, half), -half)
    high = np.where(near_left, np.where(middle >= 0, half, 2 * half), 0.0)
    step_from = (low + high) / 2
    for _ in range(60):
        apart = distance - step_from[:, None]
        terms = weights / apart
        slopes = terms / apart
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, step_from, low), np.where(value < 0, high, step_from)
        before = np.einsum("ij,ij->i", slopes, left)
        behind = slopes.sum(axis=1) - before
        a, b = here - step_from, there - step_from
        curve = value - a * before - b * behind
        linear = (a + b) * value - a * b * (before + behind)
        root = np.sqrt(np.maximum(linear**2 - 4 * a * b * value * curve, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(linear <= 0, (linear - root) / (2 * curve), 2 * a * b * value / (linear + root))
        moved = step_from + step
        moved = np.where((moved >= low) & (moved <= high), moved, (low + high) / 2)
        step, step_from = np.abs(moved - step_from), moved
        if np.all(step <= SETTLED * np.abs(moved)):
            break
    return origin + step_from, distance - step_from[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``vector`` times itself to the matrix."""
    part = vectors.T @ vector
    size = part @ part
    small = 8 * _EPSILON * max(values[-1], size)
    alike = np.diff(values) <= small
    if alike.any():
        # Turn the vectors of a repeated eigenvalue so that only the last one meets the new vector.
        vectors = vectors.copy()
        edges = np.flatnonzero(np.diff(np.r_[False, alike, False]))
        for start, last in zip(edges[::2], edges[1::2]):
            mirror = part[start : last + 1].copy()
            length = np.linalg.norm(mirror)
            if length == 0:
                continue
            sign = -1.0 if mirror[-1] > 0 else 1.0
            mirror[-1] -= sign * length
            group = vectors[:, start : last + 1]
            vectors[:, start : last + 1] = group - np.outer(group @ mirror, mirror) * (2 / (mirror @ mirror))
            part[start:last], part[last] = 0.0, sign * length
    live = np.flatnonzero(np.abs(part) * np.sqrt(size) > small)
    if not len(live):
        return values, vectors
    poles, k = values[live], len(live)
    roots, apart = _secular_roots(poles, part[live] ** 2)
    # The vector for which these roots are exact; with it the new eigenvectors are orthogonal.
    row, column = np.indices((k, k), sparse=True)
    gaps = np.where(row < column, poles[:, None] - poles, np.vstack([poles[1:, None] - poles, np.ones(k)]))
    exact = np.sqrt(np.abs(np.prod(-apart / gaps, axis=0)))
    turn = (np.copysign(exact, part[live]) / apart).T
    turn /= np.linalg.norm(turn, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[live], vectors[:, live] = roots, vectors[:, live] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and exact sums of the vectors seen, and the eigendecomposition of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector of whole numbers."""
        if self.n:
            centred = (vector - self.sums / self.n) * np.sqrt(self.n / (self.n + 1))
            self.values, self.vectors = add_rank_one(self.values, self.vectors, centred)
        self.n += 1
        self.sums = self.sums + vector

    def combine(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of vectors."""
        if not self.n or not other.n:
            return self if self.n else other
        values, vectors = self.values, self.vectors
        apart = other.sums / other.n - self.sums / self.n
        updates = other.vectors * np.sqrt(np.maximum(other.values, 0))
        for update in (*updates.T, apart * np.sqrt(self.n / (self.n + other.n) * other.n)):
            if update.any():
                values, vectors = add_rank_one(values, vectors, update)
        return Spectrum(self.n + other.n, self.sums + other.sums, values, vectors)


@dataclass
class Whitening:
    """How vectors of one length are centred, turned and scaled; columns of ``directions`` are the components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    total: float
    identity_error: float = 0.0

    def apply(self, scaled: np.ndarray) -> np.ndarray:
        return (scaled - self.sums / self.n) @ self.directions / np.sqrt(self.values)


def _scaled(batch: pa.RecordBatch, column: str):
    for rows, matrix in matrices(batch, column):
        yield rows, np.clip(np.floor(SCALE * matrix), -MOST, MOST).astype(np.int64)


def _usual_length(vectors: DataFrame) -> tuple[DataFrame, int | None]:
    """The rows that take part, as (vec_id, vector), and their length."""
    vector, whole = finite_vector("embedding")
    known = vectors.where(whole & (F.size("embedding") > 0)).select(F.col("vec_id").cast("bigint"), vector.alias("vector"))
    sizes = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (known.where(F.size("vector") == sizes["size"]), sizes["size"]) if sizes else (known, None)


def _spectrum(fit: DataFrame, size: int) -> Spectrum:
    def decompose(batches):
        found = Spectrum.empty(size)
        for batch in batches:
            for vector in batch.column(0).flatten().to_numpy().reshape(-1, size):
                found.add(vector)
        parts = found.sums, found.values, found.vectors
        yield pa.RecordBatch.from_arrays(
            [pa.array([found.n]), *(pa.array([p.tobytes()], pa.binary()) for p in parts)], ["n", "sums", "values", "vectors"]
        )

    def loaded(r) -> Spectrum:
        return Spectrum(r.n, np.frombuffer(r.sums, np.int64), np.frombuffer(r["values"]), np.frombuffer(r.vectors).reshape(size, size))

    parts = fit.mapInArrow(decompose, "n bigint, sums binary, values binary, vectors binary")
    return parts.rdd.map(loaded).treeReduce(Spectrum.combine)


def _summed(fit: DataFrame, size: int, of) -> np.ndarray:
    """Sum of a small array that ``of`` makes from each batch of vectors, added up in a tree of tasks."""

    def partial(batches):
        total = 0.0
        for batch in batches:
            total = total + of(batch.column(0).flatten().to_numpy().reshape(-1, size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

    return fit.mapInArrow(partial, "total array<double>").rdd.map(lambda r: np.array(r.total)).treeReduce(np.add)


def fit_whitening(vectors: DataFrame, *, components: int = COMPONENTS) -> Whitening | None:
    """The leading ``components`` of all distinct vectors; None if no two vectors differ."""
    known, size = _usual_length(vectors)
    if size is None:
        return None

    def scale(batches):
        for batch in batches:
            for _, scaled in _scaled(batch, "vector"):
                yield pa.RecordBatch.from_arrays([pa.array(list(scaled), pa.list_(pa.int64()))], ["x"])

    root = new_root(vectors.sparkSession, "whitening")
    write_table(known.select("vector").mapInArrow(scale, "x array<bigint>").distinct(), root, "fit")
    fit = read_stored(vectors.sparkSession, root, "fit")
    found = _spectrum(fit, size)
    n, sums, mean = found.n, found.sums, found.sums / found.n
    if found.values[-1] <= 0:
        return None
    space = found.vectors[:, ::-1][:, : components + GUARDS]
    for _ in range(MOST_REFINEMENTS):
        space, _ = np.linalg.qr(space)

        def reach(x, space=space):
            centred = x - mean
            return np.r_[(centred**2).sum(), (centred.T @ (centred @ space)).ravel()] / n

        total, *image = _summed(fit, size, reach)
        image = np.reshape(image, space.shape)
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        directions = space @ turn
        outside = np.abs(image @ turn - directions * values)[:, :components].max()
        if outside <= CLOSE_ENOUGH * values[0] * size:
            break
        space = image @ turn
    kept = np.flatnonzero(values[:components] > size * _EPSILON * values[0])
    model = Whitening(n, sums, values[kept], directions[:, kept], float(total))

    def products(x):
        white = model.apply(x)
        return white.T @ white / n

    covariance = _summed(fit, size, products).reshape(len(kept), -1)
    model.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Each vector's whitened coordinates, one row per component.

    ``deviation`` is the squared distance from the mean times the squared number of fitted vectors, as an exact
    whole number, or NULL where 64 bits do not hold it. ``explained`` is the component's share of all variance.
    """
    if model is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)

    def apply(batches):
        count = len(model.values)
        for batch in batches:
            ids = batch.column("vec_id")
            for rows, x in _scaled(batch, "vector"):
                far = ((x * float(model.n) - model.sums) ** 2).sum(axis=1)
                # Whole numbers wrap around on the way, but the sum is right wherever it fits.
                exact = ((x * np.int64(model.n) - model.sums) ** 2).sum(axis=1)
                each = [
                    ids.take(pa.array(np.repeat(rows, count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * count, model.n)),
                    pa.array(np.repeat(exact, count), mask=np.repeat(far >= 2.0**63 * (1 - 1e-9), count)),
                    pa.array(model.apply(x).ravel()),
                    pa.array(np.tile(model.values / model.total, len(rows))),
                    pa.array(np.full(len(rows) * count, model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(each, [f.split()[0] for f in WHITENED.split(", ")])

    known, size = _usual_length(vectors)
    return known.where(F.size("vector") == len(model.sums)).mapInArrow(apply, WHITENED)
