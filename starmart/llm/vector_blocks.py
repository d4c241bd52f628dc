"""Tables of vectors packed into blocks, and short lists of best rows kept while blocks stream past."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def finite_vector(name: str) -> tuple[Column, Column]:
    """A vector column as array<double>, and whether it is there and all its entries are finite numbers."""
    vector = F.col(name).cast("array<double>")
    return vector, F.col(name).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def matrices(batch: pa.RecordBatch, column: str, most: int = BLOCK_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a batch, at most ``most`` at a time and of one vector length, as (row numbers, matrix)."""
    lists = batch.column(column)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for start in range(0, len(rows), most):
            some = rows[start : start + most]
            yield some, lists.take(pa.array(some)).flatten().to_numpy().reshape(len(some), int(size))


class ShortLists:
    """For each of several lists the ``k`` rows of highest score, equal scores by smaller id.

    Memory follows the number of lists, not of rows seen. ``at``, ``scores``
    and ``ids`` hold list number, score and id of the kept rows, in order.
    """

    def __init__(self, lists: int, k: int, kind: type = np.int64):
        self.k = k
        self.none = np.iinfo(kind).min if np.issubdtype(kind, np.integer) else -np.inf
        self.least = np.full(lists, self.none, dtype=kind)
        self.at, self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, kind), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Offer a block: scores (lists x rows), the rows' ids, and which of them each list may take."""
        if scores.shape[1] > self.k:
            own = np.partition(np.where(allowed, scores, self.none), -self.k, axis=1)[:, -self.k]
            self.least = np.maximum(self.least, own)
        at, column = np.nonzero(allowed & (scores >= self.least[:, None]))
        self.merge(at, scores[at, column], ids[column])

    def merge(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer single rows."""
        if not len(at):
            return
        at, scores, ids = np.r_[self.at, at], np.r_[self.scores, scores], np.r_[self.ids, ids]
        order = np.lexsort((ids, -scores, at))
        at, scores, ids = at[order], scores[order], ids[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        full = place == self.k - 1
        self.least[at[full]] = scores[full]
        keep = place < self.k
        self.at, self.scores, self.ids = at[keep], scores[keep], ids[keep]
