"""Nearest neighbours by randomly rotated one-bit codes.

Every vector is turned by one random rotation and kept as the signs of its
coordinates plus two numbers: its length and how well the signs match its
direction. From them the inner product with a query is estimated together with
a bound on the error. Only vectors whose bound leaves them a chance to be among
the nearest are compared exactly, on the original numbers.

The index covers every row and is stored in blocks. Queries, packed in blocks
too, meet each block of vectors once. A task keeps the k best of each query over
all blocks it reads and sends only those, so what is sent follows the number of
queries and tasks; the distances kept so far also rule out vectors of later blocks.

Vectors that are NULL, zero, hold NULL or non-finite numbers, or have another
length than most, take no part. Equal distances are ranked by the smaller id.
Rows that repeat an id count once, by the smallest of their vectors. Other columns
do not matter, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.vector_blocks import ShortLists
from starmart.sources.tables import new_root, read_stored, write_table

NEIGHBOURS = 10
BLOCK_VECTORS = 2048
BLOCK_QUERIES = 512
#: Bounds are this many standard errors of the estimate wide.
BOUND_WIDTH = 4.0
SEED = 20

_INDEX = "ids binary, vectors binary, codes binary, lengths binary, matches binary"
_FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that take part, as (vec_id, embedding array<double>), all of the most frequent length."""
    vector = F.col("embedding").cast("array<double>")
    whole = vectors.where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    ).select(F.col("vec_id").cast("bigint"), vector.alias("embedding"))
    root = new_root(vectors.sparkSession, "vectors")
    write_table(whole.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), root, "vectors")
    whole = read_stored(vectors.sparkSession, root, "vectors")
    sizes = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def _rotation(size: int) -> np.ndarray:
    turned, triangle = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return turned * np.sign(np.diag(triangle))


def _matrices(batches, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, ``most`` rows at a time."""
    ids, rows = [], []
    for batch in batches:
        ids.append(batch.column(0).to_numpy())
        rows.append(batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 0)))
        while sum(map(len, ids)) >= most:
            all_ids, matrix = np.concatenate(ids), np.concatenate([r for r in rows if len(r)])
            yield all_ids[:most], matrix[:most]
            ids, rows = [all_ids[most:]], [matrix[most:]]
    if sum(map(len, ids)):
        yield np.concatenate(ids), np.concatenate([r for r in rows if len(r)])


def build_index(vectors: DataFrame) -> DataFrame:
    """Blocks of codes, correction numbers and original vectors of all usable rows."""

    def encode(batches):
        for ids, matrix in _matrices(batches, BLOCK_VECTORS):
            lengths = np.linalg.norm(matrix, axis=1)
            turned = matrix @ _rotation(matrix.shape[1]) / lengths[:, None]
            matches = np.abs(turned).sum(axis=1) / np.sqrt(matrix.shape[1])
            parts = ids, matrix, np.packbits(turned > 0, axis=1), lengths, matches
            yield pa.RecordBatch.from_arrays(
                [pa.array([p.tobytes()], pa.binary()) for p in parts], ["ids", "vectors", "codes", "lengths", "matches"]
            )

    root = new_root(vectors.sparkSession, "vector-index")
    write_table(vectors.mapInArrow(encode, _INDEX), root, "blocks")
    return read_stored(vectors.sparkSession, root, "blocks")


def _search_block(queries: np.ndarray, query_ids: np.ndarray, best: ShortLists, ids, matrix, codes, lengths, matches) -> None:
    """Add a block's nearest vectors to the best found so far, which score by their distance below zero."""
    size, k = matrix.shape[1], best.k
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    reach = np.linalg.norm(queries, axis=1)
    turned = (queries @ _rotation(size) / reach[:, None]).astype(np.float32)
    cosine = (turned @ signs.T) / matches
    error = BOUND_WIDTH * np.sqrt(np.maximum(1 - matches**2, 0) / matches**2 / max(size - 1, 1)) + 1e-5
    both = 2 * reach[:, None] * lengths
    squares = reach[:, None] ** 2 + lengths**2 - both * cosine
    nearest, farthest = squares - both * error, squares + both * error
    found = []
    for q in range(len(queries)):
        # The query's own row takes a place too, hence one more.
        limit = np.partition(farthest[q], k)[k] if len(ids) > k else np.inf
        chosen = np.flatnonzero((nearest[q] <= min(limit, best.least[q] ** 2)) & (ids != query_ids[q]))
        distances = np.sqrt(((matrix[chosen] - queries[q]) ** 2).sum(axis=1))
        found.append((np.full(len(chosen), q), -distances, ids[chosen]))
    best.merge(*map(np.concatenate, zip(*found)))


def nearest_neighbours(index: DataFrame, queries: DataFrame, *, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's k nearest vectors other than its own row: query_id, rank, vec_id, score (Euclidean distance)."""

    def bundle(batches):
        for ids, matrix in _matrices(batches, BLOCK_QUERIES):
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())], ["query_ids", "queries"]
            )

    def search(batches):
        best: dict[bytes, tuple[np.ndarray, ShortLists]] = {}
        for batch in batches:
            for r in range(batch.num_rows):
                raw = {name: batch.column(name)[r].as_buffer() for name in batch.schema.names}
                query_ids, ids = (np.frombuffer(raw[name], np.int64) for name in ("query_ids", "ids"))
                asked = np.frombuffer(raw["queries"]).reshape(len(query_ids), -1)
                _, found = best.setdefault(query_ids.tobytes(), (query_ids.copy(), ShortLists(len(query_ids), k, np.float64)))
                matrix = np.frombuffer(raw["vectors"]).reshape(len(ids), -1)
                codes = np.frombuffer(raw["codes"], np.uint8).reshape(len(ids), -1)
                lengths, matches = np.frombuffer(raw["lengths"]), np.frombuffer(raw["matches"])
                _search_block(asked, query_ids, found, ids, matrix, codes, lengths, matches)
        for query_ids, found in best.values():
            columns = query_ids[found.at], found.ids, -found.scores
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])

    root = new_root(index.sparkSession, "vector-queries")
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    write_table(queries.repartition(blocks).mapInArrow(bundle, "query_ids binary, queries binary"), root, "queries")
    met = index.crossJoin(read_stored(index.sparkSession, root, "queries"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = met.mapInArrow(search, _FOUND)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
