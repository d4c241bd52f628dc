"""Hard negatives: for an anchor and a positive, rows of other labels that score almost as high.

Entries are scaled to whole numbers, so scores (inner products) are exact. The
pairs that matter are found block by block and then sorted as a stream:

1. every task scores blocks of rows against blocks of anchors and keeps each
   anchor's best rows of its own label; the best of all tasks are its positives;
2. a positive of score p opens a window from 30% to 90% of p. In a second pass
   every task keeps, for each window, its best rows of other labels;
3. positives and negatives are packed into keys of anchor, falling score and id,
   dealt out by anchor and sorted while they are shuffled. One pass over the
   sorted keys opens a window at each positive and emits what falls into it.

What is sent follows the number of anchors and tasks, never the number of pairs,
and no anchor's rows are held together. Anchors meet all rows in blocks.

Rows without an id or a label, and vectors that are NULL or hold a NULL or
non-finite entry, take no part. Rows that repeat an id count once, by their
smallest label and then smallest vector. Only vectors of equal length are
compared. Scaled entries beyond 2**28 count as 2**28, so that scores fit into
64 bits. Anchors without a positive, and positives without a negative in their
window, give no rows; so does an empty table.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.vector_blocks import ShortLists, finite_vector, matrices
from starmart.sources.tables import new_root, read_stored, write_table

POSITIVES = 5
NEGATIVES = 10
#: Negatives score between these percentages of the positive's score.
WINDOW_PERCENT = (30, 90)
SCALE = 256
BLOCK_ANCHORS = 256
MOST = 1 << 28

MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
_BLOCKS = "ids binary, labels binary, vectors binary"
_PAIRS = "anchor_id bigint, negative boolean, score bigint, vec_id bigint"
#: Anchor, falling score, positives before negatives, id; unsigned and big-endian, so bytes sort like the numbers.
_KEY = struct.Struct(">QQ?Q")
_SIGN = 1 << 63


def labelled_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that take part, one per id: vec_id, label, vector."""
    vector, whole = finite_vector("embedding")
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    one = known.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("bigint").alias("label"), vector.alias("vector"))).alias("row")
    )
    return one.select("vec_id", "row.label", "row.vector")


def _packed(rows: DataFrame, most: int, extra: str = "") -> DataFrame:
    """Blocks of ids, labels and scaled vectors; ``extra`` names an array column of fixed length to pack too."""

    def pack(batches):
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            for some, matrix in matrices(batch, "vector", most):
                scaled = np.clip(np.floor(SCALE * matrix), -MOST, MOST)
                parts = [ids[some], labels[some], scaled]
                if extra:
                    parts.append(batch.column(extra).take(pa.array(some)).flatten().to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], names)

    names = ["ids", "labels", "vectors"] + [extra] * bool(extra)
    return rows.mapInArrow(pack, _BLOCKS + (f", {extra} binary" if extra else ""))


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles hold them as long as they stay below 2**53."""
    if anchors.shape[1] * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) < 1 << 53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.T.astype(np.int64)


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, dict[str, np.ndarray], np.ndarray]]:
    """Each meeting of a block of anchors with a block of rows: the anchors' name, both blocks, and the scores."""
    for batch in batches:
        for r in range(batch.num_rows):
            raw = {name: batch.column(name)[r].as_buffer() for name in batch.schema.names}
            block = {n: np.frombuffer(v, np.float64 if n.endswith("vectors") else np.int64) for n, v in raw.items()}
            anchors, rows = (
                block[v].reshape(len(block[i]), -1) for v, i in (("anchor_vectors", "anchor_ids"), ("vectors", "ids"))
            )
            if anchors.shape[1] == rows.shape[1]:
                yield raw["anchor_ids"].to_pybytes(), block, _scores(anchors, rows)


def _pair_rows(anchor_ids: np.ndarray, found: ShortLists, negative: bool) -> pa.RecordBatch:
    columns = anchor_ids[found.at], np.full(len(found.at), negative), found.scores, found.ids
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "negative", "score", "vec_id"])


def _best_of_own_label(batches):
    lists: dict[bytes, tuple[np.ndarray, ShortLists]] = {}
    for name, block, scores in _meetings(batches):
        ids, found = lists.setdefault(name, (block["anchor_ids"].copy(), ShortLists(len(scores), POSITIVES)))
        alike = block["anchor_labels"][:, None] == block["labels"]
        found.add(scores, block["ids"], alike & (ids[:, None] != block["ids"]))
    for ids, found in lists.values():
        yield _pair_rows(ids, found, False)


def _best_in_windows(batches):
    lists: dict[bytes, tuple[np.ndarray, list[ShortLists]]] = {}
    low, high = WINDOW_PERCENT
    for name, block, scores in _meetings(batches):
        ids, found = lists.setdefault(
            name, (block["anchor_ids"].copy(), [ShortLists(len(scores), NEGATIVES) for _ in range(POSITIVES)])
        )
        other = block["anchor_labels"][:, None] != block["labels"]
        # Bounds of the whole numbers in each window; an absent positive has the empty window of a negative score.
        opened = block["windows"].reshape(len(ids), POSITIVES)
        least, most = -(-low * opened // 100), high * opened // 100
        for k, window in enumerate(found):
            window.add(scores, block["ids"], other & (scores >= least[:, k, None]) & (scores <= most[:, k, None]))
    for ids, found in lists.values():
        for window in found:
            yield _pair_rows(ids, window, True)


def _key(anchor_id: int, score: int, negative: bool, vec_id: int) -> bytes:
    return _KEY.pack(anchor_id + _SIGN, _SIGN - 1 - score, negative, vec_id + _SIGN)


def emit_negatives(keys: Iterable[tuple[bytes, None]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Walk sorted keys once: each positive opens a window, which takes the next rows that fall into it."""
    low, high = WINDOW_PERCENT
    anchor, windows = None, []
    for key, _ in keys:
        of, score, negative, vec_id = _KEY.unpack(key)
        score, vec_id = _SIGN - 1 - score, vec_id - _SIGN
        if of != anchor:
            anchor, windows = of, []
        if not negative:
            windows.append([vec_id, score, 0])
            continue
        for window in windows:
            positive_id, positive_score, taken = window
            if taken < NEGATIVES and low * positive_score <= 100 * score <= high * positive_score:
                window[2] += 1
                yield anchor - _SIGN, positive_id, taken + 1, vec_id, positive_score, score


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and positive its hard negatives, ranked from 1 by falling score.

    ``vectors`` has the columns vec_id, label and embedding; ``is_anchor`` tells by vec_id which rows are anchors.
    """
    spark = vectors.sparkSession
    root = new_root(spark, "hard-negatives")
    write_table(labelled_vectors(vectors), root, "rows")
    rows = read_stored(spark, root, "rows")
    write_table(_packed(rows, 2048), root, "blocks")
    blocks = read_stored(spark, root, "blocks")
    anchors = rows.where(is_anchor)

    def against(packed: DataFrame, name: str) -> DataFrame:
        write_table(packed, root, name)
        asked = read_stored(spark, root, name)
        return blocks.crossJoin(asked.withColumnsRenamed({n: f"anchor_{n}" for n in ("ids", "labels", "vectors")}))

    found = against(_packed(anchors, BLOCK_ANCHORS), "anchors").mapInArrow(_best_of_own_label, _PAIRS)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
    best = found.groupBy("anchor_id").agg(F.slice(ordered, 1, POSITIVES).alias("best"))
    write_table(best, root, "positives")
    positives = read_stored(spark, root, "positives")

    scores = F.transform("best", lambda p: -p["below"])
    filled = F.slice(F.concat(scores, F.array_repeat(F.lit(-1).cast("bigint"), POSITIVES)), 1, POSITIVES)
    opened = anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", filled.alias("windows"))
    negatives = against(_packed(opened, BLOCK_ANCHORS, "windows"), "windows").mapInArrow(_best_in_windows, _PAIRS)
    chosen = positives.select("anchor_id", F.explode("best").alias("p")).select(
        "anchor_id", F.lit(False).alias("negative"), (-F.col("p.below")).alias("score"), "p.vec_id"
    )
    keys = chosen.union(negatives.distinct()).rdd.map(lambda r: (_key(r.anchor_id, r.score, r.negative, r.vec_id), None))
    dealt = keys.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), partitionFunc=lambda key: zlib.crc32(key[:8])
    )
    return spark.createDataFrame(dealt.mapPartitions(emit_negatives), MINED, verifySchema=False)
