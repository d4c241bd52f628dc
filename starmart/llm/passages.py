"""Passages that repeat across documents: seed, extend, and cut the later copies.

A passage counts as repeated from ``MIN_WORDS`` words on. Every run of that
many words (a window) holds nine five-word runs; the one with the smallest
hash is its anchor (winnowing), so equal windows always have equal anchors.

1. **Seed.** Each task lists its documents' anchors. Neighbouring windows that
   share an anchor travel together as one run, which is the anchor extended
   both ways as far as it decides.
2. **Join.** Runs meet in the bucket of their anchor. A window whose full
   64-bit hash an earlier document also has is a repeat. Windows of anchors
   that are very frequent in the whole table, such as a short phrase that many
   documents hold in different surroundings, meet in a bucket of their own
   hash instead, so they spread over all tasks.
3. **Extend.** Overlapping repeats of a document merge into maximal passages.

A task first settles repeats among its own documents and sends only the
earliest copy of a window, so a passage that a third of all documents hold
is sent once per slice of text. All runs of a slice for one bucket are packed
into one row. Buckets are read in sorted order, each of them once.

``doc_id`` has to identify a text: rows that repeat an id are treated alike
and never count as copies of each other. Rows without an id, and NULL, empty
or short texts, neither lose words nor take any from others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_batches import Words, find_words, mix, repeated, run_hashes, runs_within_rows, sums_by_row, text_slices

MIN_WORDS = 13
ANCHOR_WORDS = 5
SEED_SLICE_BYTES = 4 << 20
#: Anchors are dealt into so many buckets a shuffle partition; one bucket at a time is in memory.
BUCKETS_PER_PARTITION = 16
#: Anchors are counted in 2 ** COUNT_BITS cells. Those in a cell with FREQUENT times its even share are frequent.
COUNT_BITS = 16
FREQUENT = 4

#: Neighbouring windows of one anchor: document, first word, and how many; below zero if they are known to be repeats.
_RUN = np.dtype([("doc_id", "<i8"), ("at", "<i4"), ("n", "<i4")])
_SEEDS = "bucket int, runs binary, windows binary"
_PASSAGES = "doc_id bigint, passage bigint"
_DIGEST = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each stretch over which all keys stay the same."""
    n = len(keys[0])
    change = np.ones(n, dtype=bool)
    change[1:] = False
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(change)
    return first, np.diff(np.r_[first, n])


def _held_before(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which entries have a key that an entry with a smaller owner has too."""
    out = np.zeros(len(keys), dtype=bool)
    twice = np.flatnonzero(repeated(keys))
    if len(twice):
        found, group = np.unique(keys[twice], return_inverse=True)
        least = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(least, group, owners[twice])
        out[twice] = least[group] < owners[twice]
    return out


def _window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, hash and anchor of every window that lies in one row."""
    rows, at, windows = runs_within_rows(words, MIN_WORDS)
    short = run_hashes(words.hashes, ANCHOR_WORDS)
    anchors = short[at]
    for k in range(1, MIN_WORDS - ANCHOR_WORDS + 1):
        np.minimum(anchors, short[at + k], out=anchors)
    return rows, at, windows, anchors


def _cells(anchors: np.ndarray) -> np.ndarray:
    return (mix(anchors) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _cell_counts(batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    for batch in batches:
        for part in text_slices(batch.column(0), SEED_SLICE_BYTES):
            counts += np.bincount(_cells(_window_anchors(find_words(part))[3]), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])


def _frequent_cells(texts: DataFrame) -> np.ndarray:
    """Which cells hold anchors of very many windows; at most 65,536 counts reach the driver."""
    found = texts.select("text").mapInArrow(_cell_counts, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts * len(counts) > FREQUENT * counts.sum()


def _seed_rows(batches, buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per slice of text and bucket of anchors: the runs of windows, and the windows' full hashes."""
    for batch in batches:
        for part in text_slices(batch.column(1), SEED_SLICE_BYTES):
            ids = batch.column(0).to_numpy(zero_copy_only=False)[part.first_row : part.first_row + part.rows]
            words = find_words(part)
            rows, at, windows, anchors = _window_anchors(words)
            if not len(at):
                continue
            owners = ids[rows]
            known = _held_before(windows, owners)
            anchors = np.where(frequent[_cells(anchors)], windows, anchors)
            anchors[known] = 0
            # `at` jumps by one inside a row only, so windows of a run are neighbours in the text.
            first, length = _runs(rows, known, anchors, at - np.arange(len(at)))
            start = at[first] - words.bounds[rows[first]]
            # Settled repeats need no partner; spread them by their place.
            key = np.where(known[first], mix(owners[first].astype(np.uint64) + start.astype(np.uint64)), anchors[first])
            bucket = (mix(key) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, first, length = bucket[order], first[order], length[order]
            sent = np.where(known[first], 0, length)
            runs = np.empty(len(order), dtype=_RUN)
            runs["doc_id"], runs["at"], runs["n"] = owners[first], start[order], np.where(known[first], -length, length)
            data = windows[np.repeat(first - np.cumsum(sent) + sent, sent) + np.arange(sent.sum())]
            begin, size = _runs(bucket)
            raw = runs.view(np.uint8).reshape(len(runs), _RUN.itemsize)
            ends = np.r_[0, np.cumsum(sent)[begin + size - 1]] * 8
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[begin]),
                    # Bytes of one place stand together, so that leading zeros compress.
                    pa.array([raw[a : a + n].T.tobytes() for a, n in zip(begin, size)], pa.binary()),
                    pa.Array.from_buffers(
                        pa.binary(), len(begin), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())]
                    ),
                ],
                ["bucket", "runs", "windows"],
            )


def _repeats(batches) -> Iterator[pa.RecordBatch]:
    """Passages of windows that an earlier document holds too; rows come sorted by bucket."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, group in groupby(rows, key=itemgetter(0)):
        _, packed, hashes = zip(*group)
        raw = np.concatenate([np.frombuffer(p, dtype=np.uint8).reshape(_RUN.itemsize, -1) for p in packed], axis=1)
        runs = np.ascontiguousarray(raw.T).view(_RUN).ravel()
        doc, at, n = runs["doc_id"], runs["at"].astype(np.int64), runs["n"].astype(np.int64)
        sent = np.maximum(n, 0)
        of = np.repeat(np.arange(len(runs)), sent)
        held = np.flatnonzero(_held_before(np.frombuffer(b"".join(hashes), dtype="<u8"), doc[of]))
        of, places = of[held], held - (np.cumsum(sent) - sent - at)[of[held]]
        first, length = _runs(of, places - np.arange(len(places))) if len(of) else (held, held)
        settled = np.flatnonzero(n < 0)
        starts = np.r_[places[first], at[settled]]
        ends = starts + np.r_[length, -n[settled]] + MIN_WORDS - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[doc[of[first]], doc[settled]]), pa.array(starts << 32 | ends)], ["doc_id", "passage"]
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document that repeats words of documents with smaller ids: the passages, as start << 32 | end in words."""
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    frequent = _frequent_cells(texts)
    seeds = texts.mapInArrow(lambda batches: _seed_rows(batches, buckets, frequent), _SEEDS)
    found = seeds.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeats, _PASSAGES)
    return found.groupBy("doc_id").agg(F.collect_list("passage").alias("passages"))


def _removed(passages: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which words of a slice lie in a passage of their row."""
    change = np.zeros(bounds[-1] + 1, dtype=np.int32)
    spans = passages.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = pc.fill_null(passages.value_lengths(), 0).to_numpy()
    first = np.repeat(bounds[:-1], counts)
    np.add.at(change, first + (spans >> 32), 1)
    np.add.at(change, first + (spans & 0xFFFFFFFF), -1)
    return np.cumsum(change[:-1]) > 0


def _with_passages(docs: DataFrame) -> DataFrame:
    """Documents with their passages as a last column."""
    found = repeated_passages(docs).withColumnRenamed("doc_id", "__passages_of")
    return docs.join(found, docs["doc_id"] == found["__passages_of"], "left").select(
        *[docs[c] for c in docs.columns], found["passages"].alias("__passages")
    )


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """All documents and columns; words of repeated passages, with the white space behind them, are cut from ``text``."""
    columns, place = docs.columns, docs.columns.index("text")

    def cut(batches):
        for batch in batches:
            texts = []
            for part in text_slices(batch.column(place)):
                words = find_words(part)
                gone = _removed(batch.column(len(columns)).slice(part.first_row, part.rows), words.bounds)
                change = np.zeros(len(part.data) + 1, dtype=np.int8)
                followed = np.r_[words.starts[1:], len(part.data)]
                last = words.bounds[1:][np.diff(words.bounds) > 0] - 1
                followed[last] = part.offsets[1:][np.diff(words.bounds) > 0]
                np.add.at(change, words.starts[gone], 1)
                np.add.at(change, followed[gone], -1)
                stay = np.cumsum(change[:-1], dtype=np.int8) == 0
                offsets = np.r_[0, np.cumsum(sums_by_row(stay, part.offsets))].astype(np.int32)
                texts.append(pa.Array.from_buffers(
                    pa.string(), part.rows, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(part.data[stay].tobytes())]
                ))
            new = pa.concat_arrays(texts) if texts else pa.array([], pa.string())
            new = pc.if_else(pc.is_valid(batch.column(place)), new, pa.scalar(None, pa.string()))
            arrays = [new if k == place else batch.column(k) for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    return _with_passages(docs).mapInArrow(cut, docs.schema)


def passage_digests(docs: DataFrame) -> DataFrame:
    """Per document its words, how many lie in repeated passages, and the SHA-256 of the others joined by spaces."""

    def digest(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words = find_words(part)
                gone = _removed(batch.column(2).slice(part.first_row, part.rows), words.bounds)
                hashes = []
                for r in range(part.rows):
                    own = slice(words.bounds[r], words.bounds[r + 1])
                    text = part.data[part.offsets[r] : part.offsets[r + 1]].tobytes().split()
                    if gone[own].any():
                        text = [word for word, left in zip(text, gone[own]) if not left]
                    hashes.append(hashlib.sha256(b" ".join(text)).hexdigest())
                ids = batch.column(0).slice(part.first_row, part.rows)
                counts = [np.diff(words.bounds), sums_by_row(gone, words.bounds)]
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, counts), pa.array(hashes)], ["doc_id", "n_words", "n_removed", "kept_sha256"]
                )

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return _with_passages(narrow).mapInArrow(digest, _DIGEST)
