"""Token ids packed into rows of fixed length.

Texts are tokenized and packed by best fit, longest piece first: each piece
goes to the fullest row that still has room, which a segment tree over the free
space finds in a few steps. Documents longer than a row are cut into pieces and
nothing is lost: every piece names its document and where it begins in it.
NULL and empty texts have no tokens and appear in no row.

Both matrices, token ids and positions, are stored as one row of little-endian
32-bit integers each, which readers map to arrays without decoding.

Rows that repeat are packed as often as they occur; an empty table gives no rows.

Each task packs what it reads, some millions of tokens at a time, so no tokens
are shuffled and memory stays bounded.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 2048
TOKENS_AT_ONCE = 1 << 21
PADDING = 50256
#: White space as the pattern sees it, in runs too long for its look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SCHEMA = (
    "token_ids binary, position_ids binary, cumulative_lengths array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>"
)


def load_encoding(ranks: str | None = None) -> tiktoken.Encoding:
    """The encoding of a rank file, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text. Long runs of white space are one word each, but for the last space before another word."""
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_ordinary(text[at : run.start()]), encoding._encode_single_piece(text[run.start() : end])]
        at = end
    if not parts:
        return encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
    return np.concatenate([np.array(part, dtype=np.int32) for part in (*parts, encoding.encode_ordinary(text[at:]))])


class FreeSpace:
    """Rows by their free space, in a segment tree whose nodes count the rows below them."""

    def __init__(self, largest: int):
        self.size = 1 << largest.bit_length()
        self.counts = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def _change(self, space: int, by: int) -> None:
        node = space + self.size
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return a row with the least free space that is enough, and that space."""
        node = need + self.size
        while not self.counts[node]:
            while node & 1:  # a right child: go up until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        space = node - self.size
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece numbers; pieces of at most ``capacity`` are placed longest first."""
    free, rows = FreeSpace(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        found = free.take_tightest(need)
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        row, space = found
        rows[row].append(piece)
        free.add(row, space - need)
    return rows


def _pack(ids: list[int], tokens: list[np.ndarray], capacity: int, padding: int) -> Iterator[pa.RecordBatch]:
    """Rows of the packed matrix for some documents."""
    pieces = [(d, at) for d, own in enumerate(tokens) for at in range(0, len(own), capacity)]
    lengths = np.array([min(capacity, len(tokens[d]) - at) for d, at in pieces], dtype=np.int64)
    rows = best_fit(lengths, capacity)
    for begin in range(0, len(rows), 256):
        some = rows[begin : begin + 256]
        matrix = np.full((len(some), capacity), padding, dtype="<i4")
        positions = np.zeros((len(some), capacity), dtype="<i4")
        ends, docs, offsets = [], [], []
        for r, row in enumerate(some):
            at = 0
            ends.append([0])
            for piece in row:
                d, start = pieces[piece]
                size = lengths[piece]
                matrix[r, at : at + size] = tokens[d][start : start + size]
                positions[r, at : at + size] = np.arange(size)
                at += size
                ends[-1].append(at)
            docs.append([ids[pieces[p][0]] for p in row])
            offsets.append([pieces[p][1] for p in row])
        matrices = ([row.tobytes() for row in rows_of] for rows_of in (matrix, positions))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(rows_of, pa.binary()) for rows_of in matrices), pa.array(ends, pa.list_(pa.int32())), pa.array(docs, pa.list_(pa.int64())), pa.array(offsets, pa.list_(pa.int64()))],
            ["token_ids", "position_ids", "cumulative_lengths", "doc_ids", "doc_offsets"],
        )


def pack_documents(
    docs: DataFrame, encoding: tiktoken.Encoding, *, row_tokens: int = ROW_TOKENS, padding: int = PADDING
) -> DataFrame:
    """Packed rows: token ids, positions that restart at each piece, and where pieces end and come from."""

    def pack(batches):
        ids: list[int] = []
        tokens: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = encode_text(encoding, text.as_py() or "")
                ids.append(doc_id)
                tokens.append(own)
                waiting += len(own)
                if waiting >= TOKENS_AT_ONCE:
                    yield from _pack(ids, tokens, row_tokens, padding)
                    ids, tokens, waiting = [], [], 0
        if waiting:
            yield from _pack(ids, tokens, row_tokens, padding)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, _SCHEMA)
