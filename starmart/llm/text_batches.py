"""Words, lines and shingles of whole Arrow batches as NumPy arrays.

A word is a maximal run of bytes other than space and the controls 9 to 13;
UTF-8 never uses those bytes inside a longer character, so the text's bytes
can be cut without decoding them. Words, lines and runs of words are told
apart by 64-bit hashes, which keeps every step a vector operation. Batches
are cut into slices of a few megabytes, so memory does not follow the size
of a batch; only a single longer document makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
HASH_BLOCK = 1 << 18
_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
_BYTE_BASE = 0xD6E8FEB86659FD93
_WORD_BASE = 0xA0761D6478BD642F


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
LOWERED_BYTE_VALUES = BYTE_VALUES.copy()
LOWERED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SEPARATOR = np.zeros(256, dtype=bool)
IS_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, HASH_BLOCK + 1)
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b & _MASK, dtype=np.uint64)])
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


@dataclass
class TextSlice:
    """Consecutive rows of a batch: their UTF-8 bytes and where each row's text begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in text order; ``bounds[r]:bounds[r + 1]`` are those of row r."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column of texts into slices of about ``max_bytes``; a NULL text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        stop = min(stop, len(texts))
        own = offsets[row : stop + 1]
        yield TextSlice(row, everything[own[0] : own[-1]], own - own[0])
        row = stop
    # Workers live on between tasks: give back what earlier batches took.
    pa.default_memory_pool().release_unused()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + HASH_BLOCK, side="right")))
        base, size = starts[i], int(ends[j - 1] - starts[i])
        up, down = _byte_powers.upto(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[base : base + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[e] - sums[s]) * down[s])
        i = j
    return out


def find_words(part: TextSlice, *, lowered: bool = False) -> Words:
    """The words of every row; ``lowered`` makes A-Z count as a-z in their hashes."""
    inside = np.zeros(len(part.data) + 2, dtype=bool)
    inside[1:-1] = ~IS_SEPARATOR[part.data]
    begins, finishes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(part.data))]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    values = LOWERED_BYTE_VALUES if lowered else BYTE_VALUES
    return Words(starts, ends, np.searchsorted(starts, part.offsets), span_hashes(part.data, starts, ends, values))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, whatever rows they lie in."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    up, _ = _word_powers.upto(length)
    for k in range(length):
        total += hashes[k : k + n] * up[k]
    return mix(total)


def runs_within_rows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and hash of every run of ``length`` words that lies in one row."""
    hashes = run_hashes(words.hashes, length)
    rows = words.rows()[: len(hashes)]
    first = np.flatnonzero(words.bounds[rows + 1] - np.arange(len(hashes)) >= length)
    return rows[first], first, hashes[first]


def row_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between rows even where the hashed content is equal."""
    return mix(hashes + (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``length`` that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1].astype(np.int32)
    change -= np.bincount(np.minimum(starts + length, size), minlength=size + 1)[: size + 1].astype(np.int32)
    return np.cumsum(change[:size]) > 0


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[r]:bounds[r + 1]]`` for each row r."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, dtype=kind)
    np.cumsum(values, out=total[1:], dtype=kind)
    return total[bounds[1:]] - total[bounds[:-1]]
