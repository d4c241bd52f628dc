"""Quality rules: fixed limits on text statistics and a trained n-gram classifier.

A document first has to pass two plain rules (enough words, not mostly
repeated three-word runs). A logistic regression over hashed word and character
n-grams, trained on labelled documents and calibrated to probabilities,
decides about the rest against a fixed threshold. Documents are scored in
Arrow batches; whole texts count, whatever their length.

NULL and empty texts have no words and fail the plain rules. Without labelled
documents of both kinds there is no classifier and the plain rules decide
alone. Rows are judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_batches import (
    TextSlice, Words, covered, find_words, repeated, row_keys, runs_within_rows, span_hashes, sums_by_row, text_slices,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_RUN = 3
#: A document is rejected when the classifier is at least four to one against it.
KEEP_PROBABILITY = 0.2
TRAINING_ROWS = 2000
HASH_BITS = 16
SYMBOLS = b"#*$%&|<>"
#: Odd factors of the characters of a run, so that their order counts.
GRAM_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)

VERDICT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, probability double, kept boolean"
)

_is_symbol = np.zeros(256, dtype=bool)
_is_symbol[list(SYMBOLS)] = True


@dataclass
class QualityModel:
    """Weights of hashed n-grams and the calibration that turns a score into a probability."""

    word_weights: np.ndarray
    character_weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -50, 50)))


def _word_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single words and word pairs, with the bounds of each row."""
    pairs = words.hashes.copy()
    pairs[1:] += words.hashes[:-1] * np.uint64(3)
    last = len(words.hashes)
    firsts = words.bounds[:-1][words.bounds[:-1] < last]
    pairs[firsts] = words.hashes[firsts]
    grams = np.empty(2 * last, dtype=np.int64)
    grams[0::2] = words.hashes >> np.uint64(64 - HASH_BITS)
    grams[1::2] = (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)
    return grams, 2 * words.bounds


def _character_grams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of four characters, one from each character on, with the bounds of each row; the last are shorter."""
    leads = np.flatnonzero((part.data & 0xC0) != 0x80)
    characters = part.data[leads].astype(np.uint32)
    widths = np.diff(np.r_[leads, len(part.data)])
    for k in (1, 2, 3):
        wide = np.flatnonzero(widths > k)
        characters[wide] = characters[wide] << np.uint32(8) | part.data[leads[wide] + k]
    bounds = np.searchsorted(leads, part.offsets)
    hashes = characters * GRAM_FACTORS[0]
    for ahead in range(1, len(GRAM_FACTORS)):
        hashes[:-ahead] += characters[ahead:] * GRAM_FACTORS[ahead]
        # What lies behind the end of a row does not count.
        for back in range(1, ahead + 1):
            at = bounds[1:] - back
            at = at[(at >= bounds[:-1]) & (at + ahead < len(characters))]
            hashes[at] -= characters[at + ahead] * GRAM_FACTORS[ahead]
    hashes ^= hashes >> np.uint32(15)
    return ((hashes * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)).astype(np.int64), bounds


def _scores(part: TextSlice, words: Words, model: QualityModel) -> np.ndarray:
    total = np.full(part.rows, model.bias)
    for (grams, bounds), weights in (
        (_word_grams(words), model.word_weights), (_character_grams(part), model.character_weights),
    ):
        total += sums_by_row(weights[grams], bounds) / np.maximum(np.diff(bounds), 1)
    return total


def text_statistics(part: TextSlice, words: Words) -> dict[str, np.ndarray]:
    """Counts per row: words, their characters, symbols, lines seen before and words in repeated runs."""
    inside = np.zeros(len(part.data) + 1, dtype=np.int8)
    inside[words.starts] = 1
    np.subtract.at(inside, words.ends, 1)
    characters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((part.data & 0xC0) != 0x80)

    breaks = np.flatnonzero(part.data == 10)
    starts = np.sort(np.r_[part.offsets[:-1], breaks + 1])
    ends = np.sort(np.r_[breaks, part.offsets[1:]])
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    line_rows = np.searchsorted(part.offsets, starts, side="right") - 1
    _, first = np.unique(row_keys(line_rows, span_hashes(part.data, starts, ends)), return_index=True)
    lines = np.bincount(line_rows, minlength=part.rows) - np.bincount(line_rows[first], minlength=part.rows)

    rows, at, hashes = runs_within_rows(words, REPEAT_RUN)
    again = at[repeated(row_keys(rows, hashes))]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sums_by_row(characters, part.offsets),
        "n_symbols": sums_by_row(_is_symbol[part.data], part.offsets),
        "n_dup_lines": lines,
        "n_repeat_words": sums_by_row(covered(again, REPEAT_RUN, len(words.starts)), words.bounds),
    }


def _judge(texts: pa.Array, model: QualityModel | None) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Statistics and verdicts of consecutive rows, with the first row they belong to."""
    for part in text_slices(texts):
        words = find_words(part)
        out = text_statistics(part, words)
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
            100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]
        )
        out["probability"] = model.probability(_scores(part, words, model)) if model else np.full(part.rows, np.nan)
        out["kept"] = ~out["base_failed"] & ~(out["probability"] < KEEP_PROBABILITY)
        yield part.first_row, out


def quality_verdicts(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Per document its statistics, the classifier's probability of good quality and the verdict."""

    def judge(batches):
        for batch in batches:
            for first, out in _judge(batch.column(1), model):
                ids = batch.column(0).slice(first, len(out["kept"]))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, out.values())], ["doc_id", *out])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(judge, VERDICT_SCHEMA)


def keep_good_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that pass, with all their columns, whatever those are called."""
    at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            verdicts = [out["kept"] for _, out in _judge(batch.column(at), model)]
            yield batch.filter(pa.array(np.concatenate(verdicts))) if verdicts else batch

    return docs.mapInArrow(keep, docs.schema)


def _training_rows(batches) -> Iterator[pa.RecordBatch]:
    """Each labelled text as counts of its hashed n-grams; character n-grams follow the word n-grams."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            words = find_words(part)
            grams, shares = [], []
            for r in range(part.rows):
                own, weight = [], []
                for offset, (values, bounds) in ((0, _word_grams(words)), (1 << HASH_BITS, _character_grams(part))):
                    found, counts = np.unique(values[bounds[r] : bounds[r + 1]], return_counts=True)
                    own.append(found + offset)
                    weight.append(counts / max(1, counts.sum()))
                grams.append(np.concatenate(own).astype(np.int32))
                shares.append(np.concatenate(weight).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first_row, part.rows), pa.array(grams), pa.array(shares)],
                ["good", "grams", "shares"],
            )


def _fit(rows: pa.Table, weights: np.ndarray, steps: int = 150) -> tuple[np.ndarray, float]:
    """Logistic regression by full-batch gradient steps scaled per weight; mild shrinkage."""
    good = rows["good"].to_numpy().astype(float)
    grams = rows["grams"].combine_chunks()
    at = grams.flatten().to_numpy()
    share = rows["shares"].combine_chunks().flatten().to_numpy()
    bounds = np.r_[0, np.cumsum(rows["grams"].combine_chunks().value_lengths().to_numpy())]
    size = 2 << HASH_BITS
    w, bias, seen, seen_bias = np.zeros(size), 0.0, np.full(size, 1e-10), 1e-10
    lengths = np.diff(bounds)
    for _ in range(steps):
        z = sums_by_row(share * w[at], bounds) + bias
        error = weights * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - good)
        gradient = np.bincount(at, weights=share * np.repeat(error, lengths), minlength=size) + 1e-7 * w
        seen += gradient**2
        seen_bias += error.sum() ** 2
        w -= 0.5 * gradient / np.sqrt(seen)
        bias -= 0.1 * error.sum() / np.sqrt(seen_bias)
    return w, bias


def _calibrate(scores: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through held-out scores (smoothed targets, Newton steps)."""
    n_good, n_bad = good.sum(), (1 - good).sum()
    target = np.where(good > 0, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.c_[scores, np.ones(len(scores))]
    beta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        slope = x.T @ (weights * (p - target)) + 1e-3 * (beta - [1, 0])
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(float(beta[0]), 1e-3), float(beta[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, *, training_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit the classifier on at most ``training_rows`` labelled documents, half of them of each kind.

    The rows are those whose hashed ids come first, so reruns agree. A fifth
    of them is held out to calibrate the probabilities. Both kinds weigh the
    same in training and calibration. Returns None when either kind has fewer
    than five labelled documents.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("good"))
    halves = [
        known.where(F.col("good") == kind).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(training_rows // 2)
        for kind in (0, 1)
    ]
    chosen = F.broadcast(halves[0].unionByName(halves[1]))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id"))
    rows = (
        texts.select("good", F.col("text").cast("string"))
        .mapInArrow(_training_rows, "good int, grams array<int>, shares array<float>")
        .toArrow()
    )
    good = rows["good"].to_numpy()
    if min(np.sum(good == 0), np.sum(good == 1)) < 5:
        return None
    held_out = np.zeros(len(good), dtype=bool)
    for kind in (0, 1):
        held_out[np.flatnonzero(good == kind)[::5]] = True
    weights = np.where(good == 1, 0.5 / np.mean(good == 1), 0.5 / np.mean(good == 0))
    w, bias = _fit(rows.filter(pa.array(~held_out)), weights[~held_out])
    checks = rows.filter(pa.array(held_out))
    bounds = np.r_[0, np.cumsum(checks["grams"].combine_chunks().value_lengths().to_numpy())]
    scores = sums_by_row(
        checks["shares"].combine_chunks().flatten().to_numpy() * w[checks["grams"].combine_chunks().flatten().to_numpy()], bounds
    ) + bias
    slope, shift = _calibrate(scores, good[held_out].astype(float), weights[held_out])
    size = 1 << HASH_BITS
    return QualityModel(w[:size].astype(np.float32), w[size:].astype(np.float32), bias, slope, shift)
