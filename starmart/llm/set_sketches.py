"""Near duplicates by SetSketch: documents whose sets of three-word shingles overlap by at least 85%.

A sketch has ``REGISTERS`` registers. Each keeps the smallest of the set's hashed
shingles under a hash function of its own, as the whole part of its logarithm:
minima on an exponential scale, cut off at both ends. The sketch of a union is the
register-wise maximum, and registers of similar sets are often equal, so

1. six neighbouring registers form a band, and documents meet where a band is equal.
   Sets as similar as asked for meet nowhere once in some four million times;
2. in each band every set is compared with the pivot, which meets the most others in
   all bands and so is the least edited copy. What a band still holds from unconnected
   groups is then compared across groups; digests inside that join (registers that
   differ, and a lower bound for shingles that differ) leave few pairs to look at;
3. sets that met are first judged by their sketches: how many registers are larger,
   smaller and equal gives a likelihood for each possible similarity. Pairs for which
   the one asked for is all but impossible go;
4. the rest is verified on the whole sets, and links join into components.

Equal sets count as one from the start. Documents of fewer than three words have one
shingle, all their words; NULL, empty and blank texts have none and are linked with
nothing. Rows that repeat a ``doc_id`` are judged each by its own text. Rows without one
take no part; they are kept and have no component. Other columns do not matter, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_batches import TextSlice, find_words, mix, run_hashes, runs_within_rows, text_slices
from starmart.operators.components import connected_components
from starmart.sources.tables import new_root, read_stored, write_table

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
BANDS = 32
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
#: Registers count steps of this factor; RATE keeps those of the smallest sets above 0.
BASE = 1.001
RATE = 20
SEED = 13
#: A pair goes when the similarity asked for is less likely than the best estimate by more than e to this power.
LEAST_LIKELY = 18.0
#: Sets as similar as asked for differ in more registers than this once in a billion times (six standard deviations).
MOST_APART = int(REGISTERS * (1 - SIMILAR_PERCENT / 100) + 6 * (REGISTERS * SIMILAR_PERCENT / 100 * (1 - SIMILAR_PERCENT / 100)) ** 0.5)
SKETCHED_AT_ONCE = 4096
PARITY_LONGS = 8
#: Lowest bits of 16 registers fit into one long.
_NIBBLES = REGISTERS // 16
_FACTORS = np.random.default_rng(SEED).integers(1 << 62, (1 << 63) - 1, REGISTERS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, in order of their hashes, and the bounds of each row."""
    words = find_words(part, lowered=True)
    rows, _, hashes = runs_within_rows(words, SHINGLE_WORDS)
    counts = np.diff(words.bounds)
    for length in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == length)
        if len(short):
            hashes = np.r_[hashes, run_hashes(words.hashes, length)[words.bounds[short]]]
            rows = np.r_[rows, short]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[first], np.searchsorted(rows[first], np.arange(part.rows + 1))


def set_names(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each whole set, the same for equal sets."""
    return mix(mix(np.add.reduceat(mix(hashes), starts) + sizes.astype(np.uint64))).view(np.int64)


def parities(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set whether each of ``64 * PARITY_LONGS`` hash buckets holds an odd number of its shingles, packed."""
    bits = np.uint64(1) << (hashes & np.uint64(63))
    place = (hashes >> np.uint64(6)) % np.uint64(PARITY_LONGS)
    packed = [np.bitwise_xor.reduceat(np.where(place == k, bits, 0), starts) for k in range(PARITY_LONGS)]
    return np.stack(packed, axis=1).view(np.int64)


def sketches(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of each set (sets x registers); sets are not empty."""
    if len(starts) > SKETCHED_AT_ONCE:
        parts = range(0, len(starts), SKETCHED_AT_ONCE)
        ends = np.r_[starts[SKETCHED_AT_ONCE::SKETCHED_AT_ONCE], len(hashes)]
        return np.vstack([
            sketches(hashes[starts[i] : end], starts[i : i + SKETCHED_AT_ONCE] - starts[i]) for i, end in zip(parts, ends)
        ])
    least = np.empty((len(starts), REGISTERS))
    for k, factor in enumerate(_FACTORS):
        least[:, k] = np.minimum.reduceat(hashes * factor, starts)
    # The least of evenly spread numbers becomes the least of exponentially spread ones.
    spread = -np.log1p(-(least + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, 65535).astype(np.uint16)


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of two sets' union."""
    return np.maximum(one, other)


def _chance_larger(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def similarity_odds(one: np.ndarray, other: np.ndarray, n: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most likely Jaccard similarity of each pair of sketches, and how much less likely the one asked for is.

    ``n`` and ``m`` are the sizes of the sets. The second result is a difference of log-likelihoods, 0 where the
    estimate reaches the similarity asked for and infinite where the sizes rule it out.
    """
    larger, smaller = (one > other).sum(axis=1), (one < other).sum(axis=1)
    u = n / (n + m)
    most = np.minimum(n, m) / np.maximum(n, m)
    grid = np.linspace(0, 1, 401)[:, None]
    steps = grid * most
    up, down = _chance_larger(u - (1 - u) * steps), _chance_larger((1 - u) - u * steps)
    tiny = 1e-12
    likely = (
        larger * np.log(np.maximum(up, tiny)) + smaller * np.log(np.maximum(down, tiny))
        + (one.shape[1] - larger - smaller) * np.log(np.maximum(1 - up - down, tiny))
    )
    best = likely.argmax(axis=0)
    asked = np.where(steps >= SIMILAR_PERCENT / 100 - 0.5 * most / (len(grid) - 1), likely, -np.inf).max(axis=0)
    return steps[best, np.arange(len(n))], likely.max(axis=0) - asked


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document the size and name of its set and, once per slice for equal sets, the sketch."""

    def profile(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                ids = batch.column(0).slice(part.first_row, part.rows)
                hashes, bounds = shingle_sets(part)
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                names, registers, odd = np.zeros(part.rows, np.int64), *np.full((2, part.rows), None, dtype=object)
                if len(some):
                    starts = bounds[:-1][some]
                    names[some] = set_names(hashes, starts, sizes[some])
                    # Sketches of the first copies alone; their shingles are picked out row by row.
                    named = some[ids.is_valid().to_numpy(zero_copy_only=False)[some]]
                    chosen = named[np.sort(np.unique(names[named], return_index=True)[1])]
                if len(some) and len(chosen):
                    picked = np.repeat(np.isin(np.arange(part.rows), chosen), sizes)
                    own = hashes[picked], np.r_[0, np.cumsum(sizes[chosen])[:-1]]
                    for column, values in ((registers, sketches(*own)), (odd, parities(*own))):
                        column[chosen] = [v.tobytes() for v in values]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes.astype(np.int64)),
                     pa.array(names, mask=sizes == 0), pa.array(registers, pa.binary()), pa.array(odd, pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "sketch", "parity"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(profile, "doc_id bigint, n_shingles bigint, set_id bigint, sketch binary, parity binary")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), REGISTERS)


def _bands(sets: DataFrame) -> DataFrame:
    """A row for each band of each set."""

    def band(batches):
        for batch in batches:
            registers = _registers(batch.column(1)).astype(np.uint64).reshape(-1, BANDS, BAND_REGISTERS)
            names = mix(np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), registers.shape[:2]).copy())
            for k in range(BAND_REGISTERS):
                names = mix(names + registers[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
            ids = np.repeat(batch.column(0).to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(names.ravel().view(np.int64)), pa.array(ids)], ["band", "set_id"])

    return sets.select("set_id", "sketch").mapInArrow(band, "band bigint, set_id bigint")


def _digests(sets: DataFrame) -> DataFrame:
    """Parities and the four lowest bits of all registers, in columns of longs that a join compares quickly."""
    names = [f"odd{k}" for k in range(PARITY_LONGS)] + [f"low{k}" for k in range(_NIBBLES)]

    def pack(batches):
        for batch in batches:
            low = (_registers(batch.column(2)) & 15).astype(np.uint64).reshape(-1, _NIBBLES, 16)
            low = (low << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64).view(np.int64)
            odd = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.int64).reshape(-1, PARITY_LONGS)
            longs = [pa.array(column) for column in (*odd.T.copy(), *low.T.copy())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *longs], ["set_id", "n", *names])

    columns = ", ".join(f"{name} bigint" for name in ("set_id", "n", *names))
    return sets.select("set_id", "n_shingles", "sketch", "parity").mapInArrow(pack, columns)


def _shingles_apart(one: Callable[[str], Column], other: Callable[[str], Column]) -> Column:
    """Sets differ in at least as many shingles as their parities do."""
    return sum((F.bit_count(one(f"odd{k}").bitwiseXOR(other(f"odd{k}"))) for k in range(PARITY_LONGS)), F.lit(0))


def _registers_apart(one: Callable[[str], Column], other: Callable[[str], Column]) -> Column:
    """In how many registers the lowest bits differ; at least as many registers differ in all."""
    apart = F.lit(0)
    for k in range(_NIBBLES):
        x = one(f"low{k}").bitwiseXOR(other(f"low{k}"))
        x = x.bitwiseOR(F.shiftright(x, 2))
        apart = apart + F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(0x1111111111111111)))
    return apart


def _similar_sizes(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= SIMILAR_PERCENT * F.greatest(n, m)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, root: str, name: str) -> DataFrame:
    """The pairs (a, b) of sets that are as similar as asked for, first by their sketches, then by their shingles."""
    spark = docs.sparkSession

    def possible(batches):
        for batch in batches:
            if batch.num_rows:
                n, m = (batch.column(c).to_numpy().astype(float) for c in ("n", "m"))
                _, odds = similarity_odds(_registers(batch.column("x")), _registers(batch.column("y")), n, m)
                yield batch.select(["a", "b"]).filter(pa.array(odds <= LEAST_LIKELY))

    one = sets.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("x"))
    other = sets.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("y"))
    met = pairs.join(one, "a").join(other, "b").where(_similar_sizes(F.col("n"), F.col("m")))
    write_table(met.mapInArrow(possible, "a bigint, b bigint"), root, f"{name}_candidates")
    pairs = read_stored(spark, root, f"{name}_candidates")

    def whole(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                hashes, bounds = shingle_sets(part)
                wanted = batch.column(0).slice(part.first_row, part.rows).to_numpy()
                sizes = np.diff(bounds)
                found = np.zeros(part.rows, np.int64)
                some = np.flatnonzero(sizes)
                if len(some):
                    found[some] = set_names(hashes, bounds[:-1][some], sizes[some])
                # Another text under the same doc_id is another set.
                own = np.flatnonzero((found == wanted) & (sizes > 0))
                shingles = [hashes[bounds[r] : bounds[r + 1]].tobytes() for r in own]
                yield pa.RecordBatch.from_arrays([pa.array(wanted[own]), pa.array(shingles, pa.binary())], ["set_id", "shingles"])

    used = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    holders = sets.join(used, "set_id").select("set_id", F.col("doc_id").alias("holder"))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(holders, F.col("doc_id") == F.col("holder"))
    full = texts.select("set_id", "text").mapInArrow(whole, "set_id bigint, shingles binary")
    write_table(full, root, f"{name}_sets")
    full = read_stored(spark, root, f"{name}_sets")

    def overlap(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = full.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    other = full.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    write_table(pairs.join(one, "a").join(other, "b").mapInArrow(overlap, "a bigint, b bigint").distinct(), root, f"{name}_links")
    return read_stored(spark, root, f"{name}_links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the smallest id it reaches over links, itself included) and
    ``kept``, true for the document that gives its component the name."""
    spark = docs.sparkSession
    root = new_root(spark, "set-sketches")
    write_table(_profiles(docs), root, "profiles")
    profiles = read_stored(spark, root, "profiles")
    known = profiles.where("set_id is not null and doc_id is not null")
    # Copies in other slices have sketches of their own, which are equal; the largest is any but NULL.
    write_table(
        known.groupBy("set_id", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.max("sketch").alias("sketch"), F.max("parity").alias("parity")
        ),
        root, "sets",
    )
    sets = read_stored(spark, root, "sets")

    bands = _bands(sets)
    write_table(bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), root, "shared")
    write_table(bands.join(read_stored(spark, root, "shared"), "band"), root, "members")
    members = read_stored(spark, root, "members")
    # The set that shares its bands with the most others is the least edited copy and links most of them.
    central = members.groupBy("set_id").agg((F.sum("members") * (1 << 20) + F.pmod("set_id", F.lit(1 << 20))).alias("central"))
    write_table(members.select("band", "set_id").join(central, "set_id"), root, "ranked")
    ranked = read_stored(spark, root, "ranked")
    write_table(ranked.groupBy("band").agg(F.max_by("set_id", "central").alias("pivot")), root, "pivots")
    write_table(ranked.select("band", "set_id").join(read_stored(spark, root, "pivots"), "band"), root, "met")
    met = read_stored(spark, root, "met")
    pairs = met.where("pivot != set_id").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    links = _verified(pairs, sets, docs, root, "pivot")
    write_table(connected_components(links), root, "groups")

    # Bands that still hold several groups: compare their members across groups, each pair in one band.
    groups = read_stored(spark, root, "groups")
    placed = met.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "band", "pivot", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    rows = placed.where("set_id != pivot").join(mixed.select("band"), "band").join(_digests(sets), "set_id")
    write_table(rows, root, "open_bands")
    left, right = (read_stored(spark, root, "open_bands").alias(side) for side in "lr")
    l, r = (lambda c: F.col(f"l.{c}")), (lambda c: F.col(f"r.{c}"))
    apart = _shingles_apart(l, r)
    crossing = left.join(
        right,
        (l("band") == r("band")) & (l("set_id") < r("set_id")) & (l("component") != r("component"))
        & _similar_sizes(l("n"), r("n"))
        # With d shingles in one set only, n + m - d are twice those in common and n + m + d twice those in all.
        & (100 * (l("n") + r("n") - apart) >= SIMILAR_PERCENT * (l("n") + r("n") + apart))
        & (_registers_apart(l, r) <= MOST_APART),
    ).select(l("set_id").alias("a"), r("set_id").alias("b")).distinct()
    more = _verified(crossing, sets, docs, root, "crossing")

    # Named by smallest document first, a component's smallest node is its result.
    names = sets.select("set_id", F.struct("doc_id", "set_id").alias("name"))
    named = links.union(more).join(names.toDF("a", "u"), "a").join(names.toDF("b", "v"), "b").select("u", "v")
    components = connected_components(named).select("node.set_id", F.col("component.doc_id").alias("component_id"))
    write_table(
        sets.select("set_id", "doc_id").join(components, "set_id", "left").select(
            "set_id", F.coalesce("component_id", "doc_id").alias("first")
        ),
        root, "firsts",
    )
    first = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return profiles.join(read_stored(spark, root, "firsts"), "set_id", "left").select(
        "doc_id", "n_shingles", first.alias("component_id"), F.coalesce(first == F.col("doc_id"), F.lit(True)).alias("kept")
    )
