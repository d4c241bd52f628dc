"""Near duplicates: documents whose sets of five-word shingles overlap by at least 80%.

An exact similarity join with prefix filtering. Two sets can only reach the
threshold if they share one of their rarest shingles, so

1. shingles are ordered rarest first, by counts over all documents in a table
   of fixed size (any fixed order gives the same result, a rare-first one the
   fewest candidates);
2. documents meet on the shingles of their prefix, the rarest fifth. In each
   list the member with the fewest rarer shingles, the least edited copy,
   is the pivot, and all others are compared with it;
3. linked documents are joined into components. What a list still holds from
   different components is compared member by member, which finds every link
   the pivots missed without walking through all pairs of a large group;
4. length, position and suffix filters (the last bounds the difference of two
   sets by the parity of hashed counts) discard most candidates, and each
   remaining pair is verified once on the whole sets.

Equal sets count as one from the start. Documents of fewer than five words
have one shingle, all their words. NULL, empty and blank texts have none and
are linked with nothing; rows without a ``doc_id`` are left out of the search.
Rows that repeat a ``doc_id`` with another text are compared by their own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text_batches import TextSlice, find_words, mix, run_hashes, runs_within_rows, text_slices
from starmart.operators.components import connected_components
from starmart.sources.tables import new_root, read_stored, write_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
COUNT_BITS = 16
PARITY_BITS = 512
_REST = np.uint64((1 << (64 - COUNT_BITS)) - 1)

_PROFILES = (
    "doc_id bigint, text_id bigint, n_shingles bigint, set_id bigint, "
    "parity array<bigint>, fine_parity array<bigint>, prefix array<bigint>"
)


def _shingles(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """All shingle hashes of a slice and the bounds of each row."""
    words = find_words(part, lowered=True)
    rows, _, hashes = runs_within_rows(words, SHINGLE_WORDS)
    counts = np.diff(words.bounds)
    for length in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == length)
        if len(short):
            hashes = np.r_[hashes, run_hashes(words.hashes, length)[words.bounds[short]]]
            rows = np.r_[rows, short]
    order = np.argsort(rows, kind="stable")
    return hashes[order], np.searchsorted(rows[order], np.arange(part.rows + 1))


def _bucket_counts(batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    for batch in batches:
        for part in text_slices(batch.column(0)):
            hashes, _ = _shingles(part)
            counts += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _rare_first(docs: DataFrame) -> np.ndarray:
    """New leading bits for each leading part of a hash, so that rarer shingles get smaller values."""
    texts = docs.select(F.col("text").cast("string"))
    total = texts.mapInArrow(_bucket_counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = total.toPandas()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    ranks = np.empty(len(counts), dtype=np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks << np.uint64(64 - COUNT_BITS)


def _ranked_sets(part: TextSlice, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Each row's distinct shingles, rarest first."""
    hashes, bounds = _shingles(part)
    ranked = ranks[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] | (hashes & _REST)
    for r in range(part.rows):
        yield np.unique(ranked[bounds[r] : bounds[r + 1]])


def _prefix_length(n: int) -> int:
    return n + (-SIMILAR_PERCENT * n) // 100 + 1


def _set_name(shingles: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _parity(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` (a power of two) hash buckets whether it holds an odd number of shingles, packed."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _text_id(text: Column) -> Column:
    """Tells texts under one ``doc_id`` apart."""
    return F.xxhash64(text.cast("string"))


def _profiles(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Per document its set's size, identity, parity bits and, once per slice for equal sets, its prefix.

    The fine parity has about one bit per shingle, so that it tells long documents apart too.
    """

    def profile(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                sizes, names, parities, fine, prefixes, seen = [], [], [], [], [], set()
                for shingles in _ranked_sets(part, ranks):
                    n = len(shingles)
                    name = _set_name(shingles) if n else None
                    first = n > 0 and name not in seen
                    seen.add(name)
                    sizes.append(n)
                    names.append(name)
                    parities.append(_parity(shingles, PARITY_BITS))
                    fine.append(_parity(shingles, max(PARITY_BITS, 1 << n.bit_length())))
                    prefixes.append(shingles[: _prefix_length(n)].view(np.int64) if first else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, part.rows), batch.column(2).slice(part.first_row, part.rows), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                     pa.array(parities, pa.list_(pa.int64())), pa.array(fine, pa.list_(pa.int64())), pa.array(prefixes, pa.list_(pa.int64()))],
                    ["doc_id", "text_id", "n_shingles", "set_id", "parity", "fine_parity", "prefix"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), _text_id(docs["text"]))
    return texts.mapInArrow(profile, _PROFILES)


def _reaches(common: Column, n: Column, m: Column) -> Column:
    """Whether ``common`` shared shingles suffice for two sets of sizes n and m."""
    return 100 * common >= SIMILAR_PERCENT * (n + m - common)


def _position_filter(n: Column, at: Column, m: Column, there: Column) -> Column:
    """Length and position filter at a shared shingle: what may lie before and behind it in both sets."""
    return _reaches(F.least(at, there) + 1 + F.least(n - at - 1, m - there - 1), n, m)


def _suffix_filter(a: Column, n: Column, b: Column, m: Column) -> Column:
    """Sets differ in at least as many shingles as their parity bits do."""
    apart = sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(PARITY_BITS // 64)), F.lit(0))
    return _reaches((n + m - apart) / 2, n, m)


def _fine_suffix_filter(a: Column, n: Column, b: Column, m: Column) -> Column:
    """The suffix filter on fine parities; the longer one is folded to the length of the other."""

    def folded(x, y):
        half = F.size(y)
        return F.when(
            F.size(x) > half, F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        ).otherwise(x)

    apart = F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return _reaches((n + m - F.aggregate(apart, F.lit(0), lambda total, x: total + x)) / 2, n, m)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, ranks: np.ndarray, root: str, name: str) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap enough; ``sets`` names a document for each set."""
    spark = docs.sparkSession
    one = sets.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("n"), F.col("fine_parity").alias("x"))
    other = sets.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("m"), F.col("fine_parity").alias("y"))
    similar = _fine_suffix_filter(F.col("x"), F.col("n"), F.col("y"), F.col("m"))
    write_table(pairs.join(one, "a").join(other, "b").where(similar).select("a", "b"), root, f"{name}_candidates")
    pairs = read_stored(spark, root, f"{name}_candidates")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    write_table(sets.join(wanted, "set_id").select("set_id", F.col("doc_id").alias("holder")), root, f"{name}_holders")
    holders = read_stored(spark, root, f"{name}_holders")

    def whole(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                names = batch.column(0).slice(part.first_row, part.rows)
                # Another text under the same doc_id is another set; a repeated row is sent once more at most.
                found = {name: s.tobytes() for name, s in zip(names.to_pylist(), _ranked_sets(part, ranks)) if name == _set_name(s)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["set_id", "shingles"]
                )

    texts = docs.select("doc_id", F.col("text").cast("string")).join(holders, F.col("doc_id") == F.col("holder"))
    write_table(texts.select("set_id", "text").mapInArrow(whole, "set_id bigint, shingles binary"), root, f"{name}_sets")
    full = read_stored(spark, root, f"{name}_sets")

    def overlap(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one = full.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    other = full.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y")
    write_table(both.mapInArrow(overlap, "a bigint, b bigint"), root, f"{name}_links")
    return read_stored(spark, root, f"{name}_links")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document ``n_shingles``, ``component_id``, the smallest id it reaches over links, itself included, and ``text_id``."""
    spark = docs.sparkSession
    root = new_root(spark, "near-duplicates")
    ranks = _rare_first(docs)
    write_table(_profiles(docs, ranks), root, "profiles")
    profiles = read_stored(spark, root, "profiles")
    known = profiles.where("set_id is not null and doc_id is not null")
    sets = known.groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("parity").alias("parity"), F.any_value("fine_parity").alias("fine_parity")
    )
    write_table(sets, root, "sets")
    sets = read_stored(spark, root, "sets")

    # Members of each shingle's list, without the pivot; lists of one member vanish. Pivots are combined
    # before the shuffle and stored before the join, so Spark can split a list that very many sets are in.
    entries = known.where("prefix is not null").select(
        "set_id", F.col("n_shingles").cast("int").alias("n"), F.posexplode("prefix").alias("at", "shingle")
    )
    pivots = entries.groupBy("shingle").agg(
        F.min(F.struct("at", "set_id", "n")).alias("pivot"), F.max("set_id").alias("hi"), F.min("set_id").alias("lo")
    )
    write_table(pivots.where("lo != hi").select("shingle", "pivot"), root, "pivots")
    lists = entries.join(read_stored(spark, root, "pivots"), "shingle").where("set_id != pivot.set_id")
    write_table(lists, root, "lists")
    lists = read_stored(spark, root, "lists")

    near = _position_filter(F.col("n"), F.col("at"), F.col("pivot.n"), F.col("pivot.at"))
    pairs = lists.where(near).select(
        F.least("set_id", "pivot.set_id").alias("a"), F.greatest("set_id", "pivot.set_id").alias("b")
    ).distinct()
    links = _verified(pairs, sets, docs, ranks, root, "pivot")
    write_table(connected_components(links), root, "groups")
    groups = read_stored(spark, root, "groups")

    # Lists that still hold several components: compare their members across components.
    placed = lists.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "shingle", "set_id", "n", "at", F.coalesce("component", "set_id").alias("component")
    )
    before = Window.partitionBy("set_id").orderBy("at")
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    open_rows = placed.join(mixed.select("shingle"), "shingle").distinct().withColumn("last", F.lag("shingle").over(before))
    write_table(open_rows.join(sets.select("set_id", "parity"), "set_id"), root, "open_lists")
    left = read_stored(spark, root, "open_lists").alias("l")
    right = read_stored(spark, root, "open_lists").alias("r")
    l, r = (lambda c: F.col(f"l.{c}")), (lambda c: F.col(f"r.{c}"))
    crossing = left.join(
        right,
        (l("shingle") == r("shingle"))
        & (l("set_id") < r("set_id"))
        & (l("component") != r("component"))
        # A pair that also met on the shingle before this one was compared there.
        & ~F.coalesce(l("last") == r("last"), F.lit(False))
        & _position_filter(l("n"), l("at"), r("n"), r("at"))
        & _suffix_filter(l("parity"), l("n"), r("parity"), r("n")),
    ).select(l("set_id").alias("a"), r("set_id").alias("b")).distinct()
    more = _verified(crossing, sets, docs, ranks, root, "crossing")

    # Named by smallest document first, a component's smallest node is its result.
    names = sets.select("set_id", F.struct("doc_id", "set_id").alias("name"))
    named = links.union(more).join(names.toDF("a", "u"), "a").join(names.toDF("b", "v"), "b").select("u", "v")
    components = connected_components(named).select("node.set_id", F.col("component.doc_id").alias("component_id"))
    placed = sets.select("set_id", "doc_id").join(components, "set_id", "left")
    write_table(placed.select("set_id", F.coalesce("component_id", "doc_id").alias("component_id")), root, "first_documents")
    return profiles.join(read_stored(spark, root, "first_documents"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without later members of each group of near duplicates; all columns stay.

    Of rows that repeat a ``doc_id`` only those go whose own text is a later
    copy; rows that repeat the document that stays, stay with it.
    """
    root = new_root(docs.sparkSession, "later-copies")
    later = similar_documents(docs).where("doc_id != component_id").select(F.col("doc_id").alias("__later_copy"), F.col("text_id").alias("__text_id"))
    write_table(later, root, "later_copies")
    later = read_stored(docs.sparkSession, root, "later_copies")
    same = (docs["doc_id"] == later["__later_copy"]) & (_text_id(docs["text"]) == later["__text_id"])
    return docs.join(later, same, "left_anti")
