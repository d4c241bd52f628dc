"""Near duplicates by sketches against a plain comparison of all pairs of sets."""

import random
import re

import numpy as np

from starmart.llm import set_sketches
from starmart.llm.set_sketches import near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, set_id string, band int, n int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = WORD.findall(lowered(text))
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def plain_components(texts):
    """Smallest id reachable over links; texts is a dict of id to text."""
    sets = {i: shingles(t) for i, t in texts.items()}
    top = {i: i for i in texts}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(texts)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((root(i), root(j)))
                top[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_texts():
    """Prose with copies that were edited more and more, so that similarities lie on both sides of the threshold."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(800)]
    texts = [None, "", " \n\t ", "one", "ONE", "É", "é", "two words", "Two\tWords", "a b c", "A b\tc", "three\vmore words"]
    for k in range(25):
        own = [rng.choice(words) for _ in range(rng.randint(3, 300))]
        texts += [" ".join(own), "  ".join(own).upper()]
        for _ in range(k % 9):
            own = list(own)
            for _ in range(rng.randint(1, max(1, len(own) // 40))):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    long = [rng.choice(words) for _ in range(40_000)]
    return texts + [" ".join(long), " ".join(long[:-900])]


def test_groups_match_plain_comparison(spark):
    texts = {(37 * k) % 1009 - 20: t for k, t in enumerate(made_up_texts())}
    rows = [(i, t, "own", k, None) for k, (i, t) in enumerate(texts.items())]
    got = near_duplicate_groups(spark.createDataFrame(rows + rows[:9], SCHEMA).repartition(5)).collect()
    expected = plain_components(texts)
    assert len(got) == len(rows) + 9
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    sizes = [c for _, c in expected.values()]
    assert len(set(sizes)) < len(sizes) - 50


def test_rows_without_or_with_repeated_ids(spark):
    text = "made up words for this test only"
    rows = [(None, text), (1, text), (5, text), (5, "another text that nobody else has"), (7, "another text that nobody else HAS")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA).coalesce(1)
    got = sorted(tuple(r) for r in near_duplicate_groups(docs).where("doc_id is not null").collect())
    assert got == [(1, 5, 1, True), (5, 4, 5, True), (5, 5, 1, False), (7, 4, 5, False)]
    assert near_duplicate_groups(docs.where("doc_id is null")).collect() == [(None, 5, None, True)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    sketch = lambda values: set_sketches.sketches(np.sort(values), np.array([0]))
    one, other = sketch(pool[:2000]), sketch(pool[1000:])
    assert (set_sketches.merged(one, other) == sketch(pool)).all()
    estimate, odds = set_sketches.similarity_odds(one, other, np.array([2000.0]), np.array([2000.0]))
    assert abs(estimate[0] - 1 / 3) < 0.12 and odds[0] > set_sketches.LEAST_LIKELY
    assert set_sketches.similarity_odds(one, one, np.array([2000.0]), np.array([2000.0]))[1][0] == 0
