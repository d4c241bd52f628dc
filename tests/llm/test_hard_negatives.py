"""Hard negatives against a plain search over all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, anchor_id string"


def plain_negatives(rows, is_anchor):
    known = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        known[vec_id] = min(known.get(vec_id, (label, vector)), (label, vector))
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in known.items()}
    found = set()
    for a, (label, anchor) in rows.items():
        if not is_anchor(a):
            continue
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (other, v) in rows.items() if i != a and len(v) == len(anchor)
        )
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hits = [(i, -s) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            found |= {(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hits[:10], 1)}
    return found


def made_up_rows():
    """Few distinct numbers, so that scores tie and reach zero; odd rows between them."""
    rng = random.Random(5)
    rows = [(k - 40, [rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(4)], k % 3) for k in range(400)]
    rows += rows[:30]
    rows += [(900, None, 1), (901, [0.5, None, 0.5, 0.5], 1), (902, [math.nan] * 4, 1), (903, [math.inf] * 4, 2), (904, [0.5] * 4, None)]
    rows += [(None, [0.5] * 4, 1), (910, [0.5, 0.5], 1), (920, [0.5, 0.25], 1), (921, [0.25, 0.25], 2), (930, [0.0] * 4, 0), (940, [], 1)]
    return rows + [(0, [0.25] * 4, 0), (950, [3e38] * 4, 5)]


def test_hard_negatives_match_plain_search(spark):
    rows = made_up_rows()
    vectors = spark.createDataFrame([(*row, "own", None) for row in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    expected = plain_negatives(rows[:-1], lambda i: i % 10 == 0)
    ordinary = {r for r in got if 950 not in (r[0], r[1], r[3])}
    assert len(got) == len(set(got))
    assert any(r[4] == 0 for r in expected) and len(expected) > 500
    # The row with enormous entries may only take places in windows of its own size.
    assert ordinary == expected


@pytest.mark.parametrize("rows", [[], [(0, [0.5], 1, "", "")], [(0, [0.5], 1, "", ""), (1, [0.5], 1, "", "")]])
def test_tables_without_pairs_give_no_rows(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
