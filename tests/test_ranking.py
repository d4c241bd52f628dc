"""The bucketed global dense rank equals a plain single-task window."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.ranking import Rank, with_dense_rank, with_dense_ranks


@pytest.mark.parametrize("buckets", [1, 5, 64])
@pytest.mark.parametrize("descending,nulls_first", [(True, False), (False, True), (False, False)])
def test_bucketed_rank_matches_window(spark, buckets, descending, nulls_first):
    rnd = random.Random(buckets * 7 + descending)
    # Made-up values: many ties, a hot value, NULLs and negatives.
    values = [rnd.choice([None, 0, 5, 5, 5]) if rnd.random() < 0.2 else rnd.randint(-50, 300)
              for _ in range(1500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v long")
    df = df.withColumn("d", (F.col("v") / 7).cast("decimal(20,6)"))
    for col in ("v", "d"):
        want = with_dense_rank(df, col, "r", descending=descending, nulls_first=nulls_first)
        got = with_dense_ranks(df, [Rank(col, "r", descending, nulls_first)], buckets=buckets)
        w = {r.id: r.r for r in want.select("id", "r").collect()}
        g = {r.id: r.r for r in got.select("id", "r").collect()}
        assert g == w


def test_rank_of_empty_and_all_null(spark):
    empty = spark.createDataFrame([], "id int, v long")
    assert with_dense_ranks(empty, [Rank("v", "r")], buckets=4).count() == 0
    nulls = spark.createDataFrame([(1, None), (2, None)], "id int, v long")
    got = with_dense_ranks(nulls, [Rank("v", "r", False, True)], buckets=4)
    assert {r.r for r in got.collect()} == {1}


def test_several_ranks_share_one_quantile_pass(spark):
    rnd = random.Random(11)
    # Made-up rows: one column with ties and NULLs, one column that is all NULL.
    rows = [(i, rnd.choice([None, 3, 3, 7]) if i % 5 == 0 else rnd.randint(0, 90), None)
            for i in range(600)]
    df = spark.createDataFrame(rows, "id int, v long, e double")
    ranks = [Rank("v", "v_desc"), Rank("v", "v_asc", False, True), Rank("e", "e_rank")]
    got = {r.id: r for r in with_dense_ranks(df, ranks, buckets=6).collect()}
    for r in ranks:
        want = with_dense_rank(df, r.value, "w", descending=r.descending, nulls_first=r.nulls_first)
        for row in want.select("id", "w").collect():
            assert got[row.id][r.name] == row.w
