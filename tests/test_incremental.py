"""Batches merged one by one give the star and marts of one build over all their rows."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.operators.marts import build_marts
from starmart.operators.staging import typed_sales, union_batches
from starmart.operators.star import Star
from starmart.plans import incremental
from starmart.sources.landing import read_landing, table_path
from tests.helpers import assert_same_rows

BATCHES = ("pet_sales_raw", "pet_sales_late", "pet_sales_offline")


@pytest.fixture(scope="module")
def batches(spark, sf0001):
    return [read_landing(spark, table_path(sf0001, name)) for name in BATCHES]


@pytest.fixture(scope="module")
def clean(batches):
    first, second, third = batches
    star = Star.from_typed(typed_sales(union_batches(union_batches(first, second), third)))
    marts = build_marts(star)
    return {name: df.collect() for name, df in (star.tables() | marts).items()}


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 1)])
def test_any_order_and_a_repeated_batch_equal_one_build(spark, batches, clean, tmp_path, order):
    root = str(tmp_path)
    for i in order:
        incremental.merge_batch(spark, batches[i], root)
    found = incremental.current_star(spark, root).tables() | incremental.current_marts(spark, root)
    assert set(found) == set(clean)
    for name, df in found.items():
        assert_same_rows(df.collect(), clean[name])


def test_merging_a_batch_again_adds_no_version(spark, batches, tmp_path):
    root = str(tmp_path)
    incremental.merge_batch(spark, batches[0], root)
    for _ in range(2):
        incremental.merge_batch(spark, batches[1], root)
    assert incremental.current_version(spark, root) == 2
    assert incremental.current_star(spark, root).fact_sales.count() == batches[0].count() + batches[1].count()


def test_a_merge_stores_totals_of_the_touched_keys_only(spark, batches, tmp_path):
    root = str(tmp_path)
    incremental.merge_batch(spark, batches[0], root)
    one_sale = batches[1].limit(1)
    incremental.merge_batch(spark, one_sale, root)
    for name in incremental.TOTALS:
        assert spark.read.parquet(f"{root}/{name}/version=2").count() == 1


def test_first_batch_is_not_copied(spark, batches, tmp_path):
    """Only of later batches are the new sales kept, since finding them takes a join."""
    for batch in batches[:2]:
        incremental.merge_batch(spark, batch, str(tmp_path))
    assert [p.name for p in (tmp_path / "new_sales").iterdir()] == ["version=2"]


def test_merges_stopped_at_any_write_lose_nothing(spark, batches, tmp_path, monkeypatch):
    """Every small batch is stopped at another write and merged again; older versions are merged on the way."""
    root, write = str(tmp_path), incremental.write_table
    left = []

    def stopping(df, root, name, **kwargs):
        if left and left[0] == 0:
            # What a stopped writer leaves: a folder without finished files.
            os.makedirs(f"{root}/{name}/_temporary")
            raise InterruptedError
        write(df, root, name, **kwargs)
        left[:] = [n - 1 for n in left]

    monkeypatch.setattr(incremental, "write_table", stopping)
    monkeypatch.setattr(incremental, "STEP", 3)
    writes = 2 + len(incremental.TOTALS) + 5 + 2
    sales = batches[2].where("raw_id is not null").limit(60).cache()
    for k in range(writes):
        batch = sales.where(F.pmod("raw_id", F.lit(writes)) == k)
        left[:] = [k]
        with pytest.raises(InterruptedError):
            incremental.merge_batch(spark, batch, root)
        left.clear()
        incremental.merge_batch(spark, batch, root)
        assert incremental.current_version(spark, root) == k + 1
    assert len(incremental._parts(writes)) <= 2 * 3
    star = Star.from_typed(typed_sales(sales))
    found = incremental.current_star(spark, root).tables() | incremental.current_marts(spark, root)
    for name, df in (star.tables() | build_marts(star)).items():
        assert_same_rows(found[name].collect(), df.collect())
