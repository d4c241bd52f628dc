"""The warehouse jobs: full refresh, rerun, recovery after a stop, late batches."""

import threading
import uuid

import pytest

from starmart.functions.fill import fill_defaults
from starmart.operators.marts import MART_NAMES, build_marts
from starmart.operators.staging import typed_sales, union_batches
from starmart.operators.star import STAR_TABLES, Star, fact_sales
from starmart.plans import warehouse
from starmart.sources import tables as stored_tables
from starmart.sources.landing import read_landing, table_path
from starmart.sources.tables import read_stored, shared_dir, write_table
from tests.helpers import assert_same_rows

TABLES = STAR_TABLES + MART_NAMES


def _root(spark):
    return f"{shared_dir(spark)}/test-warehouse-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return read_landing(spark, table_path(sf0001, "pet_sales_raw"))


@pytest.fixture(scope="module")
def late(spark, sf0001):
    return read_landing(spark, table_path(sf0001, "pet_sales_late"))


@pytest.fixture(scope="module")
def refreshed(spark, raw):
    root = _root(spark)
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, raw, root).collect()}
    return root, counts


def _contents(spark, root):
    return {t: read_stored(spark, root, t).collect() for t in TABLES}


def test_refresh_counts(spark, raw, refreshed):
    root, counts = refreshed
    assert set(counts) == {"pet_sales_raw", *TABLES}
    assert counts["fact_sales"] == counts["pet_sales_raw"] == raw.count()
    for t in TABLES:
        assert counts[t] == read_stored(spark, root, t).count()


@pytest.mark.parametrize("step, tables", [(warehouse.write_marts, MART_NAMES), (warehouse.write_star, STAR_TABLES)])
def test_tables_are_stored_at_the_same_time(spark, raw, refreshed, monkeypatch, step, tables):
    """Each write waits until those of all other tables have begun."""
    begun, write = threading.Barrier(len(tables), timeout=60), stored_tables.write_table

    def waiting(*args, **kwargs):
        begun.wait()
        write(*args, **kwargs)

    monkeypatch.setattr(stored_tables, "write_table", waiting)
    source = [typed_sales(raw)] if step == warehouse.write_star else []
    assert step(spark, *source, refreshed[0]) == {t: refreshed[1][t] for t in tables}


def test_marts_read_the_stored_star(spark, refreshed):
    root, _ = refreshed
    expected = build_marts(warehouse.stored_star(spark, root))
    for name in MART_NAMES:
        assert_same_rows(read_stored(spark, root, name).collect(), fill_defaults(expected[name]).collect())


def test_second_run_leaves_identical_tables(spark, raw, refreshed):
    root, _ = refreshed
    first = _contents(spark, root)
    warehouse.refresh_warehouse(spark, raw, root)
    second = _contents(spark, root)
    for t in TABLES:
        assert_same_rows(second[t], first[t])


def test_rerun_after_a_stop_equals_one_clean_run(spark, raw, late, refreshed):
    clean_root, _ = refreshed
    root = _root(spark)
    # A stopped run: stale star from other input, a doubled fact, a doubled
    # mart, and the other marts missing.
    typed = typed_sales(late)
    warehouse.write_star(spark, typed, root)
    write_table(fact_sales(typed), root, "fact_sales", mode="append")
    stale = build_marts(warehouse.stored_star(spark, root))
    for _ in range(2):
        write_table(fill_defaults(stale["sales_by_products"]), root, "sales_by_products", mode="append")
    warehouse.refresh_warehouse(spark, raw, root)
    clean, rerun = _contents(spark, clean_root), _contents(spark, root)
    for t in TABLES:
        assert_same_rows(rerun[t], clean[t])


def test_integrity_checks_are_all_zero(spark, raw, refreshed):
    root, _ = refreshed
    report = {r.check_name: r.violations for r in warehouse.integrity_report(spark, raw, root).collect()}
    assert len(report) == 15
    assert all(v == 0 for v in report.values()), report


def test_integrity_checks_catch_a_broken_star(spark, raw, late):
    root = _root(spark)
    warehouse.refresh_warehouse(spark, raw, root)
    write_table(fact_sales(typed_sales(late)), root, "fact_sales", mode="append")
    write_table(read_stored(spark, root, "dim_store").limit(3), root, "dim_store", mode="append")
    report = {r.check_name: r.violations for r in warehouse.integrity_report(spark, raw, root).collect()}
    assert report["fact_rows_equal_source"] == late.count()
    assert report["dim_store_key_unique"] == 3
    assert report["fk_customer"] > 0
    assert report["mart_revenue_matches"] == 5


def test_late_batch_refresh_equals_refresh_over_both(spark, raw, late):
    both = union_batches(raw, late)
    assert both.count() == raw.count() + late.count()
    root = _root(spark)
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, both, root).collect()}
    assert counts["fact_sales"] == counts["pet_sales_raw"] == both.count()


def test_incremental_merge_adds_new_rows_once(spark, raw, late):
    root = _root(spark)
    warehouse.build_star(spark, raw, root)
    before = {t: read_stored(spark, root, t).collect() for t in STAR_TABLES}
    first = {r.table_name: (r.rows_inserted, r.row_count)
             for r in warehouse.merge_late_batch(spark, late, root).collect()}
    assert first["fact_sales"][0] == late.count()
    again = {r.table_name: r.rows_inserted for r in warehouse.merge_late_batch(spark, late, root).collect()}
    assert all(v == 0 for v in again.values()), again
    merged = Star(**{t: read_stored(spark, root, t) for t in STAR_TABLES})
    batch = Star.from_typed(typed_sales(union_batches(raw, late)))
    for t in STAR_TABLES:
        rows = getattr(merged, t).collect()
        assert len(rows) == first[t][1]
        # Existing rows stay as they were.
        keyed = {tuple(r): r for r in rows}
        assert all(tuple(r) in keyed for r in before[t])
        # Here every late raw_id follows the first batch's, so the merge
        # equals a build over both batches.
        assert_same_rows(rows, getattr(batch, t).collect())


def test_batch_is_appended_to_landing_once(spark, sf0001, tmp_path):
    from starmart.plans import jobs
    from starmart.plans.reports import landing
    from starmart.sources.landing import read_landing, table_path
    from starmart.sources.tables import read_stored, write_table

    late = read_landing(spark, table_path(sf0001, "pet_sales_late"))
    write_table(landing(spark, sf0001), str(tmp_path), "landing")
    before = read_stored(spark, str(tmp_path), "landing").count()
    for _ in range(2):
        jobs.append_to_landing(spark, late, str(tmp_path))
    assert read_stored(spark, str(tmp_path), "landing").count() == before + late.count()
