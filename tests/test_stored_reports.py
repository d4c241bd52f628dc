"""Reports over the landing table and over stored marts, and the jobs that store them."""

import pytest

from starmart.operators.marts import MART_NAMES
from starmart.operators.star import STAR_TABLES
from starmart.plans import jobs, reports, stored_marts, warehouse
from starmart.sources.tables import read_stored
from tests.helpers import assert_same_rows

FROM_LANDING = {
    "top_products": reports.best_selling_products,
    "top_customers": reports.biggest_customers,
    "monthly_trend": reports.revenue_by_month,
    "top_stores": reports.highest_revenue_stores,
    "top_suppliers": reports.highest_revenue_suppliers,
    "top_rated_products": reports.best_rated_products,
}


@pytest.fixture(scope="module")
def root(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    warehouse.refresh_warehouse(spark, reports.landing(spark, sf0001), root)
    return root


def test_stored_marts_give_the_same_reports(spark, sf0001, root):
    assert set(FROM_LANDING) == set(stored_marts.REPORTS)
    rows = 0
    for name, build in FROM_LANDING.items():
        want = build(spark, sf0001).collect()
        assert_same_rows(stored_marts.stored_report(spark, root, name).collect(), want)
        rows += len(want)
    assert stored_marts.report_overview(spark, root).count() == rows


def test_marts_answer_sql_by_name(spark, root):
    stored_marts.register_marts(spark, root)
    for name in MART_NAMES:
        assert spark.sql(f"SELECT COUNT(*) FROM {name}").first()[0] == read_stored(spark, root, name).count()


def test_best_selling_products_are_found_without_ranks(spark, sf0001):
    plan = reports.best_selling_products(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "dense_rank" not in plan and "Scan ExistingRDD" not in plan


def test_preview_holds_rows_of_the_dimension(spark, sf0001):
    found = {tuple(r) for r in reports.product_sample(spark, sf0001).collect()}
    assert len(found) == 10
    assert found <= {tuple(r) for r in reports.product_dimension(spark, sf0001).collect()}


def test_row_counts_name_every_table(spark, sf0001, root):
    source = reports.landing(spark, sf0001)
    got = {r.table_name: r.row_count for r in warehouse.table_row_counts(spark, source, root).collect()}
    assert got == {"pet_sales_raw": source.count()} | {
        t: read_stored(spark, root, t).count() for t in STAR_TABLES + MART_NAMES
    }


def test_estimated_reach_is_near_the_exact_counts(spark, sf001):
    stores = reports.store_reach_estimate(spark, sf001).join(
        reports.stores_mart(spark, sf001).withColumnRenamed("orders_count", "exact_orders"), "store_name")
    suppliers = reports.supplier_reach_estimate(spark, sf001).join(
        reports.suppliers_mart(spark, sf001).withColumnRenamed("items_count", "exact_items"), "supplier_name")
    for row in stores.collect():
        assert row.orders_count == row.exact_orders
        assert abs(row.approx_cities - row.cities_count) <= 0.05 * row.cities_count
        assert abs(row.approx_countries - row.countries_count) <= 0.05 * row.countries_count
    for row in suppliers.collect():
        assert row.items_count == row.exact_items
        assert abs(row.approx_products - row.products_count) <= 0.05 * row.products_count


def test_late_batch_job_equals_a_clean_build(spark, sf0001, tmp_path, monkeypatch):
    late_root, clean_root = str(tmp_path / "late"), str(tmp_path / "clean")
    monkeypatch.setattr(jobs, "new_root", lambda *_: late_root)
    jobs.late_batch_refresh(spark, sf0001)
    warehouse.refresh_warehouse(spark, jobs.combined_landing(spark, sf0001), clean_root)
    for name in STAR_TABLES + MART_NAMES:
        assert_same_rows(read_stored(spark, late_root, name).collect(), read_stored(spark, clean_root, name).collect())
