"""Every report with reference SQL returns what DuckDB returns over the same tables."""

import duckdb
import pytest

from starmart.plans import reports as r
from starmart.plans.reference_sql import reference_queries
from tests.helpers import assert_same_rows

REPORTS = {
    "typed_sales": r.typed_landing,
    "parse_integer": r.parse_integer_fields,
    "parse_double": r.parse_double_fields,
    "parse_date": r.parse_date_fields,
    "null_safe_concat": r.identity_text,
    "surrogate_key": r.identity_keys,
    "date_key": r.sale_date_keys,
    "date_parts": r.sale_date_parts,
    "month_start": r.sale_month_starts,
    "period_delta": r.monthly_revenue_delta,
    "epoch_default": r.epoch_filled_dates,
    "dated_sales": r.dated_landing,
    "typing_rejects": r.landing_typing_rejects,
    "repeated_records": r.landing_repeated_records,
    "landing_union": r.landing_with_late_batch,
    "dim_customer": r.customer_dimension,
    "dim_seller": r.seller_dimension,
    "dim_product": r.product_dimension,
    "dim_store": r.store_dimension,
    "dim_supplier": r.supplier_dimension,
    "dim_date": r.date_dimension,
    "fact_sales": r.sales_fact,
    "sale_foreign_keys": r.sales_foreign_keys,
    "first_sale_per_customer": r.earliest_sale_per_customer,
    "distinct_sale_dates": r.observed_sale_dates,
    "customer_id_map": r.source_customer_keys,
    "sales_by_products": r.products_mart,
    "sales_by_customers": r.customers_mart,
    "sales_by_time": r.time_mart,
    "sales_by_stores": r.stores_mart,
    "sales_by_suppliers": r.suppliers_mart,
    "product_quality": r.quality_mart,
    "sales_by_time_published": r.published_time_mart,
    "seller_revenue": r.seller_totals,
    "sales_count_by_date": r.daily_sales_counts,
    "average_sale_by_store_country": r.store_country_average_sale,
    "customers_per_store": r.store_customer_reach,
    "rating_volume_correlation": r.product_rating_correlation,
    "product_revenue_rank": r.product_key_revenue_rank,
    "rating_rank_ascending": r.ascending_rating_rank,
    "category_revenue_share": r.category_revenue,
    "country_customer_headcount": r.customer_country_headcount,
    "month_over_month": r.previous_month_revenue,
    "sales_by_store_location": r.store_location_sales,
    "sales_by_supplier_country": r.supplier_country_sales,
    "sales_with_product": r.sales_joined_to_products,
    "sales_with_supplier_and_product": r.sales_joined_to_suppliers_and_products,
    "amount_vs_global_average": r.sales_with_global_average,
    "lowest_rated_products": r.lowest_rated,
    "most_reviewed_products": r.most_reviewed,
    "top_products": r.best_selling_products,
    "top_customers": r.biggest_customers,
    "monthly_trend": r.revenue_by_month,
    "top_stores": r.highest_revenue_stores,
    "top_suppliers": r.highest_revenue_suppliers,
    "top_rated_products": r.best_rated_products,
    "revenue_by_category": r.category_revenue_list,
    "customers_by_country": r.customer_count_by_country,
    "yearly_trend": r.revenue_by_year,
}
SQL = reference_queries()


def _duck(tables_dir):
    con = duckdb.connect()
    for t in ("pet_sales_raw", "pet_sales_late"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def test_every_reference_query_has_a_report():
    assert set(SQL) <= set(REPORTS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    df = REPORTS[name](spark, tables_dir)
    con = _duck(tables_dir)
    expected = con.execute(SQL[name]).fetchall()
    assert df.columns == [d[0] for d in con.description]
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("ansi", ["false"], indirect=True)
@pytest.mark.parametrize("name", ["typed_sales", "typing_rejects", "sales_by_time", "product_quality"])
def test_report_matches_reference_sql_without_ansi(spark, data_root, ansi, name):
    tables_dir = f"{data_root}/odd"
    df = REPORTS[name](spark, tables_dir)
    assert_same_rows(df.collect(), _duck(tables_dir).execute(SQL[name]).fetchall())
