"""The star and the six marts over a six-row landing table worked out by hand."""

import pytest

from starmart.operators import marts
from starmart.operators.staging import typed_sales
from starmart.operators.star import Star
from tests.helpers import assert_same_rows, landing_frame

# Made-up sales covering NULL groups, an impossible date, a fractional and a
# non-numeric quantity, a missing amount and an unrated product.
ROWS = [
    dict(raw_id=1, sale_date="12/5/2020", sale_customer_id="1", customer_country="FR",
         sale_product_id="1", product_name="Leash", product_category="Toy", product_price="10",
         product_rating="4.0", product_reviews="100", sale_quantity="2", sale_total_price="20",
         store_name="Alder", store_city="Lyon", supplier_name="V1"),
    dict(raw_id=2, sale_date="1/9/2021", sale_customer_id="1", customer_country="FR",
         sale_product_id="1", product_name="Leash", product_category="Toy", product_price="12",
         product_rating="2.0", product_reviews="7", sale_quantity="3", sale_total_price="30",
         store_name="Alder", store_city="Nice", supplier_name="V1"),
    dict(raw_id=3, sale_date="1/20/2021", sale_customer_id="2", customer_country="FR",
         sale_product_id="2", product_name="Kibble", product_category="Food", product_price="25",
         product_rating="5.0", product_reviews="10", sale_quantity="5", sale_total_price="50",
         store_name="Birch", store_city="Lyon", supplier_name="V1"),
    dict(raw_id=4, sale_date="3/1/2021", sale_customer_id="3", sale_product_id="3",
         product_name="Ball", product_category="Toy", product_price="5", sale_quantity="1",
         sale_total_price="5", store_name="Birch", supplier_name="V2"),
    dict(raw_id=5, sale_date="2/30/2021", sale_customer_id="4", customer_country="DE",
         sale_product_id="4", product_name="Perch", product_category="Cage", product_price="8",
         product_rating="1.0", product_reviews="3", sale_quantity="1.9", sale_total_price="8",
         store_name="Cedar", store_city="Bonn", supplier_name="V2"),
    dict(raw_id=6, sale_date="3/1/2021", sale_customer_id="4", customer_country="DE",
         sale_product_id="4", product_name="Perch", product_category="Cage", product_price="8",
         product_rating="1.0", product_reviews="3", sale_quantity="abc",
         store_name="Cedar", store_city="Bonn", supplier_name="V2"),
]


@pytest.fixture(params=["true", "false"])
def star(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield Star.from_typed(typed_sales(landing_frame(spark, ROWS)))
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_star_sizes(star):
    sizes = {name: df.count() for name, df in star.tables().items()}
    assert sizes == {
        "dim_customer": 4, "dim_seller": 1, "dim_product": 4, "dim_store": 5,
        "dim_supplier": 2, "dim_date": 4, "fact_sales": 6,
    }


def test_sales_by_products(star):
    df = marts.sales_by_products(star).drop("report_product_key")
    assert_same_rows(df.collect(), [
        ("Kibble", "Food", 50.0, 5, 1, 5.0, 10, 1, 1, 50.0),
        ("Leash", "Toy", 50.0, 5, 2, 4.0, 200, 1, 1, 55.0),
        ("Perch", "Cage", 8.0, 1, 2, 1.0, 6, 2, 2, 8.0),
        ("Ball", "Toy", 5.0, 1, 1, None, None, 2, 3, 55.0),
    ])


def test_sales_by_customers(star):
    df = marts.sales_by_customers(star).select(
        "customer_country", "total_purchase_amount", "orders_count", "items_count",
        "avg_check", "purchase_rank", "country_customer_count",
    )
    assert_same_rows(df.collect(), [
        ("FR", 50.0, 2, 5, 25.0, 1, 2),
        ("FR", 50.0, 1, 5, 50.0, 1, 2),
        ("DE", 8.0, 2, 1, 8.0, 2, 1),
        (None, 5.0, 1, 1, 5.0, 3, 1),
    ])


def test_sales_by_time(star):
    import datetime as dt

    assert_same_rows(marts.sales_by_time(star).collect(), [
        (None, None, None, 8.0, 8.0, 1, 1, 8.0, None, None),
        (dt.date(2020, 12, 1), 2020, 12, 20.0, 20.0, 1, 2, 20.0, 8.0, 12.0),
        (dt.date(2021, 1, 1), 2021, 1, 80.0, 85.0, 2, 8, 40.0, 20.0, 60.0),
        (dt.date(2021, 3, 1), 2021, 3, 5.0, 85.0, 2, 1, 5.0, 80.0, -75.0),
    ])


def test_sales_by_stores(star):
    df = marts.sales_by_stores(star).drop("report_store_key")
    assert_same_rows(df.collect(), [
        ("Birch", 55.0, 2, 6, 27.5, 1, 0, 1),
        ("Alder", 50.0, 2, 5, 25.0, 2, 0, 2),
        ("Cedar", 8.0, 2, 1, 8.0, 1, 0, 3),
    ])


def test_sales_by_suppliers(star):
    df = marts.sales_by_suppliers(star).drop("report_supplier_key")
    assert_same_rows(df.collect(), [
        ("V1", 100.0, 10, 15.0, 2, 0, 0, 1),
        ("V2", 13.0, 2, 7.0, 2, 0, 0, 2),
    ])


def test_product_quality(star):
    rows = marts.product_quality(star).select(
        "product_name", "avg_rating", "reviews_count", "rating_rank_desc", "rating_rank_asc",
        "reviews_rank", "rating_sales_correlation",
    ).collect()
    corr = {round(r.rating_sales_correlation, 6) for r in rows}
    assert corr == {0.970725}
    assert_same_rows([tuple(r)[:-1] for r in rows], [
        ("Kibble", 5.0, 10, 1, 4, 2),
        ("Leash", 4.0, 200, 2, 3, 1),
        ("Perch", 1.0, 6, 3, 2, 3),
        ("Ball", None, None, 4, 1, 4),
    ])
