"""Sums and means over amounts and ratings of any size."""

from starmart.operators import marts, reports
from starmart.operators.staging import typed_sales
from starmart.operators.star import Star
from tests.helpers import landing_frame


def test_sums_and_means_cover_the_same_values(spark):
    # Made-up amounts and ratings: very large ones, and a rating with five decimals.
    amounts = ["1e21", "1e35", "5", None]
    rows = [
        dict(raw_id=i, sale_total_price=a, product_name="Leash", product_rating="4.12345", product_price="2e20", supplier_name="V")
        for i, a in enumerate(amounts)
    ]
    star = Star.from_typed(typed_sales(landing_frame(spark, rows)))
    want = 1e21 + 1e35 + 5
    (seller,) = reports.seller_revenue(star.fact_sales).collect()
    (product,) = marts.sales_by_products(star).collect()
    (supplier,) = marts.sales_by_suppliers(star).collect()
    (country,) = reports.average_sale_by_store_country(star).collect()
    assert seller.total_revenue == product.total_revenue == product.category_revenue == want
    assert product.avg_rating == 4.12345 and product.revenue_rank == 1
    assert supplier.avg_product_price == 2e20
    assert country.amount_count == 3 and abs(country.avg_amount / (want / 3) - 1) < 1e-12


def test_equal_means_are_equal_whatever_their_counts(spark):
    # Made-up products: three sales rated 4.4 and one sale rated 4.4.
    rows = [dict(raw_id=i, product_name="AB"[i == 3], product_rating="4.4") for i in range(4)]
    star = Star.from_typed(typed_sales(landing_frame(spark, rows)))
    assert {r.rating_rank_desc for r in marts.product_quality(star).collect()} == {1}
