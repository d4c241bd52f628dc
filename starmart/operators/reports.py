"""Reports over the star and the marts: breakdowns, top-k lists and checks.

Top-k lists read the published (NULL-filled) marts and break ties at the cut
on the mart's grouping columns in binary text order; ``orderBy`` + ``limit``
plans as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.fill import fill_defaults
from starmart.operators.marts import group_share, revenue, rollup, sale_totals
from starmart.operators.measures import sum_amounts
from starmart.operators.ranking import Rank, with_dense_ranks
from starmart.operators.star import Star
from starmart.sources.tables import keep_rows


def _totals_by(star: Star, dim: DataFrame, key: str, groups: list[str]) -> DataFrame:
    per_key = sale_totals(star.fact_sales, key)
    return (
        per_key.join(dim.select(key, *groups), key, "left")
        .groupBy(*groups)
        .agg(*rollup())
    )


def sales_by_store_location(star: Star) -> DataFrame:
    """Revenue, sales and units per store country and city."""
    g = _totals_by(star, star.dim_store, "store_key", ["store_country", "store_city"])
    return g.select(
        "store_country", "store_city",
        revenue().alias("total_revenue"),
        F.col("_rows").alias("sales_count"),
        F.col("_units").alias("total_quantity"),
    )


def sales_by_supplier_country(star: Star) -> DataFrame:
    """Revenue, sales and units per supplier country."""
    g = _totals_by(star, star.dim_supplier, "supplier_key", ["supplier_country"])
    return g.select(
        "supplier_country",
        revenue().alias("total_revenue"),
        F.col("_rows").alias("sales_count"),
        F.col("_units").alias("total_quantity"),
    )


def average_sale_by_store_country(star: Star) -> DataFrame:
    """Mean recorded amount and number of amounts per store country."""
    per_key = star.fact_sales.groupBy("store_key").agg(
        F.sum("sale_total_price").alias("_sum"), F.count("sale_total_price").alias("_amounts")
    )
    return (
        per_key.join(star.dim_store.select("store_key", "store_country"), "store_key", "left")
        .groupBy("store_country")
        .agg(
            F.try_divide(F.sum("_sum"), F.sum("_amounts")).alias("avg_amount"),
            F.sum("_amounts").alias("amount_count"),
        )
    )


def seller_revenue(fact: DataFrame) -> DataFrame:
    """Per seller key: exact sum of amounts and of units."""
    return fact.groupBy("seller_key").agg(
        sum_amounts("sale_total_price").alias("total_revenue"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("total_quantity"),
    )


def sales_count_by_date(fact: DataFrame) -> DataFrame:
    """Fact rows per date key, undated sales as one NULL group."""
    return fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("sales_count"))


def customers_per_store(fact: DataFrame) -> DataFrame:
    """Distinct customers and products among each store key's sales."""
    return fact.groupBy("store_key").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("product_key").alias("products"),
    )


def product_revenue_rank(fact: DataFrame) -> DataFrame:
    """Every product key with its exact revenue and dense revenue rank."""
    g = fact.groupBy("product_key").agg(sum_amounts("sale_total_price").alias("total_revenue"))
    return with_dense_ranks(g, [Rank("total_revenue", "revenue_rank")])


def country_customer_headcount(customers: DataFrame) -> DataFrame:
    """Each customer row with the number of customer keys in its country."""
    base = customers.select("customer_key", "customer_country")
    return group_share(base, ["customer_country"], F.count(F.lit(1)), "country_customer_count")


def approx_store_reach(star: Star, rsd: float = 0.01) -> DataFrame:
    """Per store name: exact sales count, estimated distinct cities and countries.

    HyperLogLog++ sketches merge map-side, so no distinct values are shuffled.
    """
    per_key = sale_totals(star.fact_sales, "store_key")
    stores = star.dim_store.select("store_key", "store_name", "store_city", "store_country")
    return (
        per_key.join(stores, "store_key", "left")
        .groupBy("store_name")
        .agg(
            F.sum("_rows").alias("orders_count"),
            F.approx_count_distinct("store_city", rsd).cast("double").alias("approx_cities"),
            F.approx_count_distinct("store_country", rsd).cast("double").alias("approx_countries"),
        )
    )


def approx_supplier_reach(star: Star, rsd: float = 0.01, log2_registers: int = 14) -> DataFrame:
    """Per supplier name: exact units, estimated distinct products, cities and countries.

    Products are sketched per supplier key before the shuffle, with a standard
    error of about 1 / sqrt(2^log2_registers), and namesakes merge their sketches.
    """
    per_key = star.fact_sales.groupBy("supplier_key").agg(
        F.sum(F.col("sale_quantity").cast("bigint")).alias("_units"),
        F.hll_sketch_agg("product_key", log2_registers).alias("_products"),
    )
    suppliers = star.dim_supplier.select(
        "supplier_key", "supplier_name", "supplier_city", "supplier_country"
    )
    return (
        per_key.join(suppliers, "supplier_key", "left")
        .groupBy("supplier_name")
        .agg(
            F.sum("_units").alias("items_count"),
            F.hll_sketch_estimate(F.hll_union_agg("_products")).cast("double").alias("approx_products"),
            F.approx_count_distinct("supplier_city", rsd).cast("double").alias("approx_cities"),
            F.approx_count_distinct("supplier_country", rsd).cast("double").alias("approx_countries"),
        )
    )


# Top-k lists over published marts.

def top_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling product groups by units sold."""
    return (
        fill_defaults(products)
        .orderBy(F.col("total_quantity_sold").desc(), "product_name", "product_category")
        .limit(k)
        .select("product_name", "product_category", "total_quantity_sold", "total_revenue")
    )


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total spend."""
    return (
        fill_defaults(customers)
        .orderBy(F.col("total_purchase_amount").desc(), "customer_key")
        .limit(k)
        .select("customer_key", "customer_first_name", "customer_last_name", "total_purchase_amount")
    )


def monthly_trend(months: DataFrame) -> DataFrame:
    """Revenue and mean order amount of every month, in calendar order."""
    return (
        fill_defaults(months)
        .orderBy("period_start", "year", "month")
        .select("period_start", "total_revenue", "avg_order_amount")
    )


def top_stores(stores: DataFrame, k: int = 5) -> DataFrame:
    """The k store names with the highest revenue."""
    return (
        fill_defaults(stores)
        .orderBy(F.col("total_revenue").desc(), "store_name")
        .limit(k)
        .select("store_name", "total_revenue")
    )


def top_suppliers(suppliers: DataFrame, k: int = 5) -> DataFrame:
    """The k supplier names with the highest revenue, with their mean list price."""
    return (
        fill_defaults(suppliers)
        .orderBy(F.col("total_revenue").desc(), "supplier_name")
        .limit(k)
        .select("supplier_name", "total_revenue", "avg_product_price")
    )


def top_rated_products(quality: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated product groups (unrated read 0) with reviews and the correlation."""
    return (
        fill_defaults(quality)
        .orderBy(F.col("avg_rating").desc(), "product_name", "product_category")
        .limit(k)
        .select("product_name", "product_category", "avg_rating", "reviews_count",
                "rating_sales_correlation")
    )


def lowest_rated_products(quality: DataFrame, k: int = 10) -> DataFrame:
    """Groups in the k lowest rating ranks; unrated groups hold rank 1. Ties all kept."""
    return quality.where(F.col("rating_rank_asc") <= k).select(
        "product_name", "product_category", "avg_rating", "rating_rank_asc"
    )


def most_reviewed_products(quality: DataFrame, k: int = 10) -> DataFrame:
    """Groups in the k highest review-count ranks. Ties all kept."""
    return quality.where(F.col("reviews_rank") <= k).select(
        "product_name", "product_category", "reviews_count", "reviews_rank"
    )


def product_preview(products: DataFrame, k: int = 10) -> DataFrame:
    """Any k rows of the product dimension."""
    return products.limit(k)


def revenue_by_category(products: DataFrame) -> DataFrame:
    """One row per published (category, category revenue) pair."""
    return fill_defaults(products).select("product_category", "category_revenue").distinct()


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customer keys per published customer country."""
    return (
        fill_defaults(customers)
        .groupBy("customer_country")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def yearly_trend(months: DataFrame) -> DataFrame:
    """Revenue per sale year; the undated group reads year 0."""
    return fill_defaults(months).select("year", "year_revenue").distinct()


def sales_with_product(star: Star) -> DataFrame:
    """Every sale with its product's attributes; unmatched sales keep NULLs."""
    products = keep_rows(star.dim_product.select(
        "product_key", "product_name", "product_category", "product_price",
        "product_rating", "product_reviews",
    ))
    return star.fact_sales.select(
        "sale_key", "product_key", "sale_quantity", "sale_total_price"
    ).join(products, "product_key", "left").select(
        "sale_key", "product_key", "sale_quantity", "sale_total_price", "product_name",
        "product_category", "product_price", "product_rating", "product_reviews",
    )


def sales_with_supplier_and_product(star: Star) -> DataFrame:
    """Every sale with supplier, then product attributes; unmatched sales keep NULLs."""
    suppliers = keep_rows(star.dim_supplier.select(
        "supplier_key", "supplier_name", "supplier_city", "supplier_country"
    ))
    products = keep_rows(star.dim_product.select("product_key", "product_name", "product_price"))
    return (
        star.fact_sales.select("sale_key", "supplier_key", "product_key", "sale_total_price")
        .join(suppliers, "supplier_key", "left")
        .join(products, "product_key", "left")
        .select(
            "sale_key", "supplier_key", "product_key", "sale_total_price", "supplier_name",
            "supplier_city", "supplier_country", "product_name", "product_price",
        )
    )
