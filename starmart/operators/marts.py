"""The six analytical marts, built from a star (lazy or stored).

Every mart first aggregates the fact by the dimension key it needs, so a hot
product, store or customer collapses map-side before any shuffle, and the
join to the dimension is one row per key on both sides. Product attributes
are then weighted by each key's number of sales: a product's rating, price
and review count enter the group once per sale, exactly as if the fact were
joined row by row.

Money is summed as exact decimals (each amount rounded to 4 places) and turned
into doubles last; prices and ratings keep all their decimals. Ranks are dense,
largest first with NULL last unless stated. Marts are returned before NULL
filling. The groups behind a mart have functions of their own, so a report that
needs no rank does not pay for one.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import month_start
from starmart.functions.keys import surrogate_key
from starmart.operators.measures import (
    attach_scalar,
    beyond,
    exact,
    mean,
    pearson,
    total,
    weighted_mean,
    weighted_sums,
)
from starmart.operators.ranking import Rank, with_dense_rank, with_dense_ranks
from starmart.operators.star import Star
from starmart.sources.tables import at_once, keep_rows


def sale_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Per key: revenue in its two parts, non-NULL amount count, fact rows and units.

    ``fact`` may also hold partial totals made here before, by these keys and others.
    """
    if "_rows" in fact.columns:
        return fact.groupBy(*keys).agg(*rollup())
    return fact.groupBy(*keys).agg(
        F.sum(exact("sale_total_price")).alias("_revenue"),
        F.sum(beyond("sale_total_price")).alias("_beyond"),
        F.count("sale_total_price").alias("_amounts"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("_units"),
    )


def revenue() -> F.Column:
    """The double revenue of a row of :func:`sale_totals` or a rollup of them."""
    return total("_revenue", "_beyond")


def rollup(*extra: F.Column) -> list[F.Column]:
    """Aggregates that merge rows of :func:`sale_totals`, and any ``extra`` ones."""
    return [
        F.sum("_revenue").alias("_revenue"),
        F.sum("_beyond").alias("_beyond"),
        F.sum("_amounts").alias("_amounts"),
        F.sum("_rows").alias("_rows"),
        F.sum("_units").alias("_units"),
        *extra,
    ]


def group_share(df: DataFrame, keys: list[str], measure: F.Column, name: str) -> DataFrame:
    """Attach an aggregate over rows sharing ``keys`` (NULL keys together).

    Aggregated first and joined back on the keys, so a large group is never a
    single window partition.
    """
    per_group = df.groupBy(*keys).agg(measure.alias(name))
    renamed = per_group.select(*[F.col(k).alias(f"_g_{k}") for k in keys], name)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_g_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_g_{k}" for k in keys])


def product_groups(star: Star) -> DataFrame:
    """Fact rows grouped by (product_name, product_category), namesakes merged.

    Units, sales, mean rating and reviews (summed once per sale) of each group,
    and its revenue, also in the two parts that category totals are made of.
    """
    per_key = sale_totals(star.fact_sales, "product_key")
    products = star.dim_product.select(
        "product_key", "product_name", "product_category", "product_rating", "product_reviews"
    )
    grouped = (
        per_key.join(products, "product_key", "left")
        .groupBy("product_name", "product_category")
        .agg(*rollup(
            *weighted_sums("product_rating", "_rows", "_rating"),
            F.sum(F.col("product_reviews").cast("bigint") * F.col("_rows")).alias("reviews_count"),
        ))
    )
    return grouped.select(
        surrogate_key("product_name", "product_category").alias("report_product_key"),
        "product_name", "product_category", "_revenue", "_beyond",
        revenue().alias("total_revenue"),
        F.col("_units").alias("total_quantity_sold"),
        F.col("_rows").alias("sales_count"),
        weighted_mean("_rating").alias("avg_rating"),
        "reviews_count",
    )


def with_category_revenue(groups: DataFrame) -> DataFrame:
    """Product groups, each with the revenue of its whole category."""
    measure = total(F.sum("_revenue"), F.sum("_beyond"))
    return group_share(groups, ["product_category"], measure, "category_revenue")


def with_rating_correlation(groups: DataFrame) -> DataFrame:
    """Kept product groups, each with the correlation of ratings and units over all groups."""
    found = rating_volume_correlation(groups).select(F.col("correlation").alias("rating_sales_correlation"))
    return attach_scalar(groups, found)


def sales_by_products(star: Star, groups: DataFrame | None = None) -> DataFrame:
    """Per product name and category: revenue, units, sales, rating, reviews and ranks.

    ``groups``, if given, are the star's kept product groups.
    """
    g = keep_rows(product_groups(star)) if groups is None else groups
    ranks = [Rank("total_quantity_sold", "sales_rank"), Rank("total_revenue", "revenue_rank")]
    return with_category_revenue(with_dense_ranks(g, ranks, kept=True)).select(
        "report_product_key", "product_name", "product_category", "total_revenue",
        "total_quantity_sold", "sales_count", "avg_rating", "reviews_count",
        "sales_rank", "revenue_rank", "category_revenue",
    )


def rating_volume_correlation(groups: DataFrame) -> DataFrame:
    """One row: Pearson (avg_rating, total_quantity_sold) over groups with both set, and pairs."""
    both = F.col("avg_rating").isNotNull() & F.col("total_quantity_sold").isNotNull()
    return groups.agg(
        pearson("avg_rating", "total_quantity_sold").alias("correlation"),
        F.count(F.when(both, F.lit(1))).alias("pairs"),
    )


def product_quality(star: Star, groups: DataFrame | None = None) -> DataFrame:
    """Per product name and category: rating and review ranks, plus the global correlation.

    ``groups``, if given, are the star's kept product groups.
    """
    g = keep_rows(product_groups(star)) if groups is None else groups
    ranks = [
        Rank("avg_rating", "rating_rank_desc"),
        Rank("avg_rating", "rating_rank_asc", descending=False, nulls_first=True),
        Rank("reviews_count", "reviews_rank"),
    ]
    return with_dense_ranks(with_rating_correlation(g), ranks, kept=True).select(
        "report_product_key", "product_name", "product_category", "avg_rating",
        "reviews_count", "total_quantity_sold", "total_revenue",
        "rating_rank_desc", "rating_rank_asc", "reviews_rank", "rating_sales_correlation",
    )


def customer_groups(star: Star) -> DataFrame:
    """Per customer key: name, address, spend, orders, units and mean sale."""
    per_key = sale_totals(star.fact_sales, "customer_key")
    customers = star.dim_customer.select(
        "customer_key", "customer_first_name", "customer_last_name", "customer_email",
        "customer_country",
    )
    return per_key.join(customers, "customer_key", "left").select(
        *customers.columns,
        revenue().alias("total_purchase_amount"),
        F.col("_rows").alias("orders_count"),
        F.col("_units").alias("items_count"),
        mean(revenue(), "_amounts").alias("avg_check"),
    )


def sales_by_customers(star: Star) -> DataFrame:
    """Per customer key: spend, orders, units, mean sale, spend rank and country headcount."""
    g = with_dense_ranks(customer_groups(star), [Rank("total_purchase_amount", "purchase_rank")])
    return group_share(g, ["customer_country"], F.count(F.lit(1)), "country_customer_count")


def monthly_groups(star: Star) -> DataFrame:
    """Fact totals per (year, month) of the sale date; undated sales form one NULL group."""
    per_date = sale_totals(star.fact_sales, "date_key")
    dates = star.dim_date.select("date_key", "year", "month")
    return (
        per_date.join(dates, "date_key", "left")
        .groupBy("year", "month")
        .agg(*rollup())
    )


def sales_by_time(star: Star) -> DataFrame:
    """Per sale month: totals, year total, counts, mean order, change from the previous row.

    The previous row is the previous observed month in (year, month) order with
    the undated group first. One row per month, so the ordered windows here run
    over a table bounded by the calendar, not by the data.
    """
    g = monthly_groups(star)
    order = Window.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    g = (
        g.withColumn("_year_revenue", F.sum("_revenue").over(Window.partitionBy("year")))
        .withColumn("_year_beyond", F.sum("_beyond").over(Window.partitionBy("year")))
        .withColumn("_prev", F.lag("_revenue").over(order))
        .withColumn("_prev_beyond", F.lag("_beyond").over(order))
    )

    return g.select(
        month_start("year", "month").alias("period_start"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        revenue().alias("total_revenue"),
        total("_year_revenue", "_year_beyond").alias("year_revenue"),
        F.col("_rows").alias("orders_count"),
        F.col("_units").alias("items_count"),
        mean(revenue(), "_amounts").alias("avg_order_amount"),
        total("_prev", "_prev_beyond").alias("prev_month_revenue"),
        F.when(F.coalesce("_beyond", "_prev_beyond").isNull(), (F.col("_revenue") - F.col("_prev")).cast("double"))
        .otherwise(revenue() - total("_prev", "_prev_beyond"))
        .alias("revenue_diff_to_prev_month"),
    )


def sales_by_stores(star: Star) -> DataFrame:
    """Per store name: revenue, orders, units, mean sale, city and country spread, rank."""
    per_key = sale_totals(star.fact_sales, "store_key")
    stores = star.dim_store.select("store_key", "store_name", "store_city", "store_country")
    g = (
        per_key.join(stores, "store_key", "left")
        .groupBy("store_name")
        .agg(*rollup(
            F.count_distinct("store_city").alias("cities_count"),
            F.count_distinct("store_country").alias("countries_count"),
        ))
    )
    g = with_dense_rank(g.withColumn("total_revenue", revenue()), "total_revenue", "revenue_rank")
    return g.select(
        surrogate_key("store_name").alias("report_store_key"),
        "store_name",
        "total_revenue",
        F.col("_rows").alias("orders_count"),
        F.col("_units").alias("items_count"),
        mean("total_revenue", "_amounts").alias("avg_check"),
        "cities_count", "countries_count", "revenue_rank",
    )


def sales_by_suppliers(star: Star) -> DataFrame:
    """Per supplier name: revenue, units, mean list price, product range, spread, rank.

    The list price is the product dimension's price, weighted by sales.
    """
    per_key = sale_totals(star.fact_sales, "supplier_key", "product_key")
    suppliers = star.dim_supplier.select(
        "supplier_key", "supplier_name", "supplier_city", "supplier_country"
    )
    prices = star.dim_product.select("product_key", "product_price")
    g = (
        per_key.join(suppliers, "supplier_key", "left")
        .join(prices, "product_key", "left")
        .groupBy("supplier_name")
        .agg(*rollup(
            *weighted_sums("product_price", "_rows", "_price"),
            F.count_distinct("product_key").alias("products_count"),
            F.count_distinct("supplier_city").alias("cities_count"),
            F.count_distinct("supplier_country").alias("countries_count"),
        ))
    )
    g = with_dense_rank(g.withColumn("total_revenue", revenue()), "total_revenue", "revenue_rank")
    return g.select(
        surrogate_key("supplier_name").alias("report_supplier_key"),
        "supplier_name",
        "total_revenue",
        F.col("_units").alias("items_count"),
        weighted_mean("_price").alias("avg_product_price"),
        "products_count", "cities_count", "countries_count", "revenue_rank",
    )


#: How each mart is built from a star.
MARTS = {
    "sales_by_products": sales_by_products,
    "sales_by_customers": sales_by_customers,
    "sales_by_time": sales_by_time,
    "sales_by_stores": sales_by_stores,
    "sales_by_suppliers": sales_by_suppliers,
    "product_quality": product_quality,
}
MART_NAMES = tuple(MARTS)


def build_marts(star: Star, totals: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """All six marts over one star; two of them share its product groups, which are kept once.

    ``totals`` may name for each mart partial totals to use in place of the fact.
    """
    stars = {name: replace(star, fact_sales=totals[name]) if totals else star for name in MARTS}
    groups = keep_rows(product_groups(stars["sales_by_products"]))
    shared = {"sales_by_products": groups, "product_quality": groups}
    # Ranks take jobs of their own when a mart is built.
    steps = [partial(build, stars[name], *([shared[name]] if name in shared else [])) for name, build in MARTS.items()]
    return dict(zip(MARTS, at_once(groups.sparkSession, steps)))
