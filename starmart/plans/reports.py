"""Entry points that run one report over a folder of landing tables.

Each function takes a Spark session and the folder holding
``pet_sales_raw.parquet`` (and, where used, ``pet_sales_late.parquet``) and
returns the report as a lazy DataFrame built from the whole table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar, keys
from starmart.functions.fill import fill_defaults
from starmart.functions.parse import parse_date, parse_double, parse_integer
from starmart.operators import behaviour, forecast, marts, reports, staging, star
from starmart.operators.identities import number_people
from starmart.operators.ranking import Rank, with_dense_ranks
from starmart.operators.star import CUSTOMER, STORE, Star
from starmart.schema import DATE_FIELDS, DOUBLE_FIELDS, INTEGER_FIELDS
from starmart.sources.landing import read_landing, table_path
from starmart.sources.tables import keep_rows

RAW = "pet_sales_raw"
LATE = "pet_sales_late"
OFFLINE = "pet_sales_offline"


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing(spark, table_path(tables_dir, RAW))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.typed_sales(landing(spark, tables_dir))


def lazy_star(spark: SparkSession, tables_dir: str) -> Star:
    return Star.from_typed(typed(spark, tables_dir))


# Scalar functions, one row per landing row.

def parse_integer_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = landing(spark, tables_dir)
    return raw.select("raw_id", *[parse_integer(c).alias(c) for c in INTEGER_FIELDS])


def parse_double_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = landing(spark, tables_dir)
    return raw.select("raw_id", *[parse_double(c).alias(c) for c in DOUBLE_FIELDS])


def parse_date_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = landing(spark, tables_dir)
    return raw.select("raw_id", *[parse_date(c).alias(c) for c in DATE_FIELDS])


def typed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir)


def dated_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.dated_sales(typed(spark, tables_dir))


def identity_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = typed(spark, tables_dir)
    return t.select(
        "raw_id",
        keys.null_safe_concat(*STORE.identity).alias("store_identity"),
        keys.null_safe_concat(*CUSTOMER.identity).alias("customer_identity"),
    )


def identity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = typed(spark, tables_dir)
    return t.select(
        "raw_id",
        STORE.key_column().alias("store_key"),
        CUSTOMER.key_column().alias("customer_key"),
    )


def sale_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = typed(spark, tables_dir)
    return t.select("raw_id", calendar.date_key("sale_date").alias("date_key"))


def sale_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = star.distinct_sale_dates(typed(spark, tables_dir))
    parts = calendar.date_parts("sale_date")
    return dates.select("sale_date", *[parts[p].alias(p) for p in ("day", "month", "quarter", "year")])


def sale_month_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = typed(spark, tables_dir)
    months = t.select(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).distinct()
    return months.select("year", "month", calendar.month_start("year", "month").alias("period_start"))


def epoch_filled_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = typed(spark, tables_dir)
    return t.select(
        "raw_id",
        calendar.epoch_default("sale_date").alias("sale_date_filled"),
        calendar.epoch_default("product_release_date").alias("release_date_filled"),
        calendar.epoch_default("product_expiry_date").alias("expiry_date_filled"),
    )


def monthly_revenue_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = marts.sales_by_time(lazy_star(spark, tables_dir))
    return m.select(
        "year", "month", "total_revenue", "prev_month_revenue",
        calendar.period_delta("total_revenue", "prev_month_revenue").alias("revenue_diff"),
    )


# Landing-level checks.

def landing_typing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.typing_rejects(landing(spark, tables_dir))


def landing_repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.repeated_records(landing(spark, tables_dir))


def landing_with_late_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    late = read_landing(spark, table_path(tables_dir, LATE))
    return staging.union_batches(landing(spark, tables_dir), late)


# Star tables.

def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_customer(typed(spark, tables_dir))


def seller_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_seller(typed(spark, tables_dir))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_product(typed(spark, tables_dir))


def store_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_store(typed(spark, tables_dir))


def supplier_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_supplier(typed(spark, tables_dir))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_date(typed(spark, tables_dir))


def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_sales(typed(spark, tables_dir))


def sales_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.sale_foreign_keys(typed(spark, tables_dir))


def earliest_sale_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.first_sale_per_customer(sales_fact(spark, tables_dir))


def observed_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.distinct_sale_dates(typed(spark, tables_dir))


def _numbered_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer_key with its person's number, from the two customer attributes that tell persons apart.

    Keys are halved to their 32 bytes, which have the same order, until they are read again.
    """
    telling = replace(CUSTOMER, columns=tuple(c for c in CUSTOMER.columns if c[0] in ("source_customer_id", "customer_email")))
    sales = typed(spark, tables_dir).select(
        F.unhex(CUSTOMER.key_column()).alias("customer_key"), F.col("raw_id").alias("first_sale"),
        *[F.col(field).alias(name) for name, field in telling.columns],
    )
    people = number_people(star.earliest_rows(sales, telling).drop("first_sale"))
    return people.select(F.lower(F.hex("customer_key")).alias("customer_key"), "person_key")


def _with_person_keys(numbered: DataFrame, people: DataFrame) -> DataFrame:
    """Rows with the number of a person, which gives way to the smallest customer_key of that person."""
    smallest = people.groupBy("person_key").agg(F.min(F.unhex("customer_key")).alias("smallest"))
    return numbered.join(smallest, "person_key").select(
        *[F.lower(F.hex("smallest")).alias(c) if c == "person_key" else F.col(c) for c in numbered.columns]
    )


def customer_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer key with its person's smallest one."""
    people = _numbered_people(spark, tables_dir)
    return _with_person_keys(people, people)


def _sales_and_people(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The sales fact, and each customer key with its person's number."""
    return sales_fact(spark, tables_dir), _numbered_people(spark, tables_dir)


def sales_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, people = _sales_and_people(spark, tables_dir)
    return _with_person_keys(behaviour.person_sales(fact, people), people)


def retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customer_retention(*_sales_and_people(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.bought_together(*_sales_and_people(spark, tables_dir))


def recommended_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, people = _sales_and_people(spark, tables_dir)
    return _with_person_keys(behaviour.recommend_products(fact, people), people)


def customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customer_history(typed(spark, tables_dir))


def prices_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.price_at_sale(typed(spark, tables_dir))


def monthly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.demand_forecast(typed(spark, tables_dir))


def source_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.customer_id_map(customer_dimension(spark, tables_dir))


# Marts (before NULL filling).

def products_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_by_products(lazy_star(spark, tables_dir))


def customers_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_by_customers(lazy_star(spark, tables_dir))


def time_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_by_time(lazy_star(spark, tables_dir))


def stores_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_by_stores(lazy_star(spark, tables_dir))


def suppliers_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_by_suppliers(lazy_star(spark, tables_dir))


def quality_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_quality(lazy_star(spark, tables_dir))


def published_time_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_defaults(time_mart(spark, tables_dir))


# Building blocks over the star and marts.

def seller_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seller_revenue(sales_fact(spark, tables_dir))


def daily_sales_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_count_by_date(sales_fact(spark, tables_dir))


def store_country_average_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_sale_by_store_country(lazy_star(spark, tables_dir))


def store_customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customers_per_store(sales_fact(spark, tables_dir))


def product_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.rating_volume_correlation(marts.product_groups(lazy_star(spark, tables_dir)))


def product_key_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_revenue_rank(sales_fact(spark, tables_dir))


def ascending_rating_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = marts.product_groups(lazy_star(spark, tables_dir))
    g = with_dense_ranks(g, [Rank("avg_rating", "rating_rank_asc", descending=False, nulls_first=True)])
    return g.select("product_name", "product_category", "avg_rating", "rating_rank_asc")


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = marts.product_groups(lazy_star(spark, tables_dir))
    return marts.with_category_revenue(g).select(
        "product_name", "product_category", "total_revenue", "category_revenue"
    )


def customer_country_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_customer_headcount(customer_dimension(spark, tables_dir))


def previous_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_mart(spark, tables_dir).select("year", "month", "total_revenue", "prev_month_revenue")


def store_reach_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_store_reach(lazy_star(spark, tables_dir))


def supplier_reach_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_supplier_reach(lazy_star(spark, tables_dir))


def store_location_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_store_location(lazy_star(spark, tables_dir))


def supplier_country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_supplier_country(lazy_star(spark, tables_dir))


def lowest_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ascending_rating_rank(spark, tables_dir).where(F.col("rating_rank_asc") <= 10)


def most_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = marts.product_groups(lazy_star(spark, tables_dir))
    g = with_dense_ranks(g, [Rank("reviews_count", "reviews_rank")])
    return reports.most_reviewed_products(g)


def best_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(marts.product_groups(lazy_star(spark, tables_dir)))


def biggest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(marts.customer_groups(lazy_star(spark, tables_dir)))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(time_mart(spark, tables_dir))


def highest_revenue_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_stores(stores_mart(spark, tables_dir))


def highest_revenue_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_suppliers(suppliers_mart(spark, tables_dir))


def best_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    groups = keep_rows(marts.product_groups(lazy_star(spark, tables_dir)))
    return reports.top_rated_products(marts.with_rating_correlation(groups))


def product_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_preview(product_dimension(spark, tables_dir))


def category_revenue_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_category(category_revenue(spark, tables_dir))


def customer_count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customers_by_country(marts.customer_groups(lazy_star(spark, tables_dir)))


def revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_trend(time_mart(spark, tables_dir))


def sales_joined_to_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_with_product(lazy_star(spark, tables_dir))


def sales_joined_to_suppliers_and_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_with_supplier_and_product(lazy_star(spark, tables_dir))


def sales_with_global_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starmart.operators.measures import global_average_amount

    return global_average_amount(sales_fact(spark, tables_dir))
