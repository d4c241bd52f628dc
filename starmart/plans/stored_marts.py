"""Reports answered from marts that are already stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import reports
from starmart.operators.marts import MART_NAMES
from starmart.sources.tables import read_stored

#: Per report: its function, the mart it reads, and the columns naming and measuring a row.
REPORTS = {
    "top_products": (reports.top_products, "sales_by_products", "product_name", "total_quantity_sold"),
    "top_customers": (reports.top_customers, "sales_by_customers", "customer_key", "total_purchase_amount"),
    "monthly_trend": (reports.monthly_trend, "sales_by_time", "period_start", "total_revenue"),
    "top_stores": (reports.top_stores, "sales_by_stores", "store_name", "total_revenue"),
    "top_suppliers": (reports.top_suppliers, "sales_by_suppliers", "supplier_name", "total_revenue"),
    "top_rated_products": (reports.top_rated_products, "product_quality", "product_name", "avg_rating"),
}


def register_marts(spark: SparkSession, root: str) -> None:
    """Make the six marts stored under ``root`` available to SQL under their names."""
    for name in MART_NAMES:
        read_stored(spark, root, name).createOrReplaceTempView(name)


def stored_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One report, read from the stored mart."""
    build, mart, _, _ = REPORTS[name]
    return build(read_stored(spark, root, mart))


def report_overview(spark: SparkSession, root: str) -> DataFrame:
    """All reports in one table: report_name, the subject of each row and its measure."""
    parts = [
        stored_report(spark, root, name).select(
            F.lit(name).alias("report_name"),
            F.col(subject).cast("string").alias("subject"),
            F.col(measure).cast("double").alias("measure"),
        )
        for name, (_, _, subject, measure) in REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, parts)
