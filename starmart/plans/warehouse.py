"""The warehouse refresh and its steps, over Parquet tables under one root.

A full refresh types the landing table, writes the seven star tables, then
builds the six marts from the *stored* star, fills their NULLs and writes
them. Every write replaces its target whole, so rerunning a refresh that
stopped part-way leaves exactly the tables of one uninterrupted run. Each
star table's plan scans only the landing fields it uses.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.fill import fill_defaults
from starmart.operators.marts import MART_NAMES, build_marts
from starmart.operators.measures import sum_amounts
from starmart.operators.staging import typed_sales
from starmart.operators.star import (
    ENTITY_DIMENSIONS,
    STAR_TABLES,
    Star,
    build_dimension,
    dim_date,
    fact_sales,
)
from starmart.sources.tables import at_once, read_stored, stored_rows, write_table, write_tables

SOURCE_TABLE = "pet_sales_raw"
WAREHOUSE_TABLES = STAR_TABLES + MART_NAMES

_COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])
_MERGE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_inserted", T.LongType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, _COUNTS_SCHEMA)


def _stored_counts(spark: SparkSession, root: str, names: tuple[str, ...]) -> dict[str, int]:
    return dict(zip(names, at_once(spark, [partial(stored_rows, spark, root, name) for name in names])))


def stored_star(spark: SparkSession, root: str) -> Star:
    """The seven star tables as stored under ``root``."""
    return Star(**{name: read_stored(spark, root, name) for name in STAR_TABLES})


def write_star(spark: SparkSession, typed: DataFrame, root: str) -> dict[str, int]:
    """Replace the seven star tables; returns the rows stored in each."""
    write_tables(spark, Star.from_typed(typed).tables(), root)
    return _stored_counts(spark, root, STAR_TABLES)


def write_marts(spark: SparkSession, root: str) -> dict[str, int]:
    """Replace the six published marts, built from the stored star; returns rows stored."""
    write_tables(spark, {name: fill_defaults(df) for name, df in build_marts(stored_star(spark, root)).items()}, root)
    return _stored_counts(spark, root, MART_NAMES)


def build_star(spark: SparkSession, landing: DataFrame, root: str) -> DataFrame:
    """Type the landing table and replace the seven star tables; one row count per table."""
    counts = write_star(spark, typed_sales(landing), root)
    return _counts_frame(spark, [(n, counts[n]) for n in STAR_TABLES])


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Replace the six published marts from the stored star; one row count per mart."""
    counts = write_marts(spark, root)
    return _counts_frame(spark, [(n, counts[n]) for n in MART_NAMES])


def refresh_warehouse(spark: SparkSession, landing: DataFrame, root: str) -> DataFrame:
    """Full refresh of all thirteen tables from the landing table.

    Returns one row per table plus the source (named ``pet_sales_raw``), with
    the number of rows stored. A rerun on unchanged input, or after a run
    that stopped at any point, leaves the same contents.
    """
    source_rows = landing.count()
    counts = write_star(spark, typed_sales(landing), root)
    counts.update(write_marts(spark, root))
    rows = [(SOURCE_TABLE, source_rows)] + [(n, counts[n]) for n in WAREHOUSE_TABLES]
    return _counts_frame(spark, rows)


def merge_late_batch(spark: SparkSession, late_landing: DataFrame, root: str) -> DataFrame:
    """Merge a later landing batch into the stored star without rewriting it.

    Entity dimensions gain one row per key not yet present (attributes from
    the batch's lowest raw_id under it), dim_date gains unseen dates, and the
    fact gains one row per new sale_key; existing rows are never touched.
    Only the new rows are appended, found by an anti-join on the key, so a
    rerun with the same batch (or after a stop mid-merge) inserts nothing
    twice.
    """
    typed = typed_sales(late_landing)
    candidates: dict[str, tuple[DataFrame, str]] = {
        d.name: (build_dimension(typed, d), d.key) for d in ENTITY_DIMENSIONS
    }
    candidates["dim_date"] = (dim_date(typed), "date_key")
    candidates["fact_sales"] = (fact_sales(typed), "sale_key")
    report: list[tuple[str, int, int]] = []
    for name in STAR_TABLES:
        rows, key = candidates[name]
        before = stored_rows(spark, root, name)
        existing = read_stored(spark, root, name).select(key)
        new_rows = rows.join(existing, key, "left_anti")
        write_table(new_rows, root, name, mode="append")
        after = stored_rows(spark, root, name)
        report.append((name, after - before, after))
    return spark.createDataFrame(report, _MERGE_SCHEMA)


def table_row_counts(spark: SparkSession, landing: DataFrame, root: str) -> DataFrame:
    """Rows of the source and of every stored warehouse table."""
    rows = [(SOURCE_TABLE, landing.count())]
    rows += [(n, stored_rows(spark, root, n)) for n in WAREHOUSE_TABLES]
    return _counts_frame(spark, rows)


def integrity_report(spark: SparkSession, landing: DataFrame, root: str) -> DataFrame:
    """Violations per invariant of the stored star and published marts (0 when sound).

    Each check is one aggregate; the sixteen one-row results are unioned.
    """
    star = stored_star(spark, root)
    fact = star.fact_sales
    checks: list[DataFrame] = []

    def named(df: DataFrame, check: str) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"),
                         F.col("violations").cast("bigint").alias("violations"))

    source = landing.agg(F.count(F.lit(1)).alias("source_rows"))
    checks.append(named(
        fact.agg(F.count(F.lit(1)).alias("fact_rows")).crossJoin(source)
        .select(F.abs(F.col("fact_rows") - F.col("source_rows")).alias("violations")),
        "fact_rows_equal_source",
    ))

    keys = [(d.name, d.key) for d in ENTITY_DIMENSIONS] + [("dim_date", "date_key")]
    for name, key in keys:
        dim = getattr(star, name)
        checks.append(named(
            dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")),
            f"{name}_key_unique",
        ))
    for name, key in keys:
        dim_keys = getattr(star, name).select(key).distinct()
        checks.append(named(
            fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .join(dim_keys, key, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")),
            f"fk_{name.removeprefix('dim_')}",
        ))

    fact_total = fact.agg(sum_amounts("sale_total_price").alias("t"))
    revenue_columns = {
        "sales_by_products": "total_revenue", "sales_by_customers": "total_purchase_amount",
        "sales_by_time": "total_revenue", "sales_by_stores": "total_revenue",
        "sales_by_suppliers": "total_revenue",
    }
    mismatch = None
    for mart, column in revenue_columns.items():
        t = F.coalesce(F.col("t"), F.lit(0.0))
        one = (
            read_stored(spark, root, mart).agg(F.sum(column).alias("s"))
            .crossJoin(fact_total)
            .select(F.when(
                F.abs(F.coalesce(F.col("s"), F.lit(0.0)) - t)
                > F.lit(1e-9) * F.greatest(F.abs(t), F.lit(1.0)), 1
            ).otherwise(0).alias("bad"))
        )
        mismatch = one if mismatch is None else mismatch.unionByName(one)
    checks.append(named(mismatch.agg(F.sum("bad").alias("violations")), "mart_revenue_matches"))

    null_cells = None
    for mart in MART_NAMES:
        df = read_stored(spark, root, mart)
        one = df.agg(
            sum((F.sum(F.col(c).isNull().cast("bigint")) for c in df.columns), F.lit(0)).alias("n")
        )
        null_cells = one if null_cells is None else null_cells.unionByName(one)
    checks.append(named(null_cells.agg(F.sum("n").alias("violations")), "published_marts_null_free"))

    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
