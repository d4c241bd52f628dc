"""Warehouse jobs over a folder of landing tables.

Each function takes a Spark session and the folder holding
``pet_sales_raw.parquet`` (and, where used, ``pet_sales_late.parquet``),
runs the job into a fresh warehouse root under the cluster's shared folder
(``spark.checkpoint.dir``) and returns the job's small report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import staging
from starmart.plans import incremental, loading, warehouse
from starmart.plans.reports import LATE, OFFLINE, RAW, landing
from starmart.sources.landing import read_landing, read_table, table_path
from starmart.sources.tables import new_root, read_stored, table_location, write_table


def combined_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table after the late batch is appended: every row of both batches."""
    late = read_landing(spark, table_path(tables_dir, LATE))
    return staging.union_batches(landing(spark, tables_dir), late)


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the thirteen tables; row counts of the source and each table."""
    root = new_root(spark, "warehouse")
    return warehouse.refresh_warehouse(spark, landing(spark, tables_dir), root)


def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the landing table and store the star; row counts of the seven tables."""
    root = new_root(spark, "warehouse")
    return warehouse.build_star(spark, landing(spark, tables_dir), root)


def mart_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star, then publish the six null-filled marts from it; mart row counts."""
    root = new_root(spark, "warehouse")
    warehouse.build_star(spark, landing(spark, tables_dir), root)
    return warehouse.publish_marts(spark, root)


def late_batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the late batch to the stored landing table, then run the full refresh from it."""
    root = new_root(spark, "warehouse")
    write_table(landing(spark, tables_dir), root, "landing")
    append_to_landing(spark, read_landing(spark, table_path(tables_dir, LATE)), root)
    return warehouse.refresh_warehouse(spark, read_stored(spark, root, "landing"), root)


def append_to_landing(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Append a batch's rows to the stored landing table, each ``raw_id`` once: a rerun appends nothing."""
    stored = read_stored(spark, root, "landing").select("raw_id")
    write_table(batch.join(stored, "raw_id", "left_anti"), root, "landing", mode="append")


def export_files_to_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the branches' export files into landing and refresh the warehouse from it; sales_by_products."""
    root = new_root(spark, "warehouse")
    loading.load_csv_exports(spark, read_table(spark, tables_dir, loading.INBOX_TABLE), root)
    warehouse.refresh_warehouse(spark, read_landing(spark, table_location(root, loading.LANDING)), root)
    return read_stored(spark, root, "sales_by_products")


def mart_incremental_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landing table, the late batch and the offline tills' sales in turn; sales_by_suppliers."""
    root = new_root(spark, "warehouse")
    for table in (RAW, LATE, OFFLINE):
        incremental.merge_batch(spark, read_landing(spark, table_path(tables_dir, table)), root)
    return incremental.current_mart(spark, root, "sales_by_suppliers")


def incremental_star_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star of the first batch, then merge the late batch into it."""
    root = new_root(spark, "warehouse")
    warehouse.build_star(spark, landing(spark, tables_dir), root)
    late = read_landing(spark, table_path(tables_dir, LATE))
    return warehouse.merge_late_batch(spark, late, root)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the warehouse, then count the source and every stored table."""
    root = new_root(spark, "warehouse")
    source = landing(spark, tables_dir)
    warehouse.refresh_warehouse(spark, source, root)
    return warehouse.table_row_counts(spark, source, root)


def star_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the warehouse, then count violations of each invariant."""
    root = new_root(spark, "warehouse")
    source = landing(spark, tables_dir)
    warehouse.refresh_warehouse(spark, source, root)
    return warehouse.integrity_report(spark, source, root)


def streaming_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the late batch into a fresh landing table; the rows it appended."""
    from starmart.streaming import landing as stream

    root = new_root(spark, "stream")
    source = stream.read_batches(spark, table_path(tables_dir, LATE))
    stream.ingest_stream(source, f"{root}/landing", f"{root}/progress")
    return spark.read.parquet(f"{root}/landing").select(*stream.landing_rows(source).columns)


def streaming_star_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the offline tills' sales into the star as a stream; dim_product with each product's sales."""
    from starmart.streaming import landing as stream
    from starmart.streaming.star import merge_stream

    root = new_root(spark, "warehouse")
    incremental.merge_batch(spark, landing(spark, tables_dir), root)
    merge_stream(stream.read_batches(spark, table_path(tables_dir, OFFLINE)), root, f"{root}/progress")
    star = incremental.current_star(spark, root)
    sales = star.fact_sales.groupBy("product_key").agg(F.count(F.lit(1)).alias("sales_count"))
    return star.dim_product.join(sales, "product_key")


def streaming_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the first batch, stream the late one in, keep the marts current; sales_by_time."""
    from starmart.streaming import landing as stream
    from starmart.streaming.star import merge_stream

    root = new_root(spark, "warehouse")
    incremental.merge_batch(spark, landing(spark, tables_dir), root)
    source = stream.read_batches(spark, table_path(tables_dir, LATE))
    merge_stream(source, root, f"{root}/progress", marts_root=f"{root}/marts")
    return read_stored(spark, f"{root}/marts", "sales_by_time")
