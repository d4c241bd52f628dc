"""The job that loads a folder of CSV export files and brings the warehouse up to date.

    spark-submit --py-files starmart.zip starmart/plans/export_refresh.py \\
        --exports /data/exports --warehouse /data/warehouse --order names.txt

Each run loads the files that earlier runs have not loaded, appends their records to
the landing table, adds new rows to the star and publishes the marts anew. Files with
a malformed record are rejected whole, named in the log and in the load report, and
tried again by the next run. A run that stopped is made good by the next one.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import loading, warehouse
from starmart.sources.csv_files import list_files, read_lines
from starmart.sources.landing import read_landing
from starmart.sources.tables import read_stored, stored_rows, table_location

log = logging.getLogger(__name__)


def files_in_order(files: DataFrame, order: str) -> DataFrame:
    """Files with their place in the load order.

    ``order`` is "name", "time" (of the last change) or the path of a text file that
    lists names in load order; files that it does not list come last, by name.
    """
    if order not in ("name", "time"):
        listed = files.sparkSession.read.text(order, wholetext=True).select(F.posexplode(F.split("value", "\r?\n")).alias("at", "file_name"))
        files = files.join(listed.groupBy("file_name").agg(F.min("at").alias("at")), "file_name", "left")
        keys = [F.col("at").asc_nulls_last(), F.col("file_name")]
    else:
        keys = [F.col("modified"), F.col("file_name")] if order == "time" else [F.col("file_name")]
    return files.withColumn("file_order", F.row_number().over(Window.orderBy(*keys)))


def load_new_files(spark: SparkSession, exports: str, root: str, order: str = "name") -> int:
    """Append the records of files not loaded before to the landing table; returns the number of files tried."""
    files = list_files(spark, exports)
    landing = table_location(root, loading.LANDING)
    if stored_rows(spark, root, loading.LANDING):
        done = spark.read.parquet(landing).select(F.col("source_file").alias("file_name")).distinct()
        files = files.join(done, "file_name", "left_anti")
    new = files_in_order(files, order).select("file_name", "path", "file_order").collect()
    if new:
        orders = spark.createDataFrame([(f.file_name, f.file_order) for f in new], "file_name string, file_order int")
        lines = read_lines(spark, [f.path for f in new], root).join(orders, "file_name")
        for rejected in loading.load_csv_exports(spark, lines, root).select("file_name").toLocalIterator():
            log.warning("rejected %s", rejected.file_name)
    return len(new)


def refresh_from_exports(spark: SparkSession, exports: str, root: str, order: str = "name") -> DataFrame:
    """Load new export files and bring the star and the published marts up to date; row counts of the marts.

    Records are numbered as they are loaded, so those new to the star come after all
    others and add rows to it without changing any. The fact is written last: sales
    it does not hold yet are the ones still to be merged, also after a stop.
    """
    load_new_files(spark, exports, root, order)
    if not stored_rows(spark, root, loading.LANDING):
        log.warning("no export file has been loaded yet; the warehouse stays as it is")
        return spark.createDataFrame([], "table_name string, row_count bigint")
    landing = read_landing(spark, table_location(root, loading.LANDING))
    if not stored_rows(spark, root, "fact_sales"):
        warehouse.build_star(spark, landing, root)
    else:
        merged = read_stored(spark, root, "fact_sales").select(F.col("sale_key").alias("raw_id"))
        behind = landing.join(merged, "raw_id", "left_anti")
        if not behind.isEmpty():
            warehouse.merge_late_batch(spark, behind, root)
    return warehouse.publish_marts(spark, root)


def main(arguments: list[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = argparse.ArgumentParser(description="Load new CSV export files and refresh the sales warehouse.")
    parser.add_argument("--exports", required=True, help="folder that holds the CSV files")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse's tables")
    parser.add_argument("--order", default="name", help="load order: name, time, or a text file that lists file names")
    chosen = parser.parse_args(arguments)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("refresh from exports").getOrCreate()
    refresh_from_exports(spark, chosen.exports, chosen.warehouse, chosen.order).show(truncate=False)


if __name__ == "__main__":
    main()
