"""Loading CSV export files into the landing table.

The export files arrive as a table of physical lines (see
``starmart.sources.csv_export``). A load appends the records of every
well-formed file to the landing table, numbering them after the records
already there, and writes a per-file report naming the files rejected for a
malformed record.

The landing table keeps each row's source file name, so a rerun after a stop
skips files whose rows are already stored: a load appends every file once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import LANDING_COLUMNS, RECORD_FIELDS
from starmart.sources import csv_export
from starmart.sources.landing import read_landing, read_table
from starmart.sources.tables import new_root, read_stored, table_location, write_table

LINES_TABLE = "csv_lines"
INBOX_TABLE = "csv_inbox_lines"
LANDING = "landing"
LOAD_REPORT = "load_report"
PARSED = "parsed_records"

log = logging.getLogger(__name__)


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a missing folder means nothing is stored yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def load_csv_exports(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Append the well-formed files' records to ``root``/landing; returns the rejected files.

    raw_id continues after the highest id already stored, in file load order
    then record order. Files already present in the landing table are
    skipped. The per-file report (records, malformed records, whether it was
    loaded) replaces ``root``/load_report.
    """
    landing_path = table_location(root, LANDING)
    report_path = table_location(root, LOAD_REPORT)
    stored = _existing(spark, landing_path)
    start = 0
    if stored is not None:
        done = stored.select(F.col("source_file").alias("file_name")).distinct()
        lines = lines.join(done, "file_name", "left_anti")
        start = stored.agg(F.max("raw_id")).first()[0] or 0
    # Both the report and the load read the records; files are parsed once.
    write_table(csv_export.parse_records(lines), root, PARSED)
    records = read_stored(spark, root, PARSED)

    # From the list of files, so that those with only a header are named too.
    files = csv_export.file_orders(lines)
    counted = csv_export.file_status(records).drop("file_order")
    status = files.join(counted, "file_name", "left").fillna(0, ["records", "bad_records"])
    status = status.select("file_name", "file_order", "records", "bad_records", (F.col("bad_records") == 0).alias("loaded"))
    status.write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    rejected = report.where(~F.col("loaded"))
    rejected_count = rejected.count()
    if rejected_count:
        log.warning("%d export files rejected for records without %d fields; see %s",
                    rejected_count, len(RECORD_FIELDS), report_path)

    good = csv_export.bind_fields(records.join(rejected.select("file_name"), "file_name", "left_anti"))
    offsets = csv_export.file_offsets(report.where("loaded"), start)
    rows = good.join(offsets, "file_name").select(
        (F.col("offset") + F.col("record_no")).cast("bigint").alias("raw_id"),
        *RECORD_FIELDS,
        F.col("file_name").alias("source_file"),
    )
    rows.write.mode("append").parquet(landing_path)
    return rejected.select("file_name", "file_order", "records", "bad_records")


# Queries over a folder of tables.

def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the well-formed export files: file_name, record_no and the 50 fields."""
    return csv_export.ingest_csv(read_table(spark, tables_dir, LINES_TABLE))


def csv_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested records numbered 1..n by file load order, then record order."""
    lines = read_table(spark, tables_dir, LINES_TABLE)
    records = csv_export.ingest_csv(lines)
    return csv_export.number_records(records, csv_export.file_orders(lines))


def csv_landing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export files into a fresh landing table; the table as stored."""
    root = new_root(spark, "landing")
    load_csv_exports(spark, read_table(spark, tables_dir, LINES_TABLE), root)
    return read_landing(spark, table_location(root, LANDING)).select(*LANDING_COLUMNS)


def rejected_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files of the branches that are rejected, each with its first malformed record."""
    return csv_export.rejected_files(csv_export.parse_records(read_table(spark, tables_dir, INBOX_TABLE)))


def csv_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: records read, malformed records and whether the file was loaded."""
    root = new_root(spark, "landing")
    load_csv_exports(spark, read_table(spark, tables_dir, LINES_TABLE), root)
    return spark.read.parquet(table_location(root, LOAD_REPORT)).select(
        "file_name", "file_order", "records", "bad_records", "loaded"
    )
