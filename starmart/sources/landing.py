"""Reading landing tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import LANDING_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """A landing table: raw_id as bigint and the 50 text fields, in landing order.

    Extra columns (such as a load timestamp) are left out; column pruning
    still reaches the Parquet scan for downstream projections.
    """
    df = spark.read.parquet(path)
    return df.select(
        F.col("raw_id").cast("bigint").alias("raw_id"), *[c for c in LANDING_COLUMNS if c != "raw_id"]
    )
