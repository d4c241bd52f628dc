"""CSV export files on disk, read as numbered lines.

Spark divides large text files among tasks, so no task knows how many lines lie
before its part. Lines are stored once, each with a running number that has no gaps
within a part. Counting the lines of each part and adding up the parts before it
then gives every line its number in the file, without sorting or gathering lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.tables import read_stored, write_table

FILES = "file_name string, path string, modified timestamp, size bigint"


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Name, path, time of change and size of the files in a folder; empty files are left out. Reads no content."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    name = F.regexp_extract("path", "[^/]*$", 0)
    return found.select(name.alias("file_name"), "path", F.col("modificationTime").alias("modified"), F.col("length").alias("size"))


def read_lines(spark: SparkSession, paths: list[str], root: str) -> DataFrame:
    """All lines of the given files: file_name, line_no (from 1) and line without its end.

    Lines end in a newline; where a file's first line ends in a carriage return too,
    that is taken off all its lines. The lines are stored in ``root``/export_lines.
    """
    # Brackets and the like are part of a name here, not a pattern.
    plain = [re.sub(r"([\\*?{}\[\]])", r"\\\1", path) for path in paths]
    text = spark.read.option("lineSep", "\n").text(plain)
    encoded = F.regexp_replace("_metadata.file_name", r"\+", "%2B")
    write_table(
        text.select(
            F.url_decode(encoded).alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        ),
        root, "export_lines",
    )
    lines = read_stored(spark, root, "export_lines")
    parts = lines.groupBy("file_name", "part").agg(
        F.count("*").alias("lines"), F.min("place").alias("first_place"),
        F.min_by(F.col("line").endswith("\r"), "place").alias("returns"),
    )
    whole = Window.partitionBy("file_name").orderBy("part")
    earlier = whole.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "file_name", "part", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first_place")).alias("shift"),
        F.first("returns").over(whole).alias("returns"),
    )
    line = F.when(F.col("returns"), F.regexp_replace("line", "\r$", "")).otherwise(F.col("line"))
    return lines.join(parts, ["file_name", "part"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), line.alias("line")
    )
