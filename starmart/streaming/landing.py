"""Late sales arriving as a stream of Parquet files.

A folder (or file) of landing batches is read with the Parquet file source,
which records the files each micro-batch took in its checkpoint, so a restart
resumes exactly where the last committed batch ended. ``ingest_stream`` appends
every row to a landing table through the Parquet file sink. The sink's own
commit log makes the append exactly-once: a batch replayed after a stop is
written under the same batch id and readers see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import RECORD_FIELDS


def table_pattern(path: str) -> str:
    """A glob naming exactly ``path``, so the file source accepts a single file as well as a folder."""
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}"


def read_batches(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet landing batches at ``path`` (a folder or one file).

    The schema is taken from the files; ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_pattern(path))


def landing_rows(stream: DataFrame) -> DataFrame:
    """raw_id as bigint, the 50 text fields and loaded_at, unchanged otherwise."""
    return stream.select(
        F.col("raw_id").cast("bigint").alias("raw_id"),
        *RECORD_FIELDS,
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def ingest_stream(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every available row to the landing table at ``sink``, then stop.

    Progress lives in ``checkpoint``; calling again with the same folders
    after a stop (or after more files arrive) appends only rows not yet
    committed.
    """
    query = (
        landing_rows(stream).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
