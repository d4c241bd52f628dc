"""Relational databases over JDBC: reading the landing table, replacing warehouse tables.

Connection settings come from the session configuration and have no
built-in defaults:

* ``spark.starmart.jdbc.url``, ``spark.starmart.jdbc.user``,
  ``spark.starmart.jdbc.password`` (required),
* ``spark.starmart.jdbc.driver`` (optional driver class),
* ``spark.starmart.jdbc.partitions`` (optional, default 8): parallel
  connections for reads split on raw_id and for writes.

Reads are split into ranges of raw_id so every executor pulls its own
slice; writes go out from each partition in batches. Replacing a table
drops and recreates it (Spark's ``overwrite`` without ``truncate``), so a
second write leaves exactly one copy, and a target such as a column store
can be given its engine clause as table options.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import RECORD_FIELDS

PREFIX = "spark.starmart.jdbc."
DEFAULT_PARTITIONS = 8
WRITE_BATCH_ROWS = 10000
FETCH_ROWS = 10_000

# Engine clause of a published mart in the column store: MergeTree with an
# empty sort key.
MART_TABLE_OPTIONS = "ENGINE = MergeTree() ORDER BY tuple()"


@dataclass(frozen=True)
class JdbcSettings:
    url: str
    user: str
    password: str
    driver: str | None = None
    partitions: int = DEFAULT_PARTITIONS

    @classmethod
    def from_conf(cls, spark: SparkSession, database: str | None = None) -> "JdbcSettings":
        """Settings from the session configuration; a missing required key is an error.

        With several databases, each has settings under its own name, such as
        ``spark.starmart.jdbc.marts.url``.
        """
        conf = spark.conf
        prefix = PREFIX + (f"{database}." if database else "")

        def required(key: str) -> str:
            value = conf.get(prefix + key, None)
            if value is None:
                raise ValueError(f"set {prefix}{key} to connect to the database")
            return value

        return cls(
            url=required("url"),
            user=required("user"),
            password=required("password"),
            driver=conf.get(prefix + "driver", None) or None,
            partitions=int(conf.get(prefix + "partitions", str(DEFAULT_PARTITIONS))),
        )

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "user": self.user, "password": self.password}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def _reader(spark: SparkSession, settings: JdbcSettings):
    # Without a fetch size some drivers hold a whole slice in memory.
    return spark.read.format("jdbc").options(**settings.options()).option("fetchsize", str(FETCH_ROWS))


def read_landing_jdbc(spark: SparkSession, settings: JdbcSettings, table: str) -> DataFrame:
    """Every row of a landing table in the database: raw_id (bigint) and the 50 text fields.

    The raw_id range is read first, then the table is read in
    ``settings.partitions`` slices of that range, one connection each.
    """
    bounds = (
        _reader(spark, settings)
        .option("query", f'SELECT MIN("raw_id") AS lo, MAX("raw_id") AS hi FROM {table}')
        .load()
        .first()
    )
    reader = _reader(spark, settings).option("dbtable", table)
    if bounds is not None and bounds[0] is not None:
        lo, hi = int(bounds[0]), int(bounds[1])
        reader = (
            reader.option("partitionColumn", "raw_id")
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1))
            .option("numPartitions", str(max(1, min(settings.partitions, hi - lo + 1))))
        )
    df = reader.load()
    # Databases may fold unquoted names to upper case.
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        F.col(by_lower["raw_id"]).cast("bigint").alias("raw_id"),
        *[F.col(by_lower[c]).cast("string").alias(c) for c in RECORD_FIELDS],
    )


def replace_table(
    df: DataFrame, settings: JdbcSettings, table: str, table_options: str | None = None
) -> None:
    """Drop and recreate ``table`` with the contents of ``df``.

    ``table_options`` is appended to the CREATE TABLE statement (for a
    column store, its engine clause).
    """
    writer = (
        df.write.format("jdbc").options(**settings.options())
        .option("dbtable", table)
        .option("truncate", "false")
        .option("batchsize", str(WRITE_BATCH_ROWS))
        .option("numPartitions", str(settings.partitions))
        .mode("overwrite")
    )
    if table_options:
        writer = writer.option("createTableOptions", table_options)
    writer.save()


def count_rows(spark: SparkSession, settings: JdbcSettings, table: str) -> int:
    """Number of rows of a database table, counted by the database."""
    return int(_reader(spark, settings).option("query", f"SELECT COUNT(*) AS n FROM {table}").load().first()[0])


def read_table_jdbc(spark: SparkSession, settings: JdbcSettings, table: str, schema: T.StructType) -> DataFrame:
    """A database table read back as ``schema`` (names matched case-insensitively)."""
    df = _reader(spark, settings).option("dbtable", table).load()
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
