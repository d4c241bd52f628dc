"""A star and its marts kept current batch by batch, without a rebuild.

Every merge stores a new version under one root:

* the batch's sales that no earlier version holds, added to the fact;
* partial totals of just those sales, one row per key they touch. Totals of all
  other keys stay as they are stored; a mart adds up a key's partial totals;
* the dimension rows of those sales. The sale with the lowest raw_id gives a key's
  attributes whenever it arrives. Totals are held by key and meet the attributes only
  when a mart is read, so a changed product corrects every group it belongs to.

Every eighth version also takes in the totals and dimension rows of the seven before
it, every 64th those of eight such versions, and so on. However many batches were
merged, a reader finds a key at most seven times for each of these steps.

A version counts once its own marker is stored, which is last and for good. A merge
that stopped has none, so the next one writes over what it left. A batch merged again
holds no new sales and adds no version. The order of batches makes no difference.
Earlier versions stay in place; their folders are the owner's to remove.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.marts import MARTS, build_marts, sale_totals
from starmart.operators.staging import typed_sales
from starmart.operators.star import (
    ENTITY_DIMENSIONS,
    Star,
    dim_date,
    earliest_rows,
    fact_sales,
    first_sales,
)
from starmart.sources.tables import at_once, read_stored, table_location, write_table

#: So many versions are merged into one.
STEP = 8
#: Keys that each table of partial totals is held by.
TOTALS = {
    "customer_totals": ("customer_key",),
    "date_totals": ("date_key",),
    "store_totals": ("store_key",),
    "supply_totals": ("supplier_key", "product_key"),
}
#: The table of partial totals that each mart adds up.
MART_TOTALS = {
    "sales_by_products": "supply_totals",
    "sales_by_customers": "customer_totals",
    "sales_by_time": "date_totals",
    "sales_by_stores": "store_totals",
    "sales_by_suppliers": "supply_totals",
    "product_quality": "supply_totals",
}


def current_version(spark: SparkSession, root: str) -> int:
    """The newest complete version under ``root``; 0 before the first merge."""
    try:
        markers = spark.read.schema("done boolean, version int").parquet(table_location(root, "merged"))
    except AnalysisException as exc:  # nothing was merged yet
        if exc.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    return markers.agg(F.max("version")).first()[0] or 0


def _span(version: int) -> int:
    """How many versions, up to its own, the totals and dimension rows of a version cover."""
    span = 1
    while version % (span * STEP) == 0:
        span *= STEP
    return span


def _parts(version: int, after: int = 0) -> list[int]:
    """The stored versions that together cover those from ``after`` + 1 to ``version``."""
    parts = []
    while version > after:
        parts.append(version)
        version -= _span(version)
    return parts


def _stored_parts(spark: SparkSession, root: str, name: str, parts: list[int]) -> DataFrame:
    return spark.read.parquet(*[table_location(root, f"{name}/version={v}") for v in parts])


def _facts(spark: SparkSession, root: str, version: int) -> DataFrame:
    """All sales that the versions up to ``version`` added."""
    return read_stored(spark, root, "fact_sales").where(F.col("version") <= version).drop("version")


def merge_batch(spark: SparkSession, landing: DataFrame, root: str) -> None:
    """Merge a batch of landing rows; sales that are stored already count once."""
    version = current_version(spark, root) + 1
    here = f"version={version}"
    if version > 1:
        known = _facts(spark, root, version - 1).select(F.col("sale_key").alias("raw_id"))
        # Kept, since every table is made of them. The first batch is new as a whole and read where it is.
        write_table(landing.join(known, "raw_id", "left_anti"), root, f"new_sales/{here}")
        landing = _stored_parts(spark, root, "new_sales", [version])
        if landing.isEmpty():
            return
    typed = typed_sales(landing)
    older = _parts(version - 1, version - _span(version))

    def with_older(rows: DataFrame, name: str) -> DataFrame:
        return rows.unionByName(_stored_parts(spark, root, name, older)) if older else rows

    def store(tables: dict[str, DataFrame]) -> None:
        writes = [partial(write_table, df, root, f"{name}/{here}") for name, df in tables.items()]
        # The first batch fills the warehouse and is the largest by far. After it, a stop leaves one unfinished table.
        for together in [writes] if version == 1 else [[write] for write in writes]:
            at_once(spark, together)

    tables = {"fact_sales": fact_sales(typed)}
    for dim in ENTITY_DIMENSIONS:
        rows = first_sales(typed, dim)
        tables[dim.name] = earliest_rows(with_older(rows, dim.name), dim) if older else rows
    tables["dim_date"] = with_older(dim_date(typed), "dim_date").dropDuplicates(["date_key"])
    store(tables)
    new_fact = _stored_parts(spark, root, "fact_sales", [version])
    totals = {}
    for name, keys in TOTALS.items():
        new = sale_totals(new_fact, *keys)
        totals[name] = sale_totals(with_older(new, name), *keys) if older else new
    store(totals)
    write_table(spark.range(1).select(F.lit(True).alias("done")), root, f"merged/{here}")


def current_star(spark: SparkSession, root: str) -> Star:
    """The seven star tables over all sales merged so far."""
    version = current_version(spark, root)
    parts = _parts(version)
    dimensions = {
        d.name: earliest_rows(_stored_parts(spark, root, d.name, parts), d).select(*d.output_columns)
        for d in ENTITY_DIMENSIONS
    }
    return Star(
        **dimensions,
        dim_date=_stored_parts(spark, root, "dim_date", parts).dropDuplicates(["date_key"]),
        fact_sales=_facts(spark, root, version),
    )


def _totals(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """The partial totals that a mart adds up."""
    return _stored_parts(spark, root, MART_TOTALS[mart], _parts(current_version(spark, root)))


def current_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six marts over all sales merged so far, from partial totals instead of the fact."""
    return build_marts(current_star(spark, root), {mart: _totals(spark, root, mart) for mart in MART_TOTALS})


def current_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the marts over all sales merged so far."""
    return MARTS[name](replace(current_star(spark, root), fact_sales=_totals(spark, root, name)))
