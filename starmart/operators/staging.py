"""Staging: typing the landing table, validation and landing-level checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parse import parse_date, parse_double, parse_integer
from starmart.schema import (
    DATE_FIELDS,
    DOUBLE_FIELDS,
    INTEGER_FIELDS,
    LANDING_COLUMNS,
    RECORD_FIELDS,
)

_PARSERS = (
    [(c, parse_integer) for c in INTEGER_FIELDS]
    + [(c, parse_double) for c in DOUBLE_FIELDS]
    + [(c, parse_date) for c in DATE_FIELDS]
)
_PARSER_OF = dict(_PARSERS)


def typed_sales(landing: DataFrame) -> DataFrame:
    """Type the landing table in one projection; drops no row.

    raw_id becomes bigint; the eleven numeric and date fields go through the
    lenient parsers (a failed parse is NULL); the other 39 fields stay as text,
    untouched. Column order is the landing order.
    """
    cols = []
    for c in LANDING_COLUMNS:
        if c == "raw_id":
            cols.append(F.col(c).cast("bigint").alias(c))
        elif c in _PARSER_OF:
            cols.append(_PARSER_OF[c](c).alias(c))
        else:
            cols.append(F.col(c))
    return landing.select(*cols)


def dated_sales(typed: DataFrame) -> DataFrame:
    """Typed rows whose sale date parsed; the refresh's only row filter."""
    return typed.where(F.col("sale_date").isNotNull())


def typing_rejects(landing: DataFrame) -> DataFrame:
    """One row per (raw_id, column_name) whose non-blank text fails to parse.

    A narrow pass: each row emits an array of its failing fields, which is
    exploded; nothing is shuffled.
    """
    checks = []
    for name, parser in _PARSERS:
        raw = F.col(name)
        blank = F.regexp_replace(raw, r"^\s+|\s+$", "") == ""
        failed = raw.isNotNull() & ~blank & parser(raw).isNull()
        checks.append(
            F.when(failed, F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value")))
        )
    return (
        landing.select(
            F.col("raw_id").cast("bigint").alias("raw_id"),
            F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_rejects"),
        )
        .where(F.size("_rejects") > 0)
        .select("raw_id", F.inline("_rejects"))
    )


def record_digest() -> F.Column:
    """SHA-256 (32 bytes) of all 50 record fields; only equal records share one.

    Each field follows its length in bytes, and NULL is a sign of its own, so no two
    different records are hashed from the same text.
    """
    fields = [F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)) for c in RECORD_FIELDS]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(f, F.lit("-")) for f in fields]), 256))


def repeated_records(landing: DataFrame) -> DataFrame:
    """Records present more than once with all 50 fields equal.

    Records are compared by their digests. Only digests and raw_ids are shuffled, so the
    length of the records themselves costs one pass over them and no disk. Hardly any
    record repeats, so rows are not combined before they are sent.
    """
    digests = landing.select(F.col("raw_id").cast("bigint").alias("raw_id"), record_digest().alias("_digest"))
    return (
        digests.repartition("_digest").groupBy("_digest")
        .agg(
            F.min("raw_id").alias("first_raw_id"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("raw_id")).alias("raw_ids"),
        )
        .where(F.col("copies") > 1)
        .select("first_raw_id", "copies", "raw_ids")
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Append landing batches, keeping every row (UNION ALL); extra columns are dropped."""
    cols = list(LANDING_COLUMNS)
    return reduce(
        lambda a, b: a.unionByName(b),
        [b.select(F.col("raw_id").cast("bigint").alias("raw_id"), *RECORD_FIELDS) for b in batches],
    ).select(*cols)
