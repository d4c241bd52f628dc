"""Global dense ranks.

A plain ``dense_rank().over(Window.orderBy(...))`` sorts the whole frame in
a single task, which is right for tables bounded by the calendar or by the
number of stores, but not for tables with one row per customer or product.

For those, :func:`with_dense_ranks` ranks the *distinct values* instead: they
are cut into value-range buckets at approximate quantiles, each bucket is
ranked in its own task, and a bucket's ranks are shifted by the number of
distinct values in the buckets before it (a table with one row per bucket).
The ranks are then joined back by value, so a value shared by many rows is
ranked once. The input is checkpointed first, so the quantile pass and the
final join read the same stored rows instead of recomputing the aggregate.

The cut points of every ranked column come from one quantile pass over the
rows. Quantiles of rows bound each bucket to about rows / buckets rows, so
also to that many distinct values. The cut points only balance the work: the
ranks are exact whatever they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import keep_rows

_V, _B = "_rank_value", "_rank_bucket"


@dataclass(frozen=True)
class Rank:
    """One rank to compute: the ranked column, the output name and the order."""

    value: str
    name: str
    descending: bool = True
    nulls_first: bool = False


def _order(c: Column, descending: bool, nulls_first: bool) -> Column:
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def with_dense_rank(
    df: DataFrame, value: str, rank_name: str, *, descending: bool = True,
    nulls_first: bool = False,
) -> DataFrame:
    """Append a gapless rank of ``value`` computed by one ordered window.

    Equal values share a rank; NULL ranks after every value (or first, with
    ``nulls_first``). Meant for tables of bounded size.
    """
    w = Window.orderBy(_order(F.col(value), descending, nulls_first))
    return df.withColumn(rank_name, F.dense_rank().over(w))


def _bucket_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    configured = conf.get("starmart.rank.buckets", None)
    if configured:
        return max(1, int(configured))
    return max(2, int(conf.get("spark.sql.shuffle.partitions", "200")))


def with_dense_ranks(df: DataFrame, ranks: list[Rank], *, buckets: int | None = None, kept: bool = False) -> DataFrame:
    """Append every rank in ``ranks`` to ``df`` without a single-task sort.

    Same results as :func:`with_dense_rank` for each entry. ``buckets`` is the
    number of value ranges (default: the shuffle partition count, or the
    ``starmart.rank.buckets`` setting). ``kept`` says that ``df`` already reads
    stored rows, which then are not stored again.
    """
    n = _bucket_count(df) if buckets is None else buckets
    base = df if kept else keep_rows(df)
    cuts = _cut_points(base, list(dict.fromkeys(r.value for r in ranks)), n)
    out = base
    for r in ranks:
        out = out.join(
            _rank_lookup(base, r, cuts[r.value]), out[r.value].eqNullSafe(F.col(_V)), "left"
        ).drop(_V)
    return out


def _cut_points(df: DataFrame, columns: list[str], buckets: int) -> dict[str, list[float]]:
    """Approximate row quantiles of each column as doubles, all in one pass (NULLs ignored)."""
    probs = [i / buckets for i in range(1, buckets)]
    if not probs:
        return {c: [] for c in columns}
    doubles = df.select(*[F.col(c).cast("double").alias(f"_d{i}") for i, c in enumerate(columns)])
    found = doubles.approxQuantile(
        [f"_d{i}" for i in range(len(columns))], probs, 1.0 / (4 * buckets)
    )
    return {c: cuts or [] for c, cuts in zip(columns, found)}


def _rank_lookup(df: DataFrame, r: Rank, cuts: list[float]) -> DataFrame:
    """(value, rank) for every distinct value of ``r.value``, NULL included.

    NULL is a bucket of its own, placed first or last in rank order, so the
    per-bucket offsets also give NULL its rank and shift the others after it.
    """
    from pyspark.ml.feature import Bucketizer

    values = df.select(F.col(r.value).alias(_V)).distinct()
    splits = [float("-inf")] + sorted({c for c in cuts if c == c and abs(c) != float("inf")}) + [
        float("inf")
    ]
    if len(splits) > 2:
        bucketed = Bucketizer(
            splits=splits, inputCol="_d", outputCol=_B, handleInvalid="keep"
        ).transform(values.withColumn("_d", F.coalesce(F.col(_V).cast("double"), F.lit(0.0))))
        bucketed = bucketed.drop("_d")
    else:
        bucketed = values.withColumn(_B, F.lit(0.0))
    # Buckets are numbered 0 .. len(splits) - 1; NULL takes one past either end.
    null_bucket = float(len(splits)) if r.descending == r.nulls_first else -1.0
    bucketed = bucketed.withColumn(
        _B, F.when(F.col(_V).isNull(), F.lit(null_bucket)).otherwise(F.col(_B))
    )
    local = bucketed.withColumn(
        "_rank_local",
        F.dense_rank().over(
            Window.partitionBy(_B).orderBy(_order(F.col(_V), r.descending, False))
        ),
    )
    # One row per bucket: bounded by the bucket count, so ordering it in one
    # task and broadcasting it is safe.
    bucket_order = F.col(_B).desc() if r.descending else F.col(_B).asc()
    offsets = (
        bucketed.groupBy(_B)
        .agg(F.count(F.lit(1)).alias("_rank_size"))
        .withColumn(
            "_rank_offset",
            F.coalesce(
                F.sum("_rank_size").over(
                    Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
    )
    return local.join(F.broadcast(offsets.select(_B, "_rank_offset")), _B).select(
        _V, (F.col("_rank_offset") + F.col("_rank_local")).cast("int").alias(r.name)
    )
