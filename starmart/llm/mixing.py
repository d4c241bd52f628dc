"""Mixing sources to target weights.

Each source gets a share of the words wanted, by weight but never more than a
fixed number of repetitions of what it has; what a full source cannot take goes
to the others by weight. A source's repetition rate is its target over its
size, and each document is emitted floor(rate) times plus once more with a
probability equal to the fraction, decided by a hash of its id. Reruns agree.

NULL and empty texts count no words, and a NULL source is a source of its own.
Rows that repeat an id get the same number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import new_root, read_stored, write_table

#: Weights of the sources in order of their names, over and over; NULL comes last.
WEIGHTS = (3.0, 1.0, 2.0)
WANTED_SHARE = 1.5
MOST_REPETITIONS = 2
SEED = 17


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the controls 9 to 13."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its size in words and its target; ``sizes`` has one row per document.

    With targets min(cap, level * weight), the level that spends exactly the
    wanted total is the largest of (total - caps of the fullest k sources) /
    (weights of the others) over all k. The windows run over one row per source.
    """
    names = Window.orderBy(F.asc_nulls_last("source"))
    fullest = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(names) - 1) % len(WEIGHTS) + 1).cast("int"))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(MOST_REPETITIONS))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * WANTED_SHARE)
        .withColumn("taken_before", F.sum("cap").over(fullest) - F.col("cap"))
        .withColumn("weight_left", F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)))
    )
    level = F.max((F.col("total") - F.col("taken_before")) / F.col("weight_left")).over(Window.partitionBy())
    return sources.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def copies(doc_id: Column, rate: Column) -> Column:
    """How often a document is emitted at a repetition rate."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id), 11) / float(1 << 53)
    return F.least(F.floor(rate) + (chance < rate - F.floor(rate)).cast("int"), F.lit(MOST_REPETITIONS)).cast("int")


def mixing_plan(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the number of copies the mix takes."""
    spark, root = docs.sparkSession, new_root(docs.sparkSession, "mixing")
    write_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), root, "sizes")
    sizes = read_stored(spark, root, "sizes")
    write_table(source_targets(sizes).withColumnRenamed("source", "name"), root, "targets")
    targets = read_stored(spark, root, "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", rate.alias("rate"), copies(F.col("doc_id"), rate).alias("copies")
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, as often as the mix takes them."""
    spark, root = docs.sparkSession, new_root(docs.sparkSession, "mix")
    rates = mixing_plan(docs).select(F.col("source").alias("__name"), F.col("rate").alias("__rate")).distinct()
    write_table(rates, root, "rates")
    rates = read_stored(spark, root, "rates")
    repeated = docs.join(rates, docs["source"].eqNullSafe(rates["__name"])).withColumn(
        "__copy", F.explode(F.array_repeat(F.lit(1), copies(docs["doc_id"], F.col("__rate"))))
    )
    return repeated.select(*[docs[c] for c in docs.columns])
