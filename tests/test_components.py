"""Connected components of graphs in which one node has most links."""

import random

from pyspark.sql import functions as F

from starmart.operators.components import connected_components, join_counted


def test_rows_of_a_frequent_key_stay_spread(spark):
    rows = spark.range(40_000, numPartitions=6).select(F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key"), "id")
    rows = rows.checkpoint()
    keyed = rows.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n_rows"))
    joined = join_counted(rows, keyed, "key", 40_000).withColumn("task", F.spark_partition_id()).checkpoint()
    assert joined.select("key", "id").exceptAll(rows).count() == 0 and joined.count() == 40_000
    assert joined.where("key = 0 and least != 0").count() == 0
    assert joined.where("key = 0").select("task").distinct().count() == 6


def test_components_around_a_frequent_node(spark):
    # Half of all links lead to node 5000; the others make chains and a few repeated links.
    rng = random.Random(3)
    links = [(5000, k) for k in range(10_000, 13_000)] + [(k + 1, k) for k in range(20_000, 20_040)]
    links += [(rng.randrange(13_000, 16_000), rng.randrange(13_000, 16_000)) for _ in range(1500)] + [(12_999, 7), (7, 12_999), (9, 9)]
    parent = {n: n for link in links for n in link}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()}
    assert got == {n: top(n) for n in linked}
