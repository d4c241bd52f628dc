"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import new_root, read_stored, write_table


#: A key counts as frequent if more than one row in so many has it, so there are fewer frequent keys than this.
FREQUENT_KEYS = 1000


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with ``keyed``: one row per ``key``, with ``n_rows``, how many of at most ``total`` rows have it.

    Rows of frequent keys stay where they are and get a copy of those keys' few
    rows; only the others are shuffled, so no key brings its rows into one task.
    """
    most = total // FREQUENT_KEYS
    frequent = F.broadcast(keyed.where(F.col("n_rows") > most).drop("n_rows"))
    others = keyed.where(F.col("n_rows") <= most).drop("n_rows")
    return rows.join(frequent, key).unionByName(rows.join(frequent.select(key), key, "left_anti").join(others, key))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    ``links`` has two columns of comparable nodes. Alternating star steps
    rewire every link towards the smallest neighbour, which halves distances,
    so long chains need few rounds; each round is stored in shared storage
    and the links stay in the cluster. Links of a node that very many others
    have spread over all tasks. An empty table gives an empty result.
    """
    spark = links.sparkSession
    root = new_root(spark, "components")
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    write_table(edges, root, "round_0")
    before, rounds = None, 0
    while True:
        edges = read_stored(spark, root, f"round_{rounds}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before, rounds = state, rounds + 1
        both = edges.union(edges.select("v", "u"))
        count = F.count("*").alias("n_rows")
        nearest = both.groupBy("u").agg(F.min("v").alias("m"), count).withColumn("m", F.least("u", "m"))
        # Only links to larger nodes are rewired; each end of a link is in `both` once.
        upward = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        large = join_counted(upward, nearest, "u", 2 * state[0]).select(F.col("v").alias("u"), F.col("m").alias("v"))
        write_table(large.distinct(), root, f"rewired_{rounds}")
        large = read_stored(spark, root, f"rewired_{rounds}")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"), count)
        small = join_counted(large, lowest, "u", state[0]).select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        write_table(small.union(lowest.select("u", "m")).distinct(), root, f"round_{rounds}")
    tops = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops)
