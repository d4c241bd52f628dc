"""Customer keys that belong to one person."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components, join_counted
from starmart.sources.tables import new_root, read_stored, write_table


def merge_identities(customers: DataFrame) -> DataFrame:
    """Every customer_key with its person_key, the smallest key of the same person.

    Keys are one person's if they share a source id (without surrounding spaces
    and leading zeros) or an e-mail address (without surrounding spaces, A-Z in
    lower case), directly or through other keys. Empty values link nothing.

    Each key is linked to the smallest key with the same value, so a value shared by
    many keys adds one link per key, and one that a single key has adds none.
    """
    source_id = F.regexp_replace(F.trim("source_customer_id"), "^0+", "")
    email = F.translate(F.trim("customer_email"), string.ascii_uppercase, string.ascii_lowercase)
    values = F.array(
        F.when(source_id != "", F.concat(F.lit("id "), source_id)),
        F.when(email != "", F.concat(F.lit("mail "), email)),
    )
    values = customers.select("customer_key", F.explode(values).alias("value")).where("value IS NOT NULL")
    shared = values.groupBy("value").agg(F.min("customer_key").alias("first_key"), F.count("*").alias("n_rows"))
    links = join_counted(values, shared.where("n_rows > 1"), "value", 2 * customers.count())
    people = connected_components(links.select("customer_key", "first_key")).select(
        F.col("node").alias("customer_key"), F.col("component").alias("person_key")
    )
    return customers.select("customer_key").join(people, "customer_key", "left").select(
        "customer_key", F.coalesce("person_key", "customer_key").alias("person_key")
    )


def number_people(customers: DataFrame) -> DataFrame:
    """Every customer_key with its person as a number (person_key), which only keys of that person share.

    Takes what :func:`merge_identities` takes. Customers are numbered first, since
    merging them sends each several times and a number is an eighth of a key. The
    numbers are stored, so every reader of the result sees the same ones.
    """
    spark = customers.sparkSession
    root = new_root(spark, "people")
    write_table(customers.withColumn("customer", F.monotonically_increasing_id()), root, "customers")
    stored = read_stored(spark, root, "customers")
    merged = merge_identities(stored.select(F.col("customer").alias("customer_key"), "source_customer_id", "customer_email"))
    keys = stored.select("customer", "customer_key")
    write_table(keys.join(merged.toDF("customer", "person_key"), "customer").drop("customer"), root, "people")
    return read_stored(spark, root, "people")
