"""What customers and products do over time: versions, persons, prices, baskets and cohorts.

``typed`` is the typed landing table, ``fact`` the sales fact and ``people`` maps each
customer_key to its person_key. Sales are summed up by key and day or month before
anything is joined or ordered, so what is ordered has a row per day, not per sale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.measures import attach_scalar, beyond, exact, total
from starmart.operators.star import CUSTOMER, PRODUCT, Dimension
from starmart.sources.tables import new_root, read_stored, write_table

#: Two products go together if at least so many persons buy both.
LEAST_PERSONS = 5
#: Products recommended to each person, how many related ones each product brings in, and popular ones to fill up with.
RECOMMENDED = 5
CLOSEST = 20
POPULAR = 30
#: More than any date_key, which has eight digits.
DAYS = 10**8


def _with_key(typed: DataFrame, dimension: Dimension) -> DataFrame:
    """Typed sales with their key of one dimension."""
    return typed.withColumn(dimension.key, dimension.key_column())


def customer_history(typed: DataFrame) -> DataFrame:
    """Each source customer's versions (customer_key) with their days of validity.

    The last loaded sale of a day decides its version. A version lasts until the day
    before another one takes over; the latest has no end.
    """
    days = _with_key(typed.where("sale_date IS NOT NULL AND sale_customer_id != ''"), CUSTOMER).groupBy(
        F.col("sale_customer_id").alias("source_customer_id"), "sale_date"
    ).agg(F.max_by("customer_key", "raw_id").alias("customer_key"))
    own = Window.partitionBy("source_customer_id")
    changed = F.lag("customer_key").over(own.orderBy("sale_date"))
    starts = days.withColumn("before", changed).where("before IS NULL OR before != customer_key")
    return starts.select(
        "source_customer_id", "customer_key", F.col("sale_date").alias("valid_from"),
        F.date_sub(F.lead("sale_date").over(own.orderBy("sale_date")), 1).alias("valid_to"),
    )


def price_at_sale(typed: DataFrame) -> DataFrame:
    """Each sale with its list price and the last one seen for its product on an earlier day."""
    sales = _with_key(typed, PRODUCT).select(
        F.col("raw_id").alias("sale_key"), "product_key", "sale_date", F.col("product_price").alias("list_price")
    )
    seen = F.when(F.col("list_price").isNotNull(), F.struct("sale_key", "list_price"))
    days = sales.where("sale_date IS NOT NULL").groupBy("product_key", "sale_date").agg(F.max(seen).alias("last"))
    earlier = Window.partitionBy("product_key").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    price = F.when(F.col("last").isNotNull(), F.struct(F.col("last.list_price").alias("price"), "sale_date"))
    days = days.select("product_key", "sale_date", F.last(price, ignorenulls=True).over(earlier).alias("previous"))
    return sales.join(days, ["product_key", "sale_date"], "left").select(
        "sale_key", "product_key", "list_price",
        F.col("previous.price").alias("previous_price"), F.col("previous.sale_date").alias("previous_date"),
    )


def _short(key: str) -> Column:
    """A key's digest of 16 bytes, a quarter of the key: what is joined for every sale."""
    return F.unhex(F.md5(key))


def _members(people: DataFrame) -> DataFrame:
    """Each customer, by short key, with its person."""
    return people.select(_short("customer_key").alias("customer"), "person_key")


def person_sales(fact: DataFrame, people: DataFrame) -> DataFrame:
    """Spend, number of orders and first sale of each person.

    A sale's key and the eight digits of its day are ordered as one number, so that
    sales are summed up as they are read, without sorting them.
    """
    first = F.col("sale_key").cast("decimal(19,0)") * DAYS + F.coalesce("date_key", F.lit(0))
    customers = fact.groupBy(_short("customer_key").alias("customer")).agg(
        F.sum(exact("sale_total_price")).alias("spent"), F.sum(beyond("sale_total_price")).alias("spent_beyond"),
        F.count("*").alias("orders"), F.min(first).alias("first"),
    )
    day = F.pmod("first", F.lit(DAYS))
    return customers.join(_members(people), "customer").groupBy("person_key").agg(
        total(F.sum("spent"), F.sum("spent_beyond")).alias("total_purchase_amount"), F.sum("orders").alias("orders_count"),
        F.min("first").alias("first"),
    ).select(
        "person_key", "total_purchase_amount", "orders_count",
        ((F.col("first") - day) / DAYS).cast("bigint").alias("first_sale_key"),
        F.when(day > 0, day).cast("int").alias("first_date_key"),
    )


def customer_retention(fact: DataFrame, people: DataFrame) -> DataFrame:
    """Per month of first purchase and month of sale: persons in the cohort, those who buy, and their spend."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    amounts = F.sum(exact("sale_total_price")).alias("spent"), F.sum(beyond("sale_total_price")).alias("spent_beyond")
    customers = fact.where("date_key IS NOT NULL").groupBy(
        _short("customer_key").alias("customer"), F.trunc(day, "month").alias("sale_month")
    ).agg(*amounts)
    again = F.sum("spent").alias("spent"), F.sum("spent_beyond").alias("spent_beyond")
    # One shuffle brings a person's months together, to be summed up and to find the first.
    months = customers.join(_members(people), "customer").drop("customer").repartition("person_key")
    months = months.groupBy("person_key", "sale_month").agg(*again)
    first = F.min("sale_month").over(Window.partitionBy("person_key"))
    cohorts = months.withColumn("cohort_month", first).groupBy("cohort_month", "sale_month").agg(
        F.count("*").alias("active_persons"), total(F.sum("spent"), F.sum("spent_beyond")).alias("revenue")
    )
    # Everyone of a cohort buys in its first month, and nobody before it.
    size = F.first("active_persons").over(Window.partitionBy("cohort_month").orderBy("sale_month"))
    return cohorts.select("cohort_month", "sale_month", size.alias("cohort_size"), "active_persons", "revenue")


@dataclass
class Baskets:
    """Which persons buy which products, and how many buy two of them.

    Persons and products go by numbers. ``persons`` has person_key and its number (person); ``bought`` every person
    once per product bought; ``products`` those with enough buyers (product), numbered from the most bought down and
    then by key; ``common`` who buys them; ``pairs`` the numbers a < b of products with persons_both buyers.
    """

    persons: DataFrame
    bought: DataFrame
    products: DataFrame
    common: DataFrame
    pairs: DataFrame


def baskets(fact: DataFrame, people: DataFrame, least_persons: int) -> Baskets:
    """Baskets and pairs of products that at least ``least_persons`` persons both buy.

    No pair can have more buyers than either product, so products with too few go
    before pairs are formed. Pairs are formed from numbers, and counted where they
    arise before they are sent.
    """
    spark = fact.sparkSession
    root = new_root(spark, "baskets")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, root, name)
        return read_stored(spark, root, name)

    number = F.monotonically_increasing_id()
    persons = stored(people.select("person_key").distinct().withColumn("person", number), "persons")
    members = _members(people).join(persons, "person_key")
    sales = fact.select(_short("customer_key").alias("customer"), _short("product_key").alias("short_key"))
    bought = stored(sales.join(members, "customer").select("person", "short_key").distinct(), "bought")
    keys = fact.select("product_key").distinct().withColumn("short_key", _short("product_key"))
    buyers = bought.groupBy("short_key").agg(F.count("*").alias("persons")).where(F.col("persons") >= least_persons)
    products = stored(buyers.join(keys, "short_key"), "buyers")
    # Sorted partitions follow each other, and so do the numbers of their rows.
    products = stored(products.orderBy(F.desc("persons"), "product_key").withColumn("product", number), "products")
    common = stored(bought.join(products, "short_key").select("person", "product"), "common")
    one, other = (common.withColumnRenamed("product", side) for side in "ab")
    pairs = one.join(other, "person").where("a < b").groupBy("a", "b").agg(F.count("*").alias("persons_both"))
    return Baskets(persons, bought, products, common, pairs.where(F.col("persons_both") >= least_persons))


def bought_together(fact: DataFrame, people: DataFrame, least_persons: int = LEAST_PERSONS) -> DataFrame:
    """Pairs of products that at least ``least_persons`` persons both buy, with their lift over chance."""
    found = baskets(fact, people, least_persons)
    first, second = (found.products.select(F.col("product").alias(s), F.struct("product_key", "persons").alias(f"of_{s}")) for s in "ab")
    persons = found.bought.agg(F.count_distinct("person").alias("all_persons"))
    pairs = attach_scalar(found.pairs.join(first, "a").join(second, "b"), persons)
    low, high = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    return pairs.select(
        low["product_key"].alias("product_key_a"), high["product_key"].alias("product_key_b"), "persons_both",
        low["persons"].alias("persons_a"), high["persons"].alias("persons_b"),
        (F.col("persons_both").cast("double") * F.col("all_persons") / (low["persons"].cast("double") * high["persons"])).alias("lift"),
    )


def recommend_products(fact: DataFrame, people: DataFrame, *, most: int = RECOMMENDED, least_persons: int = LEAST_PERSONS) -> DataFrame:
    """For each person up to ``most`` products that they have not bought yet, likeliest first.

    A product scores by how much its buyers overlap with those of each product the
    person has, over the closest of each. Where that gives too few, the products with
    the most buyers follow with a score of 0; who has all of those gets fewer.
    """
    found = baskets(fact, people, least_persons)
    buyers = found.products.select("product", "persons", F.xxhash64("product_key").alias("tie"))
    one, other = (buyers.toDF(side, f"persons_{side}", f"tie_{side}") for side in "ab")
    overlap = F.col("persons_both") / F.sqrt(F.col("persons_a").cast("double") * F.col("persons_b"))
    alike = found.pairs.join(one, "a").join(other, "b").select("*", overlap.alias("overlap"))
    both_ways = alike.select("a", "b", "tie_b", "overlap").union(alike.select("b", "a", "tie_a", "overlap"))
    both_ways = both_ways.toDF("product", "next", "tie", "overlap")
    closest = Window.partitionBy("product").orderBy(F.desc("overlap"), "tie")
    related = both_ways.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= CLOSEST)
    # Summed as whole numbers of 12 decimals, so that the order of tasks decides no tie.
    points = (F.col("overlap").cast("decimal(20,12)") * F.lit(10**12)).cast("bigint").alias("points")
    scored = found.common.join(related.select("product", "next", points), "product").select("person", "next", "points")
    popular = buyers.orderBy(F.desc("persons"), "tie").limit(POPULAR).agg(F.sort_array(F.collect_list("product")).alias("popular"))
    # Of so many popular products, a person can have bought all but ``most``.
    enough = F.slice("popular", F.lit(1), (F.col("n_bought") + most).cast("int"))
    fill = attach_scalar(found.bought.groupBy("person").agg(F.count("*").alias("n_bought")), popular).select(
        "person", F.explode(enough), F.lit(0).cast("bigint")
    )
    own = found.common.select("person", "product", F.lit(None).cast("bigint"))
    # One shuffle brings all that concerns a person together; what they have bought has no points.
    offers = scored.union(fill).union(own).toDF("person", "product", "points").repartition("person")
    new = offers.groupBy("person", "product").agg(F.sum("points").alias("points"), F.bool_or(F.isnull("points")).alias("has"))
    likeliest = Window.partitionBy("person").orderBy(F.desc("points"), "product")
    best = new.where("NOT has").withColumn("rank", F.row_number().over(likeliest)).where(F.col("rank") <= most)
    return best.join(found.persons, "person").join(found.products, "product").select(
        "person_key", "rank", "product_key", (F.col("points") / F.lit(1e12)).alias("score")
    )
