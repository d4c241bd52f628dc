"""Reports on customers and products over time against plain versions over collected rows."""

import datetime
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.operators.forecast import demand_forecast
from starmart.plans import reports as r
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sales(spark, data_root, request):
    """Every sale as a dict of typed fields, keys and person, and the folder it comes from."""
    folder = f"{data_root}/{request.param}"
    typed = r.typed(spark, folder).select(
        F.col("raw_id").alias("sale_key"), "sale_date", "sale_customer_id", "product_price", "product_name", "product_category"
    )
    people = r.customer_people(spark, folder)
    rows = r.sales_fact(spark, folder).join(typed, "sale_key").join(people, "customer_key")
    return [row.asDict() for row in rows.collect()], folder


def amount(rows):
    known = [round(s["sale_total_price"], 4) for s in rows if s["sale_total_price"] is not None]
    return sum(known) if known else None


def grouped(rows, key):
    found = defaultdict(list)
    for s in rows:
        found[key(s)].append(s)
    return found


def test_person_sales(spark, sales):
    rows, folder = sales
    expected = []
    for person, own in grouped(rows, lambda s: s["person_key"]).items():
        first = min(own, key=lambda s: s["sale_key"])
        expected.append((person, amount(own), len(own), first["sale_key"], first["date_key"]))
    assert_same_rows(r.sales_per_person(spark, folder).collect(), expected)


def test_first_sale_of_a_person(spark):
    """Made-up sales: the smallest key gives the day, dated or not, and no sale is sorted to find it."""
    day, big = 20220307, 2**62
    sales = [("a", -7, day, 1.5), ("a", 3, None, None), ("b", 5, None, 2.0), ("b", 6, day, 0.25), ("c", big, 99991231, None)]
    fact = spark.createDataFrame(sales, "customer_key string, sale_key bigint, date_key int, sale_total_price double")
    people = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "customer_key string, person_key bigint")
    found = r.behaviour.person_sales(fact, people)
    assert_same_rows(found.collect(), [(1, 1.5, 2, -7, day), (2, 2.25, 2, 5, None), (3, None, 1, big, 99991231)])
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_customer_history(spark, sales):
    rows, folder = sales
    expected = []
    dated = [s for s in rows if s["sale_date"] and s["sale_customer_id"]]
    for customer, own in grouped(dated, lambda s: s["sale_customer_id"]).items():
        days = {}
        for s in sorted(own, key=lambda s: (s["sale_date"], s["sale_key"])):
            days[s["sale_date"]] = s["customer_key"]
        versions = []
        for day, key in days.items():
            if not versions or versions[-1][1] != key:
                versions.append([customer, key, day, None])
        for one, following in zip(versions, versions[1:]):
            one[3] = following[2] - datetime.timedelta(days=1)
        expected += versions
    assert_same_rows(r.customer_versions(spark, folder).collect(), expected)


def test_price_at_sale(spark, sales):
    rows, folder = sales
    expected = []
    for product, own in grouped(rows, lambda s: s["product_key"]).items():
        for s in own:
            seen = [
                (o["sale_date"], o["sale_key"], o["product_price"]) for o in own
                if o["product_price"] is not None and o["sale_date"] and s["sale_date"] and o["sale_date"] < s["sale_date"]
            ]
            day, _, price = max(seen) if seen else (None, None, None)
            expected.append((s["sale_key"], product, s["product_price"], price, day))
    assert_same_rows(r.prices_at_sale(spark, folder).collect(), expected)


def test_bought_together(spark, sales):
    rows, folder = sales
    baskets = {p: sorted({s["product_key"] for s in own}) for p, own in grouped(rows, lambda s: s["person_key"]).items()}
    buyers, both = defaultdict(int), defaultdict(int)
    for basket in baskets.values():
        for product in basket:
            buyers[product] += 1
        for pair in combinations(basket, 2):
            both[pair] += 1
    for least in (2, 5):
        expected = [
            (a, b, n, buyers[a], buyers[b], n * len(baskets) / (buyers[a] * buyers[b])) for (a, b), n in both.items() if n >= least
        ]
        found = r.behaviour.bought_together(*r._sales_and_people(spark, folder), least)
        assert_same_rows(found.collect(), expected)


def test_recommendations_are_new_to_each_person(spark, sales):
    rows, folder = sales
    bought = {p: {s["product_key"] for s in own} for p, own in grouped(rows, lambda s: s["person_key"]).items()}
    buyers = defaultdict(int)
    for basket in bought.values():
        for product in basket:
            buyers[product] += 1
    found = grouped([x.asDict() for x in r.recommended_products(spark, folder).collect()], lambda x: x["person_key"])
    common = {p for p, n in buyers.items() if n >= 5}
    for person, basket in bought.items():
        own = sorted(found.get(person, []), key=lambda x: x["rank"])
        assert [x["rank"] for x in own] == list(range(1, len(own) + 1))
        assert len(own) == min(5, len(common - basket)) or len(common) > 30
        assert not basket & {x["product_key"] for x in own}
        assert [x["score"] for x in own] == sorted((x["score"] for x in own), reverse=True)


def test_baskets_go_by_numbers(spark):
    """Made-up sales: what is joined and counted per person are numbers, the most bought product first."""
    sales = [(f"c{n}", product) for n in range(12) for product in ["x", "m", "a", "b"][: 1 + n % 4]] + [("c0", "rare"), ("c0", "x")]
    fact = spark.createDataFrame(sales, "customer_key string, product_key string")
    people = fact.select("customer_key", F.translate("customer_key", "c", "p").alias("person_key")).distinct()
    found = r.behaviour.baskets(fact, people, 3)
    assert {kind for _, kind in found.common.dtypes + found.pairs.dtypes} == {"bigint"}
    products = [(p.product_key, p.persons) for p in found.products.orderBy("product").collect()]
    assert products == [("x", 12), ("m", 9), ("a", 6), ("b", 3)]
    names = found.common.join(found.persons, "person").join(found.products, "product").select("person_key", "product_key")
    assert sorted(map(tuple, names.collect())) == sorted({(c.replace("c", "p"), p) for c, p in sales if p != "rare"})


def test_recommendations_follow_taste(spark):
    """Made-up buyers of two tastes, each missing one product of their own: it is found for nearly all of them."""
    rng = random.Random(3)
    sales, missing = [], {}
    for person in range(120):
        taste = [f"{'ab'[person % 2]}{k}" for k in range(8)]
        missing[str(person)] = taste.pop(rng.randrange(8))
        sales += [(str(person), product) for product in [*taste, rng.choice(["a0", "b0", "c"])]]
    fact = spark.createDataFrame(sales, "customer_key string, product_key string")
    people = fact.select("customer_key", F.col("customer_key").alias("person_key")).distinct()
    first = {x.person_key: x.product_key for x in r.behaviour.recommend_products(fact, people).where("rank = 1").collect()}
    assert sum(first[person] == product for person, product in missing.items()) > 100
    assert r.behaviour.recommend_products(fact.limit(0), people).collect() == []


def test_customer_retention(spark, sales):
    rows, folder = sales
    cells, sizes = defaultdict(list), defaultdict(set)
    for person, own in grouped([s for s in rows if s["sale_date"]], lambda s: s["person_key"]).items():
        cohort = min(s["sale_date"] for s in own).replace(day=1)
        sizes[cohort].add(person)
        for s in own:
            cells[cohort, s["sale_date"].replace(day=1)].append(s)
    expected = [
        (cohort, month, len(sizes[cohort]), len({s["person_key"] for s in own}), amount(own)) for (cohort, month), own in cells.items()
    ]
    assert_same_rows(r.retention_by_cohort(spark, folder).collect(), expected)


def test_retention_sends_a_persons_months_once(spark, sales):
    """Sales are sent by month, customer, person and cohort, the people by customer, and the few cohorts once more."""
    plan = r.retention_by_cohort(spark, sales[1])._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(person_key", plan)) == 1


def test_forecast_beats_last_year(spark, data_root):
    """Over the held-out months, errors sum to no more than those of each group's units a year earlier."""
    typed = r.typed(spark, f"{data_root}/sf0.1").select("product_name", "product_category", "sale_date", "sale_quantity").cache()
    got = demand_forecast(typed).collect()
    units = defaultdict(int)
    for s in typed.where("sale_date is not null").collect():
        units[s.product_name, s.product_category, s.sale_date.replace(day=1)] += s.sale_quantity or 0
    held_out = [datetime.date(2023, m, 1) for m in (10, 11, 12)]
    groups = {(n, c) for n, c, month in units if month < held_out[0]}
    assert len(got) == 6 * len(groups) and {(g.product_name, g.product_category) for g in got} == groups
    assert {g.month for g in got if g.units_sold is None} == {datetime.date(2024, m, 1) for m in (1, 2, 3)}
    ours = last_year = 0
    for g in got:
        assert g.forecast_units >= 0
        if g.units_sold is not None:
            key = (g.product_name, g.product_category)
            assert g.units_sold == units[*key, g.month]
            ours += abs(g.units_sold - g.forecast_units)
            last_year += abs(g.units_sold - units[*key, g.month.replace(year=2022)])
    print("errors", ours, last_year)
    assert ours <= last_year
    # What is sold in the held-out months does not reach their forecasts.
    other = typed.withColumn("sale_quantity", F.when(F.col("sale_date") >= "2023-10-01", 1000).otherwise(F.col("sale_quantity")))
    before = {(g.product_name, g.product_category, g.month): g.forecast_units for g in got if g.units_sold is not None}
    for g in demand_forecast(other).where("units_sold is not null").collect():
        assert g.forecast_units == pytest.approx(before[g.product_name, g.product_category, g.month])


def test_forecast_of_odd_tables(spark):
    schema = "product_name string, product_category string, sale_date date, sale_quantity int"
    assert demand_forecast(spark.createDataFrame([], schema)).collect() == []
    day = datetime.date(2022, 5, 3)
    assert demand_forecast(spark.createDataFrame([("Toy", None, day, 2), (None, "", None, 1)], schema)).collect() == []
    rows = [(None, "Toys", datetime.date(2021, 6, 1), -5), (None, "Toys", datetime.date(2022, 1, 9), None), ("Toy", "", day, 2)]
    got = demand_forecast(spark.createDataFrame(rows, schema)).collect()
    assert [(g.product_name, g.product_category) for g in got] == [(None, "Toys")] * 6 and all(g.forecast_units == 0 for g in got)
