"""Customer keys of one person, against a plain union of shared values."""

import pytest

from starmart.operators import identities
from starmart.operators.identities import merge_identities, number_people
from starmart.plans import reports


def people(rows):
    """Smallest key per person, found by merging keys that share a value until nothing changes."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    person = {key: key for key, _, _ in rows}
    groups = {}
    for key, source_id, email in rows:
        for kind, value in (("id", (source_id or "").strip(" ").lstrip("0")), ("mail", (email or "").strip(" ").translate(lower))):
            if value:
                groups.setdefault((kind, value), []).append(key)
    changed = True
    while changed:
        changed = False
        for keys in groups.values():
            first = min(person[k] for k in keys)
            for k in keys:
                changed |= person[k] != first
                person[k] = first
    return person


def test_chains_and_empty_values(spark):
    # Made-up customers: a chain over id and mail, and values of which nothing is left.
    rows = [
        ("e", "0041", "x@a"), ("d", " 41 ", "Y@A"), ("c", "7", " y@a "), ("b", "007", None),
        ("a", "000", " "), ("f", "", "  "), ("g", None, None), ("h", "9", "\u00c9@a"), ("i", "8", "\u00e9@a"),
    ]
    df = spark.createDataFrame(rows, "customer_key string, source_customer_id string, customer_email string")
    got = {r.customer_key: r.person_key for r in merge_identities(df).collect()}
    assert got == people(rows)
    assert {got[k] for k in "bcde"} == {"b"} and got["h"] == "h"


def test_no_customers(spark):
    df = spark.createDataFrame([], "customer_key string, source_customer_id string, customer_email string")
    assert merge_identities(df).count() == 0


def test_only_shared_values_make_links(spark, monkeypatch):
    # Made-up customers: of 500, only the last ones share an id or an address with another.
    rows = [(f"{n:03}", str(n + 1), f"{n}@a") for n in range(500)] + [("x", "1", None), ("y", "2", "7@A"), ("z", None, "9@a")]
    links = []
    merge = identities.connected_components
    monkeypatch.setattr(identities, "connected_components", lambda found: links.append(found) or merge(found))
    df = spark.createDataFrame(rows, "customer_key string, source_customer_id string, customer_email string")
    assert {r.customer_key: r.person_key for r in merge_identities(df).collect()} == people(rows)
    assert sorted(map(tuple, links[0].where("customer_key != first_key").collect())) == [
        ("x", "000"), ("y", "001"), ("y", "007"), ("z", "009")
    ]
    assert links[0].count() == 8


def test_people_go_by_numbers(spark, monkeypatch):
    """Made-up customers: links are followed by number, and each number stands for one person."""
    rows = [("e", "1", None), ("d", "01", "x@a"), ("c", None, "X@a"), ("b", "2", None), ("a", "", "")]
    links = []
    merge = identities.connected_components
    monkeypatch.setattr(identities, "connected_components", lambda found: links.append(found) or merge(found))
    df = spark.createDataFrame(rows, "customer_key string, source_customer_id string, customer_email string")
    found = number_people(df)
    assert {kind for _, kind in links[0].dtypes} == {"bigint"} and dict(found.dtypes)["person_key"] == "bigint"
    groups = {}
    for r in found.collect():
        groups.setdefault(r.person_key, set()).add(r.customer_key)
    assert sorted(map(sorted, groups.values())) == [["a"], ["b"], ["c", "d", "e"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table(spark, data_root, folder):
    customers = reports.customer_dimension(spark, f"{data_root}/{folder}")
    rows = [tuple(r) for r in customers.select("customer_key", "source_customer_id", "customer_email").collect()]
    got = {r.customer_key: r.person_key for r in reports.customer_people(spark, f"{data_root}/{folder}").collect()}
    assert got == people(rows)
