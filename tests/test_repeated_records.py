"""Repeated landing records: which count as equal, and what is sent to find them."""

from starmart.operators.staging import repeated_records
from tests.helpers import landing_frame


def test_only_digests_are_shuffled(spark):
    # Made-up records; some differ only in NULL, or in where one field ends and the next begins.
    first, second = "customer_first_name", "customer_last_name"
    records = [
        {first: "a", second: "b"}, {first: "ab", second: ""}, {first: "", second: "ab"}, {first: "ab"}, {second: "ab"},
        {first: "a", second: "b"}, {first: "A", second: "b"}, {first: "a1:b"}, {first: "a", second: "b"}, {}, {}, {first: "-"},
    ]
    found = repeated_records(landing_frame(spark, [{"raw_id": n, **record} for n, record in enumerate(records)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted(map(tuple, found.collect())) == [(0, 3, [0, 5, 8]), (9, 2, [9, 10])]
