"""Comparison helpers shared by the tests."""

import decimal
import math

from starmart.schema import LANDING_COLUMNS


def normalise(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(normalise(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, v) for v in row
    )


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual, expected):
    """Equal as multisets of rows; doubles within 1e-9 relative."""
    a = sorted((tuple(normalise(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(normalise(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"


def landing_frame(spark, rows):
    """A landing table from dicts of raw text; unnamed fields are NULL."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("raw_id", T.LongType(), False)]
        + [T.StructField(c, T.StringType(), True) for c in LANDING_COLUMNS[1:]]
    )
    data = [tuple(r.get(c) for c in LANDING_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schema)
