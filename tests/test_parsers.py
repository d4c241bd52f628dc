"""Lenient parsers: edge cases, under both ANSI settings, never an error."""

import datetime as dt

import pytest
from starmart.functions import parse_date, parse_double, parse_integer

INTEGERS = [
    ("12.7", 12), (".5", 0), ("-3.9", -3), (" 45", 45), ("5.", 5), ("+7", 7), ("34.0", 34),
    ("0041", 41), ("-0.5", 0), ("2147483647", 2147483647), ("2147483648", None),
    ("", None), ("two", None), ("1e2", None), ("$3", None), ("4,0", None), ("unknown", None),
    ("  ", None), (".", None), ("-", None), (None, None),
]
DOUBLES = [
    ("12.49", 12.49), ("-3", -3.0), (".5", 0.5), ("1e2", 100.0), ("4.", 4.0), (" 21.88 ", 21.88),
    ("-1.5E-3", -0.0015), ("", None), ("$12.99", None), ("12,99", None), ("N/A", None),
    ("1e", None), ("e5", None), (None, None),
]
DATES = [
    ("3/7/2022", dt.date(2022, 3, 7)), ("03/07/2022", dt.date(2022, 3, 7)),
    ("2/29/2024", dt.date(2024, 2, 29)), ("2/29/2023", None), ("12/31/2023", dt.date(2023, 12, 31)),
    ("2022-03-07", None), ("5/6/22", None), (" 5/6/2022", None), ("5/6/2022 ", None),
    ("2/30/2022", None), ("13/1/2022", None), ("0/1/2022", None), ("1/0/2022", None),
    ("5/6/2022 10:15", None), ("N/A", None), ("", None), ("1/1/0000", None), (None, None),
]


def _run(spark, cases, parser, type_name):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r.i: r.p for r in df.select("i", parser("v").alias("p")).collect()}
    assert df.select(parser("v")).schema.fields[0].dataType.typeName() == type_name
    for i, (v, want) in enumerate(cases):
        assert got[i] == want, (v, got[i], want)


@pytest.mark.parametrize("ansi", ["true", "false"], indirect=True)
def test_parse_integer(spark, ansi):
    _run(spark, INTEGERS, parse_integer, "integer")


@pytest.mark.parametrize("ansi", ["true", "false"], indirect=True)
def test_parse_double(spark, ansi):
    _run(spark, DOUBLES, parse_double, "double")


@pytest.mark.parametrize("ansi", ["true", "false"], indirect=True)
def test_parse_date(spark, ansi):
    _run(spark, DATES, parse_date, "date")


def test_parsers_stay_native(spark, capsys):
    df = spark.createDataFrame([("1",)], "v string")
    df.select(parse_integer("v"), parse_double("v"), parse_date("v")).explain()
    text = capsys.readouterr().out
    assert "WholeStageCodegen" in text or "*(" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_date_with_a_line_end_is_no_date(spark):
    from pyspark.sql import functions as F

    from starmart.functions.parse import parse_date

    rows = spark.createDataFrame([("5/6/2022",), ("5/6/2022\n",), ("5/6/2022\r\n",)], "d string")
    assert [r[0] is None for r in rows.select(parse_date(F.col("d"))).collect()] == [False, True, True]


def test_each_value_is_matched_once(spark, capsys):
    df = spark.createDataFrame([(" 4.5\t",)], "v string").repartition(2)
    for parser, most in ((parse_integer, 2), (parse_double, 1), (parse_date, 1)):
        df.select(parser("v").alias("p")).explain()
        plan = capsys.readouterr().out.lower()
        assert plan.count("rlike") <= most and "regexp_" not in plan and "split(" not in plan
