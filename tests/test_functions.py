"""Column functions on hand-made odd inputs: every branch of each parsing rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbside.functions import (
    cents_to_amount,
    date_text,
    flag_to_boolean,
    null_tokens_to_null,
    parse_integer,
    parse_timestamp,
    path_partition_hour,
    percent_text,
    week_start,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r.y for r in df.select(fn(F.col("x")).alias("y")).collect()]


def test_parse_timestamp(spark):
    values = [
        "2024-03-21 20:47:31",
        "2024-03-21T20:47:31",
        "2024-03-26 06:45:09.958716",
        "2024-03-26 06:45:09.5",
        "22/03/2024 09:15",
        "not-a-date",
        "",
        "NULL",
        None,
        "2024-02-30 10:00:00",
        "2024-01-01 24:00:00",
        "2024",
        " 2024-03-21 20:47:31",
        "2024-03-21  20:47:31",
        "2024-03-21 20:47:31.1234567",
    ]
    got = one_column(spark, values, parse_timestamp)
    assert got[:4] == [
        dt.datetime(2024, 3, 21, 20, 47, 31),
        dt.datetime(2024, 3, 21, 20, 47, 31),
        dt.datetime(2024, 3, 26, 6, 45, 9, 958716),
        dt.datetime(2024, 3, 26, 6, 45, 9, 500000),
    ]
    assert got[4:] == [None] * (len(values) - 4)


def test_cents_to_amount(spark):
    values = ["700", "1299.0", "  650", "-350", "+25", "1299.5", "-1299.5", "0.4999", "12.345",
              "VOID", "NA", "", None, "1e3", "5.", ".5", "99999999999999999999999"]
    got = one_column(spark, values, cents_to_amount)
    assert got == [
        Decimal("7.00"), Decimal("12.99"), Decimal("6.50"), Decimal("-3.50"), Decimal("0.25"),
        Decimal("13.00"), Decimal("-13.00"), Decimal("0.00"), Decimal("0.12"),
        None, None, None, None, None, None, None, None,
    ]


def test_flag_to_boolean(spark):
    values = ["1", "0", "1.0", "0.0", "True", "False", "true", "FALSE", "yes", "", None, "0.5", "-2", "NaN"]
    got = one_column(spark, values, flag_to_boolean)
    assert got == [True, False, True, False, True, False, True, False, False, False, False, False, True, False]


def test_parse_integer_and_tokens(spark):
    assert one_column(spark, ["12", " 7 ", "1.0", "x", "", None, "-3"], parse_integer) == [12, 7, None, None, None, None, -3]
    assert one_column(spark, ["", "NA", "N/A", "NULL", "None", "none", " NA", "x"], null_tokens_to_null) == [
        None, None, None, None, None, "none", " NA", "x"]


@pytest.mark.parametrize(
    "path, expected",
    [
        ("lake/year=2024/month=2/day=1/hour=9/a.parquet", dt.datetime(2024, 2, 1, 9)),
        ("lake/year=2024/month=02/day=01/hour=17/a.parquet", dt.datetime(2024, 2, 1, 17)),
        ("lake/backup/year=2024/month=1/day=5/hour=3/a.parquet", dt.datetime(2024, 1, 5, 3)),
        ("lake/year=2024/month=2/day=30/hour=1/a.parquet", None),
        ("lake/year=2024/month=2/day=1/hour=24/a.parquet", None),
        ("lake/year=0000/month=2/day=1/hour=1/a.parquet", None),
        ("lake/year=2024/month=2/day=1/a.parquet", None),
        ("lake/results/revenue.csv", None),
    ],
)
def test_path_partition_hour(spark, path, expected):
    assert one_column(spark, [path], path_partition_hour) == [expected]


def test_calendar_and_percent(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 3, 23, 59, 59),)], "at timestamp_ntz")
    row = df.select(date_text("at").alias("t"), week_start(F.to_date("at")).alias("w")).first()
    assert row.t == "2024-03-03" and row.w == dt.date(2024, 2, 26)
    counts = spark.createDataFrame([(1, 8), (1, 3), (5, 8), (2, 3), (0, 0)], "p long, w long")
    shares = [r.s for r in counts.select(percent_text("p", "w").alias("s")).collect()]
    assert shares == ["12.50%", "33.33%", "62.50%", "66.67%", None]
    halves = spark.createDataFrame([(1, 16), (3, 16), (1, 1600), (3, 1600), (1, 20000), (3, 20000)], "p long, w long")
    # 0.005% and 0.015% are exact halves: they round to the even neighbour.
    assert [r.s for r in halves.select(percent_text("p", "w").alias("s")).collect()] == [
        "6.25%", "18.75%", "0.06%", "0.19%", "0.00%", "0.02%"]
