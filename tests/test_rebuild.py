"""Rebuilding and compacting the lake, comparing it with the source, and reports on ratings and uploads."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from fixtures import typed_star
from kerbside.operators.reports import truck_rating_periods
from kerbside.plans.maintenance import migration_value_check
from kerbside.sources.lake import read_lake
from kerbside.sources.star import SalesStar

DAY = dt.datetime(2024, 2, 1)


def at(hour: float, day: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=day, hours=hour)


def contents(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def star(spark):
    return SalesStar(*typed_star(spark))


def test_rating_periods_are_runs_of_one_rating(spark):
    rows = [
        (1, 5, at(9), 10), (1, 5, at(9), 10), (1, None, at(10), 99), (1, 5, at(9, day=1), 40),
        (1, 3, at(12, day=1), 15), (1, 3, at(12, day=3), None), (1, 5, at(13, day=3), 0), (1, 3, at(13, day=3), 15), (2, 3, at(9), None), (2, 4, at(9, day=1), 1),
    ]
    sales = spark.createDataFrame(rows, "truck_id long, fsa_rating int, at timestamp_ntz, total long")
    sales = sales.withColumn("total", sales.total.cast("decimal(18,2)"))
    found = truck_rating_periods(sales).orderBy("truck_id", "first_sale_at", "fsa_rating").collect()
    assert [tuple(row) for row in found] == [
        (1, 5, at(9), at(9, day=1), 2, Decimal(60), 30.0, None, None),
        (1, 3, at(12, day=1), at(13, day=3), 2, Decimal(30), 15.0, 5, -50.0),
        (1, 5, at(13, day=3), at(13, day=3), 1, Decimal(0), 0.0, 3, -100.0),
        (2, 3, at(9), at(9), 1, Decimal(0), 0.0, None, None),
        (2, 4, at(9, day=1), at(9, day=1), 1, Decimal(1), 1.0, 3, None),
    ]
