"""Completing the lake before the source is retired, and what keeps sales out of it."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from fixtures import SALES_SCHEMA, typed_star
from kerbside.operators import reports
from kerbside.operators.reports import conflicting_sale_versions
from kerbside.operators.unmatched import unmatched_sales_report
from kerbside.plans import jobs
from kerbside.plans.maintenance import each_id_once
from kerbside.sources.star import SalesStar

DAY = dt.datetime(2024, 2, 1, 9, 15)


@pytest.fixture()
def star(spark):
    return SalesStar(*typed_star(spark))


def by_id(df):
    return {row.transaction_id: row for row in df.collect()}


def test_repeated_ids_are_reduced_alike_however_many_there_are(spark, small):
    lake = jobs.stored(spark, small)
    few, many = each_id_once(lake), each_id_once(lake, broadcast_max_rows=3)
    assert sorted(map(tuple, few.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_unmatched_sales_are_those_that_the_star_join_drops(spark, star):
    both = spark.createDataFrame([(40, 99, None, 250, DAY), (40, 99, None, 250, DAY), (41, 99, 9, None, None)], SALES_SCHEMA)
    found = unmatched_sales_report(star.sales.unionByName(both), star.trucks, star.methods).collect()
    assert {tuple(row) for row in found} == {
        ("truck", 99, 4, 3, Decimal("10.00")), ("payment_method", 9, 2, 2, Decimal("5.00")), ("payment_method", None, 2, 1, Decimal("5.00")),
    }
    matched = star.where_sales("truck_id <> 99 and payment_method_id <> 9")
    assert unmatched_sales_report(matched.sales, star.trucks, star.methods).isEmpty()


def test_conflicting_versions_compare_nulls_as_values(spark):
    rows = [
        (1, 1, 1, 500, DAY), (1, 1, 1, 500, DAY),
        (2, 1, 1, None, DAY), (2, 1, 1, None, DAY),
        (3, 1, 1, None, DAY), (3, 1, 1, 700, DAY), (3, 1, 1, 700, DAY),
        (4, 1, 1, None, DAY), (4, 2, 1, None, DAY),
    ]
    found = conflicting_sale_versions(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert {tuple(row) for row in found} == {(3, 3, 2, 700, 700), (4, 2, 2, None, None)}


def test_sale_versions_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(reports, "COMPARED_ROWS", 100)
    rows = [(id, 1, 1, Decimal(id % 7), None) for id in range(2_000)] + [(5, 1, 1, Decimal(9), None)] * 300
    schema = "transaction_id long, truck_id long, payment_method_id long, total decimal(18,2), at timestamp_ntz"
    found = conflicting_sale_versions(spark.createDataFrame(rows, schema))
    assert found.rdd.getNumPartitions() == 23
    assert [tuple(r) for r in found.collect()] == [(5, 301, 2, Decimal(5), Decimal(9))]
