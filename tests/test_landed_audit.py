"""The fate of every landed line, empty cleaned extracts, and interrupted staging runs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from kerbside.operators.reports import revenue_drop_breakdown, truck_payment_mix
from kerbside.schema import EXTRACT_COLUMNS, LAKE


def line(file_name, line_no, minute, sale, total="100", at="2024-03-22 09:15:00"):
    text = dict.fromkeys(EXTRACT_COLUMNS, "1") | {"transaction_id": sale, "total": total, "at": at}
    return (file_name, line_no, dt.datetime(2024, 3, 22, 12, minute), *(text[c] for c in EXTRACT_COLUMNS))


def sales(spark, rows):
    parts = (2024, 3, 1, 9)
    full = [(i, 1, 1, None if total is None else Decimal(total), dt.datetime(2024, 3, day, 9), truck, None, True, 5, method, *parts) for i, (day, truck, total, method) in enumerate(rows)]
    return spark.createDataFrame(full, LAKE)


def test_the_largest_fall_is_split_by_truck(spark):
    rows = [(1, "A", "50", "card"), (2, "A", "60", "card"), (2, "B", "40", "cash"), (2, None, "5", "card"), (5, "A", "20", "card"), (5, "C", "15", "card"), (5, "C", None, "card")]
    found = {row.truck_name: row for row in revenue_drop_breakdown(sales(spark, rows)).collect()}
    assert {name: (row.change, round(row.share_pct, 3)) for name, row in found.items()} == {
        "A": (-40, 57.143), "B": (-40, 57.143), "C": (15, -21.429), None: (-5, 7.143),
    }
    assert (found["C"].transactions, found["C"].previous_transactions, found["C"].previous_date.day, found["C"].date.day) == (2, 0, 2, 5)
    assert revenue_drop_breakdown(sales(spark, rows[:3])).isEmpty()


def test_payment_mix_adds_up_per_truck(spark):
    rows = [(1, "A", "1", "card"), (1, "A", None, "cash"), (1, "A", "1", "card"), (1, "B", "1", "unknown"), (1, None, "1", "card")]
    found = {(row.truck_name, row.payment_method): (row["count"], round(row.share_pct, 2)) for row in truck_payment_mix(sales(spark, rows)).collect()}
    assert found == {("A", "card"): (2, 66.67), ("A", "cash"): (1, 33.33), ("B", "unknown"): (1, 100.0)}
