"""A twelve-sale star with known answers: nulls, orphan keys, ties and bad text.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

TRUCKS = [
    (1, "Alpha Grill", 1, 5),
    (2, "Bravo Bowls", 0, 3),
    (3, "Coast Coffee", None, 3),
    (4, "Delta Donuts", 1, None),
    (5, "Echo Eats", 1, 0),
]

METHODS = [(1, "cash"), (2, "card"), (3, None)]

# transaction_id, truck_id, payment_method_id, total (cents as text), at (text)
SALES = [
    (1, 1, 2, "700", "2024-01-31 23:58:00"),
    (2, 1, 1, "500", "2024-02-01 00:00:00"),
    (3, 2, 2, "700", "2024-02-01 09:15:00"),
    (4, 2, 1, "599", "2024-02-01 09:45:00"),
    (5, 3, 3, "99", "2024-02-01 17:00:00"),
    (6, 4, 2, "1299", "2024-02-01 17:20:00"),
    (7, 3, 1, "VOID", "2024-02-01 17:40:00"),
    (8, 1, 2, "500", "not-a-date"),
    (None, 1, 1, "500", "2024-02-01 10:00:00"),
    (10, 99, 1, "500", "2024-02-01 11:00:00"),
    (11, 1, 9, "500", "2024-02-01 12:00:00"),
    (12, 1, 2, "-100", "2024-02-01 09:15:00"),
]

TRUCKS_SCHEMA = "truck_id bigint, truck_name string, has_card_reader int, fsa_rating int"
METHODS_SCHEMA = "payment_method_id bigint, payment_method string"
DIRTY_SALES_SCHEMA = "transaction_id bigint, truck_id bigint, payment_method_id bigint, total string, at string"
SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("truck_id", T.LongType()),
        T.StructField("payment_method_id", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("at", T.TimestampNTZType()),
    ]
)


def dirty_star(spark: SparkSession):
    """The star with sale amounts and times as text, as a CSV extract holds them."""
    return (
        spark.createDataFrame(SALES, DIRTY_SALES_SCHEMA),
        spark.createDataFrame(TRUCKS, TRUCKS_SCHEMA),
        spark.createDataFrame(METHODS, METHODS_SCHEMA),
    )


def typed_sales_rows():
    """The sales with typed values; unreadable text becomes null."""
    out = []
    for tid, truck, method, total, at in SALES:
        cents = int(total) if total.lstrip("-").isdigit() else None
        try:
            when = dt.datetime.fromisoformat(at)
        except ValueError:
            when = None
        out.append((tid, truck, method, cents, when))
    return out


def typed_star(spark: SparkSession):
    """The star with typed sale columns, as the source database holds them."""
    return (
        spark.createDataFrame(typed_sales_rows(), SALES_SCHEMA),
        spark.createDataFrame(TRUCKS, TRUCKS_SCHEMA),
        spark.createDataFrame(METHODS, METHODS_SCHEMA),
    )


def money(x: str) -> Decimal:
    return Decimal(x)
