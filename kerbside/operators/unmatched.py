"""Source sales that the lake can't take, because their truck, payment method, time or id is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.prepare import sized_broadcast
from kerbside.schema import REVENUE

#: Why a source sale can't be stored, in the order in which the reasons are tested.
UNLOADABLE_REASONS = {
    "no_id": "transaction_id IS NULL",
    "no_time": "at IS NULL",
    "unknown_truck": "NOT has_truck",
    "unknown_payment_method": "NOT has_method",
}


def with_matches(sales: DataFrame, trucks: DataFrame, methods: DataFrame) -> DataFrame:
    """Sales with ``has_truck`` and ``has_method``: whether the dimensions hold their ids."""

    def flagged(rows: DataFrame, dimension: DataFrame, key: str, flag: str) -> DataFrame:
        ids = sized_broadcast(dimension.select(key).distinct()).withColumn(flag, F.lit(True))
        return rows.join(ids, key, "left").withColumn(flag, F.col(flag).isNotNull())

    matched = flagged(flagged(sales, trucks, "truck_id", "has_truck"), methods, "payment_method_id", "has_method")
    return matched.select(*sales.columns, "has_truck", "has_method")


def unloadable_sales(sales: DataFrame, trucks: DataFrame, methods: DataFrame) -> DataFrame:
    """The source sales that no load can store, unchanged, with the first reason that applies."""
    reason = F.coalesce(*(F.when(F.expr(test), name) for name, test in UNLOADABLE_REASONS.items()))
    found = with_matches(sales, trucks, methods).withColumn("reason", reason)
    return found.where("reason IS NOT NULL").select(*sales.columns, "reason")


def unmatched_sales_report(sales: DataFrame, trucks: DataFrame, methods: DataFrame) -> DataFrame:
    """Per missing truck or payment method: the sales rows, sales ids and money it keeps out of the lake.

    A sale that lacks both counts under both. ``missing_id`` is null for sales that name none.
    Rows are first combined per sale id, so a missing truck with very many sales is no burden
    for one task.
    """
    missing = F.array(
        F.when(~F.col("has_truck"), F.struct(F.lit("truck").alias("dimension"), F.col("truck_id").alias("missing_id"))),
        F.when(
            ~F.col("has_method"),
            F.struct(F.lit("payment_method").alias("dimension"), F.col("payment_method_id").alias("missing_id")),
        ),
    )
    lost = with_matches(sales, trucks, methods).where("NOT has_truck OR NOT has_method")
    each = lost.select("transaction_id", "total", F.explode(F.array_compact(missing)).alias("missing")).select("missing.*", "transaction_id", "total")
    per_sale = each.groupBy("dimension", "missing_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("total").cast("decimal(20,0)")).alias("cents")
    )
    amount = F.coalesce(F.sum("cents"), F.lit(0)) * F.lit(0.01).cast("decimal(3,2)")
    return per_sale.groupBy("dimension", "missing_id").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("transaction_id").alias("transactions"), amount.cast(REVENUE).alias("amount")
    )
