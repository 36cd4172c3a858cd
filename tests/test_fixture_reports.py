"""Known answers on the twelve-sale star: joins, cleaning and every report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import dirty_star
from kerbside.operators import reports
from kerbside.operators.prepare import clean_transactions, star_join, to_lake_rows


@pytest.fixture(scope="module")
def cleaned(spark):
    sales, trucks, methods = dirty_star(spark)
    return clean_transactions(star_join(sales, trucks, methods)).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_star_join_drops_orphans(spark):
    sales, trucks, methods = dirty_star(spark)
    joined = star_join(sales, trucks, methods)
    ids = sorted(r.transaction_id for r in joined.collect() if r.transaction_id is not None)
    assert joined.count() == 10
    assert 10 not in ids and 11 not in ids
    assert joined.columns[:5] == ["payment_method_id", "truck_id", "transaction_id", "total", "at"]


def test_cleaning(cleaned):
    rows = {r.transaction_id: r for r in cleaned.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 12]
    assert rows[7].total is None
    assert rows[5].payment_method == "unknown"
    assert rows[5].has_card_reader is False
    assert rows[12].total == Decimal("-1.00")
    assert rows[1].at == dt.datetime(2024, 1, 31, 23, 58)


def test_revenue_by_truck_ranks_ties_by_name(cleaned):
    rows = reports.revenue_by_truck(cleaned).orderBy("rank").collect()
    assert [(r.truck_name, r.revenue, r.rank) for r in rows] == [
        ("Bravo Bowls", Decimal("12.99"), 1),
        ("Delta Donuts", Decimal("12.99"), 2),
        ("Alpha Grill", Decimal("11.00"), 3),
        ("Coast Coffee", Decimal("0.99"), 4),
    ]


def test_average_by_truck(cleaned):
    got = as_dict(reports.avg_transaction_by_truck(cleaned), "truck_name", "avg_total")
    assert got["Delta Donuts"] == pytest.approx(12.99)
    assert got["Bravo Bowls"] == pytest.approx(6.495)
    assert got["Alpha Grill"] == pytest.approx(11.0 / 3)
    assert got["Coast Coffee"] == pytest.approx(0.99)


def test_headlines(cleaned):
    k = reports.kpi_summary(cleaned).first()
    assert k.total_revenue == Decimal("37.97") and k.transactions == 8
    assert k.top_truck == "Bravo Bowls" and k.top_truck_revenue == Decimal("12.99")
    assert k.lowest_truck == "Coast Coffee"
    assert reports.top_truck(cleaned).first().truck_name == "Bravo Bowls"
    assert reports.top_truck_revenue(cleaned).first().revenue == Decimal("12.99")
    assert reports.lowest_truck(cleaned).first().truck_name == "Coast Coffee"
    assert reports.total_revenue(cleaned).first().revenue == Decimal("37.97")
    assert reports.transaction_count(cleaned).first().transactions == 8


def test_payment_mix(cleaned):
    counts = {r.payment_method: (r["count"], r["rank"]) for r in reports.payment_method_counts(cleaned).collect()}
    assert counts == {"card": (4, 1), "cash": (3, 2), "unknown": (1, 3)}
    shares = as_dict(reports.payment_method_share(cleaned), "payment_method", "share_pct")
    assert shares == pytest.approx({"card": 50.0, "cash": 37.5, "unknown": 12.5})
    assert sorted(r.payment_method for r in reports.distinct_payment_methods(cleaned).collect()) == [
        "card", "cash", "unknown"]


def test_amount_statistics(cleaned):
    s = {r.payment_method: r for r in reports.payment_amount_stats(cleaned).collect()}
    card, cash, unknown = s["card"], s["cash"], s["unknown"]
    assert (card.min_total, card.max_total, card.mode_total) == (Decimal("-1.00"), Decimal("12.99"), Decimal("7.00"))
    assert card.mean_total == pytest.approx(6.4975) and card.median_total == pytest.approx(7.0)
    assert (cash.min_total, cash.max_total, cash.mode_total) == (Decimal("5.00"), Decimal("5.99"), Decimal("5.00"))
    assert cash.mean_total == pytest.approx(5.495) and cash.median_total == pytest.approx(5.495)
    assert unknown.median_total == pytest.approx(0.99) and unknown.mode_total == Decimal("0.99")
    long = reports.payment_stats_long(reports.payment_amount_stats(cleaned))
    assert long.count() == 15
    assert {r.statistic for r in long.collect()} == {"min", "max", "mean", "median", "mode"}


def test_time_reports(cleaned):
    daily = as_dict(reports.daily_revenue(cleaned), "date", "revenue")
    assert daily == {dt.date(2024, 1, 31): Decimal("7.00"), dt.date(2024, 2, 1): Decimal("30.97")}
    by_method = {(r.date, r.payment_method): r.revenue for r in reports.daily_revenue_by_payment(cleaned).collect()}
    assert by_method == {
        (dt.date(2024, 1, 31), "card"): Decimal("7.00"),
        (dt.date(2024, 2, 1), "card"): Decimal("18.99"),
        (dt.date(2024, 2, 1), "cash"): Decimal("10.99"),
        (dt.date(2024, 2, 1), "unknown"): Decimal("0.99"),
    }
    hourly = as_dict(reports.hourly_revenue(cleaned), "hour", "revenue")
    assert hourly == {0: Decimal("5.00"), 9: Decimal("11.99"), 17: Decimal("13.98"), 23: Decimal("7.00")}
    layered = reports.sales_over_time(cleaned).collect()
    totals = {r.date: r.revenue for r in layered if r.is_total}
    assert totals == daily
    for day, total in totals.items():
        assert sum(r.revenue for r in layered if r.date == day and not r.is_total) == total


def test_rating_reports(cleaned):
    perf = {r.fsa_rating: (r.avg_revenue, r.order_count) for r in reports.rating_performance(cleaned).collect()}
    assert set(perf) == {3, 5}
    assert perf[3][0] == pytest.approx(4.66) and perf[3][1] == 3
    assert perf[5][0] == pytest.approx(11.0 / 3) and perf[5][1] == 3
    rows = as_dict(reports.transactions_by_rating(cleaned), "fsa_rating", "order_count")
    assert rows == {3: 4, 5: 3}


def test_partitions_and_watermarks(cleaned):
    lake = to_lake_rows(cleaned)
    parts = sorted((r.year, r.month, r.day, r.hour) for r in reports.partition_row_counts(lake).collect())
    assert parts == [(2024, 1, 31, 23), (2024, 2, 1, 0), (2024, 2, 1, 9), (2024, 2, 1, 17)]
    assert reports.exact_watermark(lake).first().watermark == dt.datetime(2024, 2, 1, 17, 40)


def test_display_texts(cleaned):
    rows = {r.method_text: r for r in reports.format_report(cleaned).collect()}
    assert rows["CARD"].count_text == "4" and rows["CARD"].share_text == "50.00%"
    assert rows["CARD"].revenue_text == "$25.99" and rows["CASH"].revenue_text == "$10.99"
    assert rows["CASH"].share_text == "37.50%" and rows["UNKNOWN"].share_text == "12.50%"


def test_display_of_negative_and_large_amounts(cleaned):
    refunds = cleaned.where("transaction_id = 12")
    assert reports.format_report(refunds).first().revenue_text == "$-1.00"
    from pyspark.sql import functions as F

    big = cleaned.withColumn("total", F.lit("1234.50").cast("decimal(18,2)"))
    row = {r.method_text: r for r in reports.format_report(big).collect()}["CARD"]
    assert row.revenue_text == "$4,938.00"


def test_empty_and_all_null_groups(spark, cleaned):
    empty = cleaned.limit(0)
    assert reports.total_revenue(empty).first().revenue == Decimal("0.00")
    assert reports.transaction_count(empty).first().transactions == 0
    k = reports.kpi_summary(empty).first()
    assert k.total_revenue == Decimal("0.00") and k.transactions == 0 and k.top_truck is None
    assert reports.top_truck(empty).count() == 0
    assert reports.top_truck_revenue(empty).count() == 0
    assert reports.average_daily_revenue(empty).first().days == 0
    voided = cleaned.where("transaction_id = 7")
    s = reports.payment_amount_stats(voided).first()
    assert s.payment_method == "cash" and s.min_total is None and s.median_total is None and s.mode_total is None
    assert reports.revenue_by_truck(voided).first().revenue == Decimal("0.00")
    assert reports.avg_transaction_by_truck(voided).first().avg_total is None


def test_null_names_count_in_totals_only(spark, cleaned):
    from pyspark.sql import functions as F

    unnamed = cleaned.withColumn("truck_name", F.when(F.col("truck_id") == 1, None).otherwise(F.col("truck_name")))
    assert reports.total_revenue(unnamed).first().revenue == Decimal("37.97")
    names = {r.truck_name for r in reports.revenue_by_truck(unnamed).collect()}
    assert None not in names and "Alpha Grill" not in names
    k = reports.kpi_summary(unnamed).first()
    assert k.transactions == 8 and k.top_truck == "Bravo Bowls"


def test_extra_columns_pass_through(spark):
    from pyspark.sql import functions as F

    sales, trucks, methods = dirty_star(spark)
    joined = star_join(sales.withColumn("till", F.lit("front")), trucks, methods)
    cleaned = clean_transactions(joined)
    assert "till" in cleaned.columns and cleaned.count() == 8


def test_revenue_by_period_per_truck(cleaned):
    rows = reports.revenue_by_period(cleaned, by=["truck_name"]).collect()
    weeks = {(r.truck_name, r.period_start): r.revenue for r in rows if r.grain == "week"}
    assert weeks[("Alpha Grill", dt.date(2024, 1, 29))] == Decimal("11.00")
    assert sum(r.revenue for r in rows if r.grain == "year") == Decimal("37.97")
    plain = {(r.grain, r.period_start): r.revenue for r in reports.revenue_by_period(cleaned).collect()}
    assert plain[("month", dt.date(2024, 2, 1))] == Decimal("30.97")
