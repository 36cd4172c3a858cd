"""Plan shapes that matter at scale: broadcast dimensions, pruned scans,
map-side combining, no Python in the hot path, and laws between reports."""

from __future__ import annotations

from decimal import Decimal

import pytest
from kerbside.plans import jobs
from kerbside.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df, capsys, mode="formatted") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


JOB_NAMES = [
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__module__", "") == "kerbside.plans.jobs"
    and n not in ("stored", "star", "scheduled_runs_replay", "rows_after_watermark", "missed_late_rows",
                  "migration_reconciliation")
]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_in_job_plans(spark, small, name, capsys):
    plan = plan_of(getattr(jobs, name)(spark, small), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_star_join_broadcasts_both_dimensions(spark, small, capsys):
    plan = plan_of(jobs.star_join(spark, small), capsys)
    assert plan.count("BroadcastHashJoin Inner BuildRight (") == 2 and "SortMergeJoin" not in plan


def test_reports_read_only_the_columns_they_use(spark, small, capsys):
    plan = plan_of(jobs.revenue_by_truck(spark, small), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("truck_description" not in s and "fsa_rating" not in s for s in schemas)
    assert "partial_sum" in plan


def test_amount_statistics_do_not_hold_values_per_method(spark, small, capsys):
    plan = plan_of(jobs.payment_amount_stats(spark, small), capsys)
    assert "percentile" not in plan and "mode(" not in plan


def test_report_laws(spark, small):
    total = jobs.total_revenue(spark, small).first().revenue
    assert sum(r.revenue for r in jobs.daily_revenue(spark, small).collect()) == total
    assert sum(r.revenue for r in jobs.hourly_revenue(spark, small).collect()) == total
    by_grain = {}
    for r in jobs.revenue_by_period(spark, small).collect():
        by_grain[r.grain] = by_grain.get(r.grain, Decimal(0)) + r.revenue
    assert by_grain == {g: total for g in ("day", "week", "month", "year")}
    per_method = jobs.daily_revenue_by_payment(spark, small).collect()
    assert sum(r.revenue for r in per_method) == total
    shares = jobs.payment_method_share(spark, small).collect()
    assert sum(r.share_pct for r in shares) == pytest.approx(100.0)
    counts = {r.fsa_rating: r.order_count for r in jobs.transactions_by_rating(spark, small).collect()}
    priced = {r.fsa_rating: r.order_count for r in jobs.rating_performance(spark, small).collect()}
    assert all(priced[k] <= counts[k] for k in counts)


def test_approximations_stay_within_their_bounds(spark, small):
    from pyspark.sql import functions as F

    lake = read_table(spark, small, "lake_transactions")
    exact = {r.date: r.n for r in lake.groupBy(F.to_date("at").alias("date")).agg(F.countDistinct("transaction_id").alias("n")).collect()}
    for r in jobs.approx_distinct_transactions_by_day(spark, small).collect():
        assert abs(r.approx_ids - exact[r.date]) <= 0.05 * exact[r.date]
    for r in jobs.approx_amount_median_by_method(spark, small).collect():
        totals = [x.total for x in lake.where(F.col("payment_method") == r.payment_method).collect() if x.total is not None]
        n = len(totals)
        assert r.approx_median in totals
        assert sum(t < r.approx_median for t in totals) <= 0.51 * n
        assert sum(t > r.approx_median for t in totals) <= 0.51 * n


def test_reconciliation_adds_up(spark, small):
    rows = jobs.migration_reconciliation(spark, small).collect()
    assert all(r.repeat_rows == r.lake_rows - r.lake_ids >= 0 for r in rows)
    assert all(r.missing_ids <= r.source_ids for r in rows)
    stored = read_table(spark, small, "lake_transactions").count()
    assert sum(r.lake_rows for r in rows) == stored


def test_dashboard_figures_agree(spark, small):
    rows = jobs.dashboard_refresh(spark, small).collect()
    panels = {r.panel for r in rows}
    assert panels == {"headlines", "revenue_by_truck", "avg_transaction_by_truck", "sales_over_time",
                      "payment_method_counts", "hourly_revenue", "rating_avg_revenue", "rating_order_count"}
    head = {r.label: (r.value, r.text) for r in rows if r.panel == "headlines"}
    total = jobs.total_revenue(spark, small).first().revenue
    assert head["total_revenue"][0] == pytest.approx(float(total))
    assert head["transactions"][0] == jobs.transaction_count(spark, small).first().transactions
    assert head["top_truck"][1] == jobs.top_truck(spark, small).first().truck_name
    daily_totals = sum(r.value for r in rows if r.panel == "sales_over_time" and r.series == "total")
    assert daily_totals == pytest.approx(float(total))
    hourly = sum(r.value for r in rows if r.panel == "hourly_revenue")
    assert hourly == pytest.approx(float(total))


def test_replay_laws_on_real_tables(spark, small):
    runs = jobs.scheduled_runs_replay(spark, small).orderBy("run_at").collect()
    assert runs[0].watermark is None and len(runs) == 673
    assert all(a.lake_rows <= b.lake_rows for a, b in zip(runs, runs[1:]))
    assert all(r.rows_appended <= r.rows_extracted for r in runs)
    backfill_ids = jobs.clean_transactions(spark, small).select("transaction_id").distinct().count()
    assert runs[-1].lake_rows == backfill_ids


def test_stored_probe_pushes_id_ranges(spark, small, capsys):
    plan = plan_of(jobs.merge_deduplicate(spark, small), capsys, "simple")
    scan = [line for line in plan.splitlines() if "FileScan parquet [transaction_id" in line][0]
    pushed = scan[scan.index("PushedFilters: ["):]
    assert "Or(" in pushed and "GreaterThanOrEqual(transaction_id," in pushed
