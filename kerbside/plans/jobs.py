"""Jobs over a table folder: each reads the tables it needs and returns its result.

A table folder holds one Parquet dataset per table (``truck_transactions``,
``trucks``, ``payment_methods``, ``landed_rows``, ``lake_files`` and
``lake_transactions``, the stored lake rows). Every job here has the signature
``(spark, folder) -> DataFrame`` and leaves all work to Spark. Nothing in the folder
is changed; jobs that write do so under the shared checkpoint folder.
Each pins the session settings the library relies on (UTC, adaptive execution).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.calendar import date_text, partition_values, sale_date
from kerbside.functions.parsing import (
    cents_to_amount as cents_text_to_amount,
    fill_payment_method as fill_method,
    flag_to_boolean as flag_text_to_boolean,
    parse_timestamp as parse_time_text,
)
from kerbside.operators import lake_admin, reports
from kerbside.operators.landed import clean_landed, landed_rejects
from kerbside.operators.landed import landed_file_audit as audit_landed_files
from kerbside.operators.landed import landing_delay_profile as landing_delays
from kerbside.operators.landed import truck_upload_outages as upload_outages
from kerbside.operators.prepare import (
    clean_transactions as clean,
    drop_missing_keys as drop_keyless,
    lake_watermark,
    rows_after_watermark as after_watermark,
    star_join as join_star,
)
from kerbside.operators.unmatched import unmatched_sales_report as report_unmatched
from kerbside.plans import dashboard, maintenance
from kerbside.plans.cutover import complete_migration
from kerbside.plans.ingest import cleaned_sales
from kerbside.plans.rebuild import rebuild_period
from kerbside.session import apply_session_conf, work_folder
from kerbside.sources.star import SalesStar
from kerbside.sources.tables import read_table

#: The method whose amounts :func:`amounts_for_payment_method` lists.
DEFAULT_METHOD = "card"

#: The load schedule replayed by :func:`scheduled_runs_replay`: every three
#: hours at 35 minutes past, over the source history.
SCHEDULE_FIRST_RUN = dt.datetime(2024, 1, 8, 0, 35)
SCHEDULE_LAST_RUN = dt.datetime(2024, 4, 1, 0, 35)
SCHEDULE_EVERY = dt.timedelta(hours=3)

#: The week that :func:`lake_period_rebuild` rebuilds, its end excluded.
REBUILT_PERIOD = dt.datetime(2024, 2, 19), dt.datetime(2024, 2, 26)


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """The stored lake rows of a table folder."""
    apply_session_conf(spark)
    return read_table(spark, folder, "lake_transactions")


def star(spark: SparkSession, folder: str) -> SalesStar:
    """The source star of a table folder."""
    apply_session_conf(spark)
    return SalesStar.from_table_folder(spark, folder)


# ---------------------------------------------------------------- reports


def revenue_by_truck(spark, folder):
    return reports.revenue_by_truck(stored(spark, folder))


def avg_transaction_by_truck(spark, folder):
    return reports.avg_transaction_by_truck(stored(spark, folder))


def total_revenue(spark, folder):
    return reports.total_revenue(stored(spark, folder))


def transaction_count(spark, folder):
    return reports.transaction_count(stored(spark, folder))


def top_truck(spark, folder):
    return reports.top_truck(stored(spark, folder))


def top_truck_revenue(spark, folder):
    return reports.top_truck_revenue(stored(spark, folder))


def lowest_truck(spark, folder):
    return reports.lowest_truck(stored(spark, folder))


def kpi_summary(spark, folder):
    return reports.kpi_summary(stored(spark, folder))


def underperforming_trucks(spark, folder):
    return reports.underperforming_trucks(stored(spark, folder))


def payment_method_counts(spark, folder):
    return reports.payment_method_counts(stored(spark, folder))


def payment_method_share(spark, folder):
    return reports.payment_method_share(stored(spark, folder))


def truck_payment_mix(spark, folder):
    return reports.truck_payment_mix(stored(spark, folder))


def distinct_payment_methods(spark, folder):
    return reports.distinct_payment_methods(stored(spark, folder))


def amounts_for_payment_method(spark, folder, method: str = DEFAULT_METHOD):
    return reports.amounts_for_payment_method(stored(spark, folder), method)


def payment_amount_stats(spark, folder):
    return reports.payment_amount_stats(stored(spark, folder))


def payment_stats_long(spark, folder):
    return reports.payment_stats_long(reports.payment_amount_stats(stored(spark, folder)))


def approx_amount_median_by_method(spark, folder):
    return reports.approx_amount_median_by_method(stored(spark, folder))


def format_report(spark, folder):
    return reports.format_report(stored(spark, folder))


def rating_performance(spark, folder):
    return reports.rating_performance(stored(spark, folder))


def avg_revenue_by_rating(spark, folder):
    return reports.avg_revenue_by_rating(stored(spark, folder))


def truck_rating_periods(spark, folder):
    return reports.truck_rating_periods(stored(spark, folder))


def transactions_by_rating(spark, folder):
    return reports.transactions_by_rating(stored(spark, folder))


def daily_revenue(spark, folder):
    return reports.daily_revenue(stored(spark, folder))


def daily_revenue_by_payment(spark, folder):
    return reports.daily_revenue_by_payment(stored(spark, folder))


def sales_over_time(spark, folder):
    return reports.sales_over_time(stored(spark, folder))


def hourly_revenue(spark, folder):
    return reports.hourly_revenue(stored(spark, folder))


def revenue_by_period(spark, folder):
    return reports.revenue_by_period(stored(spark, folder))


def average_daily_revenue(spark, folder):
    return reports.average_daily_revenue(stored(spark, folder))


def daily_revenue_change(spark, folder):
    return reports.daily_revenue_change(stored(spark, folder))


def revenue_drop_breakdown(spark, folder):
    return reports.revenue_drop_breakdown(stored(spark, folder))


def truck_daily_revenue(spark, folder):
    return reports.truck_daily_revenue(stored(spark, folder))


def weekly_revenue_by_truck(spark, folder):
    return reports.weekly_revenue_by_truck(stored(spark, folder))


def exact_watermark(spark, folder):
    return reports.exact_watermark(stored(spark, folder))


def approx_distinct_transactions_by_day(spark, folder):
    return reports.approx_distinct_transactions_by_day(stored(spark, folder))


def dashboard_refresh(spark, folder):
    return dashboard.dashboard_refresh(stored(spark, folder))


# ---------------------------------------------------------------- preparing source rows


def star_join(spark, folder):
    s = star(spark, folder)
    return join_star(s.sales, s.trucks, s.methods)


def clean_transactions(spark, folder):
    return clean(star_join(spark, folder))


def _sales(spark, folder):
    apply_session_conf(spark)
    return read_table(spark, folder, "truck_transactions")


def drop_missing_keys(spark, folder):
    return drop_keyless(_sales(spark, folder))


def fill_payment_method(spark, folder):
    return star_join(spark, folder).select(
        "transaction_id", "payment_method_id", fill_method("payment_method").alias("payment_method")
    )


def date_key(spark, folder):
    sales = _sales(spark, folder).where(F.col("at").isNotNull())
    return sales.select("transaction_id", "at", sale_date("at").alias("date"), date_text("at").alias("date_text"))


def partition_columns(spark, folder):
    sales = _sales(spark, folder).where(F.col("at").isNotNull())
    return sales.select("transaction_id", "at", *[v.alias(k) for k, v in partition_values("at").items()])


def rows_after_watermark(spark, folder):
    watermark = lake_watermark(stored(spark, folder))
    return after_watermark(_sales(spark, folder), watermark)


# ---------------------------------------------------------------- landed text


def _landed(spark, folder):
    apply_session_conf(spark)
    return read_table(spark, folder, "landed_rows")


def parse_timestamp(spark, folder):
    return _landed(spark, folder).select(
        "file_name", "line_no", F.col("at").alias("at_text"), parse_time_text("at").alias("at")
    )


def cents_to_amount(spark, folder):
    return _landed(spark, folder).select(
        "file_name", "line_no", F.col("total").alias("total_text"), cents_text_to_amount("total").alias("amount")
    )


def flag_to_boolean(spark, folder):
    return _landed(spark, folder).select(
        "file_name",
        "line_no",
        F.col("has_card_reader").alias("flag_text"),
        flag_text_to_boolean("has_card_reader").alias("has_card_reader"),
    )


def cleaned_landed(spark, folder):
    """Landed lines cleaned, without writing them anywhere."""
    return clean_landed(_landed(spark, folder))


def rejected_landed(spark, folder):
    """Landed lines with a problem and its reason, without writing them anywhere."""
    return landed_rejects(_landed(spark, folder))


def landed_file_audit(spark, folder):
    return audit_landed_files(_landed(spark, folder), stored(spark, folder))


def truck_upload_outages(spark, folder):
    return upload_outages(_landed(spark, folder), read_table(spark, folder, "trucks"))


def merge_deduplicate(spark, folder):
    return maintenance.merge_deduplicate(clean_landed(_landed(spark, folder)), stored(spark, folder))


# ---------------------------------------------------------------- lake listing


def _listing(spark, folder):
    apply_session_conf(spark)
    return read_table(spark, folder, "lake_files")


def parse_partition_path(spark, folder):
    return lake_admin.partition_hours(_listing(spark, folder))


def partition_watermark(spark, folder):
    return lake_admin.partition_watermark(_listing(spark, folder))


def partition_file_counts(spark, folder):
    return lake_admin.partition_file_counts(_listing(spark, folder))


# ---------------------------------------------------------------- lake against source


def missed_late_rows(spark, folder):
    return maintenance.missed_late_rows(cleaned_sales(star(spark, folder)), stored(spark, folder))


def migration_cutover(spark, folder):
    """The lake completed from the source, written to a new folder with its quarantine beside it."""
    root = work_folder(spark, "cutover")
    return complete_migration(spark, star(spark, folder), stored(spark, folder), f"{root}/lake", f"{root}/quarantine")


def unmatched_sales_report(spark, folder):
    s = star(spark, folder)
    return report_unmatched(s.sales, s.trucks, s.methods)


def conflicting_sale_versions(spark, folder):
    return reports.conflicting_sale_versions(cleaned_sales(star(spark, folder)))


def migration_reconciliation(spark, folder):
    return maintenance.migration_reconciliation(cleaned_sales(star(spark, folder)), stored(spark, folder))


def migration_value_check(spark, folder):
    return maintenance.migration_value_check(cleaned_sales(star(spark, folder)), stored(spark, folder))


def lake_period_rebuild(spark, folder):
    """The lake with one week rebuilt from the source; only that week is written, to a new folder."""
    return rebuild_period(spark, star(spark, folder), stored(spark, folder), *REBUILT_PERIOD, work_folder(spark, "rebuilt"))


def scheduled_runs_replay(spark, folder):
    return maintenance.replay_schedule(
        spark, cleaned_sales(star(spark, folder)), SCHEDULE_FIRST_RUN, SCHEDULE_LAST_RUN, SCHEDULE_EVERY
    )


# ---------------------------------------------------------------- added views


def revenue_by_weekday_hour(spark, folder):
    return reports.revenue_by_weekday_hour(stored(spark, folder))


def card_sales_without_reader(spark, folder):
    return reports.card_sales_without_reader(stored(spark, folder))


def landing_delay_profile(spark, folder):
    return landing_delays(_landed(spark, folder))
