"""The sales dashboard's data: five headline figures and six chart tables.

All of it comes from the hourly sales summary, which is small. Pass the stored summary
(``kerbside.plans.summary.sales_summary``) so that a refresh reads no sales at all, or let
:func:`dashboard_refresh` count the lake's rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.calendar import sale_date
from kerbside.operators.reports import headline_figures, ranked
from kerbside.plans.summary import summarise_sales
from kerbside.schema import REVENUE


def _revenue() -> Column:
    return F.sum("revenue").cast(REVENUE).alias("revenue")


def _mean() -> Column:
    """Mean amount of the priced sales, null if there are none."""
    return F.try_divide(F.sum("revenue").cast("double"), F.sum("priced").cast("double")).alias("mean")


def dashboard_from_summary(summary: DataFrame) -> DataFrame:
    """All dashboard figures as one tidy table: (panel, label, series, value, text).

    ``panel`` names the headline block or chart, ``label`` the bar, point or
    figure, ``series`` a second key where the chart has one, ``value`` the
    number and ``text`` a name-valued figure.
    """
    s = F.col

    def tidy(df: DataFrame, panel: str, label, series, value, text=None) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"),
            label.cast("string").alias("label"),
            (series if series is not None else F.lit(None)).cast("string").alias("series"),
            (value if value is not None else F.lit(None)).cast("double").alias("value"),
            (text if text is not None else F.lit(None)).cast("string").alias("text"),
        )

    def per(key: str, *amounts: Column) -> DataFrame:
        return summary.where(s(key).isNotNull()).groupBy(key).agg(*amounts)

    head = headline_figures(summary.groupBy("truck_name").agg(_revenue(), F.sum("transactions").alias("n")))
    ratings = per("fsa_rating", _mean(), F.sum("priced").alias("priced"))
    date = sale_date("hour_start").alias("date")
    trucks = ranked(per("truck_name", _revenue()), "revenue", "truck_name")
    methods = ranked(per("payment_method", F.sum("transactions").alias("count")), "count", "payment_method")
    parts = [
        tidy(head, "headlines", F.lit("total_revenue"), None, s("total_revenue")),
        tidy(head, "headlines", F.lit("transactions"), None, s("transactions")),
        tidy(head, "headlines", F.lit("top_truck"), None, None, s("top_truck")),
        tidy(head, "headlines", F.lit("top_truck_revenue"), None, s("top_truck_revenue")),
        tidy(head, "headlines", F.lit("lowest_truck"), None, None, s("lowest_truck")),
        tidy(trucks, "revenue_by_truck", s("truck_name"), s("rank"), s("revenue")),
        tidy(per("truck_name", _mean()), "avg_transaction_by_truck", s("truck_name"), None, s("mean")),
        tidy(
            summary.where("payment_method IS NOT NULL").groupBy(date, "payment_method").agg(_revenue()),
            "sales_over_time", s("date"), s("payment_method"), s("revenue"),
        ),
        tidy(summary.groupBy(date).agg(_revenue()), "sales_over_time", s("date"), F.lit("total"), s("revenue")),
        tidy(methods, "payment_method_counts", s("payment_method"), s("rank"), s("count")),
        tidy(summary.groupBy(F.hour("hour_start").alias("hour")).agg(_revenue()), "hourly_revenue", s("hour"), None, s("revenue")),
        tidy(ratings, "rating_avg_revenue", s("fsa_rating"), None, s("mean")),
        tidy(ratings, "rating_order_count", s("fsa_rating"), None, s("priced")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_refresh(lake: DataFrame) -> DataFrame:
    """The dashboard of these sales. They are read once; only their summary is checkpointed."""
    return dashboard_from_summary(summarise_sales(lake).checkpoint(eager=True))
