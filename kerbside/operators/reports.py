"""Reports over stored sales: revenue by truck, payment mix, amount statistics and trends.

Every report takes the stored rows (the lake, or any frame with its columns)
and returns a small aggregated frame. Each is one pruned scan, a partial
aggregate on the map side and one shuffle of partial results, so a busy truck,
day or method never concentrates raw rows in one task. Windows appear only over
already aggregated rows, whose count is bounded by names, days or methods.

Conventions shared by all reports:

* every stored row counts, repeats included;
* a sum over no non-null totals is 0.00, a mean over none is null;
* grouped reports leave out rows whose grouping key is null;
* names and methods are compared exactly, and ties are ordered by code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.calendar import sale_date, week_start
from kerbside.functions.display import count_text, dollar_text, percent_text
from kerbside.schema import PARTS, REVENUE

#: Statistics reported per payment method, in display order.
AMOUNT_STATISTICS = ["min", "max", "mean", "median", "mode"]

#: Time grains of the revenue-by-period report.
PERIOD_GRAINS = ["day", "week", "month", "year"]


def revenue(total: str = "total") -> Column:
    """Sum of non-null totals, 0.00 when there are none."""
    return F.coalesce(F.sum(total), F.lit(0).cast(REVENUE))


def mean_amount(total: str = "total") -> Column:
    """Mean of non-null totals as a double, null when there are none."""
    return F.try_divide(F.sum(total).cast("double"), F.count(total).cast("double"))


def _named(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


# ---------------------------------------------------------------- trucks


def truck_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per non-null truck name (trucks sharing a name form one row)."""
    return _named(sales, "truck_name").groupBy("truck_name").agg(revenue().alias("revenue"))


def ranked(totals: DataFrame, amount: str, name: str) -> DataFrame:
    """Add ``rank``: amount descending, then name ascending, 1 to n without gaps."""
    return totals.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(amount), F.asc(name))))


def revenue_by_truck(sales: DataFrame) -> DataFrame:
    """Total revenue per truck name with its rank, highest first."""
    return ranked(truck_revenue(sales), "revenue", "truck_name")


def avg_transaction_by_truck(sales: DataFrame) -> DataFrame:
    """Mean sale amount per truck name, highest first."""
    return (
        _named(sales, "truck_name")
        .groupBy("truck_name")
        .agg(mean_amount().alias("avg_total"))
    )


def top_truck(sales: DataFrame) -> DataFrame:
    """Name of the highest-earning truck; ties go to the name first by code point."""
    return truck_revenue(sales).orderBy(F.desc("revenue"), F.asc("truck_name")).limit(1).select("truck_name")


def top_truck_revenue(sales: DataFrame) -> DataFrame:
    """Revenue of the highest-earning truck name; no row when no row has a name."""
    return truck_revenue(sales).agg(F.max("revenue").alias("revenue")).where(F.col("revenue").isNotNull())


def lowest_truck(sales: DataFrame) -> DataFrame:
    """Name of the lowest-earning truck among trucks that sold anything; ties go to
    the name last by code point (the last row of the revenue ranking)."""
    return truck_revenue(sales).orderBy(F.asc("revenue"), F.desc("truck_name")).limit(1).select("truck_name")


def underperforming_trucks(sales: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Truck names earning less than ``threshold`` times the mean revenue per name."""
    per_truck = truck_revenue(sales)
    fleet = per_truck.withColumn(
        "fleet_mean_revenue", F.avg(F.col("revenue").cast("double")).over(Window.partitionBy())
    )
    return (
        fleet.where(F.col("revenue").cast("double") < F.lit(threshold) * F.col("fleet_mean_revenue"))
        .select(
            "truck_name",
            "revenue",
            "fleet_mean_revenue",
            F.try_divide(F.col("revenue").cast("double"), F.col("fleet_mean_revenue")).alias("ratio"),
        )
    )


def total_revenue(sales: DataFrame) -> DataFrame:
    """Revenue over every stored row, named or not; one row, 0.00 when empty."""
    return sales.agg(revenue().alias("revenue"))


def transaction_count(sales: DataFrame) -> DataFrame:
    """Number of stored rows; one row, 0 when empty."""
    return sales.agg(F.count(F.lit(1)).alias("transactions"))


def kpi_summary(sales: DataFrame) -> DataFrame:
    """The headline figures in one row, from a single aggregation per truck.

    ``total_revenue`` and ``transactions`` count every row; the truck figures
    consider named trucks only and are null when no row has a name.
    """
    return headline_figures(sales.groupBy("truck_name").agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("n")))


def headline_figures(per_truck: DataFrame) -> DataFrame:
    """The headline row from revenue and rows (n) per truck name, the null name included."""
    named = F.col("truck_name").isNotNull()
    ranking = F.struct((-F.col("revenue")).alias("neg"), F.col("truck_name").alias("name"))
    summary = per_truck.agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast(REVENUE)).cast(REVENUE).alias("total_revenue"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transactions"),
        F.min(F.when(named, ranking)).alias("top"),
        F.max(F.when(named, ranking)).alias("bottom"),
    )
    return summary.select(
        "total_revenue",
        "transactions",
        F.col("top.name").alias("top_truck"),
        (-F.col("top.neg")).cast(REVENUE).alias("top_truck_revenue"),
        F.col("bottom.name").alias("lowest_truck"),
    )


# ---------------------------------------------------------------- payments


def payment_method_counts(sales: DataFrame) -> DataFrame:
    """Stored rows per payment method with a rank, most frequent first."""
    counts = _named(sales, "payment_method").groupBy("payment_method").agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.desc("count"), F.asc("payment_method"))
    return counts.withColumn("rank", F.row_number().over(order))


def payment_method_share(sales: DataFrame) -> DataFrame:
    """Each method's percentage of the rows that have a method, unrounded."""
    counts = _named(sales, "payment_method").groupBy("payment_method").agg(F.count(F.lit(1)).alias("count"))
    all_rows = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("share_pct", 100.0 * F.col("count") / all_rows)


def truck_payment_mix(sales: DataFrame) -> DataFrame:
    """Each payment method's rows and percentage of the rows of its truck name, unrounded."""
    counts = _named(sales, "truck_name").groupBy("truck_name", "payment_method").agg(F.count(F.lit(1)).alias("count"))
    truck_rows = F.sum("count").over(Window.partitionBy("truck_name"))
    return counts.withColumn("share_pct", 100.0 * F.col("count") / truck_rows)


def distinct_payment_methods(sales: DataFrame) -> DataFrame:
    """The distinct non-null payment methods."""
    return _named(sales, "payment_method").select("payment_method").distinct()


def amounts_for_payment_method(sales: DataFrame, method: str) -> DataFrame:
    """Id and amount of every stored row paid with ``method`` (exact match)."""
    return sales.where(F.col("payment_method") == F.lit(method)).select("transaction_id", "total")


def payment_amount_stats(sales: DataFrame) -> DataFrame:
    """Minimum, maximum, mean, exact median and mode of amounts per payment method.

    The median of an even count is the mean of the two middle values; the mode
    is the most frequent amount, the smallest among equally frequent ones.

    Works from a histogram of (method, amount) counts, built with map-side
    combining, so a method holding most rows is reduced to its distinct amounts
    before anything is ordered. The middle positions are then found with a
    running count over each method's distinct amounts, a window that spills to
    disk rather than holding values in memory.
    """
    named = _named(sales, "payment_method")
    hist = named.groupBy("payment_method", "total").agg(F.count(F.lit(1)).alias("n"))
    priced = F.col("total").isNotNull()
    by_method = Window.partitionBy("payment_method")
    running = by_method.orderBy(F.asc_nulls_last("total")).rowsBetween(Window.unboundedPreceding, 0)
    positioned = hist.withColumns(
        {
            "priced_n": F.when(priced, F.col("n")).otherwise(0),
        }
    ).withColumns(
        {
            "upto": F.sum("priced_n").over(running),
            "count_all": F.sum("priced_n").over(by_method),
        }
    )
    low = F.floor((F.col("count_all") + 1) / 2)
    high = F.floor(F.col("count_all") / 2) + 1
    mode_rank = F.struct((-F.col("n")).alias("neg_n"), F.col("total").alias("total"))
    stats = positioned.groupBy("payment_method").agg(
        F.min(F.when(priced, F.col("total"))).alias("min_total"),
        F.max(F.when(priced, F.col("total"))).alias("max_total"),
        F.sum(F.when(priced, F.col("total") * F.col("n"))).alias("_sum"),
        F.sum("priced_n").alias("_count"),
        F.min(F.when(priced & (F.col("upto") >= low), F.col("total"))).alias("_lo"),
        F.min(F.when(priced & (F.col("upto") >= high), F.col("total"))).alias("_hi"),
        F.min(F.when(priced, mode_rank)).alias("_mode"),
    )
    return stats.select(
        "payment_method",
        "min_total",
        "max_total",
        F.try_divide(F.col("_sum").cast("double"), F.col("_count").cast("double")).alias("mean_total"),
        ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias("median_total"),
        F.col("_mode.total").alias("mode_total"),
    )


def payment_stats_long(stats: DataFrame) -> DataFrame:
    """The per-method statistics as (statistic, payment_method, amount) rows."""
    wide = stats.select(
        "payment_method",
        *[F.col(f"{s}_total").cast("double").alias(s) for s in AMOUNT_STATISTICS],
    )
    return wide.unpivot("payment_method", AMOUNT_STATISTICS, "statistic", "amount").select(
        "statistic", "payment_method", "amount"
    )


def approx_amount_median_by_method(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median amount per payment method from a mergeable quantile sketch.

    The result is always one of the method's amounts, with rank error about
    ``1 / accuracy`` of its count; memory per method does not grow with its rows.
    """
    return _named(sales, "payment_method").groupBy("payment_method").agg(
        F.percentile_approx("total", 0.5, accuracy).alias("approx_median")
    )


def format_report(sales: DataFrame) -> DataFrame:
    """Display texts of the payment-method figures: upper-case method, count with
    separators, share with two decimals (halves to even) and revenue in dollars."""
    per_method = sales.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n"), revenue().alias("revenue")
    )
    all_rows = F.sum("n").over(Window.partitionBy())
    return per_method.select(
        F.upper("payment_method").alias("method_text"),
        count_text("n").alias("count_text"),
        percent_text(F.col("n"), all_rows).alias("share_text"),
        dollar_text("revenue").alias("revenue_text"),
    )


# ---------------------------------------------------------------- ratings


def rating_performance(sales: DataFrame) -> DataFrame:
    """Per hygiene rating: mean amount and the number of priced sales."""
    return (
        _named(sales, "fsa_rating")
        .groupBy("fsa_rating")
        .agg(mean_amount().alias("avg_revenue"), F.count("total").alias("order_count"))
    )


def avg_revenue_by_rating(sales: DataFrame) -> DataFrame:
    """Per hygiene rating: mean amount."""
    return rating_performance(sales).select("fsa_rating", "avg_revenue")


def transactions_by_rating(sales: DataFrame) -> DataFrame:
    """Per hygiene rating: number of stored rows, priced or not."""
    return (
        _named(sales, "fsa_rating")
        .groupBy("fsa_rating")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


# ---------------------------------------------------------------- time


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar date with rows; gaps are not filled."""
    return sales.groupBy(sale_date("at").alias("date")).agg(revenue().alias("revenue"))


def daily_revenue_by_payment(sales: DataFrame) -> DataFrame:
    """Revenue per calendar date and payment method."""
    return (
        _named(sales, "payment_method")
        .groupBy(sale_date("at").alias("date"), "payment_method")
        .agg(revenue().alias("revenue"))
    )


def sales_over_time(sales: DataFrame) -> DataFrame:
    """Revenue per date and method, plus each date's total flagged ``is_total``.

    The rows are scanned and aggregated once per (date, method); each of those
    few aggregated rows then feeds both its method's line and its date's total.
    """
    per_method = sales.groupBy(sale_date("at").alias("date"), "payment_method").agg(
        revenue().alias("revenue")
    )
    layers = F.array(
        F.struct(F.col("payment_method").alias("payment_method"), F.lit(False).alias("is_total")),
        F.struct(F.lit(None).cast("string").alias("payment_method"), F.lit(True).alias("is_total")),
    )
    expanded = per_method.select("date", F.explode(layers).alias("layer"), "revenue").select(
        "date", "layer.payment_method", "layer.is_total", "revenue"
    )
    kept = expanded.where(F.col("is_total") | F.col("payment_method").isNotNull())
    return kept.groupBy("date", "payment_method", "is_total").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue")
    )


def hourly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per hour of day (0 to 23), summed over all dates."""
    return sales.groupBy(F.hour("at").alias("hour")).agg(revenue().alias("revenue"))


def revenue_by_period(sales: DataFrame, grains: list[str] = PERIOD_GRAINS, by: list[str] | None = None) -> DataFrame:
    """Revenue and row count per day, week (from Monday), month and year,
    optionally also per the columns in ``by`` (for example ``["truck_name"]``).

    The rows are scanned and aggregated once per date (and group); each daily
    row is then counted towards its week, month and year, so coarser grains cost
    only a second aggregation over the daily rows. Rows with a null group value
    are left out when grouping.
    """
    by = list(by or [])
    rows = sales
    for column in by:
        rows = _named(rows, column)
    daily = rows.groupBy(*by, sale_date("at").alias("date")).agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )
    starts = {
        "day": F.col("date"),
        "week": week_start("date"),
        "month": F.trunc("date", "month"),
        "year": F.trunc("date", "year"),
    }
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start")) for g in grains])
    expanded = daily.select(*by, F.explode(periods).alias("p"), "revenue", "transactions")
    return expanded.groupBy(
        F.col("p.grain").alias("grain"), *by, F.col("p.period_start").alias("period_start")
    ).agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("transactions").cast("long").alias("transactions"),
    )


def average_daily_revenue(sales: DataFrame) -> DataFrame:
    """Number of trading days and the mean daily revenue over them (one row)."""
    daily = daily_revenue(sales)
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("revenue").cast("double")).alias("avg_daily_revenue"),
    )


def daily_revenue_change(sales: DataFrame) -> DataFrame:
    """Each date's revenue against the previous date with rows: change and percent."""
    return _with_change(daily_revenue(sales))


def _with_change(daily: DataFrame) -> DataFrame:
    order = Window.orderBy("date")
    with_prev = daily.withColumns(
        {
            "previous_date": F.lag("date").over(order),
            "previous_revenue": F.lag("revenue").over(order),
        }
    )
    change = (F.col("revenue") - F.col("previous_revenue")).cast(T.DecimalType(29, 2))
    return with_prev.select(
        "date",
        "revenue",
        "previous_date",
        "previous_revenue",
        change.alias("change"),
        F.when(
            F.col("previous_revenue") != 0,
            100.0 * change.cast("double") / F.col("previous_revenue").cast("double"),
        ).alias("change_pct"),
    )


def revenue_drop_breakdown(sales: DataFrame) -> DataFrame:
    """What each truck name added to the largest day-over-day fall in revenue.

    Compares the date with the lowest change (the first of equals) with the date before it,
    for every truck name with rows on either; rows without a name form one group.
    ``share_pct`` is a truck's part of the fall, negative if it earned more. No rows if
    revenue never fell. The sales are read once, into totals per truck and date.
    """
    totals = sales.groupBy("truck_name", sale_date("at").alias("date")).agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )
    daily = totals.groupBy("date").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    fall = _with_change(daily).where("change < 0").orderBy("change", "date").limit(1)
    fall = fall.select(F.col("date").alias("day"), "previous_date", F.col("change").alias("fall"))
    both = totals.join(F.broadcast(fall), F.col("date").isin(F.col("day"), F.col("previous_date")))

    def on(date: str, amount: str) -> Column:
        return F.sum(F.when(F.col("date") == F.col(date), F.col(amount)).otherwise(0))

    compared = both.groupBy("truck_name", "day", "previous_date", "fall").agg(
        on("day", "revenue").cast(REVENUE).alias("revenue"),
        on("previous_date", "revenue").cast(REVENUE).alias("previous_revenue"),
        on("day", "transactions").alias("transactions"),
        on("previous_date", "transactions").alias("previous_transactions"),
    )
    change = (F.col("revenue") - F.col("previous_revenue")).cast(T.DecimalType(29, 2))
    return compared.select(
        "truck_name",
        F.col("day").alias("date"),
        "previous_date",
        "revenue",
        "previous_revenue",
        "transactions",
        "previous_transactions",
        change.alias("change"),
        (100.0 * change.cast("double") / F.col("fall").cast("double")).alias("share_pct"),
    )


def truck_daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and row count per truck name and calendar date."""
    return (
        _named(sales, "truck_name")
        .groupBy("truck_name", sale_date("at").alias("date"))
        .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )


def weekly_revenue_by_truck(sales: DataFrame) -> DataFrame:
    """Revenue per truck name and week starting Monday."""
    return (
        _named(sales, "truck_name")
        .groupBy("truck_name", week_start(sale_date("at")).alias("week_start"))
        .agg(revenue().alias("revenue"))
    )


def truck_rating_periods(sales: DataFrame) -> DataFrame:
    """How each truck's daily revenue changed with its hygiene rating.

    A period is a longest run of a truck's sales, by time and then rating, stored with one
    rating; unrated rows are left out and end no period. ``daily_revenue`` is per date with
    sales, and ``change_pct`` compares it with the truck's period before. Dates with one rating
    are summed up before the shuffle; only dates on which a truck's rating changed are looked at
    sale by sale, so no truck's sales come together in one task.
    """
    rated = sales.where("fsa_rating IS NOT NULL").select("truck_id", "fsa_rating", "at", "total", sale_date("at").alias("date"))
    facts = [F.min("at").alias("first_at"), F.max("at").alias("last_at"), revenue().alias("revenue")]
    dates = rated.groupBy("truck_id", "date").agg(*facts, F.min("fsa_rating").alias("fsa_rating"), F.max("fsa_rating").alias("highest"))
    changed = dates.where("fsa_rating <> highest").select("truck_id", "date")
    moments = rated.join(changed, ["truck_id", "date"], "left_semi").groupBy("truck_id", "date", "at", "fsa_rating").agg(
        revenue().alias("total")
    )
    columns = ["truck_id", "fsa_rating", "first_at", "last_at", "revenue"]
    within = _runs(moments, ["truck_id", "date"], "at").groupBy("truck_id", "date", "run", "fsa_rating").agg(*facts)
    pieces = dates.where("fsa_rating = highest").select(columns).unionByName(within.select(columns))
    periods = _runs(pieces, ["truck_id"], "first_at").groupBy("truck_id", "run", "fsa_rating").agg(
        F.min("first_at").alias("first_sale_at"),
        F.max("last_at").alias("last_sale_at"),
        F.count(F.lit(1)).alias("trading_days"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )
    daily = F.col("revenue").cast("double") / F.col("trading_days")
    order = Window.partitionBy("truck_id").orderBy("run")
    before = F.lag("daily_revenue").over(order)
    return periods.withColumn("daily_revenue", daily).select(
        "truck_id", "fsa_rating", "first_sale_at", "last_sale_at", "trading_days", "revenue", "daily_revenue",
        F.lag("fsa_rating").over(order).alias("previous_rating"),
        F.when(before != 0, 100.0 * (F.col("daily_revenue") - before) / before).alias("change_pct"),
    )


def _runs(rows: DataFrame, keys: list[str], time: str) -> DataFrame:
    """``rows`` with ``run``, the number of rating changes before each, per ``keys`` in order of time and rating."""
    order = Window.partitionBy(*keys).orderBy(time, "fsa_rating")
    changes = F.coalesce(F.col("fsa_rating") != F.lag("fsa_rating").over(order), F.lit(False)).cast("int")
    return rows.withColumn("changes", changes).withColumn("run", F.sum("changes").over(order)).drop("changes")


# ---------------------------------------------------------------- lake health


def exact_watermark(sales: DataFrame) -> DataFrame:
    """The latest stored sale time, to the microsecond; one row, null when empty."""
    return sales.agg(F.max("at").alias("watermark"))


def approx_distinct_transactions_by_day(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per date: exact row count and a HyperLogLog++ estimate of distinct ids.

    With the default 1% relative standard error the estimate stays within 5%
    of the exact count by a wide margin; the sketch merges on the map side.
    """
    return (
        sales.groupBy(sale_date("at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("transaction_id", relative_error).alias("approx_ids"),
        )
    )


def partition_row_counts(sales: DataFrame) -> DataFrame:
    """Rows per stored partition (year, month, day, hour)."""
    return sales.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("rows"))


#: A task that compares the versions of sales holds about so many rows.
COMPARED_ROWS = 1_000_000


def conflicting_sale_versions(sales: DataFrame) -> DataFrame:
    """Sale ids stored or sent with differing contents, to be settled before one version is dropped.

    Two rows of an id are the same version if truck, payment method, total and time are
    equal; null equals null only. Exact repeats add to ``rows`` and to nothing else.

    Nearly every id is a group of its own, so a task needs memory for all its rows. They are
    dealt out to as many tasks as their number asks for; exact repeats that come from different
    parts of the input are first counted apart, so that a sale sent very often is no burden for one task.
    """
    version = ["transaction_id", "truck_id", "payment_method_id", "total", "at"]
    rows = sales.select(*version, F.spark_partition_id().alias("part"))
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // COMPARED_ROWS))
    apart = rows.repartition(tasks, "transaction_id", "part").groupBy(*version, "part").agg(F.count(F.lit(1)).alias("n"))
    versions = apart.repartition(tasks, "transaction_id").groupBy(*version).agg(F.sum("n").alias("n"))
    per_sale = versions.groupBy("transaction_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    return per_sale.where("versions > 1")


# ---------------------------------------------------------------- added views


def revenue_by_weekday_hour(sales: DataFrame) -> DataFrame:
    """Revenue and row count per weekday (1 = Monday to 7 = Sunday) and hour of
    day: the peak-hours grid behind staffing and opening-time decisions."""
    weekday = ((F.dayofweek("at") + 5) % 7 + 1).alias("weekday")
    return sales.groupBy(weekday, F.hour("at").alias("hour")).agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )


def card_sales_without_reader(sales: DataFrame) -> DataFrame:
    """Per truck name, card sales recorded while the truck was stored as having
    no card reader: a data-quality signal for the truck dimension."""
    suspect = _named(sales, "truck_name").where(
        (F.col("payment_method") == "card") & ~F.col("has_card_reader")
    )
    return suspect.groupBy("truck_name").agg(
        F.count(F.lit(1)).alias("card_sales"), revenue().alias("revenue")
    )
