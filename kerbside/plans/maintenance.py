"""Keeping the lake honest: merging batches, repairing repeats, finding missed
sales, reconciling with the source and replaying the load schedule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.calendar import hour_start, sale_date
from kerbside.operators.dedupe import (
    BATCH_IDS_BROADCAST_MAX_ROWS,
    drop_stored_keys,
    keep_one_per_key,
    landed_preference,
    sale_preference,
)
from kerbside.operators.prepare import lake_watermark, ntz_literal
from kerbside.operators.shared_texts import put_aside, shared_texts
from kerbside.schema import LAKE_COLUMNS, PARTS
from kerbside.sources.lake import read_lake, write_partitioned


def merge_deduplicate(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows to store so each transaction id is stored once.

    Of several batch rows for an id, the earliest ``at`` wins, then the lowest
    total (nulls last), the earliest arrival, file name and line. Ids the store
    already holds are dropped: the stored row always wins. The reduced batch is
    checkpointed, as it is looked at several times to narrow down the stored ids.
    """
    reduced = keep_one_per_key(batch, "transaction_id", landed_preference()).checkpoint(eager=True)
    return drop_stored_keys(reduced, stored)


def each_id_once(lake: DataFrame, broadcast_max_rows: int = BATCH_IDS_BROADCAST_MAX_ROWS) -> DataFrame:
    """The stored rows with one row per transaction id, chosen like a load chooses.

    Only ids are compared to find those that repeat. If these are few enough to broadcast,
    all other rows stay where they are; else all rows are grouped by id.
    """
    counts = lake.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where("n > 1").select("transaction_id").checkpoint(eager=True)
    if repeated.limit(broadcast_max_rows + 1).count() > broadcast_max_rows:
        return keep_one_per_key(lake, "transaction_id", sale_preference())
    copies = lake.join(F.broadcast(repeated), "transaction_id", "left_semi").select(*lake.columns)
    others = lake.join(F.broadcast(repeated), "transaction_id", "left_anti").select(*lake.columns)
    return others.unionByName(keep_one_per_key(copies, "transaction_id", sale_preference()))


def repair_duplicates(spark: SparkSession, lake: DataFrame, repaired_root: str) -> DataFrame:
    """Write a copy of the lake holding each transaction id once, and read it back.

    The kept row has the earliest ``at``, then the lowest total (nulls last),
    the lowest truck and the lowest method; kept rows are unchanged. The copy
    goes to a new root, so readers of the live lake never see a partition
    half-repaired; switch readers to ``repaired_root`` once it is written.
    """
    texts = shared_texts(lake)
    repaired = each_id_once(put_aside(lake.select(*LAKE_COLUMNS, *PARTS), texts))
    write_partitioned(repaired, repaired_root, "errorifexists", texts)
    return read_lake(spark, repaired_root)


def missed_late_rows(cleaned: DataFrame, lake: DataFrame) -> DataFrame:
    """Source sales at or before the lake's watermark whose id the lake never stored.

    These reached the source after their hour was loaded, so a watermark-driven
    load will never pick them up. One row per id, chosen like a load chooses.
    No rows when the lake is empty.
    """
    watermark = lake_watermark(lake)
    if watermark is None:
        return cleaned.select("transaction_id", "truck_id", "payment_method_id", "total", "at").limit(0)
    candidates = cleaned.where(F.col("at") <= ntz_literal(watermark)).select(
        "transaction_id", "truck_id", "payment_method_id", "total", "at"
    )
    missing = candidates.join(lake.select("transaction_id"), "transaction_id", "left_anti")
    return keep_one_per_key(missing, "transaction_id", sale_preference())


#: Columns that the source and the lake must agree on, sale by sale.
COMPARED_COLUMNS = [name for name in LAKE_COLUMNS if name != "transaction_id"]


def migration_value_check(cleaned: DataFrame, lake: DataFrame) -> DataFrame:
    """Per column, how many sales have other values in the lake than in the source.

    Compares the distinct values, nulls included, that the rows of an id hold on either side,
    for ids found on both (``compared_ids``). ``differing_ids`` have not quite the same values,
    ``conflicting_ids`` have none in common. Values are compared by 64-bit hashes, so long texts
    aren't shuffled, and only ids whose rows aren't all alike are compared column by column.
    """
    hashes = [F.xxhash64(F.col(name).isNull(), F.col(name)).alias(name) for name in COMPARED_COLUMNS]
    of = lambda rows, side: rows.select("transaction_id", *hashes, F.lit(side).alias("side"))
    versions = of(cleaned, 1).unionByName(of(lake, 2)).groupBy("transaction_id", *COMPARED_COLUMNS).agg(F.bit_or("side").alias("side"))
    ids = versions.groupBy("transaction_id").agg(F.bit_or("side").alias("sides"), F.count(F.lit(1)).alias("versions")).where("sides = 3")
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in COMPARED_COLUMNS)))
    unlike = versions.join(ids.where("versions > 1").select("transaction_id"), "transaction_id", "left_semi")
    held = unlike.select("transaction_id", "side", values.alias("held")).groupBy("transaction_id", "held").agg(F.bit_or("side").alias("side"))
    per_id = held.groupBy("transaction_id", "held.column_name").agg(F.min("side").alias("least"), F.max("side").alias("most"))
    found = per_id.groupBy("column_name").agg(
        F.lit(0).cast("long").alias("compared_ids"), F.count_if(F.col("least") < 3).alias("differing_ids"), F.count_if(F.col("most") < 3).alias("conflicting_ids")
    )
    none = F.lit(0).cast("long")
    compared = ids.agg(F.count(F.lit(1)).alias("compared_ids")).select(
        F.explode(F.array(*map(F.lit, COMPARED_COLUMNS))).alias("column_name"),
        "compared_ids", none.alias("differing_ids"), none.alias("conflicting_ids"),
    )
    counts = [F.sum(name).alias(name) for name in ("compared_ids", "differing_ids", "conflicting_ids")]
    return compared.unionByName(found).groupBy("column_name").agg(*counts)


def migration_reconciliation(cleaned: DataFrame, lake: DataFrame) -> DataFrame:
    """Day-by-day comparison of source and lake up to the end of the lake's newest hour.

    Per date: rows and distinct ids on each side, source ids stored nowhere in
    the lake, and the lake's stored repeats. Distinct counts are exact: rows are
    first reduced to (date, id) pairs, so no id list is ever held in memory.
    """
    watermark = lake_watermark(lake)
    if watermark is None:
        limit_at = None
    else:
        limit_at = ntz_literal(watermark + dt.timedelta(hours=1))

    def upto(df: DataFrame) -> DataFrame:
        return df if limit_at is None else df.where(F.col("at") < limit_at)

    # One pass over the lake gives both its per-day figures and every stored id.
    in_range = F.lit(True) if limit_at is None else F.col("at") < limit_at
    lake_pairs = (
        lake.groupBy(sale_date("at").alias("date"), "transaction_id", in_range.alias("_in_range"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stored_ids = lake_pairs.select("transaction_id").distinct().withColumn("_stored", F.lit(True))
    source_pairs = (
        upto(cleaned)
        .groupBy(sale_date("at").alias("date"), "transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(stored_ids, "transaction_id", "left")
    )
    source = source_pairs.groupBy("date").agg(
        F.sum("n").cast("long").alias("source_rows"),
        F.count(F.lit(1)).alias("source_ids"),
        F.count(F.when(F.col("_stored").isNull(), 1)).alias("missing_ids"),
    )
    stored = lake_pairs.where("_in_range").groupBy("date").agg(
        F.sum("n").cast("long").alias("lake_rows"), F.count(F.lit(1)).alias("lake_ids")
    )
    both = source.join(stored, "date", "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "date",
        F.coalesce("source_rows", zero).alias("source_rows"),
        F.coalesce("source_ids", zero).alias("source_ids"),
        F.coalesce("lake_rows", zero).alias("lake_rows"),
        F.coalesce("lake_ids", zero).alias("lake_ids"),
        F.coalesce("missing_ids", zero).alias("missing_ids"),
        (F.coalesce("lake_rows", zero) - F.coalesce("lake_ids", zero)).alias("repeat_rows"),
    )


def replay_schedule(
    spark: SparkSession,
    cleaned: DataFrame,
    first_run: dt.datetime,
    last_run: dt.datetime,
    every: dt.timedelta = dt.timedelta(hours=3),
) -> DataFrame:
    """What each scheduled incremental run does when loading from an empty lake.

    Run ``r`` at time ``R`` sees the source rows with ``at <= R``; its watermark
    ``W`` is the start of the newest stored hour; its batch is the rows with
    ``W < at <= R`` (all rows up to ``R`` while the lake is empty), kept one per
    id, minus ids already stored.

    Because consecutive batches overlap (``W`` never passes the previous run
    time), every row up to a run time has been offered to some run by then, so
    an id is appended by the first run at or after its earliest sale time,
    with that earliest time. The replay therefore needs two aggregations of
    the rows (earliest time per id, and rows per run and per hour) and
    windows over the short list of runs; it never rewrites the lake once per run.

    Returns one row per run: run_at, watermark, rows_extracted, rows_appended
    and lake_rows after the run.
    """
    every_s = int(every.total_seconds())
    n_runs = int((last_run - first_run).total_seconds() // every_s) + 1
    start = ntz_literal(first_run)

    def run_of(t):
        late, step = F.timestamp_diff("MICROSECOND", start, t), every_s * 1_000_000
        return F.when(late <= 0, F.lit(0)).otherwise(F.call_function("div", late + F.lit(step - 1), F.lit(step))).cast("long")

    def ceil_hour(t):
        floor = hour_start(t)
        return F.when(floor == t, t).otherwise(floor + F.expr("INTERVAL 1 HOUR"))

    rows = cleaned.select("transaction_id", "at")
    # Rows per (run that first sees them, hour boundary at or after them).
    fine = rows.groupBy(run_of(F.col("at")).alias("r"), ceil_hour(F.col("at")).alias("h")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first_seen = rows.groupBy("transaction_id").agg(F.min("at").alias("first_at"))
    appended = first_seen.groupBy(run_of(F.col("first_at")).alias("r")).agg(
        F.count(F.lit(1)).alias("appended"), F.max("first_at").alias("newest")
    )
    seen = fine.groupBy("r").agg(F.sum("n").alias("seen"))

    runs = spark.range(n_runs).select(
        F.col("id").alias("r"),
        (start + F.make_dt_interval(secs=F.col("id") * F.lit(every_s))).alias("run_at"),
    )
    order = Window.orderBy("r")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    per_run = (
        runs.join(appended, "r", "left")
        .join(seen, "r", "left")
        .withColumns(
            {
                "watermark": hour_start(F.max("newest").over(before)),
                "seen_upto": F.coalesce(F.sum("seen").over(upto), F.lit(0)),
                "lake_rows": F.coalesce(F.sum("appended").over(upto), F.lit(0)),
            }
        )
    )
    # Rows at or before each run's watermark: a running sum over hours with rows and watermarks.
    hourly = fine.groupBy("h").agg(F.sum("n").alias("n"))
    marks = per_run.where("watermark is not null").select(F.col("watermark").alias("h"), F.lit(0).cast("long").alias("n"))
    upto_hour = (
        hourly.unionByName(marks)
        .select(F.col("h").alias("watermark"), F.sum("n").over(Window.orderBy("h")).alias("seen_by_watermark"))
        .distinct()
    )
    result = per_run.join(upto_hour, "watermark", "left")
    return result.select(
        "run_at",
        "watermark",
        (F.col("seen_upto") - F.coalesce("seen_by_watermark", F.lit(0))).cast("long").alias("rows_extracted"),
        F.coalesce("appended", F.lit(0)).cast("long").alias("rows_appended"),
        F.col("lake_rows").cast("long").alias("lake_rows"),
    )


def schedule_run_times(first_run: dt.datetime, last_run: dt.datetime, every: dt.timedelta) -> list[dt.datetime]:
    """The run times of a schedule, first to last inclusive."""
    times, t = [], first_run
    while t <= last_run:
        times.append(t)
        t += every
    return times
