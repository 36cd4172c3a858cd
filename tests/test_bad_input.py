"""Single bad values, odd names and interrupted writes leave the rest intact. All values are made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from kerbside.functions.parsing import cents_to_amount, parse_timestamp
from kerbside.plans.maintenance import replay_schedule
from kerbside.sources.lake import period_folders, read_lake, read_lake_period, stored_watermark, write_partitioned
from kerbside.operators.prepare import to_lake_rows


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column("t")).first()[0]


def lake_of(spark, root, *times):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "transaction_id long, at timestamp_ntz")
    write_partitioned(to_lake_rows(rows), root)


def test_watermark_ignores_folders_that_are_no_hour(spark, scratch):
    lake_of(spark, scratch, dt.datetime(2024, 3, 5, 7, 30))
    odd = read_lake(spark, scratch).drop("year", "month", "day", "hour")
    odd.write.parquet(f"{scratch}/year=2024/month=3/day=5/hour=24")
    assert stored_watermark(spark, scratch) == dt.datetime(2024, 3, 5, 7)


def test_a_period_lists_only_its_own_folders(spark, scratch):
    lake_of(spark, scratch, *(dt.datetime(2024, 3, day, hour, 10) for day in (4, 5) for hour in (3, 11, 23)))
    odd = read_lake(spark, scratch).where("day = 4 and hour = 3").drop("year", "month", "day", "hour")
    odd.withColumn("at", F.lit("2024-03-05 04:00:00").cast("timestamp_ntz")).write.parquet(f"{scratch}/year=2024/month=03/day=05/hour=04")
    period = read_lake_period(spark, scratch, dt.datetime(2024, 3, 5, 3), dt.datetime(2024, 3, 5, 12))
    assert sorted(row.hour for row in period.collect()) == [3, 4, 11]
    listed = read_lake(spark, scratch, period_folders(dt.datetime(2024, 3, 5, 3), dt.datetime(2024, 3, 5, 11))).inputFiles()
    assert len(listed) == 3
    assert read_lake_period(spark, scratch, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)).isEmpty()


def test_replay_takes_far_dates_and_fractions_of_a_second(spark):
    run = dt.datetime(2024, 1, 1, 3)
    times = [dt.datetime(1, 1, 1), dt.datetime(2024, 1, 1, 3, 0, 0, 400_000), dt.datetime(9999, 12, 30)]
    sales = spark.createDataFrame(list(enumerate(times)), "transaction_id long, at timestamp_ntz")
    found = replay_schedule(spark, sales, run, run + dt.timedelta(hours=3)).orderBy("run_at").collect()
    assert [(row.rows_extracted, row.rows_appended, row.lake_rows) for row in found] == [(1, 1, 1), (1, 1, 2)]
