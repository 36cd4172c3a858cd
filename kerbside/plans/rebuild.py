"""Rebuilding a period of the lake from the source, after a faulty load or corrections there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.calendar import partition_key, partition_key_of
from kerbside.operators.dedupe import drop_stored_keys
from kerbside.operators.prepare import ntz_literal, to_lake_rows
from kerbside.operators.shared_texts import shared_texts
from kerbside.plans.cutover import loadable_once
from kerbside.plans.ingest import cleaned_sales
from kerbside.schema import LAKE_COLUMNS, PARTS
from kerbside.sources.lake import read_lake_or_empty, write_partitioned
from kerbside.sources.star import SalesStar


def rebuild_period(
    spark: SparkSession, star: SalesStar, lake: DataFrame, start: dt.datetime, end: dt.datetime, rebuilt_root: str
) -> DataFrame:
    """Write the partitions from ``start`` up to ``end`` anew from the source; return the whole lake with them.

    Both times must be full hours. Stored rows of the period are given up, also those that the
    source no longer has. Each source sale of the period is stored once, unless its id is stored
    outside the period. Only the period is written, to the new folder ``rebuilt_root``: other
    hours are neither read for it, but for their ids, nor copied, and if the source can't be read
    the lake is as before. A period without hours changes nothing.
    """
    if any(moment != moment.replace(minute=0, second=0, microsecond=0) for moment in (start, end)):
        raise ValueError("A period starts and ends at full hours")
    stored = lake.select(*LAKE_COLUMNS, *PARTS)
    if start >= end:
        return stored
    key = partition_key()
    outside = stored.where((key < partition_key_of(start)) | (key >= partition_key_of(end)))
    sales = star.sales.where((F.col("at") >= ntz_literal(start)) & (F.col("at") < ntz_literal(end)))
    chosen = loadable_once(SalesStar(sales, star.trucks, star.methods)).checkpoint(eager=True)
    missing = drop_stored_keys(chosen, outside)
    rows = to_lake_rows(cleaned_sales(SalesStar(missing, star.trucks, star.methods)))
    write_partitioned(rows, rebuilt_root, "errorifexists", shared_texts(star.trucks))
    return outside.unionByName(read_lake_or_empty(spark, rebuilt_root))
