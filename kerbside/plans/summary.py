"""An hourly sales summary stored beside the lake and kept up to date after each load.

The summary remembers which files each hour of the lake had when it was counted. A refresh
lists the lake, without opening files, and counts again only the hours whose files have
changed. As whole hours are replaced and nothing is added up, a refresh may be repeated or
interrupted at any point, and one that was missed is made up for by the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.calendar import hour_start
from kerbside.operators.reports import revenue
from kerbside.schema import PARTS, REVENUE
from kerbside.sources.lake import PARTITION_GLOB, read_lake
from kerbside.streaming.commits import commit_batch, committed_rows

#: What a row of the summary stands for.
SUMMARY_KEYS = ["hour_start", "truck_name", "payment_method", "fsa_rating"]

_STORED = T.StructType(
    [
        *(T.StructField(part, T.IntegerType()) for part in PARTS),
        T.StructField("files", T.LongType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("truck_name", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("fsa_rating", T.IntegerType()),
        T.StructField("revenue", REVENUE),
        T.StructField("transactions", T.LongType()),
        T.StructField("priced", T.LongType()),
    ]
)


def summarise_sales(sales: DataFrame, *also: str) -> DataFrame:
    """Revenue, rows and priced rows per hour, truck name, payment method and rating.

    Null names and ratings form groups of their own. Columns in ``also`` are grouped by too.
    """
    return sales.groupBy(*also, hour_start("at").alias("hour_start"), *SUMMARY_KEYS[1:]).agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("transactions"), F.count("total").alias("priced")
    )


def _hour_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every stored hour with ``files``, a number that changes when files come or go."""
    root = lake_root.rstrip("/")
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("basePath", root)
            .option("pathGlobFilter", "*.parquet")
            .load(f"{root}/{PARTITION_GLOB}")
        )
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType(_STORED.fields[: len(PARTS) + 1]))
    name = F.element_at(F.split("path", "/"), -1)
    return listing.groupBy(*(F.col(part).cast("int").alias(part) for part in PARTS)).agg(
        F.bit_xor(F.xxhash64(name, "length")).alias("files")
    )


def _current(spark: SparkSession, summary_root: str) -> DataFrame:
    """The newest count of each hour. An hour that has left the lake has one row without files."""
    counts = committed_rows(spark, summary_root, _STORED)
    newest = counts.groupBy(*PARTS).agg(F.max("batch").alias("batch"))  # one row an hour
    return counts.join(F.broadcast(newest), [*PARTS, "batch"], "left_semi")


def sales_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    """The stored summary as of its last refresh; no rows if there was none."""
    return _current(spark, summary_root).where("files IS NOT NULL").select(*SUMMARY_KEYS, "revenue", "transactions", "priced")


def _changed_rows(lake: DataFrame, changed: DataFrame) -> DataFrame:
    """The lake's rows in changed hours. Spark lists them first and reads only their folders."""
    return lake.join(F.broadcast(changed.where("state = 'changed'")), PARTS)  # one row an hour at most


def refresh_sales_summary(spark: SparkSession, lake_root: str, summary_root: str) -> int:
    """Bring the summary in ``summary_root`` up to date with the lake; returns the hours counted anew.

    ``summary_root`` must lie outside the lake. Run it after every load, or at any other time.
    Earlier counts stay on storage but are no longer read.
    """
    stored = _current(spark, summary_root)
    known = stored.where("files IS NOT NULL").select(*PARTS, F.col("files").alias("counted_files")).distinct()
    hours = _hour_files(spark, lake_root).join(known, PARTS, "full")
    state = F.when(F.col("files").isNull(), "gone").otherwise("changed").alias("state")
    changed = hours.where("NOT (files <=> counted_files)").select(*PARTS, "files", state).checkpoint(eager=True)
    n = changed.count()
    if not n:
        return 0
    counts = changed.where("state = 'gone'").select(
        *(F.col(f.name) if f.name in changed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in _STORED.fields)
    )
    if not changed.where("state = 'changed'").isEmpty():
        anew = summarise_sales(_changed_rows(read_lake(spark, lake_root), changed), *PARTS, "files")
        counts = counts.unionByName(anew.select(*_STORED.fieldNames()))
    last = committed_rows(spark, summary_root, _STORED).agg(F.max("batch")).first()[0]
    commit_batch(counts, summary_root, 0 if last is None else last + 1)
    return n
