"""Merging the many small files that repeated appends leave in each lake partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.reports import revenue
from kerbside.operators.shared_texts import TEXT_ID, put_aside, put_back, shared_texts
from kerbside.schema import LAKE_COLUMNS, PARTS
from kerbside.sources.lake import partition_files, read_lake

#: A partition gets one file for so many bytes that it holds.
FILE_BYTES = 128 << 20


class ChangedRows(RuntimeError):
    """The compacted lake doesn't hold exactly the rows of the lake it was made from."""


def _contents(lake: DataFrame) -> DataFrame:
    """Per partition its rows, revenue and a sum over the hashes of all rows, repeats included."""
    row = F.xxhash64(*(F.struct(F.col(c).isNull(), F.col(c)) for c in LAKE_COLUMNS)).cast("decimal(20,0)")
    return lake.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("rows"), revenue().alias("revenue"), F.sum(row).alias("hashes"))


def check_same_rows(before: DataFrame, after: DataFrame) -> None:
    """Raise unless both lakes hold the same rows in every partition, each as often."""
    both = _contents(before).withColumn("side", F.lit(1)).unionByName(_contents(after).withColumn("side", F.lit(-1)))
    changed = both.groupBy(*PARTS, "rows", "hashes").agg(F.sum("side").alias("sides")).where("sides <> 0")
    some = [tuple(row) for row in changed.select(*PARTS).distinct().limit(10).collect()]
    if some:
        raise ChangedRows(f"Rows were lost or doubled in partitions such as {some}")


def compact_lake(spark: SparkSession, root: str, compacted_root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the lake at ``root`` with few files per partition to the new folder ``compacted_root``.

    Returns per partition its rows, revenue and data files before and after. A partition gets one
    file, or one for every ``file_bytes`` it holds, so a busy hour is shared by several tasks. Rows
    are compared before this returns, so readers can then be switched to the new folder; the old
    files stay. No row is changed, dropped or moved to another partition.
    """
    lake, files = read_lake(spark, root), partition_files(spark, root)
    sizes = files.select(*PARTS, F.ceil(F.col("bytes") / file_bytes).alias("parts"))
    part = F.pmod(F.xxhash64("transaction_id", "at", "total", "truck_id"), F.greatest("parts", F.lit(1)))
    texts = shared_texts(lake)
    split = put_aside(lake, texts).join(F.broadcast(sizes), PARTS).withColumn("part", part)  # a row per hour: bounded by time
    # A fixed number of writers: adaptive execution would merge few bytes in many hours into one task.
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = split.repartition(writers, *PARTS, "part").select(*LAKE_COLUMNS, *PARTS, TEXT_ID)
    (
        put_back(dealt.sortWithinPartitions(*PARTS, "transaction_id"), texts)
        .write.mode("errorifexists")
        .partitionBy(*PARTS)
        .parquet(compacted_root)
    )
    compacted = read_lake(spark, compacted_root)
    check_same_rows(lake, compacted)
    return (
        compacted.groupBy(*PARTS)
        .agg(F.count(F.lit(1)).alias("rows"), revenue().alias("revenue"))
        .join(files.select(*PARTS, F.col("files").alias("files_before")), PARTS)
        .join(partition_files(spark, compacted_root).select(*PARTS, F.col("files").alias("files_after")), PARTS)
    )
