"""The sales lake: Parquet files under ``year=/month=/day=/hour=`` folders.

Reading always goes through the partition folders, so stray objects at the lake
root (query results, markers, backups, half-made partitions) are never read.
Writing goes through a rebalance on the partition columns, so each written hour
gets a few well-sized files and a hot hour is split rather than left to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.calendar import partition_folder, partition_key, partition_key_of, partition_start
from kerbside.operators.prepare import ntz_literal
from kerbside.operators.shared_texts import TEXT_ID, put_aside, put_back, shared_texts
from kerbside.schema import LAKE, LAKE_COLUMNS, LAKE_FILES, PARTS

#: The folders that hold lake data, relative to the lake root.
PARTITION_GLOB = "year=*/month=*/day=*/hour=*"

#: Smallest shuffle partition adaptive execution keeps when coalescing a write.
WRITE_MIN_PARTITION = "16KB"
_MIN_PARTITION = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def read_lake(spark: SparkSession, root: str, folders: str = PARTITION_GLOB) -> DataFrame:
    """All stored rows with their partition columns taken from the folder names.

    ``folders`` is a pattern below the root that limits which partitions are listed.

    Raises if the lake has no partition folders yet; see :func:`read_lake_or_empty`.
    """
    root = root.rstrip("/")
    return (
        spark.read.schema(LAKE)
        .option("basePath", root)
        .parquet(f"{root}/{folders}")
        .select(*LAKE_COLUMNS, *PARTS)
    )


def read_lake_or_empty(spark: SparkSession, root: str, folders: str = PARTITION_GLOB) -> DataFrame:
    """Like :func:`read_lake`, but a missing or empty lake reads as no rows.

    Any other failure (permissions, unreadable files) still raises.
    """
    try:
        return read_lake(spark, root, folders)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LAKE)


def stored_watermark(spark: SparkSession, root: str) -> dt.datetime | None:
    """Start of the newest hour partition holding a data file, or None for an
    empty or missing lake.

    Folders that name no real hour, such as ``hour=24``, are ignored. Read from
    the folder names of the listing alone: the binary file source
    with no content column selected opens no file, however large the lake.
    """
    root = root.rstrip("/")
    try:
        files = (
            spark.read.format("binaryFile")
            .option("basePath", root)
            .option("pathGlobFilter", "*.parquet")
            .load(f"{root}/{PARTITION_GLOB}")
        )
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return files.agg(F.max(partition_start())).first()[0]


def partition_files(spark: SparkSession, root: str) -> DataFrame:
    """Per partition its data files and their bytes, from the listing alone. The lake must have partitions."""
    root = root.rstrip("/")
    listing = spark.read.format("binaryFile").option("basePath", root).option("pathGlobFilter", "*.parquet")
    parts = [F.col(part).cast("int").alias(part) for part in PARTS]
    found = listing.load(f"{root}/{PARTITION_GLOB}").select(*parts, "length")
    return found.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def period_folders(start: dt.datetime, last: dt.datetime) -> str:
    """A folder pattern that holds every partition from ``start`` to ``last``, padded with zeros or not.

    It narrows year, month, day and hour down to the first one in which the two differ.
    """
    levels, same = [], True
    for name in PARTS:
        low, high = getattr(start, name), getattr(last, name)
        values = range(low, high + 1) if same else ()
        levels.append(f"{name}={{{','.join(sorted({f for v in values for f in (str(v), f'{v:02d}')}))}}}" if same else f"{name}=*")
        same = same and low == high
    return "/".join(levels)


def read_lake_period(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Stored rows with ``start <= at < end``, reading only partitions the range can hold.

    Only folders that may lie in the range are listed, then pruned by the exact
    partition hours; the ``at`` bounds go to the Parquet reader as pushed filters.
    A range without partitions, or an empty one, has no rows.
    """
    if start >= end:
        return spark.createDataFrame([], LAKE).select(*LAKE_COLUMNS, *PARTS)
    key = partition_key()
    first = partition_key_of(start)
    final = end - dt.timedelta(microseconds=1)
    last = partition_key_of(final)
    lake = read_lake_or_empty(spark, root, period_folders(start, final))
    return lake.where((key >= first) & (key <= last)).where(
        (F.col("at") >= ntz_literal(start)) & (F.col("at") < ntz_literal(end))
    )


def write_partitioned(rows: DataFrame, root: str, mode: str = "append", texts: list[str] | None = None) -> None:
    """Write lake rows (partition columns included) under hour partition folders.

    ``append`` keeps every file already there. The rebalance lets adaptive
    execution split a hot hour over several writers and merge quiet ones. Rows
    are ordered by transaction id within each file, so the id statistics of
    each row group are narrow and id probes skip most of the lake.

    Truck descriptions are put aside before the rebalance. ``texts`` lists them (see
    :func:`shared_texts`); without it they are looked up in ``rows``, which are then computed
    twice. Rows whose descriptions were put aside already need the list that was used.
    """
    spark = rows.sparkSession
    if texts is None:
        texts = shared_texts(rows)
    if TEXT_ID not in rows.columns:
        rows = put_aside(rows, texts)
    previous = spark.conf.get(_MIN_PARTITION)
    # A write's cost is files opened as much as bytes: keep enough writers when
    # few bytes spread over many hours, instead of coalescing them into one task.
    spark.conf.set(_MIN_PARTITION, WRITE_MIN_PARTITION)
    try:
        dealt = rows.select(*LAKE_COLUMNS, *PARTS, TEXT_ID).hint("rebalance", *PARTS)
        (
            put_back(dealt.sortWithinPartitions(*PARTS, "transaction_id"), texts)
            .write.mode(mode)
            .partitionBy(*PARTS)
            .parquet(root.rstrip("/"))
        )
    finally:
        spark.conf.set(_MIN_PARTITION, previous)


def append_to_lake(rows: DataFrame, root: str, row_count: int | None = None, texts: list[str] | None = None) -> int:
    """Append lake rows, keeping existing files; an empty batch writes nothing.

    Returns the number of rows appended. Pass ``row_count`` when it is known; ``texts`` is as in
    :func:`write_partitioned`.
    """
    n = row_count if row_count is not None else rows.count()
    if n:
        write_partitioned(rows, root, "append", texts)
    return n


def partition_summary(lake: DataFrame) -> DataFrame:
    """One row per partition holding data: its folder, values and row count."""
    return lake.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("rows")).select(
        partition_folder(PARTS).alias("partition"), *PARTS, "rows"
    )


def list_lake_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under the lake root as (path, size_bytes, modified_at).

    Uses the binary file source with only its metadata columns selected, so no
    file content is read. Hidden objects (names starting with ``_`` or ``.``)
    are skipped by Spark's file listing.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root.rstrip("/"))
        .select(
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
    )
    return listing.select(*[F.col(f.name).cast(f.dataType) for f in LAKE_FILES.fields])


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_lake_table(spark: SparkSession, name: str, root: str) -> None:
    """Expose the lake as an external SQL table partitioned by the hour columns.

    The table's partitions are then discovered from the folders that match the
    partition layout; other objects at the root are ignored. An existing table
    of that name is kept and only refreshed; dropping the table later keeps the
    data.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LAKE.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTS)}) LOCATION {_sql_string(root.rstrip('/'))}"
    )
    refresh_lake_table(spark, name)


def refresh_lake_table(spark: SparkSession, name: str) -> None:
    """Bring the table's partition list and file listing up to date after appends."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
