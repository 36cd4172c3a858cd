"""Facts about the lake read from its object listing alone: partition times,
the ingest watermark and file counts per partition hour.

They take a listing frame with ``path``, ``size_bytes`` and ``modified_at``
(see :func:`kerbside.sources.lake.list_lake_objects`), so no file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.calendar import path_partition_hour


def partition_hours(listing: DataFrame) -> DataFrame:
    """Each path that names a real partition hour, with that hour's start time."""
    return (
        listing.select("path", path_partition_hour("path").alias("partition_hour"))
        .where(F.col("partition_hour").isNotNull())
    )


def partition_watermark(listing: DataFrame) -> DataFrame:
    """The newest partition hour named by any path, compared as times; one row,
    null when no path names a partition."""
    return listing.agg(F.max(path_partition_hour("path")).alias("watermark"))


def is_data_file(path_col=None):
    """Whether an object is a data file: its name ends in ``.parquet`` and does
    not start with ``.`` or ``_``."""
    p = F.col("path") if path_col is None else path_col
    name = F.regexp_extract(p, r"([^/]*)$", 1)
    return name.endswith(".parquet") & ~name.startswith(".") & ~name.startswith("_")


def partition_file_counts(listing: DataFrame) -> DataFrame:
    """Data files, bytes and latest modification per partition hour; padded and
    unpadded spellings of one hour count together."""
    hours = listing.where(is_data_file()).withColumn("partition_hour", path_partition_hour("path"))
    return (
        hours.where(F.col("partition_hour").isNotNull())
        .groupBy("partition_hour")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("long").alias("bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )
