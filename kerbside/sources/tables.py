"""A table folder: one Parquet dataset per table name, read with declared schemas.

Exports of the sales database and snapshots of the lake are kept this way, as
``<folder>/<table>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.schema import TABLES


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of a table folder with its declared schema (no inference)."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(folder, name))
