"""The relational source: sales and dimension tables read over JDBC.

The fact table is split into parallel ranges of its id; Spark's JDBC reader
puts rows below the first bound, above the last and with a null id into the
edge ranges, so every row is read exactly once whatever the split. Filters on
the returned frame (such as the watermark bound) are pushed into each range's
``WHERE`` clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns under their declared names (databases may report
    them in another letter case); a declared column the table lacks, such as an
    optional description, comes back as nulls of its type."""
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name)
            if f.name.lower() in present
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _custom_schema(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A small table (a dimension) in one range, with declared column types."""
    df = (
        spark.read.format("jdbc")
        .options(**(properties or {}))
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", _custom_schema(schema))
        .option("preferTimestampNTZ", "true")
        .load()
    )
    return _declared(df, schema)


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None):
    """Smallest and largest value of ``column``, asked of the database itself."""
    row = (
        spark.read.format("jdbc")
        .options(**(properties or {}))
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    return (None, None) if row is None else (row[0], row[1])


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """A large table read in ``num_partitions`` parallel ranges of an integer column.

    ``bounds`` only shape the ranges; rows outside them are still read. When
    omitted they are asked of the database.
    """
    lo, hi = bounds if bounds is not None else id_bounds(spark, url, table, partition_column, properties)
    reader = (
        spark.read.format("jdbc")
        .options(**(properties or {}))
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", _custom_schema(schema))
        .option("preferTimestampNTZ", "true")
    )
    if lo is not None and hi is not None and num_partitions > 1 and hi > lo:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(int(lo)))
            .option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(num_partitions))
        )
    return _declared(reader.load(), schema)
