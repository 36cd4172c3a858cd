"""The source star schema: sales with their truck and payment-method dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside.schema import PAYMENT_METHODS, SOURCE_SALES, TRUCKS
from kerbside.sources.jdbc import read_jdbc_ranges, read_jdbc_table
from kerbside.sources.tables import read_table

#: Table names of the star in the source database and in table folders.
SALES_TABLE = "truck_transactions"
TRUCKS_TABLE = "trucks"
METHODS_TABLE = "payment_methods"


@dataclass(frozen=True)
class SalesStar:
    """The three source tables as DataFrames, however they were read."""

    sales: DataFrame
    trucks: DataFrame
    methods: DataFrame

    @classmethod
    def from_table_folder(cls, spark: SparkSession, folder: str) -> "SalesStar":
        """The star from a table folder of Parquet exports."""
        return cls(
            read_table(spark, folder, SALES_TABLE),
            read_table(spark, folder, TRUCKS_TABLE),
            read_table(spark, folder, METHODS_TABLE),
        )

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        num_partitions: int,
        properties: dict[str, str] | None = None,
        tables: tuple[str, str, str] = (SALES_TABLE, TRUCKS_TABLE, METHODS_TABLE),
    ) -> "SalesStar":
        """The star from the relational source; sales are read in parallel id ranges."""
        sales_table, trucks_table, methods_table = tables
        return cls(
            read_jdbc_ranges(
                spark, url, sales_table, SOURCE_SALES, "transaction_id", num_partitions, properties
            ),
            read_jdbc_table(spark, url, trucks_table, TRUCKS, properties),
            read_jdbc_table(spark, url, methods_table, PAYMENT_METHODS, properties),
        )

    def where_sales(self, condition) -> "SalesStar":
        """The same star with a filter on the sales table."""
        return SalesStar(self.sales.where(condition), self.trucks, self.methods)
