"""Completing the lake from the source, so that the source database can be retired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.dedupe import keep_one_per_key, sale_preference
from kerbside.operators.prepare import to_lake_rows
from kerbside.operators.shared_texts import put_aside, shared_texts
from kerbside.operators.unmatched import unloadable_sales, with_matches
from kerbside.plans.ingest import cleaned_sales
from kerbside.plans.maintenance import each_id_once
from kerbside.schema import LAKE_COLUMNS, PARTS
from kerbside.sources.lake import read_lake_or_empty, write_partitioned
from kerbside.sources.star import SalesStar


class IncompleteMigration(RuntimeError):
    """The completed lake lacks sales that it should hold."""


def loadable_once(star: SalesStar) -> DataFrame:
    """Source sales that a load can store, one per id: of several the one that a load would take.

    It is chosen among the narrow source rows, before they get their truck's texts.
    """
    loadable = with_matches(star.sales, star.trucks, star.methods).where(
        "has_truck AND has_method AND at IS NOT NULL AND transaction_id IS NOT NULL"
    )
    return keep_one_per_key(loadable.select(*star.sales.columns), "transaction_id", sale_preference())


def missing_sales(star: SalesStar, lake: DataFrame) -> DataFrame:
    """Lake rows of every loadable source sale, of any age, whose id the lake lacks; one per id."""
    missing = loadable_once(star).join(lake.select("transaction_id").distinct(), "transaction_id", "left_anti")
    return to_lake_rows(cleaned_sales(SalesStar(missing, star.trucks, star.methods)))


def check_complete(star: SalesStar, stored: DataFrame, completed: DataFrame) -> None:
    """Raise unless ``completed`` has every loadable source id and every id stored before, each once."""
    ids = completed.groupBy("transaction_id").count()
    repeated = ids.where("count > 1").count()
    expected = cleaned_sales(star).select("transaction_id").unionByName(stored.select("transaction_id")).distinct()
    lost = expected.join(ids, "transaction_id", "left_anti")
    n = lost.count()
    if n or repeated:
        some = [row.transaction_id for row in lost.limit(10).collect()]
        raise IncompleteMigration(f"{n} sales are missing, such as {some}, and {repeated} are stored repeatedly")


def complete_migration(spark: SparkSession, star: SalesStar, lake: DataFrame, completed_root: str, quarantine_root: str) -> DataFrame:
    """Write the lake anew with every source sale it lacks, each id once, and return it read back.

    Stored rows stay as they are and win over the source. Source rows that can't be stored go
    to ``quarantine_root`` with the reason. Both folders must be new: readers are switched to
    the completed lake after this returns. Raises ``IncompleteMigration`` if a sale is missing
    from what was written. On a completed lake it changes nothing.
    """
    unloadable_sales(star.sales, star.trucks, star.methods).write.parquet(quarantine_root)
    stored = lake.select(*LAKE_COLUMNS, *PARTS)
    texts = shared_texts(stored, star.trucks)
    rows = each_id_once(put_aside(stored, texts)).unionByName(put_aside(missing_sales(star, lake), texts))
    write_partitioned(rows, completed_root, "errorifexists", texts)
    completed = read_lake_or_empty(spark, completed_root)
    check_complete(star, stored, completed)
    return completed
