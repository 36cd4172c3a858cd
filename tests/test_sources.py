"""Readers and writers: the JDBC source in parallel ranges, staging CSV round
trips, the lake as a catalog table, period reads and the repaired copy."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import typed_star
from kerbside.operators.prepare import clean_transactions, star_join, to_lake_rows
from kerbside.plans.maintenance import repair_duplicates
from kerbside.schema import LAKE, SOURCE_SALES
from kerbside.sources.jdbc import read_jdbc_ranges
from kerbside.sources.lake import (
    append_to_lake,
    read_lake,
    read_lake_period,
    register_lake_table,
    refresh_lake_table,
    write_partitioned,
)


@pytest.fixture()
def derby(spark):
    """The sales table in an embedded in-memory Derby database (no server)."""
    sales, _, _ = typed_star(spark)
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    upper = sales.select(*[F.col(c).alias(c.upper()) for c in sales.columns])
    upper.unionByName(upper.limit(2)).write.format("jdbc").option("url", url).option("dbtable", "SALES").save()
    return url, sales.unionByName(sales.limit(2))


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_jdbc_ranges_read_every_row_once(spark, derby, slices):
    url, expected = derby
    got = read_jdbc_ranges(spark, url, "SALES", SOURCE_SALES, "transaction_id", slices)
    assert got.columns == SOURCE_SALES.fieldNames()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_jdbc_watermark_filter_is_pushed(spark, derby, capsys):
    url, _ = derby
    got = read_jdbc_ranges(spark, url, "SALES", SOURCE_SALES, "transaction_id", 3)
    bound = F.lit("2024-02-01 17:00:00").cast("timestamp_ntz")
    capsys.readouterr()
    got.where(F.col("at") > bound).explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [" in plan and "GreaterThan(" in plan
    assert got.where(F.col("at") > bound).count() == 2


@pytest.fixture()
def lake(spark, scratch):
    sales, trucks, methods = typed_star(spark)
    root = os.path.join(scratch, "lake")
    write_partitioned(to_lake_rows(clean_transactions(star_join(sales, trucks, methods))), root)
    return root


def test_catalog_table_sees_appends_after_refresh(spark, lake):
    os.makedirs(os.path.join(lake, "results"))
    with open(os.path.join(lake, "results", "x.csv"), "w") as f:
        f.write("not,parquet\n")
    name = f"lake_{uuid.uuid4().hex[:8]}"
    register_lake_table(spark, name, lake)
    assert spark.sql(f"SELECT COUNT(*) AS n FROM {name}").first().n == 8
    extra = spark.createDataFrame(
        [(20, 1, 1, Decimal("2.00"), dt.datetime(2024, 2, 2, 8, 0), "Alpha Grill", None, True, 5, "cash", 2024, 2, 2, 8)],
        LAKE,
    )
    append_to_lake(extra, lake)
    refresh_lake_table(spark, name)
    assert spark.sql(f"SELECT COUNT(*) AS n FROM {name}").first().n == 9
    parts = spark.sql(f"SHOW PARTITIONS {name}").count()
    assert parts == 5


def test_period_read_prunes_partitions(spark, lake, capsys):
    got = read_lake_period(spark, lake, dt.datetime(2024, 2, 1, 9), dt.datetime(2024, 2, 1, 17, 30))
    assert sorted(r.transaction_id for r in got.collect()) == [3, 4, 5, 6, 12]
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [" in plan and "PushedFilters: [" in plan


def test_repaired_copy_keeps_one_row_per_id(spark, lake, scratch):
    stored = read_lake(spark, lake)
    doubled = stored.unionByName(stored.where("transaction_id IN (1, 6)"))
    twice = os.path.join(scratch, "twice")
    write_partitioned(doubled, twice)
    corrected = stored.where("transaction_id = 2").withColumn("total", F.lit(Decimal("4.00")).cast("decimal(18,2)"))
    append_to_lake(corrected, twice)
    repaired = repair_duplicates(spark, read_lake(spark, twice), os.path.join(scratch, "repaired"))
    rows = {r.transaction_id: r for r in repaired.collect()}
    assert len(rows) == repaired.count() == 8
    assert rows[2].total == Decimal("4.00")
    assert sorted(map(tuple, repaired.where("transaction_id <> 2").collect())) == sorted(
        map(tuple, stored.where("transaction_id <> 2").collect()))


def test_file_counts_from_a_real_listing(spark, lake):
    from kerbside.operators.lake_admin import partition_file_counts, partition_watermark
    from kerbside.sources.lake import list_lake_objects, stored_watermark

    on_disk = [os.path.join(d, n) for d, _, names in os.walk(lake) for n in names
               if n.endswith(".parquet") and not n.startswith((".", "_"))]
    listing = list_lake_objects(spark, lake)
    counts = partition_file_counts(listing).collect()
    assert sum(r.files for r in counts) == len(on_disk)
    assert sum(r.bytes for r in counts) == sum(os.path.getsize(p) for p in on_disk)
    assert len(counts) == 4
    newest = dt.datetime(2024, 2, 1, 17)
    assert partition_watermark(listing).first().watermark == newest
    assert stored_watermark(spark, lake) == newest
