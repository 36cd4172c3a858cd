"""Load scenarios on the twelve-sale star: backfill, reruns, late rows, empty
batches, stray objects and an unreadable source."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fixtures import SALES_SCHEMA, typed_star
from kerbside.operators.lake_admin import partition_watermark
from kerbside.sources.lake import read_lake
from kerbside.sources.star import SalesStar


@pytest.fixture()
def star(spark):
    return SalesStar(*typed_star(spark))


def with_sale(spark, star, sale):
    extra = spark.createDataFrame([sale], SALES_SCHEMA)
    return SalesStar(star.sales.unionByName(extra), star.trucks, star.methods)


def ids(spark, lake):
    return sorted(r.transaction_id for r in read_lake(spark, lake).collect())


def _files(root):
    for folder, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                yield os.path.join(folder, n)


def test_filter_on_watermark_is_pushed_to_the_scan(spark, star, scratch, capsys):
    folder = os.path.join(scratch, "sales")
    star.sales.write.parquet(folder)
    from kerbside.operators.prepare import rows_after_watermark

    sales = spark.read.schema(SALES_SCHEMA).parquet(folder)
    capsys.readouterr()
    rows_after_watermark(sales, dt.datetime(2024, 2, 1, 17)).explain()
    assert "PushedFilters: [IsNotNull(at), GreaterThan(at," in capsys.readouterr().out
    assert rows_after_watermark(sales, dt.datetime(2024, 2, 1, 17)).count() == 2
    assert rows_after_watermark(sales, None).count() == 12
