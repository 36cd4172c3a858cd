"""Preparing source sales for the lake: star join, cleaning and the watermark filter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.calendar import partition_start, with_partition_columns
from kerbside.functions.parsing import (
    cents_to_amount,
    fill_payment_method,
    flag_to_boolean,
    integer_cents_to_amount,
    numeric_flag_to_boolean,
    parse_integer,
    parse_timestamp,
)
from kerbside.schema import AMOUNT, CLEANED, LAKE_COLUMNS, PARTS

#: Dimension tables with at most this many rows are broadcast to the join.
DIMENSION_BROADCAST_MAX_ROWS = 200_000
#: And with at most this many bytes: descriptions can be long.
DIMENSION_BROADCAST_MAX_BYTES = 64 << 20


def sized_broadcast(
    df: DataFrame, max_rows: int = DIMENSION_BROADCAST_MAX_ROWS, max_bytes: int = DIMENSION_BROADCAST_MAX_BYTES
) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check reads at most ``max_rows + 1`` rows. Larger sides are left to
    Spark's own join selection (a shuffled join).
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    width = sum(texts, F.lit(8 * len(df.columns)).cast("long"))
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if size.rows <= max_rows and size.bytes <= max_bytes else df


def star_join(
    sales: DataFrame,
    trucks: DataFrame,
    methods: DataFrame,
    broadcast_max_rows: int = DIMENSION_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join each sale to its truck and payment method, keeping each key once.

    Inner joins on ``truck_id`` then ``payment_method_id``: sales with a null or
    unknown key drop out. Columns come out keys first, as ``JOIN ... USING``
    orders them. The dimensions are broadcast when their size allows, so the
    fact table is never shuffled.
    """
    joined = sales.join(sized_broadcast(trucks, broadcast_max_rows), "truck_id", "inner")
    return joined.join(sized_broadcast(methods, broadcast_max_rows), "payment_method_id", "inner")


def drop_missing_keys(df: DataFrame, keys: tuple[str, ...] = ("at", "transaction_id")) -> DataFrame:
    """Drop rows lacking any of ``keys``; keys the frame does not have are skipped."""
    present = [k for k in keys if k in df.columns]
    return df.dropna(subset=present) if present else df


def clean_transactions(df: DataFrame) -> DataFrame:
    """Clean joined sales for the lake, column by column, then drop keyless rows.

    * ``total`` in cents becomes an exact ``decimal(18,2)`` amount;
    * ``at`` becomes ``timestamp_ntz`` (text is parsed strictly, row by row);
    * ``has_card_reader`` becomes a boolean, false when null;
    * a null ``payment_method`` becomes ``unknown``;
    * ids given as text become ``bigint``.

    Each rule runs only if its column exists, other columns pass through in
    place, and repeated rows are kept. Rows without ``at`` or
    ``transaction_id`` are dropped last.
    """
    types = dict(df.dtypes)
    changes = {}
    if "total" in types:
        changes["total"] = (
            cents_to_amount("total") if types["total"] == "string"
            else integer_cents_to_amount("total") if types["total"] in ("bigint", "int", "smallint", "tinyint")
            else (F.col("total").cast("decimal(38,2)") / 100).try_cast(AMOUNT)
        )
    if "at" in types:
        changes["at"] = (
            parse_timestamp("at") if types["at"] == "string" else F.col("at").cast("timestamp_ntz")
        )
    if "has_card_reader" in types:
        changes["has_card_reader"] = (
            flag_to_boolean("has_card_reader") if types["has_card_reader"] == "string"
            else F.coalesce(F.col("has_card_reader"), F.lit(False)) if types["has_card_reader"] == "boolean"
            else numeric_flag_to_boolean("has_card_reader")
        )
    if "payment_method" in types:
        changes["payment_method"] = fill_payment_method("payment_method")
    for key in ("transaction_id", "truck_id", "payment_method_id"):
        if types.get(key) == "string":
            changes[key] = parse_integer(key)
    if types.get("fsa_rating") == "string":
        changes["fsa_rating"] = parse_integer("fsa_rating").try_cast("int")
    return drop_missing_keys(df.withColumns(changes))


def to_lake_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned sales in the lake's column order with their partition columns.

    Lake columns the frame lacks (such as an optional description) are stored
    as nulls of their declared type; columns the lake does not hold are left out.
    """
    columns = [
        F.col(f.name).cast(f.dataType).alias(f.name) if f.name in cleaned.columns
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in CLEANED.fields
        if f.name in LAKE_COLUMNS
    ]
    lake = cleaned.select(*columns).select(*LAKE_COLUMNS)
    return with_partition_columns(lake, "at").select(*LAKE_COLUMNS, *PARTS)


def rows_after_watermark(sales: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Sales strictly after the watermark (cut to whole seconds); all rows if it is None.

    The bound is a literal, so Spark pushes it into the Parquet or JDBC scan.
    """
    if watermark is None:
        return sales
    return sales.where(F.col("at") > ntz_literal(watermark.replace(microsecond=0)))


def ntz_literal(moment: dt.datetime):
    """A ``timestamp_ntz`` literal of a naive time, free of any time-zone shift."""
    return F.lit(moment.isoformat(sep=" ")).cast(T.TimestampNTZType())


def lake_watermark(lake: DataFrame) -> dt.datetime | None:
    """Start of the newest partition hour among stored rows, or None if there are none.

    Reads only the four partition columns; values that form no real hour are ignored.
    """
    return lake.agg(F.max(partition_start())).first()[0]
