"""Declared schemas of the sales star, the landed extract text and the lake.

Every reader in the library passes one of these schemas, so no job ever
depends on type inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Partition columns of the lake, outermost first.
PARTS = ["year", "month", "day", "hour"]

#: Decimal type of amounts in currency units, as stored in the lake.
AMOUNT = T.DecimalType(18, 2)
#: Decimal type of sums of amounts (Spark widens decimal(18,2) sums by ten digits).
REVENUE = T.DecimalType(28, 2)

SOURCE_SALES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("truck_id", T.LongType()),
        T.StructField("payment_method_id", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("at", T.TimestampNTZType()),
    ]
)

TRUCKS = T.StructType(
    [
        T.StructField("truck_id", T.LongType()),
        T.StructField("truck_name", T.StringType()),
        T.StructField("truck_description", T.StringType()),
        T.StructField("has_card_reader", T.IntegerType()),
        T.StructField("fsa_rating", T.IntegerType()),
    ]
)

PAYMENT_METHODS = T.StructType(
    [
        T.StructField("payment_method_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

#: The star join's output: keys first, as a SQL ``JOIN ... USING`` lists them.
JOINED = T.StructType(
    [
        T.StructField("payment_method_id", T.LongType()),
        T.StructField("truck_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("truck_name", T.StringType()),
        T.StructField("truck_description", T.StringType()),
        T.StructField("has_card_reader", T.IntegerType()),
        T.StructField("fsa_rating", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

#: Columns of the star join after cleaning.
CLEANED = T.StructType(
    [
        T.StructField("payment_method_id", T.LongType()),
        T.StructField("truck_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("total", AMOUNT),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("truck_name", T.StringType()),
        T.StructField("truck_description", T.StringType()),
        T.StructField("has_card_reader", T.BooleanType()),
        T.StructField("fsa_rating", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

#: Column order of rows stored in the lake, partition columns last.
LAKE_COLUMNS = [
    "transaction_id",
    "payment_method_id",
    "truck_id",
    "total",
    "at",
    "truck_name",
    "truck_description",
    "has_card_reader",
    "fsa_rating",
    "payment_method",
]

LAKE = T.StructType(
    [CLEANED[name] for name in LAKE_COLUMNS]
    + [T.StructField(p, T.IntegerType()) for p in PARTS]
)

#: Columns of an extract file, in the order the extract writes them.
EXTRACT_COLUMNS = [f.name for f in JOINED.fields]

#: An extract file read as text: every column a string, nothing inferred.
EXTRACT_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS])

#: Landed extract lines with their file, line number and arrival time.
LANDED_TEXT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
    + list(EXTRACT_TEXT.fields)
)

#: Cleaned landed lines: the cleaned star columns plus where each line came from.
CLEANED_LANDED = T.StructType(list(LANDED_TEXT.fields[:3]) + list(CLEANED.fields))

#: A listing of objects under a lake root.
LAKE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

#: Schemas of the tables a table folder may hold, by table name.
TABLES = {
    "truck_transactions": SOURCE_SALES,
    "trucks": TRUCKS,
    "payment_methods": PAYMENT_METHODS,
    "landed_rows": LANDED_TEXT,
    "lake_files": LAKE_FILES,
    "lake_transactions": LAKE,
}
