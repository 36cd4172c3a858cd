"""Column functions: parsing extract text, calendar values and display texts."""

from kerbside.functions.calendar import (
    PARTITION_PATH_PATTERN,
    date_text,
    hour_start,
    partition_folder,
    partition_key,
    partition_key_of,
    partition_start,
    partition_values,
    path_partition_hour,
    sale_date,
    week_start,
    with_partition_columns,
)
from kerbside.functions.display import count_text, dollar_text, percent_text
from kerbside.functions.parsing import (
    NULL_TOKENS,
    cents_to_amount,
    fill_payment_method,
    flag_to_boolean,
    integer_cents_to_amount,
    is_decimal_text,
    is_flag_text,
    null_tokens_to_null,
    numeric_flag_to_boolean,
    parse_integer,
    parse_timestamp,
)

__all__ = [
    "NULL_TOKENS",
    "PARTITION_PATH_PATTERN",
    "cents_to_amount",
    "count_text",
    "date_text",
    "dollar_text",
    "fill_payment_method",
    "flag_to_boolean",
    "hour_start",
    "integer_cents_to_amount",
    "is_decimal_text",
    "is_flag_text",
    "null_tokens_to_null",
    "numeric_flag_to_boolean",
    "parse_integer",
    "parse_timestamp",
    "partition_folder",
    "partition_key",
    "partition_key_of",
    "partition_start",
    "partition_values",
    "path_partition_hour",
    "percent_text",
    "sale_date",
    "week_start",
    "with_partition_columns",
]
