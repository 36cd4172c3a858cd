"""Column functions that turn extract text and raw source values into typed values.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation; none raises on bad input under ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.schema import AMOUNT

#: Field texts that mean "no value" in extract files: the empty field and
#: the usual missing-value tokens.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "None"]

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def null_tokens_to_null(c: Column | str, tokens: list[str] | None = None) -> Column:
    """The text, or null when it is exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(tokens if tokens is not None else NULL_TOKENS), None).otherwise(c)


def parse_integer(c: Column | str) -> Column:
    """Integer text to ``bigint``; anything else (including ``1.0``) is null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def parse_timestamp(c: Column | str) -> Column:
    """Sale-time text to ``timestamp_ntz``, row by row.

    Accepts ``YYYY-MM-DD HH:MM:SS`` with a space or ``T`` between date and time
    and an optional fraction of one to six digits. Other layouts, and texts
    naming an impossible date or time, give null.
    """
    c = _col(c)
    return F.when(c.rlike(_DATETIME), c.try_cast("timestamp_ntz"))


def cents_to_amount(c: Column | str) -> Column:
    """Cents text to an exact ``decimal(18,2)`` amount in currency units.

    The text is trimmed and must be a decimal number with an optional sign; the
    result is rounded half away from zero to whole cents, exactly, however many
    fraction digits the text has. Other text, and amounts too large for the
    type, give null.
    """
    t = _strip(_col(c))
    sign = F.regexp_extract(t, _DECIMAL, 1)
    whole = F.regexp_extract(t, _DECIMAL, 2)
    fraction = F.regexp_extract(t, _DECIMAL, 3)
    rounds_up = F.substring(fraction, 1, 1) >= F.lit("5")
    cents = F.try_add(whole.try_cast("decimal(38,0)"), F.when(rounds_up, 1).otherwise(0).cast("decimal(38,0)"))
    signed = F.when(sign == "-", -cents).otherwise(cents)
    amount = (signed * F.lit(Decimal("0.01"))).try_cast(AMOUNT)
    return F.when(t.rlike(_DECIMAL), amount)


def flag_to_boolean(c: Column | str) -> Column:
    """Card-reader flag text to a boolean that is never null.

    A number is truncated toward zero and is true when non-zero; ``true`` and
    ``false`` in any letter case are themselves; everything else is false.
    """
    t = _strip(_col(c))
    as_number = F.when(t.rlike(_NUMBER), F.abs(t.try_cast("double")) >= 1)
    as_word = F.when(F.lower(t) == "true", True).when(F.lower(t) == "false", False)
    return F.coalesce(as_number, as_word, F.lit(False))


def integer_cents_to_amount(c: Column | str) -> Column:
    """Integer cents to an exact ``decimal(18,2)`` amount; null stays null."""
    return (_col(c).cast("decimal(38,0)") * F.lit(Decimal("0.01"))).try_cast(AMOUNT)


def is_decimal_text(c: Column | str) -> Column:
    """Whether trimmed text is a decimal number that :func:`cents_to_amount` reads."""
    return _strip(_col(c)).rlike(_DECIMAL)


def is_flag_text(c: Column | str) -> Column:
    """Whether flag text is a number or a boolean word."""
    t = _strip(_col(c))
    return t.rlike(_NUMBER) | F.lower(t).isin("true", "false")


def numeric_flag_to_boolean(c: Column | str) -> Column:
    """A 0/1/null integer flag to a boolean: null is false, non-zero is true."""
    return F.coalesce(_col(c) != 0, F.lit(False))


def fill_payment_method(c: Column | str = "payment_method", label: str = "unknown") -> Column:
    """The payment method's name, or ``label`` when it has none."""
    return F.coalesce(_col(c), F.lit(label))
