"""Display texts for report figures: counts, percentages and dollar amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_text(c: Column | str) -> Column:
    """A whole number with comma thousands separators, e.g. ``4,322``."""
    return F.format_number(_col(c).cast("long"), 0)


def dollar_text(c: Column | str) -> Column:
    """``$`` then the amount with separators and two decimals; a negative
    amount shows as ``$-12.00``."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` to two decimals with halves rounded to even, then ``%``.

    Computed with exact integer arithmetic on the counts, so the rounding never
    depends on how a double happens to represent the share.
    """
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    scaled = part * 10000
    remainder = scaled % whole
    quotient = F.round((scaled - remainder) / whole).cast("long")
    twice = remainder * 2
    rounded = (
        F.when(twice > whole, quotient + 1)
        .when((twice == whole) & (quotient % 2 == 1), quotient + 1)
        .otherwise(quotient)
    )
    text = F.format_number((rounded.cast("decimal(38,0)") / 100).cast("decimal(38,2)"), 2)
    return F.when(whole > 0, F.concat(text, F.lit("%")))
