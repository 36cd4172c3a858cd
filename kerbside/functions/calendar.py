"""Calendar columns derived from sale times, and partition times read from paths.

Sale times are ``timestamp_ntz`` wall-clock values; none of these functions
shifts them by a time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.schema import PARTS

#: Partition folders as they appear in a lake object path: four-digit year,
#: then one- or two-digit month, day and hour, each in its own folder.
PARTITION_PATH_PATTERN = r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/hour=(\d{1,2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_values(at: Column | str = "at") -> dict[str, Column]:
    """The year, month, day and hour partition values of a sale time."""
    at = _col(at)
    return {
        "year": F.year(at),
        "month": F.month(at),
        "day": F.dayofmonth(at),
        "hour": F.hour(at),
    }


def with_partition_columns(df, at: str = "at"):
    """``df`` with the four partition columns of ``at`` added (or replaced)."""
    return df.withColumns(partition_values(at))


def sale_date(at: Column | str = "at") -> Column:
    """Calendar date of a sale time."""
    return F.to_date(_col(at))


def date_text(at: Column | str = "at") -> Column:
    """Calendar date of a sale time as zero-padded ``YYYY-MM-DD`` text."""
    return F.date_format(_col(at), "yyyy-MM-dd")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def hour_start(at: Column | str = "at") -> Column:
    """A sale time cut down to the start of its hour, still ``timestamp_ntz``.

    Built from the time's own fields, so no session time zone is involved.
    """
    t = _col(at)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def partition_key(
    year: Column | str = "year",
    month: Column | str = "month",
    day: Column | str = "day",
    hour: Column | str = "hour",
) -> Column:
    """The partition as one sortable number ``YYYYMMDDHH``.

    Spark prunes partitions on predicates over this expression because it only
    reads partition columns.
    """
    return (
        _col(year).cast("long") * 1000000
        + _col(month) * 10000
        + _col(day) * 100
        + _col(hour)
    )


def partition_key_of(moment: dt.datetime) -> int:
    """:func:`partition_key` of the partition holding a given time."""
    return moment.year * 1000000 + moment.month * 10000 + moment.day * 100 + moment.hour


def partition_start(
    year: Column | str = "year",
    month: Column | str = "month",
    day: Column | str = "day",
    hour: Column | str = "hour",
) -> Column:
    """The start time of a partition, or null when its values form no real hour."""
    y, mo, d, h = (_col(c) for c in (year, month, day, hour))
    start = F.try_make_timestamp_ntz(y, mo, d, h, F.lit(0), F.lit(0))
    return F.when(y >= 1, start)


def path_partition_hour(path: Column | str = "path") -> Column:
    """Start time of the partition named in an object path.

    Uses the first place in the path where the four partition folders follow
    one another, wherever they sit; zero padding is ignored. Paths without such
    folders, or naming an impossible date or hour (day 30 of February, hour 24,
    year 0000), give null.
    """
    p = _col(path)
    parts = [F.regexp_extract(p, PARTITION_PATH_PATTERN, i + 1) for i in range(4)]
    values = [F.when(v != "", v.try_cast("int")) for v in parts]
    return F.when(p.rlike(PARTITION_PATH_PATTERN), partition_start(*values))


def partition_folder(df_cols=PARTS) -> Column:
    """The relative folder ``year=Y/month=M/day=D/hour=H`` of a partition, unpadded."""
    pieces = []
    for i, name in enumerate(df_cols):
        if i:
            pieces.append(F.lit("/"))
        pieces.append(F.lit(f"{name}="))
        pieces.append(F.col(name).cast("string"))
    return F.concat(*pieces)
