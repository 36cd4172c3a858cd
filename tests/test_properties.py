"""Parsing rules checked against plain-Python definitions on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.functions import cents_to_amount, flag_to_boolean, parse_timestamp

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=8)
CENTS_TEXT = st.one_of(
    st.builds(lambda sp, sign, w, f, tail: f"{sp}{sign}{w}{f}{tail}",
              st.sampled_from(["", " ", "  ", "\t"]), st.sampled_from(["", "-", "+"]), DIGITS,
              st.one_of(st.just(""), DIGITS.map(lambda d: "." + d)), st.sampled_from(["", " "])),
    st.sampled_from(["VOID", "NA", "", "1e3", ".5", "5.", "--1", "1,5"]),
)


def reference_amount(text: str):
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    value = (Decimal(t) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("1e16") else None


def spark_values(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in df.select("i", fn(F.col("t")).alias("v")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(CENTS_TEXT, min_size=50, max_size=80))
def test_cents_to_amount_matches_decimal_rounding(spark, texts):
    assert spark_values(spark, texts, cents_to_amount) == [reference_amount(t) for t in texts]


MOMENTS = st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 12, 31))


def written(moment: dt.datetime, sep: str, digits: int) -> str:
    text = moment.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits]
    return text


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(MOMENTS, st.sampled_from([" ", "T"]), st.integers(0, 6)), min_size=40, max_size=60))
def test_parse_timestamp_reads_every_written_form(spark, items):
    texts = [written(m, sep, d) for m, sep, d in items]
    expected = [dt.datetime.fromisoformat(t.replace("T", " ")) for t in texts]
    assert spark_values(spark, texts, parse_timestamp) == expected


FLAG_TEXT = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e6, max_value=1e6).map(repr),
    st.integers(-5, 5).map(str),
    st.sampled_from(["true", "True", "FALSE", "yes", "no", "", "NA", "1.0", "0.0"]),
)


def reference_flag(text: str) -> bool:
    t = text.strip()
    try:
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return int(float(t)) != 0
    except ValueError:
        return False
    return t.lower() == "true"


@settings(max_examples=5, deadline=None)
@given(st.lists(FLAG_TEXT, min_size=40, max_size=60))
def test_flag_to_boolean_truncates_numbers(spark, texts):
    assert spark_values(spark, texts, flag_to_boolean) == [reference_flag(t) for t in texts]
