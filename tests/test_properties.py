"""Spark expressions against plain-Python versions of the same rules, on
generated values (made up by Hypothesis, including junk and edge spellings)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions import formatting, measures, parsing

SETTINGS = settings(max_examples=8, deadline=None)


def _money(x: Decimal | None) -> str | None:
    if x is None:
        return None
    r = x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(r) >= 1000000:
        return "$###,###.##"
    whole = int(abs(r))
    cents = int((abs(r) - whole) * 100)
    return f"${'-' if r < 0 else ''}{'' if whole == 0 else f'{whole:,}'}.{cents:02d}"


def _date(text: str | None) -> dt.date | None:
    # Digits are ASCII only, as in the Spark rule.
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t, re.ASCII):
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
        if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t, re.ASCII):
            d, m, y = t.split("/")
            return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None
    return None


def _integer(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?\d+(\.0+)?", t, re.ASCII):
        return None
    value = int(t.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


money_values = st.decimals(min_value=Decimal("-2000000"), max_value=Decimal("2000000"), places=6, allow_nan=False)
date_texts = st.one_of(
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: f"{d.day}/{d.month:02d}/{d.year}"),
    st.from_regex(r"\s?\d{1,4}[-/]\d{1,2}[-/]\d{1,4}\s?", fullmatch=True),
    st.text(max_size=6),
    st.none(),
)
integer_texts = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.integers(min_value=-999, max_value=999).map(lambda i: f"{i}.0"),
    st.from_regex(r"\s?[+-]?\d{1,3}(\.\d{0,2})?\s?", fullmatch=True),
    st.sampled_from(["NaN", "", " ", "4.", "1e3", "--1"]),
    st.none(),
)


@SETTINGS
@given(st.lists(st.one_of(money_values, st.none()), min_size=50, max_size=200))
def test_money_text_equals_the_python_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(20,6)")
    got = [r[0] for r in df.select(formatting.money_text(F.col("v"))).collect()]
    assert got == [_money(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=50, max_size=200))
def test_percent_text_equals_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "p long, n long")
    got = [r[0] for r in df.select(formatting.percent_text(F.col("p"), F.col("n"))).collect()]
    want = []
    for p, n in pairs:
        if n == 0:
            want.append(None)
            continue
        h = (20000 * p + n) // (2 * n)
        want.append(f"{h // 100}.{h % 100:02d}%")
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.decimals(min_value=Decimal("-10000000"), max_value=Decimal("10000000"), places=2, allow_nan=False),
                          st.integers(0, 10**9)), min_size=50, max_size=200))
def test_ratio_equals_exact_half_up_cents(spark, pairs):
    df = spark.createDataFrame(pairs, "r decimal(38,2), n long")
    got = [r[0] for r in df.select(measures.per_active_listing(F.col("r"), F.col("n"))).collect()]
    want = [
        None if n == 0 else (r / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        for r, n in pairs
    ]
    assert got == want


@SETTINGS
@given(st.lists(date_texts, min_size=50, max_size=200))
def test_dates_parse_as_the_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parsing.parse_date(F.col("t"))).collect()]
    assert got == [_date(t) for t in texts]


@SETTINGS
@given(st.lists(integer_texts, min_size=50, max_size=200))
def test_integers_parse_as_the_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parsing.parse_integer(F.col("t"))).collect()]
    assert got == [_integer(t) for t in texts]
