"""Hand-computed cases for the parsing, measure and text-format expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from staylens.functions import formatting, measures, parsing


def _one_column(spark, values, sql_type, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {sql_type}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_text_matches_the_report_mask(spark):
    cases = {
        "0": "$.00",
        "0.5": "$.50",
        "2.345": "$2.35",
        "-12.5": "$-12.50",
        "-0.5": "$-.50",
        "999.995": "$1,000.00",
        "1234.5": "$1,234.50",
        "999999.994": "$999,999.99",
        "999999.995": "$###,###.##",
        "1000000": "$###,###.##",
    }
    got = _one_column(spark, list(cases) + [None], "string", lambda c: formatting.money_text(c.cast("decimal(20,6)")))
    assert got == list(cases.values()) + [None]


def test_percent_text_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(0, 3), (1, 11), (1, 1), (1, 32), (2, 3), (1, 0), (None, 4)], "p long, n long")
    got = [r[0] for r in df.select(formatting.percent_text(F.col("p"), F.col("n"))).collect()]
    assert got == ["0.00%", "9.09%", "100.00%", "3.13%", "66.67%", None, None]


def test_dates_parse_in_both_spellings_and_junk_is_null(spark):
    values = ["2021-03-11", "11/03/2021", "1/3/2021", " 2021-03-11 ", "unknown", "", None, "2021-02-30", "2021-3-1"]
    got = _one_column(spark, values, "string", parsing.parse_date)
    assert got == [
        dt.date(2021, 3, 11),
        dt.date(2021, 3, 11),
        dt.date(2021, 3, 1),
        dt.date(2021, 3, 11),
        None,
        None,
        None,
        None,
        None,
    ]


def test_flags_parse_in_any_case(spark):
    got = _one_column(spark, ["t", "TRUE", " f", "False", "yes", None], "string", parsing.parse_bool)
    assert got == [True, True, False, False, None, None]


def test_integers_accept_zero_fractions_only(spark):
    got = _one_column(spark, ["4", "4.0", " 12 ", "4.5", "NaN", "", None, "99999999999"], "string",
                      lambda c: parsing.parse_integer(c, "int"))
    assert got == [4, 4, 12, None, None, None, None, None]


def test_decimals_reject_nan(spark):
    got = _one_column(spark, ["10.5", "NaN", " 7 ", "abc"], "string", lambda c: parsing.parse_decimal(c, 12, 2))
    assert got == [Decimal("10.50"), None, Decimal("7.00"), None]


def test_area_code_strips_the_prefix(spark):
    got = _one_column(spark, ["LGA10050", "10050", "LGAx", None], "string", parsing.area_code)
    assert got == [10050, None, None, None]


def test_ratio_rounds_half_up_without_double_rounding(spark):
    # 0.005 exactly rounds up; 1 cent over 3 rounds down. 50000.00 / 10000001
    # is 0.49999995 cents: dividing to six places first gives 0.005000 and
    # would round up; the exact rule rounds down. 50000.01 / 10000001 is just
    # over half a cent and rounds up.
    rows = [
        (Decimal("0.01"), 2),
        (Decimal("0.01"), 3),
        (Decimal("-0.01"), 2),
        (Decimal("50000.00"), 10000001),
        (Decimal("50000.01"), 10000001),
        (Decimal("10.00"), 0),
        (None, 3),
    ]
    df = spark.createDataFrame(rows, "r decimal(38,2), n long")
    got = [r[0] for r in df.select(measures.per_active_listing(F.col("r"), F.col("n"))).collect()]
    assert got == [
        Decimal("0.01"),
        Decimal("0.00"),
        Decimal("-0.01"),
        Decimal("0.00"),
        Decimal("0.01"),
        None,
        None,
    ]
