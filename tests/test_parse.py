"""Value parsers: the documented cases, odd inputs and round-trip properties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedstage.functions.parse import (
    file_name_business_date,
    file_name_provider,
    parse_amount,
    parse_date,
    parse_int,
    parse_timestamp,
    percent_decode,
    value_kind,
)

AMOUNT_CASES = [
    ("1,234.50", Decimal("1234.50")),
    ("-1,234.5", Decimal("-1234.5")),
    (" 12 ", Decimal("12")),
    ("1,2,3", Decimal("123")),
    ("1.234,56", Decimal("1.23456")),
    ("1.0E7", Decimal("10000000")),
    ("1.2E+04", Decimal("12000")),
    ("-0.123456785", Decimal("-0.12345679")),
    ("0.123456785", Decimal("0.12345679")),
    ("+.5", Decimal("0.5")),
    ("5.", Decimal("5")),
    ("(1,234.50)", None),
    ("$5", None),
    ("$12", None),
    ("NaN", None),
    ("-", None),
    ("#VALUE!", None),
    ("N/A", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("1_000", None),
    ("1.5d", None),
    ("Infinity", None),
    ("9999999999999999999999999999999", None),
    ("999999999999999999999999999999", Decimal("999999999999999999999999999999")),
    ("0e100", Decimal("0")),
    ("-0.000E+45", Decimal("0")),
    ("1" + "0" * 45 + "e-40", Decimal("100000")),
    ("999999999999999999999999999999.999999999", None),
]

DATE_CASES = [
    ("03/07/2021", dt.date(2021, 3, 7)),
    ("3/7/2021", dt.date(2021, 3, 7)),
    (" 03/07/2021", dt.date(2021, 3, 7)),
    ("03/07/2021 10:15", dt.date(2021, 3, 7)),
    ("03/07/2021 00:00", dt.date(2021, 3, 7)),
    ("02/29/2024", dt.date(2024, 2, 29)),
    ("02/30/2021", None),
    ("02/29/2023", None),
    ("13/01/2021", None),
    ("00/10/2021", None),
    ("2021-03-07", None),
    ("03/07/21", None),
    ("03/07/20211", None),
    ("", None),
    (None, None),
]

TIMESTAMP_CASES = [
    ("03/07/2021 09:05", dt.datetime(2021, 3, 7, 9, 5)),
    ("3/7/2021 9:05", dt.datetime(2021, 3, 7, 9, 5)),
    ("03/07/2021 09:05:59", dt.datetime(2021, 3, 7, 9, 5)),
    ("03/07/2021 09:05 PM", dt.datetime(2021, 3, 7, 9, 5)),
    ("03/07/2021 23:59", dt.datetime(2021, 3, 7, 23, 59)),
    ("03/07/2021 24:00", None),
    ("03/07/2021 10:60", None),
    ("03/07/2021", None),
    ("02/30/2021 10:00", None),
    (None, None),
]

INT_CASES = [
    ("007", 7), (" 42 ", 42), ("4.7", 4), ("7.0", 7), ("-3", -3), ("+5", 5), ("-0.5", 0),
    ("1,000", None), ("2147483648", None), ("2147483647", 2147483647), ("N/A", None), ("x", None),
    ("", None), (" ", None), (None, None),
]

KIND_CASES = [
    ("5", "long"), (" -12 ", "long"), ("007", "long"), ("9.5", "double"), ("1e3", "double"), (".5", "double"),
    ("99999999999999999999", "double"), ("A3", "string"), ("NaN", "string"), ("1,234.50", "string"),
    ("03/07/2021", "string"), ("1e999", "string"), ("", None), ("  ", None), (None, None),
]


def _apply(spark, cases, fn, dtype="string"):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], f"i int, v {dtype}")
    got = {r.i: r.out for r in df.select("i", fn(F.col("v")).alias("out")).collect()}
    return [(c, exp, got[i]) for i, (c, exp) in enumerate(cases)]


@pytest.mark.parametrize("fn,cases", [
    (parse_amount, AMOUNT_CASES),
    (parse_date, DATE_CASES),
    (parse_timestamp, TIMESTAMP_CASES),
    (parse_int, INT_CASES),
    (value_kind, KIND_CASES),
], ids=["amount", "date", "timestamp", "int", "kind"])
def test_value_cases(spark, fn, cases):
    bad = [(c, exp, got) for c, exp, got in _apply(spark, cases, fn) if got != exp]
    assert not bad, bad


def test_amount_type_is_exact_decimal(spark):
    df = spark.createDataFrame([("1,234.50",)], "v string").select(parse_amount("v").alias("a"))
    assert df.schema["a"].dataType.simpleString() == "decimal(38,8)"


def test_parsers_ignore_session_parser_settings(spark):
    """Results do not change with ANSI mode or the legacy datetime parser."""
    cases = [("02/30/2021",), ("3/7/2021",), ("(1)",), ("1,0",)]
    df = spark.createDataFrame(cases, "v string")
    cols = [parse_date("v").alias("d"), parse_amount("v").alias("a"), parse_int("v").alias("i")]
    base = df.select(*cols).collect()
    old = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.legacy.timeParserPolicy")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
        assert df.select(*cols).collect() == base
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_timestamps_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("03/07/2021 09:05",)], "v string")
    utc = df.select(F.unix_micros(parse_timestamp("v")).alias("t")).first().t
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = df.select(F.unix_micros(parse_timestamp("v")).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other == int(dt.datetime(2021, 3, 7, 9, 5, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_file_name_parts_and_paths(spark):
    rows = [
        ("s3://b/Position/2024/05/28/PRV07_POS_20240528_00000167 resend (2).csv", 7, dt.date(2024, 5, 28)),
        ("s3://b/Transaction/2023/10/19/PRV11_TRN_20231019_00000007 final.csv", 11, dt.date(2023, 10, 19)),
        ("s3://b/Position/x/notafeedfile.csv", None, None),
        ("s3://b/Position/PRV01_POS_20230230_1.csv", 1, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "path string")
    got = df.select(file_name_provider("path").alias("p"), file_name_business_date("path").alias("d")).collect()
    assert [(g.p, g.d) for g in got] == [(r[1], r[2]) for r in rows]
    enc = spark.createDataFrame([("a%20b%20(2)+c.csv",), ("plain.csv",), ("bad%zz.csv",)], "p string")
    assert [r.d for r in enc.select(percent_decode("p").alias("d")).collect()] == ["a b (2)+c.csv", "plain.csv", "bad%zz.csv"]


@settings(max_examples=25, deadline=None)
@given(st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"), places=8, allow_nan=False, allow_infinity=False))
def test_grouped_amount_round_trip(spark, value):
    """Formatting with grouping commas then parsing gives the value back."""
    text = f"{value:,.8f}"
    got = spark.createDataFrame([(text,)], "v string").select(parse_amount("v").alias("a")).first().a
    assert got == value


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)), st.booleans(), st.integers(0, 23),
       st.integers(0, 59))
def test_date_and_minute_round_trip(spark, day, padded, hour, minute):
    """Month-first text, padded or not, parses back to the same date and minute."""
    date_text = f"{day.month:02d}/{day.day:02d}/{day.year}" if padded else f"{day.month}/{day.day}/{day.year}"
    ts_text = f"{date_text} {hour}:{minute:02d}"
    row = spark.createDataFrame([(date_text, ts_text)], "d string, t string").select(
        parse_date("d").alias("d"), parse_timestamp("t").alias("t")
    ).first()
    assert row.d == day
    assert row.t == dt.datetime(day.year, day.month, day.day, hour, minute)


@pytest.mark.parametrize("parse", [parse_amount, parse_date, parse_timestamp, parse_int])
def test_parsers_match_a_text_against_its_shape_once(spark, parse):
    plan = spark.createDataFrame([("1",)], "v string").select(parse("v").alias("v"))._jdf.queryExecution().optimizedPlan().toString()
    tests_of_shape = plan.count("regexp_") + plan.count("RLIKE")
    assert tests_of_shape == (2 if parse is parse_amount else 1)  # amounts that can't be cast are looked at again: they may be zero


@pytest.mark.parametrize("text", ["2024-01-05", "12:30", "T12:30", "", " ", "\n", "\u00012024-1-5", "1/2/24", "2024-01-05 10:11"])
def test_texts_in_other_shapes_are_no_dates(spark, text):
    row = spark.createDataFrame([(text,)], "v string").select(parse_date("v").alias("d"), parse_timestamp("v").alias("t")).first()
    assert row.d is None and row.t is None
