"""The Spark parsers agree with small pure-Python statements of the same rules on random dirty text.

The strings are made up by hypothesis: numbers with grouping commas, signs, exponents,
spaces, currency signs and brackets; dates with one- or two-digit parts, impossible
days and months, trailing text and noise.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from feedstage.functions.parse import parse_amount, parse_date, parse_int, parse_timestamp

DECIMAL_SHAPE = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
DATE_SHAPE = re.compile(r" *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[^0-9]|$)", re.S)
MINUTE_SHAPE = re.compile(r" *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9]|$)", re.S)
INT_SHAPE = re.compile(r" *([+-]?[0-9]+)([.][0-9]*)? *")


def ref_amount(s):
    if s is None:
        return None
    t = s.strip(" ").replace(",", "")
    if not DECIMAL_SHAPE.fullmatch(t):
        return None
    ctx = decimal.Context(prec=200, Emax=10**6, Emin=-10**6, rounding=decimal.ROUND_HALF_UP)
    d = decimal.Decimal(t)
    if abs(d) >= decimal.Decimal(10) ** 31:
        return None
    q = ctx.quantize(d, decimal.Decimal("1e-8"))
    return None if abs(q) >= decimal.Decimal(10) ** 30 else q


def ref_date(s):
    m = DATE_SHAPE.match(s) if s is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def ref_timestamp(s):
    m = MINUTE_SHAPE.match(s) if s is not None else None
    if not m:
        return None
    try:
        return dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)), int(m.group(4)), int(m.group(5)))
    except ValueError:
        return None


def ref_int(s):
    m = INT_SHAPE.fullmatch(s) if s is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


digits = st.text("0123456789", min_size=1, max_size=12)
grouped = st.lists(st.text("0123456789", min_size=1, max_size=3), min_size=1, max_size=5).map(",".join)
number = st.builds(
    lambda sign, whole, frac, exp, pad_l, pad_r, wrap: wrap.format(f"{pad_l}{sign}{whole}{frac}{exp}{pad_r}"),
    st.sampled_from(["", "-", "+"]), st.one_of(digits, grouped, st.just("")),
    st.one_of(st.just(""), st.text("0123456789", max_size=10).map(lambda x: "." + x)),
    st.one_of(st.just(""), st.builds(lambda e, s, d: f"{e}{s}{d}", st.sampled_from("eE"), st.sampled_from(["", "+", "-"]),
                                     st.text("0123456789", min_size=1, max_size=3))),
    st.sampled_from(["", " ", "  "]), st.sampled_from(["", " ", "\t"]), st.sampled_from(["{}", "{}", "({})", "${}", "{}%"]),
)
noise = st.text(" 0123456789.,-+eE$()/:xN/A", max_size=16)
amount_text = st.one_of(number, noise, st.none())

part = st.integers(0, 39).map(str) | st.integers(0, 9).map(lambda d: f"0{d}")
date_core = st.builds(lambda m, d, y: f"{m}/{d}/{y}", part, part, st.integers(1000, 2999).map(str) | st.just("21"))
date_text = st.one_of(
    st.builds(lambda lead, core, tail: f"{lead}{core}{tail}", st.sampled_from(["", " ", "  ", "x"]), date_core,
              st.sampled_from(["", " 00:00", " 10:15", "1", "T", " PM", "\n2"])),
    st.text(" 0123456789/-:", max_size=14), st.none(),
)
minute_text = st.one_of(
    st.builds(lambda core, h, m, tail: f"{core} {h}:{m}{tail}", date_core, st.integers(0, 30).map(str),
              st.integers(0, 70).map(lambda v: f"{v:02d}") | st.integers(0, 9).map(str),
              st.sampled_from(["", ":59", " AM", " PM", "5", ":00.000"])),
    date_text,
)
int_text = st.one_of(number, noise, st.none())


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.o for r in df.select("i", fn("v").alias("o")).collect()}
    return [got[i] for i in range(len(values))]


@settings(max_examples=8, deadline=None)
@given(st.lists(amount_text, min_size=50, max_size=150))
def test_amounts_match_reference(spark, values):
    got = _run(spark, values, parse_amount)
    bad = [(v, g, ref_amount(v)) for v, g in zip(values, got) if g != ref_amount(v)]
    assert not bad, bad[:5]


@settings(max_examples=8, deadline=None)
@given(st.lists(date_text, min_size=50, max_size=150))
def test_dates_match_reference(spark, values):
    got = _run(spark, values, parse_date)
    bad = [(v, g, ref_date(v)) for v, g in zip(values, got) if g != ref_date(v)]
    assert not bad, bad[:5]


@settings(max_examples=8, deadline=None)
@given(st.lists(minute_text, min_size=50, max_size=150))
def test_timestamps_match_reference(spark, values):
    got = _run(spark, values, parse_timestamp)
    bad = [(v, g, ref_timestamp(v)) for v, g in zip(values, got) if g != ref_timestamp(v)]
    assert not bad, bad[:5]


@settings(max_examples=8, deadline=None)
@given(st.lists(int_text, min_size=50, max_size=150))
def test_integers_match_reference(spark, values):
    got = _run(spark, values, parse_int)
    bad = [(v, g, ref_int(v)) for v, g in zip(values, got) if g != ref_int(v)]
    assert not bad, bad[:5]
