"""Share lots against a queue, values as known over time, month-end statements and load coverage, on rows written by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from feedstage.operators import ledger, lots, positions

TRADES = "file_id long, line_number int, modification_time int, provideraccountid string, proprietaryid string, cusip string, trantype string, cancelcode string, tradedate date, shares decimal(38,8)"


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n % 300)


def _queue(rows: list[tuple]) -> list[tuple]:
    """First in, first out, one line at a time."""
    held, out = {}, []
    for file, line, _, account, _, cusip, _, _, day, shares in sorted(rows, key=lambda r: (r[8], r[0], r[1])):
        queue = held.setdefault((account, cusip), [])
        if shares > 0:
            queue.append([file, line, day, shares])
        while shares < 0:
            if not queue:
                out.append((account, cusip, file, line, day, None, None, None, -shares))
                break
            part = min(queue[0][3], -shares)
            out.append((account, cusip, file, line, day, *queue[0][:3], part))
            shares += part
            queue[0][3] -= part
            if not queue[0][3]:
                queue.pop(0)
    return out


def test_share_lots_match_a_queue(spark):
    rng = random.Random(1)
    rows = [
        (rng.randint(1, 9), n, 1, rng.choice("AB"), f"T{n}", rng.choice(["X", "Y", "Z"]), rng.choice(["BUY", "SELL"]), None, _day(rng.randint(0, 20)), Decimal(rng.choice([-30, -7, -0.5, 1, 10, 12.25])))
        for n in range(400)
    ]
    rows += [(1, n, 1, "C", f"U{n}", "never sold", "BUY", None, _day(n), Decimal(n)) for n in (500, 501)]
    found = lots.match_share_lots(spark.createDataFrame(rows, TRADES)).collect()
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(map(tuple, found), key=key) == sorted(_queue(rows), key=key)


def test_share_lots_use_each_transaction_as_last_delivered(spark):
    rows = [
        (1, 2, 10, "A ", "T1", " x", "buy ", None, _day(0), Decimal(5)),
        (2, 2, 20, "A", "T1 ", "X", "BUY", " ", _day(0), Decimal(8)),  # delivered again, with other shares
        (3, 2, 30, "A", "T2", "X", "SELL", None, _day(1), Decimal(-6)),
        (3, 3, 30, "A", "T3", "X", "SELL", None, _day(1), Decimal(-9)),
        (3, 4, 30, "A", "T3", "X", "SELL", "C", _day(1), Decimal(-9)),  # cancels T3
        (3, 5, 30, "A", " ", "X", "SELL", None, _day(2), Decimal(-3)),
        (3, 6, 30, "A", None, "X", "DIVIDEND", None, _day(2), Decimal(4)),
        (3, 7, 30, None, "T4", "X", "SELL", None, _day(2), Decimal(-4)),
        (3, 8, 30, "A", "T5", "X", "SELL", None, None, Decimal(-4)),
        (3, 9, 30, "A", "T6", "X", "SELL", None, _day(3), None),
    ]
    found = lots.match_share_lots(spark.createDataFrame(rows, TRADES)).collect()
    assert sorted((r.sold_line_number, r.bought_file_id or 0, int(r.shares)) for r in found) == [(2, 2, 6), (5, 0, 1), (5, 2, 2)]


def test_value_as_known_joins_equal_periods(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    schema = "provideraccountid string, asof date, basecurrency string, marketvalue decimal(38,8), modification_time timestamp, superseded_time timestamp"
    rows = [
        ("1 ", _day(0), "usd", Decimal(5), at(1), at(4)),
        ("1", _day(0), "USD", Decimal(5), at(4), None),  # a rewrite with the same value
        ("1", _day(0), "USD", None, at(6), at(8)),
        ("1", _day(0), "USD", None, at(9), at(9)),  # never in force
        ("2", _day(0), None, None, at(2), at(3)),
        ("2", _day(0), " ", Decimal(1), at(5), None),
        (None, _day(0), "USD", Decimal(1), at(1), None), ("3", None, "USD", Decimal(1), at(1), None),
    ]
    found = positions.market_value_as_known(spark.createDataFrame(rows, schema)).collect()
    value = lambda v: v if v is None else int(v)
    assert sorted((r.provideraccountid, r.known_from.day, r.known_to and r.known_to.day, value(r.marketvalue), r.n_lines) for r in found) == [
        ("1", 1, 6, 5, 1), ("1", 6, 8, 5, 2), ("1", 8, None, 5, 1), ("2", 2, 3, None, 1), ("2", 5, None, 1, 1),
    ]


def test_statements_take_each_accounts_last_report(spark):
    schema = "provideraccountid string, asof date, basecurrency string, assetclass string, marketvalue decimal(38,8)"
    jan, feb, mar = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
    rows = [
        ("1", dt.date(2023, 5, 2), "USD", "Bond", Decimal(1)), ("1", feb, "USD", "bond ", Decimal(2)), ("1", feb, "USD", "BOND", Decimal(3)),
        ("2", jan, "USD", "BOND", None), ("3", mar, "EUR", None, Decimal(9)), ("3", dt.date(2024, 4, 1), "EUR", None, Decimal(99)),
    ]
    groups = spark.createDataFrame([("1", "1"), ("2", "1")], "provideraccountid string, group_id string")
    found = positions.month_end_statements(spark.createDataFrame(rows, schema), groups, "2024-01-15", "2024-03-01").collect()
    assert sorted((r.month_end, r.group_id, r.assetclass or "", int(r.marketvalue), r.n_accounts, r.oldest_asof) for r in found) == [
        (jan, "1", "BOND", 1, 2, dt.date(2023, 5, 2)), (feb, "1", "BOND", 5, 2, jan), (mar, "1", "BOND", 5, 2, jan), (mar, "3", "", 9, 1, mar),
    ]


def test_sums_beyond_38_digits_are_null_and_fail_nothing(spark):
    lines = spark.createDataFrame([("1", "USD", "9" * 30), ("1", "USD", "9" * 30), ("2", "USD", "7")], "provideraccountid string, basecurrency string, v string")
    lines = lines.select("*", F.lit(_day(0)).alias("asof"), F.col("v").cast("decimal(38,8)").alias("marketvalue"))
    found = positions.account_market_value_by_day(lines).collect()
    assert sorted((r.provideraccountid, r.marketvalue) for r in found) == [("1", None), ("2", Decimal(7))]


def test_coverage_tells_what_became_of_each_version(spark):
    listing = spark.createDataFrame(
        [(1, "P", "a b", 1, 9, None), (2, "P", "c", 1, 9, None), (3, "P", "d", 1, 9, 5), (4, "P", "e", 1, 9, 5), (5, "Q", "c", 1, 9, None)],
        "file_id long, feed string, path string, modification_time int, length long, superseded_time int",
    )
    rows = [(1, "P", "a%20b", 1, 9, "committed"), (2, "P", "a b", 1, 9, "committed"), (2, "P", "a b", 1, 9, "committed"), (3, "P", "c", 1, 9, "failed"), (3, "P", "d", 1, 9, "committed"), (3, "P", "gone", 1, 9, "committed")]
    runs = spark.createDataFrame(rows, "run_id long, feed string, path string, modification_time int, length long, status string")
    found = ledger.load_coverage(listing, runs).collect()
    assert sorted((r.file_id or 0, r.path, r.n_loads, r.status) for r in found) == [
        (0, "gone", 1, "unknown"), (1, "a b", 2, "loaded"), (2, "c", 0, "pending"), (3, "d", 1, "stale"), (4, "e", 0, "missed"), (5, "c", 0, "pending"),
    ]
