"""Challenged prices on rows written by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa

from feedstage.operators.prices import _medians, _whole_groups, price_challenges


def test_prices_are_judged_by_other_providers_only(spark):
    day = lambda n: dt.date(2024, 3, 10) + dt.timedelta(n)
    rows = [  # line, provider, cusip, currency, day, price
        (1, 1, "x ", "usd", 0, "100"), (2, 2, "X", "USD", 7, "110"), (3, 3, "X", "USD", -7, "100"), (4, 3, "X", "USD", -7, "100"),
        (5, 4, "X", "USD", 0, "111"), (6, 4, "X", "USD", 0, "500"), (7, 4, "X", "USD", 0, "500"), (8, 5, "X", "USD", 15, "900"),
        (9, 5, "X", "EUR", 0, "900"), (10, 5, None, "USD", 0, "1"), (11, 5, "X", "USD", 0, "0"), (12, 5, "X", "USD", None, "1"),
    ]
    lines = spark.createDataFrame(
        [(n, f"x/PRV{p:02d}_POS_20240310_1.csv", c, b, None if d is None else day(d), Decimal(v)) for n, p, c, b, d, v in rows],
        "line_number int, path string, cusip string, basecurrency string, asof date, price decimal(38,8)",
    )
    found = {r.line_number: (int(r.peer_price), r.n_peers) for r in price_challenges(lines, ("line_number",)).collect()}
    # The fourth provider's own lines don't count among the peers of its lines: those are 100, 100, 100 and 110.
    # Line 1's peers are 100, 100, 110, 111, 500 and 500. The lower middle one is 110, and 100 is within a tenth of it.
    assert found == {5: (100, 4), 6: (100, 4), 7: (100, 4)}


def test_medians_hold_however_sorted_prices_are_cut_into_batches():
    draw = random.Random(5)
    prices = [(c, draw.randrange(14, 46), draw.randrange(1, 5), draw.randrange(1, 40), draw.randrange(1, 4)) for c in "AB" for _ in range(300)]
    sent = sorted((c, span, price, day, p, n, day // 15) for c, day, p, price, n in prices for span in range((day - 7) // 15, (day + 7) // 15 + 1))
    names = ["cusip", "span", "price", "day", "provider", "n", "home"]
    rows = pa.table(dict(zip(names, zip(*sent)))).append_column("basecurrency", pa.array(["USD"] * len(sent)))
    rows = rows.append_column("asof", rows["day"])
    found = {}
    for table in _whole_groups(iter(rows.to_batches(max_chunksize=7))):
        for r in _medians(table, 7, 3).to_pylist():
            key = r["cusip"], r["asof"], r["provider"]
            assert key not in found
            found[key] = r["peer_price"], r["n_peers"]
    expected = {}
    for cusip, day, provider, _, _ in prices:
        peers = sorted(x for c, d, p, x, n in prices for _ in range(n) if c == cusip and abs(d - day) <= 7 and p != provider)
        if len(peers) >= 3:
            expected[cusip, day, provider] = peers[(len(peers) - 1) // 2], len(peers)
    assert found == expected
