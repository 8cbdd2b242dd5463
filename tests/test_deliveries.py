"""Repeated lines and redelivered files, on made-up versions with rows written by hand."""

from __future__ import annotations

from feedstage.operators import reference_data

LISTING = "feed string, file_id long, path string, modification_time int"
RECORDS = "file_id long, line_number int, cusip string, ticker string"


def _listing(spark, ids):
    return spark.createDataFrame([("Position", i, f"f{i}", i) for i in ids], LISTING)


def test_security_master_breaks_ties_to_the_smallest_value(spark):
    rows = [("c1", "i2", "t", "n"), ("c1", "i1", "t", None), ("c1 ", "i2", None, "m"), ("c1", "i1", " ", None), (None, "i1", "t", "n"), ("c2", None, None, None)]
    found = reference_data.derive_security_master(spark.createDataFrame(rows, "cusip string, isin string, ticker string, securityname string"))
    assert sorted(tuple(r) for r in found.collect()) == [("C1", "I1", "t", "m", 4), ("C2", None, None, None, 1)]


def test_account_directory_adds_up_both_feeds(spark):
    schema = "provideraccountid string, providerid int, consolidationid string, asof string"
    positions = spark.createDataFrame([("1", 10, "B", "2024-01-02"), ("1", 9, "A", "2024-01-03"), (None, 1, "A", "2024-01-01")], schema)
    transactions = spark.createDataFrame([("1", None, "A", "2024-01-05"), ("2", None, " ", None)], schema)
    found = reference_data.derive_account_directory(positions, transactions).collect()
    assert sorted(tuple(r) for r in found) == [("1", 9, ["A", "B"], "2024-01-02", "2024-01-05", 2, 1), ("2", None, [], None, None, 0, 1)]
