"""Reference data over time, against the reference data of chosen moments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from feedstage.operators.reference_data import derive_security_master, periods_in_force, security_master_history
from feedstage.plans import jobs
from feedstage.sources.tables import FEEDS, FeedStore, feed_versions, lines_of

COLUMNS = ["cusip", "isin", "ticker", "securityname"]


def _day(n: int | None) -> datetime | None:
    return n and datetime(2024, 1, n)


def test_periods_in_force(spark):
    versions = [  # replaced with a gap in the listing's times, current; deleted; replaced at once
        (1, "a", 1, 2), (2, "a", 3, None), (3, "b", 1, 4), (4, "c", 5, 5), (5, "c", 5, None),
    ]
    listing = spark.createDataFrame([(i, "Position", p, _day(a), _day(b)) for i, p, a, b in versions], "file_id long, feed string, path string, modification_time timestamp, superseded_time timestamp")
    rows = {r.file_id: (r.in_force_from, r.in_force_to) for r in periods_in_force(listing).collect()}
    assert rows == {1: (_day(1), _day(3)), 2: (_day(3), None), 3: (_day(1), _day(4)), 5: (_day(5), None)}


def test_history_by_hand(spark):
    lines = [  # made up: a tie goes to the smaller name; all lines vanish for a while; a swap of equal lines changes nothing
        (" x1 ", "i", "T", "B", 1, 4), ("X1", "I", "", "A", 2, 4), ("X1", None, None, None, 6, 7), ("X1", None, None, None, 7, None),
        ("X2", None, "T", "N", 1, 2), ("X2", None, "T", "N", 3, None), (" ", "I", "T", "N", 1, None), (None, "I", "T", "N", 1, None),
    ]
    table = spark.createDataFrame([(*v, _day(a), _day(b)) for *v, a, b in lines], "cusip string, isin string, ticker string, securityname string, in_force_from timestamp, in_force_to timestamp")
    rows = security_master_history(table).select("cusip", "known_from", "known_to", *COLUMNS[1:]).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        ("X1", _day(1), _day(2), "I", "T", "B"), ("X1", _day(2), _day(4), "I", "T", "A"), ("X1", _day(6), None, None, None, None),
        ("X2", _day(1), _day(2), None, "T", "N"), ("X2", _day(3), None, None, "T", "N"),
    ]
    assert security_master_history(table.limit(0)).count() == 0


def test_history_equals_the_master_of_any_moment(spark, data_dir):
    root = f"{data_dir}/odd"
    store = FeedStore(spark, root)
    history = jobs.security_master_history(spark, root).cache()
    now = history.where("known_to IS NULL").select(COLUMNS)
    assert sorted(map(str, now.collect())) == sorted(map(str, jobs.derive_security_master(spark, root).select(COLUMNS).collect()))
    periods = periods_in_force(store.listing())
    for moment in ("2023-06-01", "2024-03-15"):
        def held(start: str, end: str) -> F.Column:
            at = F.lit(moment).cast("timestamp")
            return (F.col(start) <= at) & (F.col(end).isNull() | (F.col(end) > at))

        then = periods.where(held("in_force_from", "in_force_to"))
        parts = [lines_of(store.records(f), feed_versions(then, f), ()).select(COLUMNS) for f in FEEDS]
        expected = derive_security_master(parts[0].unionByName(parts[1])).select(COLUMNS).collect()
        found = history.where(held("known_from", "known_to")).select(COLUMNS).collect()
        assert sorted(map(str, found)) == sorted(map(str, expected)) != []
