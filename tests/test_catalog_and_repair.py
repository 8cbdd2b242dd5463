"""The source catalog over repeated crawls, repaired lines and decimal commas, on rows written by hand."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from feedstage.operators import repair
from feedstage.operators.catalog import SourceCatalog
from feedstage.operators.clean import FeedSpec, FieldMapping
from feedstage.plans import jobs
from feedstage.sources.tables import FeedStore

SPEC = FeedSpec("Position", tuple(FieldMapping(name, "string", name, kind) for name, kind in (("asof", "date"), ("price", "decimal(38,8)"), ("shares", "decimal(38,8)"), ("note", "string"))))


@pytest.fixture
def store(spark, tmp_path) -> FeedStore:
    """Three made-up position files: the second brings a column, the third lacks another and has wider values."""
    files = [(1, "Position", "cusip,price,old", 1), (2, "Position", "cusip,price,old,new", 2), (3, "Position", "cusip,price,new", 3)]
    spark.createDataFrame(files, "file_id long, feed string, header string, day int").write.parquet(f"{tmp_path}/feed_files.parquet")
    lines = [(1, 2, "c1", "5", "7", None), (2, 2, "c2", " 6 ", None, None), (3, 2, "c3", "1.5", None, "x"), (3, 3, "c4", "", None, None)]
    spark.createDataFrame(lines, "file_id long, line_number int, cusip string, price string, old string, new string").write.parquet(f"{tmp_path}/position_records.parquet")
    spark.createDataFrame([], "file_id long, line_number int, cusip string").write.parquet(f"{tmp_path}/transaction_records.parquet")
    return FeedStore(spark, str(tmp_path))


def test_catalog_outlasts_sessions_and_changes_only_with_the_files(spark, store, tmp_path):
    name = f"catalog_{uuid.uuid4().hex[:8]}"
    listing = store.listing()

    def crawl(session, day: int, *files: int) -> dict:
        lasting = SourceCatalog(session, FeedStore(session, store.root), name, f"{tmp_path}/catalog")
        columns = lasting.crawl(listing.where(F.col("file_id").isin(*files)), dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc))
        return {r.column_name: (r.data_type, r.status, r.added_at.day, r.changed_at.day) for r in columns.collect()}

    first = crawl(spark, 1, 1)
    assert first == {"cusip": ("string", "active", 1, 1), "price": ("long", "active", 1, 1), "old": ("long", "active", 1, 1)}
    assert crawl(spark, 2, 1, 2) == first | {"new": (None, "active", 2, 2)}
    changed = crawl(spark, 3, 3)
    assert changed == {"cusip": ("string", "active", 1, 1), "price": ("double", "active", 1, 3), "old": ("long", "deprecated", 1, 3), "new": ("string", "active", 2, 3)}
    later = spark.newSession()
    assert crawl(later, 4, 3) == changed
    table = later.table(f"{name}.source_position")
    assert dict(table.dtypes) == {"file_id": "bigint", "line_number": "int", "cusip": "string", "new": "string", "old": "bigint", "price": "double"}
    assert sorted((r.cusip, r.old, r.price) for r in table.collect()) == [("c1", 7, 5.0), ("c2", None, 6.0), ("c3", None, 1.5), ("c4", None, None)]
    assert later.table(f"{name}.source_transaction").count() == 0


def test_known_notations_are_repaired_and_readable_values_stay(spark):
    rows = [
        ("2024-02-29", "(1,234.50)", "7", "a"), (" 2024-2-29", " ( 5 ) ", "(x)", "b"), ("2024-02-30 00:00", "(-5)", "(1)(2)", None),
        ("02/03/2024", "1.5", None, "(1)"), ("2024-01-051", "()", "1e2", ""), (None, None, "", "2024-01-05"), ("2024-01-05T10", "(1.123456789)", "N/A", ""),
    ]
    found = repair.repair_values(spark.createDataFrame(rows, "asof string, price string, shares string, note string"), SPEC).collect()
    assert [r.asof for r in found] == ["02/29/2024", " 2024-2-29", "02/30/2024", "02/03/2024", "2024-01-051", None, "01/05/2024"]
    assert [r.price for r in found] == ["-1234.50000000", "-5.00000000", "5.00000000", "1.5", "()", None, "-1.12345679"]
    assert [r.shares for r in found] == ["7", "(x)", "(1)(2)", None, "1e2", "", "N/A"]
    assert [r.note for r in found] == [r[3] for r in rows]


def test_files_vote_on_their_decimal_mark(spark):
    rows = [
        (1, "1.234,56", "10,00"), (1, "7.25", "1,2,3"), (2, "1,234.56", "12,00"), (2, "x", None), (3, "1,234", "5"), (4, " 1,2345 ", "1.123"), (4, "-1.000,5", "1,23e1"),
    ]
    lines = spark.createDataFrame(rows, "file_id long, price string, shares string")
    assert sorted(r.file_id for r in repair.decimal_comma_files(lines, SPEC).collect()) == [1, 4]
    restated = repair.restate_decimal_commas(lines, SPEC).where("file_id IN (1, 4)").collect()
    assert [(r.price, r.shares) for r in restated] == [("1234.56", "10.00"), ("725", None), (" 1.2345 ", "1123"), ("-1000.5", "1.23e1")]


def test_replaying_again_adds_no_line(spark, data_dir):
    ws = jobs.Workspace(spark, FeedStore(spark, f"{data_dir}/odd"), "replay_twice", with_ledger=False)
    quarantined = jobs.quarantine_lines(ws, "Position")
    outcome = jobs.replay_quarantine(ws, "Position", quarantined)
    replayed = spark.table(f"{ws.database}.replayed_stagposition")
    n = outcome.where("replayed").count()
    assert replayed.count() == n > 0 and "file_id" not in replayed.columns
    assert replayed.where("datecreated IS NULL").count() == 0
    assert quarantined.read().count() == outcome.where("NOT replayed").count()
    assert jobs.replay_quarantine(ws, "Position", quarantined).where("replayed").count() == 0
    jobs.replay_quarantine(ws, "Position", jobs.quarantine_lines(ws, "Position"))  # the same lines quarantined anew
    assert spark.table(f"{ws.database}.replayed_stagposition").count() == n
