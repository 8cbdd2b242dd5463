"""Large values, odd text, killed runs and late lines, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedstage.functions.parse import parse_amount, parse_int
from feedstage.operators import positions
from feedstage.operators.clean import cast_identifiers
from feedstage.operators.conform import TargetColumn, TargetSchema
from feedstage.plans import jobs
from feedstage.plans.load import RunLockedError, feed_run_lock, replace_contents
from feedstage.sinks.staging import CatalogStagingTable
from feedstage.streaming import history

HUGE = Decimal("123456789012345678901234567890.12345678")  # 30 digits before the point
HUGE_LESS_1, HUGE_LESS_3 = (Decimal(f"12345678901234567890123456788{d}.12345678") for d in (9, 7))


def test_differences_of_huge_amounts_are_exact(spark):
    schema = "file_id int, line_number int, marketvalue decimal(38,8), costbasis decimal(38,8), gainloss decimal(38,8)"
    lines = spark.createDataFrame([(1, 2, HUGE, Decimal(1), Decimal(2)), (1, 3, HUGE, HUGE, Decimal(0))], schema)
    assert [tuple(r) for r in positions.amount_consistency_breaks(lines).collect()] == [(1, 2, HUGE_LESS_3)]


def test_roll_forward_of_huge_shares(spark):
    day = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    lines = spark.createDataFrame(
        [("A", "C", day[0], Decimal(1), "x/PRV07_POS_20240102_1.csv"), ("A", "c ", day[2], HUGE, "x/PRV08_POS_20240104_1.csv"),
         (" A", "C", day[2], Decimal(0), "x/PRV08_POS_20240104_2.csv"), ("A", None, day[2], Decimal(5), "x/PRV08_POS_20240104_2.csv")],
        "provideraccountid string, cusip string, asof date, shares decimal(38,8), path string")
    trades = spark.createDataFrame([("A", "C", day[1], "buy", HUGE_LESS_1)],
                                   "provideraccountid string, cusip string, tradedate date, trantype string, shares decimal(38,8)")
    checked = positions.position_roll_forward(lines, trades)
    assert [(r.position_change, r.traded, r.is_break) for r in checked.collect()] == [(HUGE_LESS_1, HUGE_LESS_1, False)]
    assert [tuple(r) for r in positions.position_breaks_by_provider(checked, lines).collect()] == [(8, day[2], 1, 0, 0.0)]


def test_line_breaks_and_wide_integers(spark):
    row = spark.range(1).select(
        parse_amount(F.lit("123\n")).alias("a"), parse_int(F.lit("7\n")).alias("b"), parse_int(F.lit("7.0 ")).alias("c")).first()
    assert tuple(row) == (None, None, 7)
    ids = spark.createDataFrame([("3000000000",)], "id string")
    assert cast_identifiers(ids, {"id": "bigint"}).first().id == 3_000_000_000


def test_lock_of_a_killed_run_expires(spark, tmp_path):
    folder = tmp_path / "_locks" / "Position"
    folder.mkdir(parents=True)
    (folder / "1").touch()  # what a killed run leaves behind
    with pytest.raises(RunLockedError):
        with feed_run_lock(spark, str(tmp_path), "next", "Position"):
            pass
    time.sleep(1.5)
    with feed_run_lock(spark, str(tmp_path), "next", "Position", lease_seconds=1):
        time.sleep(2)  # longer than the lease: the holder renews it
        with pytest.raises(RunLockedError):
            with feed_run_lock(spark, str(tmp_path), "other", "Position", lease_seconds=1):
                pass


def test_column_without_values_takes_its_default(spark, tmp_path):
    schema = TargetSchema("t", (TargetColumn("a", "int", True, None), TargetColumn("b", "int", True, "7"), TargetColumn("c", "int", True, "8")))
    table = CatalogStagingTable(spark, "edge_defaults", schema, str(tmp_path)).create()
    assert replace_contents(table, spark.sql("SELECT 1 AS a, CAST(NULL AS INT) AS b, 2 AS c")) == ["b"]
    assert [tuple(r) for r in table.read().collect()] == [(1, 7, 2)]


def test_listing_stored_as_a_folder_is_streamed(spark, data_dir, tmp_path):
    listing = spark.read.parquet(f"{data_dir}/sf0.001/feed_files.parquet")
    listing.repartition(2).write.parquet(str(tmp_path / "feed_files.parquet"))
    history.start_delivery_counts_stream(spark, str(tmp_path), listing.schema, str(tmp_path / "t"), str(tmp_path / "c")).awaitTermination()
    assert history.latest_table(spark, str(tmp_path / "t")).agg(F.sum("n_versions")).first()[0] == listing.count()


def test_scheduled_loads_take_each_version_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    runs = jobs.scheduled_loads(spark, root).collect()
    ledger = spark.read.parquet(f"{root}/load_ledger.parquet")
    assert len(runs) == len({r.run_id for r in runs}) == 6 and min(r.run_id for r in runs) > ledger.agg(F.max("run_id")).first()[0]
    listing, loaded = spark.read.parquet(f"{root}/feed_files.parquet").collect(), set()
    done = {(r.feed, r.path.replace("%20", " "), r.modification_time, r.length) for r in ledger.where("status = 'committed'").collect()}
    for run in sorted(runs, key=lambda r: r.run_time):
        taken = {(v.feed, v.path, v.modification_time, v.length) for v in listing if v.feed == run.feed and v.modification_time <= run.run_time
                 and (v.superseded_time is None or v.superseded_time > run.run_time)} - done - loaded
        assert run.n_files == len(taken)
        loaded |= taken
