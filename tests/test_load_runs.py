"""Incremental load runs: arrivals, rewrites, empty runs, failures and retries.

The arrivals are made up for the test: the sf0.001 store's current Position
versions are split into four groups (A to D, in file_id order) that "land" one
run at a time, and a rewrite of A is made by giving its listing row a later
modification time.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedstage.operators.clean import spec_from_mappings
from feedstage.operators.conform import target_schema
from feedstage.operators.ledger import LoadLedger
from feedstage.plans.load import RunLockedError, feed_run_lock, run_load
from feedstage.sinks.staging import CatalogStagingTable
from feedstage.sources.tables import FeedStore, current_versions


class FailingTable(CatalogStagingTable):
    def replace(self, df):
        raise OSError("write failed")


@pytest.fixture(scope="module")
def setup(spark, data_dir, tmp_path_factory):
    store = FeedStore(spark, f"{data_dir}/sf0.001")
    listing = current_versions(store.listing(), "Position")
    ids = [r.file_id for r in listing.select("file_id").orderBy("file_id").collect()]
    assert len(ids) >= 4
    q = len(ids) // 4
    groups = {"A": ids[:q], "B": ids[q:2 * q], "C": ids[2 * q:3 * q], "D": ids[3 * q:]}
    folder = tmp_path_factory.mktemp("runs")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS runs LOCATION '{folder}/db'")
    schema = target_schema(store.target_columns(), "stagposition")
    table = CatalogStagingTable(spark, "runs.stagposition", schema, str(folder / "table")).create()
    ledger = LoadLedger(spark, str(folder / "ledger"))
    return store, listing, groups, table, ledger, folder


def _arrived(listing, groups, names, rewritten=None):
    ids = [i for n in names for i in groups[n]]
    out = listing.where(F.col("file_id").isin(ids))
    if rewritten:
        later = F.col("modification_time") + F.expr("INTERVAL 1 DAY")
        out = out.withColumn("modification_time", F.when(F.col("file_id").isin(groups[rewritten]), later)
                             .otherwise(F.col("modification_time")))
    return out


def _lines(store, groups, names):
    ids = [i for n in names for i in groups[n]]
    return store.records("Position").where(F.col("file_id").isin(ids)).count()


def _ledger_ids(ledger, listing):
    rows = ledger.rows().join(listing.select("path", "file_id"), "path").select("file_id", "modification_time").collect()
    return sorted(r.file_id for r in rows)


def test_run_sequence(spark, setup):
    store, listing, g, table, ledger, folder = setup
    spec = spec_from_mappings(store.feed_mappings(), "Position")
    recs = store.records("Position")

    def run(arrived, target=table, commit=True, n=[0]):
        n[0] += 1
        return run_load(spark, job_name="test", spec=spec, listing=arrived, records=recs, ledger=ledger,
                        target=target, run_folder=str(folder / f"run{n[0]}"), commit=commit)

    # 1: A and B arrive.
    run(_arrived(listing, g, "AB"))
    assert table.read().count() == _lines(store, g, "AB")
    assert _ledger_ids(ledger, listing) == sorted(g["A"] + g["B"])
    # 2: C arrives; staging holds only the new delta.
    run(_arrived(listing, g, "ABC"))
    assert table.read().count() == _lines(store, g, "C")
    # 3: nothing new; staging is emptied and the ledger is unchanged.
    before = ledger.rows().count()
    res = run(_arrived(listing, g, "ABC"))
    assert res.n_lines == 0 and table.read().count() == 0 and ledger.rows().count() == before
    assert table.read().columns == table.schema.names
    # 4: A is rewritten in place (new modification time): it is pending again.
    rew = _arrived(listing, g, "ABC", rewritten="A")
    run(rew)
    assert table.read().count() == _lines(store, g, "A")
    # 5: D arrives and the write fails: staging and ledger keep their state.
    failing = FailingTable(spark, table.name, table.schema, table.data_root)
    with_d = _arrived(listing, g, "ABCD", rewritten="A")
    before = ledger.rows().count()
    with pytest.raises(OSError):
        run(with_d, target=failing)
    assert table.read().count() == _lines(store, g, "A") and ledger.rows().count() == before
    # 6: the write succeeds but the ledger commit does not happen.
    run(with_d, commit=False)
    assert table.read().count() == _lines(store, g, "D") and ledger.rows().count() == before
    # 7: the retry lands D exactly once and commits it.
    run(with_d)
    assert table.read().count() == _lines(store, g, "D")
    assert ledger.rows().count() == before + len(g["D"])
    dupes = table.read().groupBy("sourcefilename", "proprietaryid", "asof", "cusip", "shares").count().where("count > 1")
    raw_dupes = (recs.where(F.col("file_id").isin(g["D"]))
                 .groupBy("file_id", "proprietary_id", "asof", "cusip", "shares").count().where("count > 1"))
    assert dupes.count() == raw_dupes.count()


def test_commit_is_idempotent_and_append_only(spark, setup, tmp_path):
    store, listing, g, *_ = setup
    ledger = LoadLedger(spark, str(tmp_path / "ledger"), store.ledger())
    before = ledger.rows().collect()
    pending = ledger.pending(store.listing(), "Position")
    n_pending = pending.count()
    started = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    assert ledger.commit(pending, "Position", started) == n_pending
    assert ledger.commit(pending, "Position", started) == 0
    after = ledger.rows()
    assert after.count() == len(before) + n_pending
    kept = after.join(ledger.base, list(after.columns), "left_semi").count()
    assert kept == len(before)
    new = after.subtract(ledger.base)
    assert new.select("run_id").distinct().count() == (1 if n_pending else 0)
    if n_pending:
        assert new.first().run_id > max(r.run_id for r in before)
    assert ledger.pending(store.listing(), "Position").count() == 0


def test_percent_encoded_ledger_paths_count_as_loaded(spark):
    """Made-up listing and ledger: a path with spaces and brackets recorded percent-encoded, and a failed row."""
    t = dt.datetime(2024, 5, 29, 6, 0)
    listing = spark.createDataFrame([
        (1, "Position", "s3://b/Position/PRV07_POS_20240528_1 resend (2).csv", "v1", t, 10, "h", None),
        (2, "Position", "s3://b/Position/PRV07_POS_20240528_2.csv", "v2", t, 20, "h", None),
        (3, "Position", "s3://b/Position/PRV07_POS_20240528_3 final.csv", "v3", t, 30, "h", None),
        (4, "Position", "s3://b/Position/PRV07_POS_20240528_4.csv", "v4", t, 40, "h", t),
    ], "file_id bigint, feed string, path string, version_id string, modification_time timestamp, length bigint, "
       "header string, superseded_time timestamp")
    ledger = spark.createDataFrame([
        (1, "Position", "s3://b/Position/PRV07_POS_20240528_1%20resend%20(2).csv", t, 10, t, "committed"),
        (1, "Position", "s3://b/Position/PRV07_POS_20240528_2.csv", t, 20, t, "failed"),
        (1, "Position", "s3://b/Position/PRV07_POS_20240528_3%20final.csv", t, 31, t, "committed"),
        (1, "Transaction", "s3://b/Position/PRV07_POS_20240528_3 final.csv", t, 30, t, "committed"),
    ], "run_id bigint, feed string, path string, modification_time timestamp, length bigint, "
       "run_started timestamp, status string")
    pending = LoadLedger(spark, "/nonexistent", ledger).pending(listing, "Position")
    assert sorted(r.file_id for r in pending.collect()) == [2, 3]


def test_one_run_per_feed(spark, tmp_path):
    with feed_run_lock(spark, str(tmp_path), "job-a", "Position"):
        with pytest.raises(RunLockedError):
            with feed_run_lock(spark, str(tmp_path), "job-b", "Position"):
                pass
        with feed_run_lock(spark, str(tmp_path), "job-c", "Transaction"):
            pass
    with feed_run_lock(spark, str(tmp_path), "job-d", "Position"):
        pass
