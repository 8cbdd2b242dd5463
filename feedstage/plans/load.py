"""The staging load: one feed's pending file versions into its staging table.

A run, started under a job name with at most one run per feed at a time:

1. freezes the pending list (current versions no committed ledger row records)
   by writing it to the run's folder, so the versions loaded and the versions
   committed are the same set;
2. reads those versions' data lines, each tagged with its source file;
3. cleans and maps them (``operators.clean``), conforms them to the staging
   table's columns and replaces the table's contents with them (emptied even
   when nothing is pending); a column that is NULL in every row is left to the
   table's default, then
4. records the frozen versions in the ledger as committed.

``run_file_load`` is the same run fed straight from delivered CSV files: the
listing comes from the files themselves and the lines are read by header
layout (``sources.csv_files``).

A run that stops before step 4 leaves its versions pending; the next run reads
them all again and replaces whatever the stopped run wrote, so each pending line
lands exactly once. A backfill is the same run over every current version,
ignoring the ledger.

The whole read-clean-conform chain is narrow (no shuffle) apart from the join of
lines to their versions.
"""

from __future__ import annotations

import contextlib
import threading
import time
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstage.operators.clean import FeedSpec, clean
from feedstage.operators.conform import TargetSchema, conform_to_target, null_columns
from feedstage.operators.ledger import LoadLedger
from feedstage.sources.csv_files import file_headers, list_files, read_by_layout
from feedstage.sources.tables import current_versions, lines_of

PENDING_COLUMNS = ("file_id", "feed", "path", "modification_time", "length")


@dataclass
class LoadResult:
    feed: str
    n_files: int
    n_lines: int
    dropped_columns: list[str] = field(default_factory=list)
    committed_rows: int = 0
    run_id: int | None = None


class RunLockedError(RuntimeError):
    pass


@contextlib.contextmanager
def feed_run_lock(spark: SparkSession, lock_root: str, job_name: str, feed: str, lease_seconds: float = 120):
    """Hold the per-feed run lock: a numbered marker file created only if absent.

    A second run of the same feed fails at once while the newest marker is
    fresh. The holder renews its marker as long as it lives and removes it at
    the end; a marker that a killed run left behind is stale after
    ``lease_seconds``, and the next run takes the number after it.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{lock_root.rstrip('/')}/_locks/{feed}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    markers = {int(f.getPath().getName()): f.getModificationTime() for f in fs.listStatus(folder)}
    newest = max(markers, default=0)
    path = jvm.org.apache.hadoop.fs.Path(folder, str(newest + 1))
    fresh = newest and time.time() * 1000 - markers[newest] < lease_seconds * 1000
    if fresh or not fs.createNewFile(path):
        raise RunLockedError(f"another run of feed {feed} holds the lock ({job_name})")
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(lease_seconds / 4):
            fs.setTimes(path, int(time.time() * 1000), -1)

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        ended.set()
        renewal.join()
        fs.delete(path, False)


def freeze(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back: a fixed snapshot with no lineage."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def shape_for_target(lines: DataFrame, spec: FeedSpec, target_schema) -> DataFrame:
    """Clean, map and conform lines to the staging table's columns (before null dropping)."""
    return conform_to_target(clean(lines, spec), target_schema)


def replace_contents(target, batch: DataFrame) -> list[str]:
    """Write ``batch`` as the target's contents, once; returns the columns left to the table's defaults.

    A column that is NULL in every row takes the table's default. Only columns
    that have one need looking at, so most loads read their lines once.
    """
    schema: TargetSchema = target.schema
    defaulted = {c.name.lower() for c in schema.columns if c.default is not None}
    looked_at = [c for c in batch.columns if c.lower() in defaulted]
    empty = null_columns(batch.select(*looked_at)) if looked_at else []
    target.replace(batch.drop(*empty))
    return empty


def run_load(
    spark: SparkSession,
    *,
    job_name: str,
    spec: FeedSpec,
    listing: DataFrame,
    records: DataFrame,
    ledger: LoadLedger,
    target,
    run_folder: str,
    backfill: bool = False,
    run_started: datetime | None = None,
    commit: bool = True,
) -> LoadResult:
    """Run one load of ``spec.feed`` into ``target`` (a staging sink with ``schema`` and ``replace``)."""
    started = run_started or datetime.now(timezone.utc)
    feed = spec.feed
    with feed_run_lock(spark, ledger.root, job_name, feed):
        run_id = ledger.new_run_id()
        versions = current_versions(listing, feed) if backfill else ledger.pending(listing, feed)
        pending = freeze(versions.select(*PENDING_COLUMNS), f"{run_folder}/pending")
        lines = lines_of(records, pending)
        empty = replace_contents(target, shape_for_target(lines, spec, target.schema))
        n_files = pending.count()
        committed = ledger.commit(pending, feed, started, run_id) if commit else 0
    return LoadResult(feed, n_files, target.read().count(), empty, committed, run_id)


def run_file_load(
    spark: SparkSession,
    *,
    job_name: str,
    spec: FeedSpec,
    folder: str,
    ledger: LoadLedger,
    target,
    run_folder: str,
    pattern: str = "*.csv",
    backfill: bool = False,
    run_started: datetime | None = None,
    commit: bool = True,
) -> LoadResult:
    """Run one load of ``spec.feed`` straight from delivered CSV files under ``folder``.

    The object store's listing is taken from the files themselves (path,
    modification time, length); every listed file is a current version. Pending
    files are read by header layout, binding fields by name, each row tagged
    with its file; the rest is the same as ``run_load``.
    """
    started = run_started or datetime.now(timezone.utc)
    feed = spec.feed
    with feed_run_lock(spark, ledger.root, job_name, feed):
        run_id = ledger.new_run_id()
        listed = list_files(spark, folder, pattern).select(
            F.lit(None).cast("bigint").alias("file_id"), F.lit(feed).alias("feed"), "path", "modification_time",
            "length", F.lit(None).cast("timestamp").alias("superseded_time"),
        )
        versions = listed if backfill else ledger.pending(listed, feed)
        pending = freeze(versions.select(*PENDING_COLUMNS), f"{run_folder}/pending")
        paths = [r.path for r in pending.select("path").collect()]
        files = file_headers(spark, paths) if paths else spark.createDataFrame([], "path string, header string")
        lines = read_by_layout(spark, files)
        empty = replace_contents(target, shape_for_target(lines, spec, target.schema))
        n_files = len(paths)
        committed = ledger.commit(pending, feed, started, run_id) if commit else 0
    return LoadResult(feed, n_files, target.read().count(), empty, committed, run_id)
