"""The load ledger: which file versions each load has taken.

A file version is identified by its percent-decoded path, modification time and
length. A load reads the feed's current versions that no ``committed`` ledger row
matches, and appends one ``committed`` row per version it loaded only after its
write succeeded; a failed or interrupted run leaves its versions pending, so the
next run reads them again. A rewritten path is pending again because its new
version has a new modification time.

The ledger is append-only. ``LoadLedger`` reads an existing ledger table (left
untouched) plus the rows this library appended to its own folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstage.functions.parse import percent_decode
from feedstage.sources.tables import current_versions

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("run_started", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)
COMMITTED = "committed"
FAILED = "failed"
VERSION_KEY = ("decoded_path", "modification_time", "length")


def committed_versions(ledger: DataFrame, feed: str) -> DataFrame:
    """Distinct version keys the ledger records as committed for one feed."""
    return (
        ledger.where((F.col("feed") == F.lit(feed)) & (F.col("status") == F.lit(COMMITTED)))
        .select(percent_decode("path").alias("decoded_path"), "modification_time", "length")
        .distinct()
    )


def pending_versions(listing: DataFrame, ledger: DataFrame, feed: str) -> DataFrame:
    """Current versions of ``feed`` that no committed ledger row records.

    An anti-join on the version key; failed ledger rows do not count as loaded.
    """
    cur = current_versions(listing, feed).withColumn("decoded_path", percent_decode("path"))
    done = committed_versions(ledger, feed)
    return cur.join(done, list(VERSION_KEY), "left_anti").drop("decoded_path")


def load_coverage(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every file version and every version the ledger recorded, with its number of loads and what became of it.

    A current version is ``loaded`` or ``pending``; one that was replaced or
    deleted is ``stale`` when it had been loaded and ``missed`` otherwise. A
    load of a version that the listing lacks is ``unknown``.
    """
    key = ["feed", *VERSION_KEY]
    loads = ledger.where(F.col("status") == COMMITTED).withColumn("decoded_path", percent_decode("path")).groupBy(*key).agg(
        F.countDistinct("run_id").alias("n_loads")
    )
    versions = listing.withColumn("decoded_path", percent_decode("path")).select(*key, "file_id", F.col("superseded_time").isNull().alias("current"))
    is_loaded = F.col("n_loads") > 0
    status = (
        F.when(F.col("file_id").isNull(), "unknown").when(F.col("current"), F.when(is_loaded, "loaded").otherwise("pending"))
        .otherwise(F.when(is_loaded, "stale").otherwise("missed"))
    )
    return versions.join(loads, key, "full").select(
        "file_id", "feed", F.col("decoded_path").alias("path"), "modification_time", "length",
        F.coalesce("n_loads", F.lit(0)).cast("bigint").alias("n_loads"), status.alias("status"),
    )


@dataclass
class LoadLedger:
    """An append-only ledger: an existing ledger table plus rows appended under ``root``."""

    spark: SparkSession
    root: str
    base: DataFrame | None = None

    @property
    def _appended_path(self) -> str:
        return f"{self.root.rstrip('/')}/appended"

    def _appended(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self._appended_path)
        except Exception as exc:  # the folder appears with the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def rows(self) -> DataFrame:
        """Every ledger row: the existing table's, then the appended ones."""
        appended = self._appended()
        if self.base is None:
            return appended
        return self.base.select(*LEDGER_SCHEMA.names).unionByName(appended)

    def pending(self, listing: DataFrame, feed: str) -> DataFrame:
        return pending_versions(listing, self.rows(), feed)

    def new_run_id(self) -> int:
        """A run id above all recorded ones that no other run has taken, even one running now.

        Each id is claimed by creating a file of its name, which only one run can.
        """
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/run_ids")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(folder)
        run_id = (self.rows().agg(F.max("run_id")).first()[0] or 0) + 1
        while not fs.createNewFile(jvm.org.apache.hadoop.fs.Path(folder, str(run_id))):
            run_id += 1
        return run_id

    def commit(self, versions: DataFrame, feed: str, run_started: datetime | None = None, run_id: int | None = None) -> int:
        """Record ``versions`` of ``feed`` as committed under ``run_id``, or a new one.

        Versions already committed are skipped, so committing the same set twice
        adds nothing the second time. Returns the number of rows appended.
        """
        ledger = self.rows()
        new = (
            versions.withColumn("decoded_path", percent_decode("path"))
            .select("path", "decoded_path", "modification_time", "length")
            .dropDuplicates(list(VERSION_KEY))
            .join(committed_versions(ledger, feed), list(VERSION_KEY), "left_anti")
        )
        stats = ledger.agg(F.unix_micros(F.max("run_started")).alias("max_started")).first()
        started = run_started or datetime.now(timezone.utc)
        if started.tzinfo is None:
            started = started.replace(tzinfo=timezone.utc)
        started_us = int(started.timestamp() * 1_000_000)
        if stats.max_started is not None:
            started_us = max(started_us, stats.max_started)
        run_id = run_id or self.new_run_id()
        rows = new.select(
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.lit(feed).alias("feed"),
            F.col("path"),
            F.col("modification_time"),
            F.col("length"),
            F.timestamp_micros(F.lit(started_us)).alias("run_started"),
            F.lit(COMMITTED).alias("status"),
        )
        # Freeze the new rows before appending: the anti-join above reads the
        # folder being appended to.
        frozen = rows.checkpoint(eager=True)
        n = frozen.count()
        if n:
            frozen.write.mode("append").parquet(self._appended_path)
        return n
