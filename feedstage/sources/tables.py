"""The feed store as tables: the object store's listing and the raw lines of each file.

A feed delivery is a CSV file in a versioned object store. The store's listing
(``feed_files``) has one row per file version; the lines of each version sit in
a records table per feed, one row per data line, each field as raw text. Both
are read as Parquet, so filters on the listing and column pruning on the
records reach the scan.

Joining lines to the versions they belong to is the only join every job shares.
It is an equi-join on ``file_id``; the listing side is one row per file and is
broadcast by adaptive execution only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` — otherwise it is a sort-merge join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstage.functions.parse import percent_decode

POSITION = "Position"
TRANSACTION = "Transaction"
FEEDS = (POSITION, TRANSACTION)

RECORDS_TABLE = {POSITION: "position_records", TRANSACTION: "transaction_records"}
LINE_KEY = ("file_id", "line_number")
LISTING_COLUMNS = ("file_id", "feed", "path", "version_id", "modification_time", "length", "header", "superseded_time")


@dataclass(frozen=True)
class FeedStore:
    """Location of the feed store's tables: one Parquet table per name under ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def listing(self) -> DataFrame:
        return self.table("feed_files")

    def records(self, feed: str) -> DataFrame:
        return self.table(RECORDS_TABLE[feed])

    def ledger(self) -> DataFrame:
        return self.table("load_ledger")

    def target_columns(self) -> DataFrame:
        return self.table("target_columns")

    def feed_mappings(self) -> DataFrame:
        return self.table("feed_mappings")


def feed_versions(listing: DataFrame, feed: str) -> DataFrame:
    """Every version of one feed, current or not."""
    return listing.where(F.col("feed") == F.lit(feed))


def current_versions(listing: DataFrame, feed: str | None = None) -> DataFrame:
    """Versions still current at their path (not superseded, not deleted)."""
    cur = listing.where(F.col("superseded_time").isNull())
    return cur if feed is None else cur.where(F.col("feed") == F.lit(feed))


def record_columns(records: DataFrame) -> list[str]:
    """The raw field columns of a records table, without the line key."""
    return [c for c in records.columns if c not in LINE_KEY]


def lines_of(
    records: DataFrame,
    versions: DataFrame,
    version_columns: tuple[str, ...] = ("path", "modification_time"),
) -> DataFrame:
    """Data lines of the given versions, each tagged with its version's metadata.

    ``sourcefilename`` is the version's percent-decoded path: the lineage column
    that every loaded row carries.
    """
    meta = versions.select("file_id", *[c for c in version_columns if c != "file_id"])
    if "path" in version_columns:
        meta = meta.withColumn("sourcefilename", percent_decode("path"))
    return records.join(meta, "file_id", "inner")
