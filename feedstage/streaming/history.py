"""Listing-driven streams: each file version is taken once, when it lands.

The stream's source is the store's listing (``feed_files``) read as a stream of
Parquet files. Each micro-batch opens the records table anew, so that lines
which landed since the stream started are found, and joins it with the batch's
versions. The batch's range of file ids is pushed into the scan, so row groups
of older files are skipped. Lines are cleaned as in the loads and written out.
Progress lives in the checkpoint folder, so a stopped stream restarts where it
stopped:

* ``start_history_stream`` appends each batch's cleaned lines to the history
  table as one folder per batch id; a batch replayed after a stop rewrites its
  own folder, so every batch lands exactly once;
* ``start_latest_positions_stream`` merges each batch into a keyed table of
  latest positions. Each batch writes a new version of the table derived from
  the previous committed version, so replaying a batch after a stop rewrites
  the same version and cannot apply it twice;
* ``start_delivery_counts_stream`` keeps running counts per feed and landing day
  in the stream's state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstage.operators.clean import FeedSpec, clean
from feedstage.operators.positions import exact_sum, keyed
from feedstage.session import compiled
from feedstage.sources.tables import lines_of


LISTING_FILES = "feed_files*.parquet"


def listing_stream(spark: SparkSession, listing_path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The listing as a stream: listing files landing in folder ``listing_path`` are picked up oldest first.

    Only what is named like ``feed_files*.parquet`` is read, single files or
    folders of part files, so the listing can share its folder with other tables.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{listing_path.rstrip('/')}/{LISTING_FILES}")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def batch_lines(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines of one micro-batch's versions; their range of file ids limits the scan."""
    first, last = versions.agg(F.min("file_id"), F.max("file_id")).first()
    return lines_of(records.where(F.col("file_id").between(first, last)), versions)


def history_rows(versions: DataFrame, records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cleaned lines of the given versions, keyed by file_id and line_number."""
    lines = batch_lines(records, versions.where(F.col("feed") == F.lit(spec.feed)))
    return clean(lines, spec, keep=("file_id", "line_number"))


def start_history_stream(
    spark: SparkSession, listing_path: str, listing_schema, records: Callable[[], DataFrame], spec: FeedSpec,
    history_path: str, checkpoint_path: str, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each landed version's cleaned lines to the history table at ``history_path``; ``records`` opens the records table."""
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rows = history_rows(batch, records(), spec)
        with compiled(rows.sparkSession):
            rows.write.mode("overwrite").parquet(f"{history_path}/batch={batch_id:012d}")

    versions = listing_stream(spark, listing_path, listing_schema, max_files_per_trigger)
    writer = versions.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now).start()


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history table: every batch's rows."""
    return spark.read.parquet(history_path).drop("batch")


def latest_position_candidates(versions: DataFrame, records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per account, cusip and version in the batch: asof, summed shares and market value, line count."""
    lines = batch_lines(records, versions.where(F.col("feed") == F.lit(spec.feed)))
    cleaned = clean(lines, spec, keep=("file_id", "modification_time"))
    return (
        keyed(cleaned)
        .where(F.col("asof").isNotNull())
        .groupBy("provideraccountid", "cusip", "asof", "modification_time", "file_id")
        .agg(exact_sum("shares").alias("shares"), exact_sum("marketvalue").alias("marketvalue"),
             F.count(F.lit(1)).alias("n_lines"))
    )


LATEST_COLUMNS = ("provideraccountid", "cusip", "asof", "modification_time", "file_id", "shares", "marketvalue", "n_lines")


def merge_latest(table: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Merge per-version candidates into the keyed table: greater (asof, landing time, file_id) wins."""
    rows = candidates if table is None else table.select(*LATEST_COLUMNS).unionByName(candidates.select(*LATEST_COLUMNS))
    best = rows.groupBy("provideraccountid", "cusip").agg(F.max(F.struct(*LATEST_COLUMNS[2:])).alias("b"))
    return best.select("provideraccountid", "cusip", *[F.col(f"b.{c}").alias(c) for c in LATEST_COLUMNS[2:]])


def start_latest_positions_stream(
    spark: SparkSession, listing_path: str, listing_schema, records: Callable[[], DataFrame], spec: FeedSpec,
    table_root: str, checkpoint_path: str, available_now: bool = True,
) -> StreamingQuery:
    """Merge each landed Position version into the keyed latest-positions table under ``table_root``.

    Version ``n`` of the table is written to ``table_root/v=n`` from version
    ``n-1``; ``latest_table`` finds the newest complete one.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        prev = latest_table(spark, table_root, before=batch_id)
        merged = merge_latest(prev, latest_position_candidates(batch, records(), spec))
        merged.write.mode("overwrite").parquet(f"{table_root}/v={batch_id:012d}")
        _commit_version(spark, table_root, batch_id)

    versions = listing_stream(spark, listing_path, listing_schema)
    writer = versions.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now).start()


def _commit_version(spark: SparkSession, table_root: str, version: int) -> None:
    """Record that version ``version`` of a versioned table is complete (appending to its commit log)."""
    spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(f"{table_root}/_log")


def latest_table(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame | None:
    """Newest committed version of a versioned table (optionally older than ``before``), or None.

    Versions are listed in the table's commit log, which is appended only after
    a version's files are written; a replayed batch rewrites its version and
    logs it again, which changes nothing.
    """
    try:
        log = spark.read.parquet(f"{table_root}/_log")
    except Exception as exc:  # no version committed yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if before is not None:
        log = log.where(F.col("version") < F.lit(before))
    newest = log.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return spark.read.parquet(f"{table_root}/v={newest:012d}")


def delivery_counts(versions: DataFrame) -> DataFrame:
    """Running versions and bytes per feed and landing day (UTC date of the landing time)."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("modification_time")) / F.lit(86400)).cast("int"))
    return versions.groupBy("feed", utc_day.alias("landing_day")).agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("length").cast("bigint").alias("total_bytes")
    )


def start_delivery_counts_stream(
    spark: SparkSession, listing_path: str, listing_schema, table_root: str, checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running counts in the stream's state; each batch writes the full, small result table.

    No watermark: late versions update their landing day's counts and nothing is dropped.
    """
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_root}/v={batch_id:012d}")
        _commit_version(spark, table_root, batch_id)

    counts = delivery_counts(listing_stream(spark, listing_path, listing_schema))
    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now).start()
