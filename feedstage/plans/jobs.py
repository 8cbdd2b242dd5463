"""Runnable jobs over a feed store folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the feed store's tables (``feed_files``, ``position_records``,
``transaction_records``, ``load_ledger``, ``target_columns``,
``feed_mappings``) as Parquet. Jobs that write (loads, merges, streams,
quarantine) keep their tables in a fresh folder under the session's checkpoint
root and return the table they produced, read back.
"""

from __future__ import annotations

import secrets
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstage.functions.parse import blank_to_null, file_name_provider, trim_upper
from feedstage.operators import (
    catalog,
    deliveries,
    graph,
    lots,
    models,
    positions,
    prices,
    profile,
    pseudonyms,
    quality,
    reference_data,
    repair,
    returns,
    sketches,
    transactions,
)
from feedstage.operators.clean import FeedSpec, clean, clean_field, lost_fields, spec_from_mappings
from feedstage.operators.conform import (
    TargetColumn,
    TargetSchema,
    null_columns,
    split_mixed_types,
    table_schema,
    target_schema,
)
from feedstage.operators.ledger import LoadLedger, load_coverage, pending_versions
from feedstage.plans.load import LoadResult, run_load
from feedstage.session import run_folder
from feedstage.sinks.keyed import KeyedTable
from feedstage.sinks.staging import CatalogStagingTable, LineTable
from feedstage.sources.tables import (
    FEEDS,
    POSITION,
    TRANSACTION,
    FeedStore,
    current_versions,
    feed_versions,
    lines_of,
)
from feedstage.streaming import history as streams
from feedstage.streaming import intake

STAGING_TABLE = {POSITION: "stagposition", TRANSACTION: "stagtransaction"}
LINE_META = ("file_id", "line_number", "path", "modification_time")
MAIN_AMOUNT = {POSITION: "marketvalue", TRANSACTION: "netamount"}


def feed_spec(store: FeedStore, feed: str) -> FeedSpec:
    """The feed's field mapping, read from the store's mapping table."""
    return spec_from_mappings(store.feed_mappings(), feed)


def raw_lines(store: FeedStore, feed: str, versions: DataFrame) -> DataFrame:
    """Raw data lines of the given versions with the version's path, landing time and lineage."""
    return lines_of(store.records(feed), versions.where(F.col("feed") == F.lit(feed)))


def cleaned_lines(store: FeedStore, feed: str, versions: DataFrame | None = None) -> DataFrame:
    """Cleaned, mapped lines of the given versions (default: the feed's current versions)."""
    versions = current_versions(store.listing(), feed) if versions is None else versions
    return clean(raw_lines(store, feed, versions), feed_spec(store, feed), keep=LINE_META)


class Workspace:
    """One job run's folder, catalog database and ledger.

    The ledger starts as the store's ledger table (read, never rewritten) and
    takes this run's commits in its own folder. With ``folder`` and
    ``database`` given, tables, ledger and locks lie there and outlast the run.
    """

    def __init__(self, spark: SparkSession, store: FeedStore, name: str, with_ledger: bool = True,
                 folder: str | None = None, database: str | None = None):
        self.spark = spark
        self.store = store
        self.folder = folder or run_folder(spark, name)
        self.database = database or f"feedstage_{name}_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.folder}/catalog'")
        self.ledger = LoadLedger(spark, f"{self.folder}/ledger", store.ledger() if with_ledger else None)

    def staging_table(self, feed: str) -> CatalogStagingTable:
        name = STAGING_TABLE[feed]
        schema = target_schema(self.store.target_columns(), name)
        return CatalogStagingTable(self.spark, f"{self.database}.{name}", schema, f"{self.folder}/{name}").create()

    def load(self, feed: str, job_name: str, *, backfill: bool = False, commit: bool = True,
             target: CatalogStagingTable | None = None, listing: DataFrame | None = None,
             run_started: datetime | None = None) -> tuple[CatalogStagingTable, LoadResult]:
        target = target or self.staging_table(feed)
        result = run_load(
            self.spark,
            job_name=job_name,
            spec=feed_spec(self.store, feed),
            listing=self.store.listing() if listing is None else listing,
            run_started=run_started,
            records=self.store.records(feed),
            ledger=self.ledger,
            target=target,
            run_folder=f"{self.folder}/runs/{uuid.uuid4().hex[:8]}",
            backfill=backfill,
            commit=commit,
        )
        return target, result


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------


def versions_at(listing: DataFrame, moment: datetime) -> DataFrame:
    """The listing as it stood at ``moment``: versions landed by then, current unless replaced by then."""
    at = F.lit(moment)
    replaced = F.when(F.col("superseded_time") <= at, F.col("superseded_time"))
    return listing.where(F.col("modification_time") <= at).withColumn("superseded_time", replaced)


def scheduled_load(spark: SparkSession, root: str, feed: str, folder: str, database: str,
                   moment: datetime | None = None) -> tuple[DataFrame, LoadResult]:
    """One run of a feed's scheduled load: the staging table after it, and what the run did.

    The staging table in ``database`` and the ledger, locks and data in
    ``folder`` are made by the first run and used by all later ones, so each
    run takes only the versions that no run before has loaded. Give every run
    the same two, and ``moment`` to load the store as it stood then.
    """
    store = FeedStore(spark, root)
    ws = Workspace(spark, store, "scheduled_load", folder=folder, database=database)
    created = ws.staging_table(feed)
    table = CatalogStagingTable(spark, created.name, table_schema(spark, created.name), created.data_root)
    listing = store.listing() if moment is None else versions_at(store.listing(), moment)
    _, result = ws.load(feed, f"scheduled_load_{feed}", target=table, listing=listing, run_started=moment)
    return table.read(), result


#: Midnights (UTC) at which ``scheduled_loads`` runs both feeds' loads.
SCHEDULE = tuple(datetime(y, m, 1, tzinfo=timezone.utc) for y, m in ((2024, 11), (2025, 1), (2025, 3)))


def scheduled_loads(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds loaded at every time of the schedule into lasting tables: one row per run with its files, lines and total."""
    folder, database = run_folder(spark, "scheduled_loads"), f"feedstage_scheduled_{uuid.uuid4().hex[:8]}"
    rows = []
    for moment in SCHEDULE:
        for feed in FEEDS:
            table, result = scheduled_load(spark, root, feed, folder, database, moment)
            total = table.agg(positions.exact_sum(MAIN_AMOUNT[feed])).first()[0]
            rows.append((feed, moment, result.run_id, result.n_files, result.n_lines, total))
    return spark.createDataFrame(
        rows, "feed string, run_time timestamp, run_id bigint, n_files bigint, n_lines bigint, total_amount decimal(38,8)"
    )


def load_positions(spark: SparkSession, root: str) -> DataFrame:
    """Load every pending Position version into ``stagposition``; the table afterwards."""
    ws = Workspace(spark, FeedStore(spark, root), "load_positions")
    table, _ = ws.load(POSITION, "load_positions")
    return table.read()


def load_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Load every pending Transaction version into ``stagtransaction``; the table afterwards."""
    ws = Workspace(spark, FeedStore(spark, root), "load_transactions")
    table, _ = ws.load(TRANSACTION, "load_transactions")
    return table.read()


def backfill_positions(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild ``stagposition`` from every current Position version, then commit them all."""
    ws = Workspace(spark, FeedStore(spark, root), "backfill_positions")
    table, _ = ws.load(POSITION, "backfill_positions", backfill=True)
    return table.read()


def backfill_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild ``stagtransaction`` from every current Transaction version, then commit them all."""
    ws = Workspace(spark, FeedStore(spark, root), "backfill_transactions")
    table, _ = ws.load(TRANSACTION, "backfill_transactions", backfill=True)
    return table.read()


def pending_all(store: FeedStore) -> DataFrame:
    """Pending versions of both feeds (see ``operators.ledger.pending_versions``)."""
    ledger = store.ledger()
    parts = [pending_versions(store.listing(), ledger, feed) for feed in FEEDS]
    return parts[0].unionByName(parts[1])


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """The file versions each feed's next load would read."""
    return pending_all(FeedStore(spark, root)).select("feed", "file_id", "path", "modification_time", "length")


def load_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """What became of every file version: loaded, pending, missed, or replaced after loading; and loads of unknown files."""
    store = FeedStore(spark, root)
    return load_coverage(store.listing(), store.ledger())


def ledger_after_commit(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after both feeds' pending versions are committed (each under a new run id)."""
    store = FeedStore(spark, root)
    ws = Workspace(spark, store, "ledger_after_commit")
    for feed in FEEDS:
        ws.ledger.commit(ws.ledger.pending(store.listing(), feed), feed)
    return ws.ledger.rows()


def lines_per_file(store: FeedStore, versions: DataFrame) -> DataFrame:
    """(file_id, n_lines) for the given versions that have data lines, both feeds."""
    parts = [
        store.records(feed).join(versions.select("file_id"), "file_id", "left_semi")
        .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
        for feed in FEEDS
    ]
    return parts[0].unionByName(parts[1])


def feed_keys(spark: SparkSession) -> DataFrame:
    """One row per feed, so per-feed results always hold both feeds."""
    return spark.createDataFrame([(f,) for f in FEEDS], "feed string")


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pending files and data lines per feed (always both feeds), and whether the batch is empty."""
    store = FeedStore(spark, root)
    pend = pending_all(store).select("feed", "file_id")
    per_feed = (
        pend.join(lines_per_file(store, pend), "file_id", "left")
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum(F.coalesce("n_lines", F.lit(0))).alias("n_lines"))
    )
    out = feed_keys(spark).join(per_feed, "feed", "left")
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("bigint")
    return out.select(
        "feed", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"), n_lines.alias("n_lines"),
        (n_lines == 0).alias("is_empty"),
    )


def all_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Mapped output columns NULL in every cleaned row of each feed's pending batch."""
    store = FeedStore(spark, root)
    ledger = store.ledger()
    rows = []
    for feed in FEEDS:
        spec = feed_spec(store, feed)
        pend = pending_versions(store.listing(), ledger, feed)
        cleaned = clean(raw_lines(store, feed, pend), spec)
        rows += [(feed, c) for c in null_columns(cleaned)]
    return spark.createDataFrame(rows, "feed string, column_name string")


def preview_positions(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned lines of the pending Position batch, by path then line number."""
    store = FeedStore(spark, root)
    pend = pending_versions(store.listing(), store.ledger(), POSITION)
    lines = cleaned_lines(store, POSITION, pend)
    return lines.orderBy("path", "line_number").limit(n).select(
        "path", "line_number", "provideraccountid", "asof", "cusip", "shares", "marketvalue"
    )


def preview_transactions(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned lines of the pending Transaction batch, by path then line number."""
    store = FeedStore(spark, root)
    pend = pending_versions(store.listing(), store.ledger(), TRANSACTION)
    lines = cleaned_lines(store, TRANSACTION, pend)
    return lines.orderBy("path", "line_number").limit(n).select(
        "path", "line_number", "provideraccountid", "tradedate", "trantype", "shares", "netamount"
    )


# ---------------------------------------------------------------------------
# Positions
# ---------------------------------------------------------------------------


def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each account's latest reported position per cusip (greatest asof, then latest landed version), with summed
    shares and market value.
    """
    return positions.latest_positions(cleaned_lines(FeedStore(spark, root), POSITION))


def position_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each account's holding per cusip as intervals: valid from one report's asof until the next report's."""
    return positions.position_validity_intervals(cleaned_lines(FeedStore(spark, root), POSITION))


def account_market_value_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Market value summed per account, business date and base currency."""
    return positions.account_market_value_by_day(cleaned_lines(FeedStore(spark, root), POSITION))


def market_value_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Each account's market value per business date as it was known at any moment, to reproduce earlier reports."""
    store = FeedStore(spark, root)
    every = feed_versions(store.listing(), POSITION)
    lines = lines_of(store.records(POSITION), every, ("path", "modification_time", "superseded_time"))
    return positions.market_value_as_known(clean(lines, feed_spec(store, POSITION), keep=("modification_time", "superseded_time")))


#: The months that ``month_end_statements`` covers.
STATEMENT_MONTHS = ("2023-01-01", "2024-12-01")


def month_end_statements(spark: SparkSession, root: str) -> DataFrame:
    """Value of every client group's accounts at each month end, by currency and asset class, without resent files."""
    store = FeedStore(spark, root)
    lines = cleaned_lines(store, POSITION, _without_resent(store, POSITION))
    return positions.month_end_statements(lines, account_consolidation_groups(spark, root), *STATEMENT_MONTHS)


def _without_resent(store: FeedStore, feed: str) -> DataFrame:
    """The feed's current versions but for those that repeat an earlier one."""
    current = current_versions(store.listing(), feed)
    return current.join(deliveries.redelivered_files(current, store.records(feed)).select("file_id"), "file_id", "left_anti")


def account_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each account's return between its position reports, and its growth, leaving out transfers and resent files."""
    store = FeedStore(spark, root)
    held, traded = (cleaned_lines(store, feed, _without_resent(store, feed)) for feed in FEEDS)
    return returns.account_returns(held, traded)


def assetclass_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Market value summed per business date and asset class (case and spaces ignored)."""
    return positions.assetclass_exposure(cleaned_lines(FeedStore(spark, root), POSITION))


def top_accounts_by_market_value(spark: SparkSession, root: str) -> DataFrame:
    """The five accounts with the largest total market value on each business date, ranked."""
    return positions.top_accounts_by_market_value(cleaned_lines(FeedStore(spark, root), POSITION))


def implied_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Exchange rate implied by local and base market values, per local currency and business date."""
    return positions.implied_fx_rates(cleaned_lines(FeedStore(spark, root), POSITION))


def amount_consistency_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Position lines whose market value, cost basis and gain or loss disagree by more than one cent."""
    return positions.amount_consistency_breaks(cleaned_lines(FeedStore(spark, root), POSITION))


def position_roll_forward(spark: SparkSession, root: str) -> DataFrame:
    """Share changes between consecutive position reports checked against the trades booked in between."""
    store = FeedStore(spark, root)
    return positions.position_roll_forward(cleaned_lines(store, POSITION), cleaned_lines(store, TRANSACTION))


def position_breaks_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Roll-forward breaks per provider and business date, to rank feeds by how well they reconcile."""
    store = FeedStore(spark, root)
    lines = cleaned_lines(store, POSITION)
    checked = positions.position_roll_forward(lines, cleaned_lines(store, TRANSACTION))
    return positions.position_breaks_by_provider(checked, lines)


def split_mixed_types_positions(spark: SparkSession, root: str) -> DataFrame:
    """proprietary_id of current Position lines split into one typed column per value kind."""
    store = FeedStore(spark, root)
    lines = raw_lines(store, POSITION, current_versions(store.listing(), POSITION))
    return split_mixed_types(lines.select("file_id", "line_number", "proprietary_id"), "proprietary_id")


# ---------------------------------------------------------------------------
# Transactions
# ---------------------------------------------------------------------------


def transaction_totals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Transaction counts, shares and net amounts per account, trade date and transaction type."""
    return transactions.transaction_totals_by_day(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def cancellation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each cancellation line with the number of original lines carrying its transaction id."""
    return transactions.cancellation_pairs(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def active_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines whose id no cancellation line carries."""
    return transactions.active_transactions(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def match_share_lots(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the purchases it draws on, first in, first out, per account and security."""
    return lots.match_share_lots(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def settlement_lag(spark: SparkSession, root: str) -> DataFrame:
    """Transactions counted by settlement lag in days, per provider id."""
    return transactions.settlement_lag(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def cash_by_settlement_date(spark: SparkSession, root: str) -> DataFrame:
    """Local-currency cash movement per settlement date and currency."""
    return transactions.cash_by_settlement_date(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def backdated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines booked more than 30 days after their trade date."""
    return transactions.backdated_transactions(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def cancellation_delays(spark: SparkSession, root: str) -> DataFrame:
    """Each cancellation line of current versions with the days since its transaction first landed."""
    return transactions.cancellation_delays(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def conflicting_transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids delivered with different net amounts across files or versions (cancellations ignored)."""
    store = FeedStore(spark, root)
    every = feed_versions(store.listing(), TRANSACTION)
    return transactions.conflicting_transaction_versions(cleaned_lines(store, TRANSACTION, every))


def transaction_history(ws: Workspace) -> KeyedTable:
    """The table ``transaction_history``: each transaction id's last delivered line, per provider and account."""
    columns = ", ".join(f"{name} {kind}" for name, kind in transactions.HISTORY_COLUMNS.items())
    order = ("modification_time", "file_id", "line_number")
    return KeyedTable(ws.spark, f"{ws.database}.transaction_history", columns, transactions.HISTORY_KEY, order, f"{ws.folder}/transaction_history").create()


def merge_into_history(ws: Workspace, versions: DataFrame) -> tuple[KeyedTable, int]:
    """Merge the lines of some file versions into the history; the table, and how many of its partitions changed.

    The last line by landing time, file and number wins, whatever order versions
    are merged in, and merging one again changes nothing.
    """
    table = transaction_history(ws)
    return table, table.merge(transactions.history_updates(cleaned_lines(ws.store, TRANSACTION, versions)))


def merge_transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every delivered transaction line into the keyed history table; the table afterwards."""
    store = FeedStore(spark, root)
    ws = Workspace(spark, store, "merge_transaction_history", with_ledger=False)
    table, _ = merge_into_history(ws, feed_versions(store.listing(), TRANSACTION))
    return table.read().select(*transactions.HISTORY_KEY, *transactions.HISTORY_VALUES)


# ---------------------------------------------------------------------------
# Deliveries and files
# ---------------------------------------------------------------------------


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Current files that landed more than 48 hours after midnight UTC of their business date."""
    return deliveries.late_deliveries(current_versions(FeedStore(spark, root).listing()))


def missing_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays between a provider's first and last delivery with no file of the feed."""
    return deliveries.missing_deliveries(current_versions(FeedStore(spark, root).listing()))


def provider_delivery_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Files, exact median and maximum hours from business date to landing, per feed and provider."""
    return deliveries.provider_delivery_timeliness(current_versions(FeedStore(spark, root).listing()))


def file_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per current file version: data lines, summed main amount and amounts that failed to parse."""
    store = FeedStore(spark, root)
    parts = [
        deliveries.file_control_totals(
            current_versions(store.listing(), feed), cleaned_lines(store, feed), MAIN_AMOUNT[feed]
        )
        for feed in FEEDS
    ]
    return parts[0].unionByName(parts[1])


def rows_per_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Per current file version: data lines and lines repeating an earlier line of the same file."""
    store = FeedStore(spark, root)
    parts = [
        deliveries.rows_per_source_file(current_versions(store.listing(), feed), store.records(feed))
        for feed in FEEDS
    ]
    return parts[0].unionByName(parts[1])


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Current versions that repeat nine tenths of an earlier version's lines under another path, with that original."""
    store = FeedStore(spark, root)
    parts = [
        deliveries.redelivered_files(current_versions(store.listing(), feed), store.records(feed))
        for feed in FEEDS
    ]
    return parts[0].unionByName(parts[1])


def file_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Lines added, removed and kept between consecutive versions of each file rewritten in place."""
    store = FeedStore(spark, root)
    parts = [
        deliveries.file_version_diff(feed_versions(store.listing(), feed), store.records(feed))
        for feed in FEEDS
    ]
    return parts[0].unionByName(parts[1])


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Current files grouped by exact header text, with their data lines and landing span."""
    store = FeedStore(spark, root)
    cur = current_versions(store.listing())
    return profile.header_layouts(cur, lines_per_file(store, cur))


# ---------------------------------------------------------------------------
# Quality
# ---------------------------------------------------------------------------


def _current_raw(store: FeedStore, feed: str) -> DataFrame:
    """Raw data lines of the feed's current versions, with path, landing time and lineage."""
    return raw_lines(store, feed, current_versions(store.listing(), feed))


def parse_loss_positions(spark: SparkSession, root: str) -> DataFrame:
    """Per parsed position field: present raw values, those parsed, and those lost to parsing."""
    store = FeedStore(spark, root)
    return quality.parse_loss(_current_raw(store, POSITION), feed_spec(store, POSITION))


def parse_loss_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Per parsed transaction field: present raw values, those parsed, and those lost to parsing."""
    store = FeedStore(spark, root)
    return quality.parse_loss(_current_raw(store, TRANSACTION), feed_spec(store, TRANSACTION))


def quarantine_lines(ws: Workspace, feed: str) -> CatalogStagingTable:
    """Write the feed's lines with a value that fails to parse to the table ``quarantined_<staging table>``, raw fields and all."""
    found = quality.quarantine(_current_raw(ws.store, feed), feed_spec(ws.store, feed), keep_raw=True)
    columns = tuple(TargetColumn(f.name, f.dataType.simpleString(), True, None) for f in found.schema.fields)
    name = f"quarantined_{STAGING_TABLE[feed]}"
    table = CatalogStagingTable(ws.spark, f"{ws.database}.{name}", TargetSchema(name, columns), f"{ws.folder}/{name}").create()
    table.replace(found)
    return table


def _quarantine(spark: SparkSession, root: str, feed: str, name: str) -> DataFrame:
    table = quarantine_lines(Workspace(spark, FeedStore(spark, root), name, with_ledger=False), feed)
    return table.read().select("file_id", "line_number", "bad_fields", "n_bad")


def quarantine_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position lines holding a value that fails to parse, naming the failing fields; also written to a table of
    their own.
    """
    return _quarantine(spark, root, POSITION, "quarantine_positions")


def quarantine_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines holding a value that fails to parse, naming the failing fields; also written to a table of
    their own.
    """
    return _quarantine(spark, root, TRANSACTION, "quarantine_transactions")


def _line_table(ws: Workspace, feed: str, kind: str) -> LineTable:
    """The table ``<kind>_<staging table>`` in the staging table's shape."""
    name = f"{kind}_{STAGING_TABLE[feed]}"
    return LineTable(ws.spark, f"{ws.database}.{name}", target_schema(ws.store.target_columns(), STAGING_TABLE[feed]), f"{ws.folder}/{name}").create()


def replay_quarantine(ws: Workspace, feed: str, quarantined: CatalogStagingTable) -> DataFrame:
    """Repair quarantined lines where their values' notation is known; every line with whether that was enough.

    Repaired lines go to the table ``replayed_<staging table>``, ready to load,
    and the others stay quarantined. Lines are added before they leave the
    quarantine and never twice, so a replay that was stopped can be repeated.
    """
    spec = feed_spec(ws.store, feed)
    repaired = repair.repair_values(quarantined.read(), spec).checkpoint()
    repaired = repaired.withColumn("still_bad", lost_fields(repaired, spec)).withColumn("replayed", F.size("still_bad") == 0)
    outcome = repaired.select(F.lit(feed).alias("feed"), "file_id", "line_number", "replayed", "still_bad").checkpoint()
    _line_table(ws, feed, "replayed").add(clean(repaired.where("replayed"), spec, keep=LINE_META[:2]))
    quarantined.replace(quarantined.read().join(outcome.where("NOT replayed"), ["file_id", "line_number"], "left_semi"))
    return outcome


def replay_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds' quarantined lines read again: which are repaired and ready to load, and what still fails in the others."""
    ws = Workspace(spark, FeedStore(spark, root), "replay_quarantined_lines", with_ledger=False)
    parts = [replay_quarantine(ws, feed, quarantine_lines(ws, feed)) for feed in FEEDS]
    return parts[0].unionByName(parts[1])


def restate_decimal_comma_files(spark: SparkSession, root: str) -> DataFrame:
    """The main amount of every line in files that write decimal commas, as the loads read it and as it was meant.

    The lines, with every amount restated, go to the table ``restated_<staging table>``.
    """
    ws = Workspace(spark, FeedStore(spark, root), "restate_decimal_comma_files", with_ledger=False)
    parts = []
    for feed in FEEDS:
        spec, amount, lines = feed_spec(ws.store, feed), MAIN_AMOUNT[feed], _current_raw(ws.store, feed)
        affected = lines.join(repair.decimal_comma_files(lines, spec), "file_id", "left_semi")
        affected = affected.withColumn("loaded_amount", clean_field(F.col(amount), "decimal(38,8)"))
        table = _line_table(ws, feed, "restated")
        table.add(clean(repair.restate_decimal_commas(affected, spec), spec, keep=(*LINE_META[:2], "loaded_amount")), keep=("loaded_amount",))
        found = table.with_places(f"file_id long, line_number int, loaded_amount decimal(38,8), {amount} decimal(38,8)")
        parts.append(found.withColumnRenamed(amount, "restated_amount").select(F.lit(feed).alias("feed"), "*"))
    return parts[0].unionByName(parts[1])


def pseudonymised_copy(ws: Workspace, feed: str, key: bytes) -> DataFrame:
    """Copy the feed's current lines to the table ``pseudonymised_<staging table>``; the copy's ids, dates and main amounts."""
    table, amount = _line_table(ws, feed, "pseudonymised"), MAIN_AMOUNT[feed]
    table.add(pseudonyms.pseudonymise(cleaned_lines(ws.store, feed), key))
    ids = ", ".join(f"{c} string" for c in pseudonyms.IDENTIFIERS)
    found = table.with_places(f"file_id long, line_number int, {ids}, asof date, {amount} decimal(38,8)")
    aliases = [F.col(c).alias(f"{kind}_alias") for c, kind in pseudonyms.IDENTIFIERS.items()]
    return found.select(F.lit(feed).alias("feed"), "file_id", "line_number", *aliases, "asof", F.col(amount).alias("amount"))


def pseudonymised_staging(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Both feeds' staging rows for test environments, with stand-ins for accounts and clients.

    Copies made with one ``key`` join with each other; without it a new key is
    drawn and forgotten.
    """
    ws = Workspace(spark, FeedStore(spark, root), "pseudonymised_staging", with_ledger=False)
    key = key or secrets.token_bytes(32)
    parts = [pseudonymised_copy(ws, feed, key) for feed in FEEDS]
    return parts[0].unionByName(parts[1])


def price_challenges(spark: SparkSession, root: str) -> DataFrame:
    """Current lines of both feeds whose price strays from other providers' prices around the same day."""
    store = FeedStore(spark, root)
    columns = ("feed", "file_id", "line_number", "path", "cusip", "basecurrency", "asof", "price")
    parts = [cleaned_lines(store, feed).withColumn("feed", F.lit(feed)).select(*columns) for feed in FEEDS]
    return prices.price_challenges(parts[0].unionByName(parts[1]), columns[:3])


def provider_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and file-name provider: lines, present and lost values, lines with a lost value and the lost share."""
    store = FeedStore(spark, root)
    parts = []
    for feed in FEEDS:
        per = quality.quality_by_provider(_current_raw(store, feed), feed_spec(store, feed), file_name_provider("path"))
        parts.append(per.withColumn("feed", F.lit(feed)))
    out = parts[0].unionByName(parts[1])
    share = F.when(F.col("n_present") > 0, F.col("n_lost").cast("double") / F.col("n_present").cast("double"))
    return out.select("feed", "providerid", "n_lines", "n_present", "n_lost", "n_bad_lines", share.alias("lost_share"))


# ---------------------------------------------------------------------------
# Schemas
# ---------------------------------------------------------------------------

SOURCE_TABLE_PREFIX = "src_"


def _profile(store: FeedStore, versions: DataFrame) -> DataFrame:
    """Schema profile of the given versions."""
    lines = {
        feed: store.records(feed).join(versions.where(F.col("feed") == F.lit(feed)).select("file_id"), "file_id", "left_semi")
        for feed in FEEDS
    }
    return profile.discover_schema(versions, lines)


def discover_schema(spark: SparkSession, root: str) -> DataFrame:
    """Profile every header column of both feeds' current files; register one typed source table per feed."""
    store = FeedStore(spark, root)
    prof = _profile(store, current_versions(store.listing())).checkpoint(eager=True)
    columns = prof.select("feed", "column_name", F.col("inferred_type").alias("data_type"), F.lit("active").alias("status"))
    profile.register_source_tables(spark, columns, store, SOURCE_TABLE_PREFIX)
    return prof


#: Midnights (UTC) at which ``crawl_source_catalog`` crawls the store.
CRAWLS = tuple(datetime(y, m, 1, tzinfo=timezone.utc) for y, m in ((2023, 7), (2024, 1), (2025, 3)))


def crawl_source_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of both feeds' source columns after a crawl at every time of the plan."""
    store = FeedStore(spark, root)
    lasting = catalog.SourceCatalog(spark, store, f"feedstage_sources_{uuid.uuid4().hex[:8]}", run_folder(spark, "source_catalog"))
    for moment in CRAWLS:
        columns = lasting.crawl(current_versions(versions_at(store.listing(), moment)), moment)
    return columns


def schema_drift(spark: SparkSession, root: str, cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """Compare the schema of current files landed before ``cutoff`` (UTC) with that of later ones.

    The source catalog is updated to match: the reconciled columns (changed ones
    with their new type, deprecated ones kept and marked) are written as the
    catalog table ``source_catalog`` of a run database, and the typed source
    tables are registered again from it.
    """
    store = FeedStore(spark, root)
    cur = current_versions(store.listing())
    cut = F.lit(cutoff + "Z").cast("timestamp")
    old = _profile(store, cur.where(F.col("modification_time") < cut))
    new = _profile(store, cur.where(F.col("modification_time") >= cut))
    drift = profile.schema_drift(old, new).checkpoint(eager=True)
    ws = Workspace(spark, store, "schema_drift", with_ledger=False)
    profile.reconciled_catalog(drift).write.saveAsTable(f"{ws.database}.source_catalog")
    columns = spark.table(f"{ws.database}.source_catalog").withColumnRenamed("inferred_type", "data_type")
    profile.register_source_tables(spark, columns, store, SOURCE_TABLE_PREFIX)
    return drift


def crawl_targets(spark: SparkSession, root: str) -> DataFrame:
    """Staging tables' column definitions as output types; each target's schema registered in a catalog database."""
    store = FeedStore(spark, root)
    ws = Workspace(spark, store, "crawl_targets", with_ledger=False)
    for feed in FEEDS:
        ws.staging_table(feed)
    return profile.crawl_targets(store.target_columns())


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and raw column: exact non-blank value count and estimated distinct values."""
    store = FeedStore(spark, root)
    parts = [profile.approx_column_profile(_current_raw(store, feed).drop("path", "modification_time", "sourcefilename"), feed)
             for feed in FEEDS]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Reference data and estimates
# ---------------------------------------------------------------------------


def _both_feeds(store: FeedStore, columns: list[str]) -> DataFrame:
    """The given cleaned columns of current lines of both feeds, one after the other."""
    parts = [cleaned_lines(store, feed).select(*columns) for feed in FEEDS]
    return parts[0].unionByName(parts[1])


def identifier_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cusips the feeds pair with more than one isin."""
    return reference_data.identifier_conflicts(_both_feeds(FeedStore(spark, root), ["cusip", "isin"]))


def derive_security_master(spark: SparkSession, root: str) -> DataFrame:
    """One reference row per cusip: most frequent isin, ticker and name, and its line count."""
    return reference_data.derive_security_master(
        _both_feeds(FeedStore(spark, root), ["cusip", "isin", "ticker", "securityname"])
    )


def security_master_history(spark: SparkSession, root: str) -> DataFrame:
    """Which isin, ticker and name each cusip had at any moment, by the lines of the versions then in force."""
    store = FeedStore(spark, root)
    periods = reference_data.periods_in_force(store.listing())
    parts = [
        lines_of(store.records(feed), feed_versions(periods, feed), ("in_force_from", "in_force_to")).select(
            "cusip", "isin", "ticker", "securityname", "in_force_from", "in_force_to"
        )
        for feed in FEEDS
    ]
    return reference_data.security_master_history(parts[0].unionByName(parts[1])).select(
        "cusip", "known_from", "known_to", "isin", "ticker", "securityname"
    )


def complete_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Current lines that lack an identifier or description, completed from other lines of the same security."""
    store = FeedStore(spark, root)
    columns = ("feed", "file_id", "line_number", "cusip", *reference_data.COMPLETED)
    parts = [_current_raw(store, feed).withColumn("feed", F.lit(feed)).select(*columns) for feed in FEEDS]
    return reference_data.complete_identifiers(parts[0].unionByName(parts[1]), columns[:3])


def derive_account_directory(spark: SparkSession, root: str) -> DataFrame:
    """One row per account: most frequent provider, consolidation ids, asof range and line counts per feed."""
    store = FeedStore(spark, root)
    return reference_data.derive_account_directory(cleaned_lines(store, POSITION), cleaned_lines(store, TRANSACTION))


def account_consolidation_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped through shared consolidation ids, transitively."""
    links = _both_feeds(FeedStore(spark, root), ["provideraccountid", "consolidationid"]).select(
        blank_to_null("provideraccountid").alias("provideraccountid"),
        blank_to_null("consolidationid").alias("consolidationid"),
    ).where(F.col("provideraccountid").isNotNull() & F.col("consolidationid").isNotNull())
    return graph.account_consolidation_groups(links)


def security_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Cusips grouped through the isin and sedol values reported with them, transitively."""
    ids = _both_feeds(FeedStore(spark, root), ["cusip", "isin", "sedol"]).select(
        trim_upper("cusip").alias("cusip"), trim_upper("isin").alias("isin"), trim_upper("sedol").alias("sedol")
    )
    return graph.security_identity_groups(ids)


def approx_distinct_securities_per_provider(spark: SparkSession, root: str) -> DataFrame:
    """Per provider id: exact line count and estimated distinct cusips over both feeds."""
    return sketches.approx_distinct_securities_per_provider(_both_feeds(FeedStore(spark, root), ["providerid", "cusip"]))


def approx_netamount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction type: exact count and estimated median, 90th and 99th percentile of net amount."""
    return sketches.approx_netamount_quantiles(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def heavy_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts carrying more than 1% of transaction lines, with their line counts."""
    return sketches.heavy_accounts(cleaned_lines(FeedStore(spark, root), TRANSACTION))


def review_sample_transactions(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% sample of current transaction lines for manual review."""
    lines = cleaned_lines(FeedStore(spark, root), TRANSACTION)
    return sketches.sample_lines(lines).select("file_id", "line_number", "providerid", "proprietaryid")


def cancellation_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Transaction lines scored for cancellation by a model trained on most ids; ``held_out`` marks unseen ids."""
    _, scored = models.cancellation_classifier(cleaned_lines(FeedStore(spark, root), TRANSACTION))
    return scored


def transaction_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every current transaction line scored for how unusual it is for its account and security."""
    return models.transaction_anomaly_scores(cleaned_lines(FeedStore(spark, root), TRANSACTION))


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def _listing_source(store: FeedStore) -> tuple[str, object]:
    """The folder the listing lands in, and its schema."""
    return store.root, store.listing().schema


def _stream_history(spark: SparkSession, root: str, feed: str, name: str) -> DataFrame:
    """Run the feed's history stream to catch up, then read the history table."""
    store = FeedStore(spark, root)
    folder = run_folder(spark, name)
    path, schema = _listing_source(store)
    q = streams.start_history_stream(
        spark, path, schema, lambda: store.records(feed), feed_spec(store, feed),
        f"{folder}/history", f"{folder}/checkpoint",
    )
    q.awaitTermination()
    return streams.read_history(spark, f"{folder}/history")


def stream_positions_history(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned position lines appended to a history table as versions land, resumable from a checkpoint."""
    return _stream_history(spark, root, POSITION, "stream_positions_history")


def stream_transactions_history(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned transaction lines appended to a history table as versions land, resumable from a checkpoint."""
    return _stream_history(spark, root, TRANSACTION, "stream_transactions_history")


def intake_raw_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the position files delivered as bytes, taken in once each; those that don't fit have NULL values."""
    store = FeedStore(spark, root)
    folder = run_folder(spark, "intake_raw_deliveries")
    history, misfits = f"{folder}/history", f"{folder}/misfits"
    intake.start_intake_stream(
        spark, f"{store.root.rstrip('/')}/raw_deliveries*.parquet", store.table("raw_deliveries").schema, feed_spec(store, POSITION),
        history, misfits, f"{folder}/checkpoint",
    ).awaitTermination()
    fitting = spark.read.parquet(history).select(
        *intake.KEY, F.lit(True).alias("fits"), "provideraccountid", "asof", "cusip", "securityname", "marketvalue"
    )
    return fitting.unionByName(spark.read.parquet(misfits).select(*intake.KEY, F.lit(False).alias("fits")), allowMissingColumns=True)


def upsert_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Latest position per account and cusip, merged into a keyed table as Position versions land."""
    store = FeedStore(spark, root)
    folder = run_folder(spark, "upsert_latest_positions")
    path, schema = _listing_source(store)
    q = streams.start_latest_positions_stream(
        spark, path, schema, lambda: store.records(POSITION), feed_spec(store, POSITION),
        f"{folder}/table", f"{folder}/checkpoint",
    )
    q.awaitTermination()
    table = streams.latest_table(spark, f"{folder}/table")
    return table.select("provideraccountid", "cusip", "asof", "shares", "marketvalue", "n_lines", "file_id")


def stream_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of landed versions and bytes per feed and landing day, kept in the stream's state."""
    store = FeedStore(spark, root)
    folder = run_folder(spark, "stream_delivery_counts")
    path, schema = _listing_source(store)
    q = streams.start_delivery_counts_stream(spark, path, schema, f"{folder}/table", f"{folder}/checkpoint")
    q.awaitTermination()
    return streams.latest_table(spark, f"{folder}/table")


# ---------------------------------------------------------------------------
# Field parsers and mapping, as inspectable outputs
# ---------------------------------------------------------------------------


def _parsed_long(spark: SparkSession, root: str, kinds: tuple[str, ...], out_type: str) -> DataFrame:
    """(feed, file_id, line_number, column_name, raw_value, parsed) for each parsed field of the given output
    kinds.
    """
    store = FeedStore(spark, root)
    parts = []
    for feed in FEEDS:
        spec = feed_spec(store, feed)
        fields = [m for m in spec.parsed_fields if m.target_type.startswith(kinds)]
        raw = _current_raw(store, feed)
        pairs = F.array(*[
            F.struct(F.lit(m.source_name).alias("column_name"), F.col(m.source_name).alias("raw_value"),
                     clean_field(F.col(m.source_name), m.target_type).cast(out_type).alias("parsed"))
            for m in fields
        ])
        parts.append(raw.select("file_id", "line_number", F.explode(pairs).alias("p")).select(
            F.lit(feed).alias("feed"), "file_id", "line_number", "p.column_name", "p.raw_value", "p.parsed"
        ))
    return parts[0].unionByName(parts[1])


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every date field of current lines, raw and parsed (month-first rule)."""
    return _parsed_long(spark, root, ("date",), "date")


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every timestamp field of current lines, raw and parsed (month-first date and 24-hour minute rule)."""
    return _parsed_long(spark, root, ("timestamp",), "timestamp")


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every amount field of current lines, raw and parsed to ``decimal(38,8)``."""
    return _parsed_long(spark, root, ("decimal",), "decimal(38,8)")


def cast_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """The two identifier casts of current lines: provider id text to int, proprietary id kept as text."""
    store = FeedStore(spark, root)
    parts = []
    for feed in FEEDS:
        spec = feed_spec(store, feed)
        pid = spec.mapping_for_target("proprietaryid").source_name
        raw = _current_raw(store, feed)
        parts.append(raw.select(
            F.lit(feed).alias("feed"), "file_id", "line_number", F.col("providerid").alias("providerid_raw"),
            clean_field(F.col("providerid"), "int").alias("providerid"),
            clean_field(F.col(pid), "string").alias("proprietaryid"),
        ))
    return parts[0].unionByName(parts[1])


def apply_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Current Position lines cleaned and mapped to their output columns, keyed by file and line."""
    store = FeedStore(spark, root)
    return cleaned_lines(store, POSITION).drop("path", "modification_time")


def source_file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The source file of every current data line of both feeds, percent-decoded."""
    store = FeedStore(spark, root)
    parts = [
        _current_raw(store, feed).select(F.lit(feed).alias("feed"), "file_id", "line_number", "sourcefilename")
        for feed in FEEDS
    ]
    return parts[0].unionByName(parts[1])
