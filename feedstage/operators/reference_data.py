"""Reference data derived from what the feeds report: securities and accounts.

Lines are read once and counted per combination of the fields in question; all
picks come from those counts. "Most frequent value" picks are two aggregates:
count per (key, value), then a minimum over a struct ordered by (-count, value)
per key, which breaks ties towards the smallest value in code-point order. No
window and no per-key list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstage.functions.parse import blank_to_null, is_blank, trim_upper


def most_frequent(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per ``key``: the non-NULL ``value`` that most lines have (``n_lines`` a row), ties to the smallest."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.sum("n_lines").alias("c"))
    return counts.groupBy(key).agg(F.min(F.struct(F.negative("c"), F.col(value))).getField(value).alias(alias))


def identifier_conflicts(lines: DataFrame) -> DataFrame:
    """Cusips paired with two or more distinct isins (both trimmed and upper-cased)."""
    pairs = lines.select(trim_upper("cusip").alias("cusip"), trim_upper("isin").alias("isin")).where(
        F.col("cusip").isNotNull() & F.col("isin").isNotNull()
    )
    per_pair = pairs.groupBy("cusip", "isin").agg(F.count(F.lit(1)).alias("n"))
    per_cusip = per_pair.groupBy("cusip").agg(
        F.count(F.lit(1)).alias("n_isins"),
        F.array_sort(F.collect_list("isin")).alias("isins"),
        F.sum("n").alias("n_lines"),
    )
    return per_cusip.where(F.col("n_isins") >= 2).select(
        "cusip", F.col("n_isins").cast("bigint"), "isins", F.col("n_lines").cast("bigint")
    )


def derive_security_master(lines: DataFrame) -> DataFrame:
    """One row per cusip: its most frequent isin, ticker and security name, and its line count."""
    base = lines.select(
        trim_upper("cusip").alias("cusip"),
        trim_upper("isin").alias("isin"),
        blank_to_null("ticker").alias("ticker"),
        F.col("securityname"),
    ).where(F.col("cusip").isNotNull())
    # Used four times below; computed once and kept as a checkpoint.
    base = base.groupBy(*base.columns).agg(F.count(F.lit(1)).alias("n_lines")).checkpoint(eager=True)
    n = base.groupBy("cusip").agg(F.sum("n_lines").alias("n_lines"))
    out = (
        n.join(most_frequent(base, "cusip", "isin", "isin"), "cusip", "left")
        .join(most_frequent(base, "cusip", "ticker", "ticker"), "cusip", "left")
        .join(most_frequent(base, "cusip", "securityname", "securityname"), "cusip", "left")
    )
    return out.select("cusip", "isin", "ticker", "securityname", "n_lines")


def derive_account_directory(position_lines: DataFrame, transaction_lines: DataFrame) -> DataFrame:
    """One row per account: most frequent provider, consolidation ids, asof range and line counts per feed."""
    def prep(df: DataFrame, is_pos: int) -> DataFrame:
        return df.select(
            blank_to_null("provideraccountid").alias("provideraccountid"),
            "providerid",
            blank_to_null("consolidationid").alias("consolidationid"),
            "asof",
            F.lit(is_pos).alias("is_pos"),
        ).where(F.col("provideraccountid").isNotNull())

    both = prep(position_lines, 1).unionByName(prep(transaction_lines, 0))
    # Used three times below; computed once and kept as a checkpoint.
    both = both.groupBy("provideraccountid", "providerid", "consolidationid").agg(
        F.min("asof").alias("first_asof"),
        F.max("asof").alias("last_asof"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("is_pos").alias("n_position_lines"),
    ).checkpoint(eager=True)
    per_account = both.groupBy("provideraccountid").agg(
        F.min("first_asof").alias("first_asof"),
        F.max("last_asof").alias("last_asof"),
        F.sum("n_position_lines").alias("n_position_lines"),
        F.sum(F.col("n_lines") - F.col("n_position_lines")).alias("n_transaction_lines"),
    )
    consolidation = (
        both.where(F.col("consolidationid").isNotNull())
        .select("provideraccountid", "consolidationid").distinct()
        .groupBy("provideraccountid")
        .agg(F.array_sort(F.collect_list("consolidationid")).alias("consolidationids"))
    )
    provider = most_frequent(both, "provideraccountid", "providerid", "providerid")
    out = per_account.join(provider, "provideraccountid", "left").join(consolidation, "provideraccountid", "left")
    return out.select(
        "provideraccountid",
        "providerid",
        F.coalesce("consolidationids", F.array().cast("array<string>")).alias("consolidationids"),
        "first_asof",
        "last_asof",
        "n_position_lines",
        "n_transaction_lines",
    )


#: Fields that ``complete_identifiers`` fills in.
COMPLETED = ("isin", "sedol", "ticker", "figi", "securitydescription")


def complete_identifiers(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Lines that lack an identifier or description, with what all other lines of the security agree on.

    A security is a cusip. ``filled`` names the fields that were filled in;
    fields a line has stay as they are, and a value on which lines disagree
    fills nothing.
    """
    known = {c: blank_to_null(c) if c == "securitydescription" else trim_upper(c) for c in COMPLETED}
    keyed = lines.select(*keep, trim_upper("cusip").alias("security"), *COMPLETED).where(F.col("security").isNotNull())
    agreed = keyed.groupBy("security").agg(*[F.when(F.min(v) == F.max(v), F.min(v)).alias(f"known_{c}") for c, v in known.items()])
    lacking = keyed.where(F.greatest(*[is_blank(c) for c in COMPLETED])).join(agreed, "security", "left")
    filled = F.array_compact(F.array(*[F.when(is_blank(c) & F.col(f"known_{c}").isNotNull(), F.lit(c)) for c in sorted(COMPLETED)]))
    return lacking.select(*keep, *[F.when(is_blank(c), F.col(f"known_{c}")).otherwise(F.col(c)).alias(c) for c in COMPLETED], filled.alias("filled"))


def periods_in_force(listing: DataFrame) -> DataFrame:
    """(file_id, feed, in_force_from, in_force_to): when each version counted; no end while it is current.

    A replaced version counts until the next one lands at its path, a deleted
    one until it was deleted. Versions that never counted are left out.
    """
    following = F.lead("modification_time").over(Window.partitionBy("path").orderBy("modification_time", "file_id"))
    end = F.when(F.col("superseded_time").isNotNull(), F.coalesce(following, "superseded_time"))
    periods = listing.select("file_id", "feed", F.col("modification_time").alias("in_force_from"), end.alias("in_force_to"))
    return periods.where(F.col("in_force_to").isNull() | (F.col("in_force_to") > F.col("in_force_from")))


class _MostFrequent:
    """The most frequent of some values whose counts change; ties go to the smallest."""

    def __init__(self):
        self.counts, self.ranked = Counter(), []

    def add(self, value: str | None, n: int) -> None:
        if value is not None:
            self.counts[value] += n
            if self.counts[value]:
                heappush(self.ranked, (-self.counts[value], value))
            else:
                del self.counts[value]

    def best(self) -> str | None:
        while self.ranked and self.counts.get(self.ranked[0][1]) != -self.ranked[0][0]:
            heappop(self.ranked)  # its count has changed since
        return self.ranked[0][1] if self.ranked else None


def _reference_periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (cusip, moment, isin, ticker, securityname, n) come sorted by cusip and moment; ``n`` lines come or go."""
    changes = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done: list[tuple] = []
    for cusip, moments in groupby(changes, itemgetter(0)):
        n_lines, attributes, since, held = 0, [_MostFrequent() for _ in range(3)], None, None
        for moment, rows in groupby(moments, itemgetter(1)):
            for *_, isin, ticker, name, n in rows:
                n_lines += n
                for attribute, value in zip(attributes, (isin, ticker, name)):
                    attribute.add(value, n)
            now = tuple(a.best() for a in attributes) if n_lines else None
            if now != held:
                if held:
                    done.append((cusip, since, moment, *held))
                since, held = moment, now
        if held:
            done.append((cusip, since, None, *held))
        if len(done) > 10_000:
            yield _periods_batch(done)
            done = []
    if done:
        yield _periods_batch(done)


def _periods_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["cusip", "known_from", "known_to", "isin", "ticker", "securityname"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def security_master_history(lines: DataFrame) -> DataFrame:
    """One row per cusip and longest period in which its most frequent isin, ticker and name stayed the same.

    ``lines`` carry ``in_force_from`` and ``in_force_to``. They are counted per
    security, values and moment before they are sorted, so what one task walks
    through for a security grows with its file versions, not with its lines.
    Rows with a NULL ``known_to`` hold now.
    """
    key = ("cusip", "isin", "ticker", "securityname")
    counted = lines.select(
        trim_upper("cusip").alias("cusip"), trim_upper("isin").alias("isin"), blank_to_null("ticker").alias("ticker"), "securityname",
        F.unix_micros("in_force_from").alias("begin"), F.unix_micros("in_force_to").alias("end"),
    ).where("cusip IS NOT NULL").groupBy(*key, "begin", "end").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct(F.col("begin").alias("moment"), F.col("n").alias("n")), F.struct(F.col("end").alias("moment"), (-F.col("n")).alias("n")))
    changes = counted.select(*key, F.inline(both)).where("moment IS NOT NULL")
    changes = changes.groupBy("cusip", "moment", *key[1:]).agg(F.sum("n").alias("n")).where("n != 0")
    walked = changes.repartition("cusip").sortWithinPartitions("cusip", "moment").mapInArrow(
        _reference_periods, "cusip string, known_from long, known_to long, isin string, ticker string, securityname string"
    )
    return walked.withColumns({c: F.timestamp_micros(c) for c in ("known_from", "known_to")})
