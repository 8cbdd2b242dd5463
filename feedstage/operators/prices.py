"""Challenge prices that stray from what other providers report for the same security around the same day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstage.functions.parse import file_name_provider, trim_upper
from feedstage.operators.positions import exact_difference, full_scale

SECURITY = ("cusip", "basecurrency")
PAIRS = 1_000_000  # prices that are compared at once


def _group_starts(rows: pa.Table) -> np.ndarray:
    """The places where another security or span begins."""
    starts = np.arange(rows.num_rows) == 0
    for name in (*SECURITY, "span"):
        column = rows[name].combine_chunks()
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(starts)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows again, cut only between groups."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) > 2 * size:  # a long group is looked at again only after it has doubled
            rows = pa.Table.from_batches(held)
            last = int(_group_starts(rows)[-1]) if rows.num_rows else 0
            if last:
                yield rows.slice(0, last)
            held = rows.slice(last).to_batches()
            size = rows.num_rows - last
    if size or held:
        yield pa.Table.from_batches(held)


def _medians(rows: pa.Table, days: int, least_peers: int) -> pa.RecordBatch:
    """For every provider and day of some whole groups, ordered by price: the other providers' median and number."""
    starts = _group_starts(rows)
    sizes = np.diff(starts, append=rows.num_rows)
    day, provider, n = (rows[c].to_numpy() for c in ("day", "provider", "n"))
    own = np.flatnonzero(rows["span"].to_numpy() == rows["home"].to_numpy())
    group = np.repeat(np.arange(len(starts)), sizes)
    judged = own[np.unique(np.stack([group[own], day[own], provider[own]]), axis=1, return_index=True)[1]]
    found = [(judged[:0], judged[:0], judged[:0])]
    chunks = np.cumsum(sizes[group[judged]]) // PAIRS
    for of in np.split(judged, np.flatnonzero(np.diff(chunks)) + 1) if len(judged) else []:
        size = sizes[group[of]]
        ends = np.cumsum(size)
        peer = np.arange(ends[-1]) + np.repeat(starts[group[of]] - ends + size, size)
        counts = (np.abs(day[peer] - np.repeat(day[of], size)) <= days) & (provider[peer] != np.repeat(provider[of], size))
        up_to = np.cumsum(n[peer] * counts)
        before = np.concatenate([[0], up_to[ends[:-1] - 1]])
        peers = up_to[ends - 1] - before
        enough = peers >= max(least_peers, 1)
        middle = np.searchsorted(up_to, (before + (peers + 1) // 2)[enough])
        found.append((of[enough], peer[middle], peers[enough]))
    of, middle, peers = (np.concatenate(c) for c in zip(*found))
    keys = rows.select([*SECURITY, "asof", "provider"]).take(of)
    table = keys.append_column("peer_price", rows["price"].take(middle)).append_column("n_peers", pa.array(peers, pa.int64()))
    return table.combine_chunks().to_batches()[0] if len(of) else pa.RecordBatch.from_pylist([], table.schema)


def price_challenges(lines: DataFrame, keep: tuple[str, ...], days: int = 7, least_peers: int = 3, percent: int = 10) -> DataFrame:
    """Lines whose price differs by more than ``percent`` from the median of other providers' prices within ``days``.

    ``lines`` have cusip, basecurrency, asof, price and the file's path. Equal
    prices of a provider and day are counted once and weighed. Each is then sent
    to the spans of time in which it can be a peer, two at most, where a security's
    prices meet in order. Of an even number of prices the lower middle one is the
    median.
    """
    priced = lines.select(
        *keep, *[trim_upper(c).alias(c) for c in SECURITY], "asof", "price", file_name_provider("path").alias("provider")
    ).where(F.col("cusip").isNotNull() & F.col("basecurrency").isNotNull() & F.col("asof").isNotNull() & (F.col("price") > 0) & F.col("provider").isNotNull())
    counted = priced.groupBy(*SECURITY, "provider", "asof", "price").agg(F.count(F.lit(1)).alias("n"))
    day, width = F.unix_date("asof"), 2 * days + 1
    spans = F.sequence(F.floor((day - days) / width), F.floor((day + days) / width))
    sent = counted.select(*SECURITY, F.explode(spans).alias("span"), "asof", day.alias("day"), "provider", "price", "n", F.floor(day / width).alias("home"))
    met = sent.repartition(*SECURITY, "span").sortWithinPartitions(*SECURITY, "span", "price")
    medians = met.mapInArrow(
        lambda batches: (_medians(rows, days, least_peers) for rows in _whole_groups(batches)),
        "cusip string, basecurrency string, asof date, provider int, peer_price decimal(38,8), n_peers long",
    )
    compared = priced.join(medians, [*SECURITY, "asof", "provider"])
    with full_scale(compared):
        strays = F.abs(exact_difference(F.col("price"), F.col("peer_price"))) * 100 > F.col("peer_price") * percent
        return compared.where(strays).select(*keep, "price", "peer_price", "n_peers")
