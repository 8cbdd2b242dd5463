"""Streams over a landing listing: stopping and restarting gives the same final tables.

The landing is made up for the test: the sf0.001 listing is written as three
listing files in landing-time order, and the stream is started, stopped and
restarted as they arrive.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedstage.operators.clean import clean, spec_from_mappings
from feedstage.sources.tables import FeedStore, lines_of
from feedstage.streaming import history as streams
from tests.compare import _norm


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    store = FeedStore(spark, f"{data_dir}/sf0.001")
    listing = store.listing()
    times = listing.select(F.percentile_approx(F.unix_micros("modification_time"), [0.33, 0.66])).first()[0]
    t = F.unix_micros("modification_time")
    parts = [listing.where(t <= times[0]), listing.where((t > times[0]) & (t <= times[1])), listing.where(t > times[1])]
    staged = tmp_path_factory.mktemp("staged")
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(str(staged / f"part{i}"))
    return store, listing, staged, len(parts)


def _land(staged, folder, i):
    """Move one staged listing file into the landing folder under a listing name."""
    src = next(p for p in (staged / f"part{i}").iterdir() if p.suffix == ".parquet")
    (folder / f"feed_files_{i}.parquet").write_bytes(src.read_bytes())


def test_history_stream_restarts(spark, landing, tmp_path):
    store, listing, staged, n = landing
    spec = spec_from_mappings(store.feed_mappings(), "Transaction")
    land = tmp_path / "landing"
    land.mkdir()
    out, ckpt = str(tmp_path / "history"), str(tmp_path / "ckpt")
    for i in range(n):
        _land(staged, land, i)
        q = streams.start_history_stream(spark, str(land), listing.schema, lambda: store.records("Transaction"), spec, out, ckpt)
        q.awaitTermination()
    q = streams.start_history_stream(spark, str(land), listing.schema, lambda: store.records("Transaction"), spec, out, ckpt)
    q.awaitTermination()
    got = streams.read_history(spark, out)
    every = lines_of(store.records("Transaction"), listing.where(F.col("feed") == "Transaction"))
    expected = clean(every, spec, keep=("file_id", "line_number"))
    assert got.count() == expected.count()
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_latest_positions_stream_restarts(spark, landing, tmp_path):
    store, listing, staged, n = landing
    spec = spec_from_mappings(store.feed_mappings(), "Position")
    land = tmp_path / "landing"
    land.mkdir()
    root, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i in range(n):
        _land(staged, land, i)
        streams.start_latest_positions_stream(spark, str(land), listing.schema, lambda: store.records("Position"), spec,
                                              root, ckpt).awaitTermination()
    got = streams.latest_table(spark, root)
    one_shot = streams.merge_latest(None, streams.latest_position_candidates(listing, store.records("Position"), spec))
    assert _rows(got) == _rows(one_shot.select(*got.columns))
    replay = streams.merge_latest(got, streams.latest_position_candidates(listing, store.records("Position"), spec))
    assert _rows(replay.select(*got.columns)) == _rows(got)


def test_delivery_counts_stream_restarts(spark, landing, tmp_path):
    store, listing, staged, n = landing
    land = tmp_path / "landing"
    land.mkdir()
    root, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for i in range(n):
        _land(staged, land, i)
        streams.start_delivery_counts_stream(spark, str(land), listing.schema, root, ckpt).awaitTermination()
    got = streams.latest_table(spark, root)
    assert _rows(got) == _rows(streams.delivery_counts(listing).select(*got.columns))
