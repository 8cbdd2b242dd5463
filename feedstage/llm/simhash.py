"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, one vote each of all word shingles of the whole
text. With its bits in ``BLOCKS`` blocks, two fingerprints that differ in at
most ``distance`` bits agree on at least ``BLOCKS - distance`` whole blocks, so
every close pair meets under some choice of that many blocks. Distinct
fingerprints are joined on those choices and each meeting is verified by
Hamming distance. What leaves a task is one link per fingerprint, not every
pair, and a crowded choice is compared in shares by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstage.operators.graph import connected_components
from feedstage.session import run_folder

BITS = 64
BLOCKS = 7
SHARE = 2_000  # fingerprints of one crowded choice of blocks that a task compares with as many others


def _shingle_hash(shingle: bytes) -> int:
    return xxhash.xxh64_intdigest(shingle, 42)


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words, as a signed integer; 0 for a text without words.

    A-Z count as lower case, words end at ASCII white space, repeated shingles
    vote each time, and a text with fewer words is one shingle.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    n = max(1, len(parts) - words + 1)
    starts, stops = [0, *(ends[: n - 1] + 1).tolist()], ends[min(words, len(parts)) - 1 :].tolist()
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, 50_000):  # bounds the memory of a very long text
        hashes = [_shingle_hash(joined[a:b]) for a, b in zip(starts[at : at + 50_000], stops[at : at + 50_000])]
        codes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(codes, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint long): one row per document."""
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("fingerprint", T.LongType())])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), words) for t in batch.column(1)], pa.int64())
            yield pa.record_batch([batch.column(0), found], schema.names)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(vote, schema)


def _masks(distance: int) -> list[int]:
    """The bits of every choice of blocks on which close fingerprints may agree, as signed integers."""
    edges = np.linspace(0, BITS, max(BLOCKS, distance + 1) + 1).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, len(blocks) - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _linked(group: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verified pairs of fingerprints whose rows share a group; rows are sorted by group."""
    step = 1
    here = np.arange(len(group) - 1)
    while len(here):
        here = here[here + step < len(group)]
        here = here[group[here] == group[here + step]]
        close = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= distance]
        yield prints[close], prints[close + step]
        step += 1


def _spanning(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs connect, one per fingerprint: each with the least it reaches."""
    found = [p for p in pairs if len(p[0])]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    nodes, ends = np.unique(np.concatenate([np.concatenate(side) for side in zip(*found)]), return_inverse=True)
    a, b = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(after, side, least)
        after = after[after]
        if np.array_equal(after, label):
            break
        label = after
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """(src, dst): links that join all fingerprints reachable over steps of at most ``distance`` bits.

    ``prints`` has distinct values in the column ``fingerprint``.
    """
    choices = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(_masks(distance))]
    keyed = prints.select("fingerprint", F.explode(F.array(*choices)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("shares", F.ceil(F.col("n") / SHARE))
    # A choice with many fingerprints is dealt into shares; every two shares meet in a group of their own.
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("shares"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    met = keyed.join(shared, "key").select("fingerprint", "key", mine.alias("mine"), other.alias("other")).select(
        "fingerprint", F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("meeting"),
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_group, kept_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            src, dst = _spanning(_linked(group, prints, distance))
            return pa.record_batch([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

        for batch in batches:
            group = np.concatenate([kept_group, batch.column(0).to_numpy()])
            prints = np.concatenate([kept_prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(group, group[-1]) if len(group) else 0  # the last group may go on in the next batch
            yield links(group[:whole], prints[:whole])
            kept_group, kept_prints = group[whole:], prints[whole:]
        yield links(kept_group, kept_prints)

    together = met.select("meeting", "fingerprint").repartition("meeting").sortWithinPartitions("meeting")
    return together.mapInArrow(link, "src long, dst long").distinct()


def near_duplicate_groups(
    docs: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id): every document with its fingerprint and the smallest id it is linked to.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits, and links carry on from document to document. ``fingerprint`` is 16
    hex digits. Null and empty texts have the fingerprint zero and are linked
    like any other. Repeated rows share a component; a row without an id has
    the component of its fingerprint, null if no document in it has an id.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")
    fingerprints(docs, words, id_column, text_column).write.parquet(folder)
    found = spark.read.parquet(folder)
    smallest = found.groupBy("fingerprint").agg(F.min("id").alias("id"))
    components = connected_components(close_links(smallest, distance)).withColumnRenamed("node", "fingerprint")
    named = smallest.join(components, "fingerprint")
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_linked = named.join(least, "component").select("fingerprint", "component_id")
    of_all = smallest.join(of_linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return found.join(of_all, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The documents of which none is linked to one with a smaller id: one of every near-duplicate group.

    Rows without an id can't be named as duplicates and stay; rows that repeat
    an id stay or go together.
    """
    groups = near_duplicate_groups(docs, words, distance, id_column, text_column)
    dropped = groups.where(F.col("component_id") < F.col(id_column)).select(id_column)
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
