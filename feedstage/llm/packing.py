"""Pack tokenised documents into as few fixed-length sequences as possible.

A document longer than a sequence is cut into full pieces and one rest. Pieces
of equal length are interchangeable, so the packing problem is fully described
by how many pieces there are of each length: at most ``capacity`` numbers, at
any size of the corpus. ``plan_bins`` solves that small problem by bin
completion, and Spark carries the plan out: every piece gets its rank among
those of its length, and the rank names its sequence and place.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstage.llm.fragments import FragmentEncoder, text_groups
from feedstage.session import run_folder

MARK_AFTER_LETTER = r"(\p{L})([.,;:!?#$%&*()\[\]\"/-])"
RANKED_ROWS = 50_000  # pieces of one length that one task ranks


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a bin, number of such bins) by best-fit decreasing: each length goes where it leaves least room."""
    open_bins: dict[int, list[list]] = {}  # room left: [contents, how many]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_bins if r >= length), default=None)
            contents, bins = open_bins[room].pop() if room is not None else [(), left]
            if room is not None and not open_bins[room]:
                del open_bins[room]
            room = capacity if room is None else room
            each = min(room // length, left)
            filled = min(bins, left // each)
            if bins > filled and contents:
                open_bins.setdefault(room, []).append([contents, bins - filled])
            open_bins.setdefault(room - each * length, []).append([contents + (length,) * each, filled])
            left -= each * filled
    return [(tuple(c), n) for groups in open_bins.values() for c, n in groups]


def _fillings(have: np.ndarray, room: int, largest: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with available lengths up to ``largest``, fullest first for each leading length.

    A single length that fills the room dominates every other filling, since
    any other's parts would fit in its place. Otherwise each leading length,
    from the largest that fits, is completed as full as possible; a filling
    that leaves room for another available piece is dominated and not listed.
    """
    lengths = np.flatnonzero(have[: min(room, largest) + 1])[::-1]
    if not len(lengths):
        yield ()
        return
    if lengths[0] == room:
        yield (room,)
        return
    rest = room - lengths
    exact = (rest <= lengths) & (have[rest] > (rest == lengths))
    for first in lengths[exact].tolist():
        yield (first, room - first)
    partial = lengths[~exact].tolist()
    for first in partial:
        have[first] -= 1
        inner = next(_fillings(have, room - first, first))
        have[first] += 1
        yield (first, *inner)


def plan_bins(counts: dict[int, int], capacity: int, steps: int = 10_000) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a bin, number of such bins) for all pieces, in as few bins as the search finds.

    Depth-first branch and bound: the largest remaining piece opens a bin, its
    undominated completions are the branches, and a branch ends once the waste
    so far shows that it can't beat the best plan known. The first such plan is
    the best-fit one. A completion is used as often as pieces allow, so a
    branch is at most ``capacity`` completions deep. The search stops at a plan
    that meets the lower bound (all tokens over the capacity), or after
    ``steps`` completions with the best plan found.
    """
    counts = {length: n for length, n in counts.items() if n > 0}
    total = sum(length * n for length, n in counts.items())
    bound = -(-total // capacity)
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    have = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        have[length] = n
    taken: list[tuple[tuple[int, ...], int]] = []
    waste = 0

    def branches() -> Iterator[tuple[int, ...]]:
        largest = int(np.flatnonzero(have)[-1])
        have[largest] -= 1
        options = _fillings(have, capacity - largest, largest)
        while True:  # the generator reads ``have`` only while it runs
            filling = next(options, None)
            have[largest] += 1
            if filling is None:
                return
            yield (largest, *filling)
            have[largest] -= 1

    stack = [branches()] if counts else []
    while stack and fewest > bound and steps:
        if len(taken) == len(stack):  # back from a finished branch
            filling, n = taken.pop()
            for length in filling:
                have[length] += n
            waste -= n * (capacity - sum(filling))
        filling = next(stack[-1], None)
        if filling is None:
            stack.pop()
            continue
        steps -= 1
        n = min(int(have[length]) // filling.count(length) for length in set(filling))
        for length in filling:
            have[length] -= n
        waste += n * (capacity - sum(filling))
        taken.append((filling, n))
        if -(-(total + waste) // capacity) >= fewest:
            continue
        if have.any():
            stack.append(branches())
        else:
            best, fewest = list(taken), sum(n for _, n in taken)
    return best


def _words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts' words in lower case, and how many each text has; marks after a letter are words of their own.

    Texts with ``<|`` keep their case, since special tokens are matched as written.
    """
    whole = pa.array(texts, pa.large_string())
    lower = pc.if_else(pc.match_substring(whole, "<|"), whole, pc.ascii_lower(whole))
    spaced = pc.replace_substring_regex(pc.replace_substring(lower, "\n", " "), MARK_AFTER_LETTER, r"\1 \2")
    words = pc.split_pattern(spaced, " ")
    return words.flatten().dictionary_encode(), pc.list_value_length(words).to_numpy()


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> FragmentEncoder:
    return FragmentEncoder(tokenizer_file, joiner=" ")


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's tokens and its end id, cut into pieces of at most ``capacity``.

    For vocabularies that drop white space and case and keep letters apart from
    punctuation: each word is encoded on its own.
    """
    names = ["piece", "start", "length", "ids_crc32"]
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("piece", T.IntegerType()), *(T.StructField(n, T.LongType()) for n in names[1:]),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file), np.array([end_id], "<u4")
        for batch in batches:
            at, rows = 0, []
            for texts in text_groups(batch.column(1)):
                words, each = _words(texts)
                ids, sizes = encoder.encode(words)
                ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(each)])]
                for i, (a, b) in enumerate(zip(ends, ends[1:]), at):
                    tokens = np.concatenate([ids[a:b], end])
                    for n, start in enumerate(range(0, len(tokens), capacity)):
                        piece = tokens[start : start + capacity]
                        rows.append((i, n, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes())))
                at += len(texts)
            owner, *values = zip(*rows) if rows else [()] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([batch.column(0).take(pa.array(owner, pa.int64())), *map(pa.array, values, kinds)], schema.names)

    return docs.select(id_column, F.col(text_column)).mapInArrow(cut, schema)


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, end rank, pieces per bin, first bin, offset) for every length of every kind of bin."""
    rows, ranks, bins = [], {}, 0
    for contents, n in plan:
        offset = 0
        for length in sorted(set(contents), reverse=True):
            each = contents.count(length)
            first = ranks.get(length, 0)
            ranks[length] = first + each * n
            rows.append((length, first, ranks[length], each, bins, offset))
            offset += each * length
        bins += n
    return rows


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset): where every piece of every document goes.

    Each document is its ids and ``end_id``; a null or empty text is the end id
    alone. Sequences hold at most ``capacity`` tokens without gaps, and only
    longer documents are cut. Repeated rows are packed as documents of their
    own, null ids stay null, and an empty table gives no rows. The pieces are
    written to the checkpoint folder first, so no text is tokenised twice.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "pieces")
    pieces(docs, tokenizer_file, end_id, capacity, id_column, text_column).write.parquet(folder)
    cut = spark.read.parquet(folder)
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most ``capacity`` rows
    slots = spark.createDataFrame(
        _slots(plan_bins(counts, capacity)), "length long, first_rank long, end_rank long, each long, first_bin long, begin long",
    )
    # A common length is ranked in shares, each by one task; a share's ranks follow those of the shares before it.
    shares = F.ceil(F.col("n") / RANKED_ROWS)
    sizes = spark.createDataFrame(list(counts.items()), "length long, n long").select("length", shares.alias("shares"))
    share = F.pmod(F.xxhash64(id_column, "piece", "ids_crc32"), F.col("shares"))
    spread = cut.join(F.broadcast(sizes), "length").withColumn("share", share)
    before = Window.partitionBy("length").orderBy("share")
    starts = spread.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "share", (F.sum("n").over(before) - F.col("n")).alias("share_start"),
    )
    within = Window.partitionBy("length", "share").orderBy(id_column, "piece", "ids_crc32")
    ranked = spread.withColumn("place", F.row_number().over(within) - 1).join(starts, ["length", "share"])
    ranked = ranked.withColumn("rank", F.col("share_start") + F.col("place"))
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    turn = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), "length").where(inside).select(
        id_column, "piece", "start", "length", "ids_crc32",
        (F.col("first_bin") + F.floor(turn / F.col("each"))).alias("sequence_id"),
        (F.col("begin") + turn % F.col("each") * F.col("length")).alias("offset"),
    )
