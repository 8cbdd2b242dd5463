"""Find the phrases of a corpus: words that stand together more often than apart.

Phrases are counted in two passes. The first finds out which can be frequent at
all. Every phrase belongs to one partition by its hash, and each partition keeps
a Misra-Gries summary: a bounded set of counters, all lowered together when
there are too many. With more counters than the partition's occurrences divided
by the wanted count, no frequent phrase can be lost. The second pass counts only
those phrases, exactly and by their text.

The first pass starts with single words and goes on to longer phrases, which
are only counted where all shorter phrases inside them survived. Survivors go
to the tasks as a bitmap of fixed size, so a few others pass too, and the second
pass drops them. Every task adds up its own run of texts first, so a phrase that
is everywhere sends one row per run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstage.llm.fragments import text_groups
from feedstage.llm.repeats import _longs
from feedstage.llm.suffix_tree import _saved, _Sieve

RUN_CHARS = 2_000_000  # text whose phrases a task adds up at once
PARTITION_BYTES = 16_000_000  # text for each hash partition, so that one partition's summary stays small
SUMMARIES = 16  # runs that are merged into a summary at once
BREAK = b"\xff"  # stands between pieces; no UTF-8 text has this byte
BREAKS = bytes(BREAK[0] if chr(c) in ".,;:!?\n\v\f\r" else ord(" ") if chr(c) == "\t" else c for c in range(256))
BASE = 0x9E3779B97F4A7C15
NO_LANGUAGE = "und"


def _powers(count: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, base, np.uint64))


class _Run:
    """The words of a few texts one after another, as hashes, found in the texts' joined bytes."""

    def __init__(self, texts: list[str], groups: np.ndarray):
        joined = [t.encode().lower().translate(BREAKS) + BREAK for t in texts]
        self.bytes = b"".join(joined)
        codes = np.frombuffer(self.bytes, np.uint8)
        breaks = codes == BREAK[0]
        edges = np.flatnonzero(np.diff(breaks | (codes == ord(" ")), prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        # A word's hash is a polynomial in its bytes, from sums up to every byte.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * _powers(len(codes), BASE))])
        hashes = (sums[self.ends] - sums[self.starts]) * _powers(len(codes), pow(BASE, -1, 1 << 64))[self.starts]
        self.codes = hashes ^ hashes >> np.uint64(32)
        self.piece = np.cumsum(breaks)[self.starts]
        self.text = np.searchsorted(np.cumsum([len(t) for t in joined]), self.starts, "right")
        self.group = groups[self.text]  # a hash of the text's group, for every word

    def phrase(self, at: int, length: int) -> str:
        return b" ".join(self.bytes[self.starts[at] : self.ends[at + length - 1]].split()).decode()

    def keys(self, length: int) -> np.ndarray:
        """A key for the ``length`` words from each word on, different in every group."""
        count = max(len(self.codes) - length + 1, 0)
        key = self.group[:count].copy()
        for at in range(length):
            key = key * np.uint64(BASE) + self.codes[at : at + count]
        return key ^ key >> np.uint64(29)

    def admitted(self, length: int, sieves: list[_Sieve]) -> np.ndarray:
        """Where phrases of ``length`` words begin whose shorter ones all survived."""
        count = max(len(self.codes) - length + 1, 0)
        inside = self.piece[:count] == self.piece[length - 1 : length - 1 + count]
        if length > 1:
            shorter = min(length - 1, len(sieves))
            survived = sieves[shorter - 1](self.keys(shorter))
            for at in range(length - shorter + 1):
                inside &= survived[at : at + count]
        return np.flatnonzero(inside)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, _Run]]:
    """The groups' names, the group of every word, and the words, for runs of (group, text) rows."""
    for batch in batches:
        row = 0
        for texts in text_groups(batch.column(1), RUN_CHARS):
            names = batch.column(0).slice(row, len(texts)).dictionary_encode()
            hashes = np.array([xxhash.xxh64_intdigest(n) for n in names.dictionary.to_pylist()], np.uint64)
            of = names.indices.to_numpy()
            run = _Run(texts, hashes[of])
            yield names.dictionary.to_pylist(), of[run.text], run
            row += len(texts)


def _partition_counts(texts: DataFrame, partitions: int, lengths: list[int], sieves: list[_Sieve]) -> DataFrame:
    """(part, mass, keys, counts): what every run of texts adds to each hash partition, for phrases that can be frequent.

    ``mass`` is the sum of the counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, run in _runs(batches):
            keys, counts = np.unique(np.concatenate([run.keys(length)[run.admitted(length, sieves)] for length in lengths]), return_counts=True)
            part = ((keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)  # ascends with the key
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            edges = pa.array([*begins.tolist(), len(part)], pa.int32())
            mass = np.add.reduceat(counts, begins) if len(begins) else counts
            lists = (pa.ListArray.from_arrays(edges, c) for c in (_longs(keys), pa.array(counts.astype(np.int32))))
            yield pa.record_batch([pa.array(part[begins]), pa.array(mass), *lists], ["part", "mass", "keys", "counts"])

    return texts.mapInArrow(count, "part long, mass long, keys array<long>, counts array<int>")


class Summary:
    """Misra-Gries counters of up to ``capacity`` keys.

    Counts are too low by ``lowered`` at most, which is less than all occurrences over ``capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lowered = capacity, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray, lowered: int = 0) -> None:
        """Add another summary's counters, or plain counts."""
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        self.keys, first = np.unique(keys[order], return_index=True)
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts
        over = len(self.keys) - self.capacity
        self.lowered += lowered
        if over > 0:
            cut = int(np.partition(self.counts, over - 1)[over - 1])
            self.lowered += cut
            self.counts = self.counts - cut
            self.keys, self.counts = self.keys[self.counts > 0], self.counts[self.counts > 0]

    def reaching(self, least: int) -> np.ndarray:
        """The keys that may have occurred ``least`` times."""
        return self.keys[self.counts + self.lowered >= least]


def _survivors(counts: DataFrame, least: int) -> DataFrame:
    """(key): all phrases that occur ``least`` times, and some others, from one summary per hash partition."""
    part = Window.partitionBy("part")
    gathered = counts.select("part", (F.floor(F.sum("mass").over(part) / least) + 1).alias("capacity"), "keys", "counts")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, Summary(0)
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch.column(0).to_numpy(), prepend=-1, append=-1)).tolist()
            for a, b in zip(edges, edges[1:]):
                if batch.column(0)[a].as_py() != part:
                    yield pa.record_batch([pa.array(summary.reaching(least))], ["key"])
                    part, summary = batch.column(0)[a].as_py(), Summary(batch.column(1)[a].as_py())
                for at in range(a, b, SUMMARIES):  # a few runs at a time
                    rows = batch.slice(at, min(SUMMARIES, b - at))
                    summary.merge(rows.column(2).flatten().to_numpy(), rows.column(3).flatten().to_numpy().astype(np.int64))
        yield pa.record_batch([pa.array(summary.reaching(least))], ["key"])

    return _saved(gathered.mapInArrow(summarise, "key long"), "phrase-survivors")


def _exact_counts(texts: DataFrame, longest: int, sieves: list[_Sieve]) -> DataFrame:
    """(group, phrase, length, n): the exact counts of phrases that survived; ``phrase`` is null for a group's number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, of, run in _runs(batches):
            totals = np.bincount(of, minlength=len(names))
            rows = [(names, [None] * len(names), [0] * len(names), totals.tolist())]
            for length in range(1, longest + 1):
                at, keys = run.admitted(length, sieves), run.keys(length)
                at = at[sieves[min(length, len(sieves)) - 1](keys[at])]
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first].tolist()
                rows.append(([names[of[i]] for i in at], [run.phrase(i, length) for i in at], [length] * len(at), n.tolist()))
            groups, phrases, lengths, counts = (sum(column, []) for column in zip(*rows))
            yield pa.record_batch([pa.array(groups, pa.string()), pa.array(phrases, pa.string()), pa.array(lengths, pa.int32()), pa.array(counts, pa.int64())], ["group", "phrase", "length", "n"])

    counted = texts.mapInArrow(count, "group string, phrase string, length int, n long")
    return counted.groupBy("group", "phrase", "length").agg(F.sum("n").alias("n"))


def _words(phrase: Column, start: Column | int, length: Column | int) -> Column:
    """``length`` words of a phrase from word ``start`` on, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, group_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(group, phrase, length, n): everything of up to ``longest`` words that occurs ``least`` times in a group, exactly counted.

    One row more per group has a null phrase, length 0 and the number of all words.
    """
    texts = docs.select(F.coalesce(F.col(group_column).cast("string"), F.lit(NO_LANGUAGE)).alias("group"), F.col(text_column).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    sieves: list[_Sieve] = []
    for lengths in ([1], [2], list(range(3, longest + 1))):
        if lengths and lengths[0] <= longest:
            sieves.append(_Sieve(_survivors(_partition_counts(texts, size // PARTITION_BYTES + 1, lengths, sieves), least), "key"))
    counted = _exact_counts(texts, longest, sieves)
    return _saved(counted.where((F.col("n") >= least) | F.col("phrase").isNull()), "frequent-phrases")


def find_collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, share: int = 80, top: int | None = None, group_column: str = "lang", text_column: str = "text",
) -> DataFrame:
    """(group, rank, phrase, a, l, r, n, score): phrases of two or more words, those that hold together best first.

    A-Z count as lower case. Texts are cut into pieces at ``. , ; : ! ?`` and
    line ends, and phrases lie within a piece. ``a`` is how often the phrase
    occurs in its group, ``n`` the group's number of words. Cut in two, a phrase
    has parts that occur ``l`` and ``r`` times, and its score is two million
    times ``a`` over their sum, rounded down. The cut with the lowest score
    counts, of equal ones the first. A phrase inside a longer one that occurs
    ``share`` percent as often is left out.

    Ties go to the more frequent phrase, then by the phrase's bytes. With
    ``top``, each group has that many rows at most. Null texts count as empty,
    texts without a group form the group ``und``, and repeated rows count again.
    """
    counted = frequent_phrases(docs, least, longest, group_column, text_column)
    known = counted.where("phrase IS NOT NULL")
    phrases = known.where("length > 1")

    cuts = phrases.select("group", "phrase", "length", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": _words(F.col("phrase"), 1, F.col("cut")), "rest": _words(F.col("phrase"), F.col("cut") + 1, F.col("length"))})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("group", F.col("phrase").alias(part), F.col("n").alias(count)), ["group", part])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = cuts.groupBy("group", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    begins = F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1))
    sizes = phrases.where("length > 2").select("group", "phrase", "length", "n", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    inner = sizes.select("group", "n", "phrase", "size", begins.alias("at")).select("group", _words(F.col("phrase"), F.col("at"), F.col("size")).alias("phrase"), "n")
    around = inner.groupBy("group", "phrase").agg(F.max("n").alias("longer"))

    best = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.join(around, ["group", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {share} * a")).withColumn("rank", F.row_number().over(best).cast("long"))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    words = counted.where("phrase IS NULL").select("group", F.col("n"))
    return ranked.join(words, "group").select(F.col("group").alias(group_column), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
