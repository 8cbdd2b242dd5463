"""Score texts with a probabilistic suffix tree over words.

A node stands for the words just before another one. Every run of words that
occurs often enough is tested, and is kept as a node where the words that follow
it are distributed differently enough from what follows its shorter suffix.
Each node's distribution leans on its suffix's, and a word is scored by the
longest kept node that its past matches. The tree grows deeper until a whole
depth adds no node.

The tree grows with the corpus, so it is a distributed table. The logarithm of
a text's probability is a sum over its runs of words: a kept node adds what its
suffix's distribution weighs in it, and a follower of a node adds by how much
it is likelier than that. Runs that are not in the table add nothing. The values
of the commonest runs are sent to every task, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstage.session import run_folder

NODE_COUNT = 20  # occurrences from which a run of words can be a node
FOLLOWER_COUNT = 2  # … from which a node stores a follower; the others are left to its suffix
SENT_SHARE = 3e-7  # runs from this share of the tokens on are looked up in the tasks, the others by a join
SLOTS_LOG = 26  # bits of a sieve, as a power of two
PART_LOG = 20  # … of the part that one call marks
DEALT = "share long, columns binary"
DIVERGENCE = 0.02  # nats a word by which a node must differ from its suffix
GROUP_BYTES = 2_000_000  # text that is split into words at once
SHARE_TOKENS = 1_000_000  # tokens for each share of the keys, so that one share's counts stay small
DEALT_ROWS = 500_000  # counted runs from which a task sends them on
GATHERED = 1_000_000  # words or runs that a task adds up before it sends them
MIXERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)  # odd multipliers with well spread bits
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this, a query's shuffle files go as soon as it has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _written(table: DataFrame, folder: str) -> DataFrame:
    with _shuffles_removed(table.sparkSession):
        table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _saved(table: DataFrame, name: str) -> DataFrame:
    """A table written and read again; its shuffle files have no further use and go at once."""
    return _written(table, run_folder(table.sparkSession, name))


@contextmanager
def _briefly_saved(table: DataFrame, name: str) -> Iterator[DataFrame]:
    """A table written for the time of a block and then deleted; nothing read later may depend on it."""
    spark, folder = table.sparkSession, run_folder(table.sparkSession, name)
    try:
        yield _written(table, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of some texts, one text after the other, and each text's number of tokens."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # One space at the end makes the split close with an empty word, which stands for the end.
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, pc.if_else(pc.equal(texts, ""), "", " "), ""))
    flat = words.flatten()
    edges = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset : flat.offset + len(flat) + 1].astype(np.int64)
    letters = flat.buffers()[2]
    joined = np.frombuffer((letters.to_pybytes() if letters else b"") + bytes(8), np.uint8)
    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))  # the eight bytes from every place on
    at, left = edges[:-1], np.diff(edges)
    hashes, open_words = (left + 1).astype(np.uint64) * MIXERS[0], np.arange(len(left))
    while len(open_words):
        begin, size = at[open_words], left[open_words]
        unused = (8 * np.clip(8 - size, 0, 7)).astype(np.uint64)
        mixed = (hashes[open_words] ^ (eights[begin] << unused) * (size > 0)) * MIXERS[1]
        mixed = (mixed ^ mixed >> np.uint64(29)) * MIXERS[2]
        hashes[open_words] = mixed ^ mixed >> np.uint64(32)
        at, left = at + 8, left - 8
        open_words = open_words[left[open_words] > 0]
    return hashes.view(np.int64), pc.list_value_length(words).to_numpy().astype(np.int64)


END = int(_hashes(pa.array([""]))[0][0])  # closes every text and precedes its first word; no word is empty


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often every word of the column ``text`` occurs; words go by a 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(t.words for _, t in _texts_of(batches, 0)):
            yield pa.record_batch(list(map(pa.array, np.unique(np.concatenate(held), return_counts=True))), ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _followed(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The keys of runs with one more word at their end; a word's own key is its hash, the empty run's is 0."""
    run = run.view(np.uint64)
    return (run << np.uint64(1) | run >> np.uint64(63)).view(np.int64) ^ word


def _without_last(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The keys of runs before ``_followed`` added a word."""
    run = (run ^ word).view(np.uint64)
    return (run >> np.uint64(1) | run << np.uint64(63)).view(np.int64)


def _followed_column(run: str, word: str) -> Column:
    """``_followed`` of two columns."""
    return F.shiftleft(run, 1).bitwiseOR(F.shiftrightunsigned(run, 63)).bitwiseXOR(F.col(word))


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The places of keys in a sorted table, -1 where they are missing."""
    if not len(table):
        return np.full(len(keys), -1, np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _dealt(share: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """Columns cut where the share they belong to changes, one row of bytes for each share."""
    begins = np.flatnonzero(np.diff(share.astype(np.int64), prepend=-1))
    cuts = [columns[:, a:b].tobytes() for a, b in zip(begins, [*begins[1:], len(share)])]
    return pa.record_batch([pa.array(share[begins].astype(np.int64)), pa.array(cuts, pa.binary())], ["share", "columns"])


def _share(keys: np.ndarray, shares: int) -> np.ndarray:
    """Which of so many equal shares each key falls in; ascends with the unsigned key."""
    return (keys.view(np.uint64) >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)


def _share_column(key: str, shares: int) -> Column:
    """``_share`` of a column."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 32) * F.lit(shares).cast("long"), 32)


class _Sieve:
    """Lets all keys of a table's column pass and few others, in a fixed size; what passes is still joined to the table."""

    def __init__(self, table: DataFrame, column: str):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for held in _gathered(b.column(0).to_numpy() for b in batches):
                slots = np.sort(np.concatenate(held).view(np.uint64) >> np.uint64(64 - SLOTS_LOG)).astype(np.uint32)
                yield _dealt(slots >> PART_LOG, slots[None] & (1 << PART_LOG) - 1)

        def mark(slots: pa.Table) -> pa.Table:
            marks = np.zeros(1 << PART_LOG, bool)
            for columns in slots["columns"]:
                marks[np.frombuffer(columns.as_py(), np.uint32)] = True
            return pa.table([slots["share"][:1], pa.array([np.packbits(marks, bitorder="little").tobytes()])], ["part", "bits"])

        self.bits = np.zeros((1 << SLOTS_LOG - PART_LOG, 1 << PART_LOG - 3), np.uint8)
        with _shuffles_removed(table.sparkSession):
            found = table.select(column).mapInArrow(deal, DEALT).groupBy("share").applyInArrow(mark, "part long, bits binary").collect()
        for part, bits in found:
            self.bits[part] = np.frombuffer(bits, np.uint8)
        self.bits = self.bits.ravel()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) >> np.uint64(64 - SLOTS_LOG)).astype(np.int64)
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


@dataclass
class _Texts:
    """A few whole texts, one after the other."""

    first_row: int  # in the batch they are from
    sizes: np.ndarray
    words: np.ndarray  # hashes

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, … words: the keys of the runs that end with each token, and whether they lie within its text."""
        starts = np.cumsum(self.sizes) - self.sizes
        place = np.arange(len(self.words)) - np.repeat(starts, self.sizes)
        keys, length = self.words, 1
        while True:
            yield keys, place >= length - 2  # the end before a text counts as its first word's past
            keys, length = _followed(np.concatenate([[END] if length == 1 else [0], keys[:-1]]), self.words), length + 1


def _texts_of(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, _Texts]]:
    for batch in batches:
        texts = batch.column(column)
        group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // GROUP_BYTES
        edges = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(texts)]
        for begin, end in zip(edges, edges[1:]):
            words, sizes = _hashes(texts.slice(begin, end - begin))
            yield batch, _Texts(begin, sizes, words)
    pa.default_memory_pool().release_unused()  # a worker lives on after the task, beside its executor's heap


def _gathered(parts: Iterator[np.ndarray], size: int = GATHERED) -> Iterator[list[np.ndarray]]:
    """Arrays in lists of some ``size`` columns each, to be added up together."""
    held: list[np.ndarray] = []
    for part in parts:
        held.append(part)
        if sum(p.shape[-1] for p in held) > size:
            yield held
            held = []
    if held:
        yield held


@dataclass
class SuffixTree:
    """What was learned: sizes, and for each depth the followers and the kept nodes."""

    tokens: int
    types: int
    followers: list[DataFrame] = field(default_factory=list)  # key, n, word, chance, gain (null where the node is not kept)
    nodes: list[DataFrame] = field(default_factory=list)  # key, n, lean: the share that is left to the suffix


def _added(columns: np.ndarray) -> np.ndarray:
    """Counted rows, one for each key in ascending order; the first column is the key, the last the count."""
    order = np.argsort(columns[0].view(np.uint64))
    keys = columns[0][order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    added = columns[:, order[first]]
    if len(first):
        added[-1] = np.add.reduceat(columns[-1][order], first)
    return added


def _count_followers(texts: DataFrame, nodes: DataFrame, depth: int, depths: int, tokens: int) -> DataFrame:
    """(depth, node, suffix, word, n): what follows the runs of ``depth`` words in ``nodes``, and maybe other runs.

    Longer runs that end with one of these are counted too, up to ``depths``
    lengths in one reading of the texts. Most followers occur once, so they are
    shuffled as whole columns, dealt over shares of the keys, and only those
    that stay become rows.
    """
    sieve, shares = _Sieve(nodes, "key"), tokens // SHARE_TOKENS + 1

    def followers(texts: _Texts) -> np.ndarray:
        suffix = node = np.zeros(len(texts.words), np.int64)
        use, seen = None, []
        for length, (keys, inside) in zip(range(depth + depths), texts.runs()):
            if length >= depth:
                before = np.concatenate([[END if length == 1 else 0], node[:-1]])
                use = np.flatnonzero(inside & sieve(before)) if use is None else use[inside[use]]
                seen.append(np.stack([keys[use], np.full(len(use), length), np.where(use > 0, suffix[use - 1], 0), texts.words[use], np.ones(len(use), np.int64)]))
            suffix, node = node, keys
        return _added(np.concatenate(seen, axis=1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered((followers(t) for _, t in _texts_of(batches, 0)), DEALT_ROWS):
            columns = _added(np.concatenate(held, axis=1)) if len(held) > 1 else held[0]
            yield _dealt(_share(columns[0], shares), columns)

    def add(share: pa.Table) -> pa.Table:
        columns = _added(np.concatenate([np.frombuffer(c.as_py(), np.int64).reshape(5, -1) for c in share["columns"]], axis=1))
        key, depth, suffix, word, n = columns[:, columns[-1] >= FOLLOWER_COUNT]
        return pa.table([depth, _without_last(key, word), suffix, word, n], ["depth", "node", "suffix", "word", "n"])

    dealt = texts.select("text").mapInArrow(deal, DEALT)
    return dealt.groupBy("share").applyInArrow(add, "depth long, node long, suffix long, word long, n long")


def _grow(tree: SuffixTree, pairs: DataFrame, nodes: DataFrame, shorter: DataFrame) -> bool:
    """Add one depth to the tree, whose nodes are among ``nodes`` (key, n); returns whether any was kept.

    ``pairs`` are the counted followers, and ``shorter`` has the chance of every follower of the suffixes.
    """
    total, single = F.col("total"), F.col("total") - F.col("stored")
    weights = pairs.groupBy("node").agg(F.sum("n").alias("stored"), F.count(F.lit(1)).alias("words"))
    weights = weights.join(nodes.select(F.col("key").alias("node"), F.col("n").alias("total")), "node")
    # The suffix weighs as much as there are different followers; those seen once aren't stored and are left to it as well.
    types = F.col("words") + single
    weights = weights.select("node", "total", (total + types).alias("mass"), ((types + single) / (total + types)).alias("lean"))
    suffix_chance = shorter.select(F.col("key").alias("shorter"), F.col("chance").alias("given"))
    tested = pairs.join(weights, "node").withColumn("shorter", _followed_column("suffix", "word")).join(suffix_chance, "shorter")
    own = F.col("n") / F.col("mass") + F.col("lean") * F.col("given")
    # Divergence from the suffix: over the stored followers, and over what is left to the suffix's own distribution.
    divergence = F.sum(own * F.log(own / F.col("given"))) + F.greatest(1 - F.sum(own), F.lit(0.0)) * F.log(F.first("lean"))
    # What a node saves over all its places must be worth more than naming it takes.
    least = F.greatest(F.lit(DIVERGENCE), float(np.log(tree.tokens)) / F.col("n"))
    is_kept = F.col("kept").isNotNull()
    with _briefly_saved(tested.select("node", "word", "n", "total", "mass", "lean", "given"), "tested") as tested:
        kept = tested.groupBy("node").agg(F.first("total").alias("n"), F.first("lean").alias("lean"), divergence.alias("divergence"))
        kept = _saved(kept.where(F.col("divergence") >= least).select(F.col("node").alias("key"), "n", "lean"), "nodes")
        tree.nodes.append(kept)
        tree.followers.append(_saved(tested.join(kept.select(F.col("key").alias("node"), F.lit(True).alias("kept")), "node", "left").select(
            _followed_column("node", "word").alias("key"), "n", "word", F.when(is_kept, own).otherwise(F.col("given")).alias("chance"),
            F.when(is_kept, F.log10(own / (F.col("lean") * F.col("given")))).alias("gain"),
        ), "tree"))
    return not kept.isEmpty()


def fit(texts: DataFrame, counts: DataFrame) -> SuffixTree:
    """The tree of the column ``text``; ``counts`` are its ``word_counts``."""
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types")).first()
    tree = SuffixTree(size["tokens"], size["types"])
    words = counts.select(F.col("word").alias("key"), "n", ((F.col("n") + 0.5) / (tree.tokens + 0.5 * (tree.types + 1))).alias("chance"))
    nodes, shorter = words.where(F.col("n") >= NODE_COUNT), words
    growing = True
    while growing and not nodes.isEmpty():
        depth = len(tree.nodes) + 1
        depths = 1 if depth < 4 else 8  # few places have a longer past that is frequent
        with _briefly_saved(_count_followers(texts, nodes, depth, depths, tree.tokens), "followers") as pairs:
            for depth in range(depth, depth + depths):
                growing = _grow(tree, pairs.where(F.col("depth") == depth), nodes, shorter)
                if not growing:
                    break
                shorter = tree.followers[-1]
                nodes = shorter.where((F.col("n") >= NODE_COUNT) & (F.col("word") != END))
    return tree


def _values(tree: SuffixTree, counts: DataFrame) -> DataFrame:
    """(key, n, base, gain): what each run of words adds to the two scores; ``base`` is null for more than one word."""
    none = F.lit(None).cast("double")
    values = counts.select(F.col("word").alias("key"), "n", F.log10(2 * F.col("n") + 1).alias("base"), F.lit(0.0).alias("gain"))
    for followers, nodes in zip(tree.followers, tree.nodes):
        values = values.unionAll(followers.where("gain IS NOT NULL").select("key", "n", none, "gain")).unionAll(nodes.select("key", "n", none, F.log10("lean")))
    return values.groupBy("key").agg(F.max("n").alias("n"), F.max("base").alias("base"), F.sum("gain").alias("gain"))


def score_texts(docs: DataFrame, tree: SuffixTree, counts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score): log10 probabilities of whole texts.

    ``base_score`` takes each word by itself: (count + 0.5) over (all tokens +
    0.5 for each distinct word and one unseen); ``score`` is the tree's.
    ``n_known`` counts tokens that the training texts have. A null or empty
    text is its end alone. Each row is scored on its own, repeated rows and null
    ids too.
    """
    spark = docs.sparkSession
    schema = f"row long, id {docs.schema[id_column].dataType.simpleString()}, n_tokens long, n_known long, base double, gain double, {DEALT}"
    values = _saved(_values(tree, counts), "run-values")
    with _shuffles_removed(spark):
        sent = values.where(F.col("n") >= SENT_SHARE * tree.tokens).orderBy("key").toArrow()
    sent_keys, sent_base, sent_gain = (sent[c].to_numpy() for c in ("key", "base", "gain"))
    # A run is only stored where all shorter runs with the same end are.
    stored = reduce(DataFrame.unionAll, (t.select("key") for t in tree.followers), values.select("key"))
    shares = tree.tokens // SHARE_TOKENS + 1
    is_stored, has_value, longest = _Sieve(stored, "key"), _Sieve(values, "key"), len(tree.nodes) + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch, texts in _texts_of(batches, 1):
            count = len(texts.sizes)
            text = np.repeat(np.arange(count), texts.sizes)
            known, base, gain = np.zeros(count, np.int64), np.zeros(count), np.zeros(count)
            rare, use = [], np.arange(len(texts.words))
            for _, (keys, inside) in zip(range(longest), texts.runs()):
                use = use[inside[use] & is_stored(keys[use])]
                valued = use[has_value(keys[use])]
                at = _find(sent_keys, keys[valued])
                joined = valued[at < 0]
                rare.append(np.stack([keys[joined], row + text[joined]]))
                of, at = text[valued[at >= 0]], at[at >= 0]
                gain += np.bincount(of, sent_gain[at], count)
                is_word = ~np.isnan(sent_base[at])
                known += np.bincount(of[is_word], minlength=count)
                base += np.bincount(of[is_word], sent_base[at[is_word]], count)
            rows, ids = row + np.arange(count), batch.column(0).slice(texts.first_row, count)
            yield pa.record_batch([pa.array(rows), ids, *map(pa.array, (texts.sizes, known, base, gain)), pa.nulls(count, pa.int64()), pa.nulls(count, pa.binary())], names)
            rare = np.concatenate(rare, axis=1)
            rare = rare[:, np.argsort(rare[0].view(np.uint64))]
            dealt = _dealt(_share(rare[0], shares), rare)
            empty = (pa.nulls(len(dealt), t) for t in (pa.int64(), ids.type, pa.int64(), pa.int64(), pa.float64(), pa.float64()))
            yield pa.record_batch([*empty, *dealt.columns], names)
            row += count

    def look_up(rare: pa.Table, values: pa.Table) -> pa.Table:
        """What the rare runs of one share add to each text."""
        keys, row = np.concatenate([np.zeros((2, 0), np.int64), *(np.frombuffer(c.as_py(), np.int64).reshape(2, -1) for c in rare["columns"])], axis=1)
        values = values.sort_by("key")
        at = _find(values["key"].to_numpy(), keys)
        base, gain = (values[c].to_numpy()[at[at >= 0]] for c in ("base", "gain"))
        rows, of = np.unique(row[at >= 0], return_inverse=True)
        is_word = ~np.isnan(base)
        sums = (np.bincount(of, weights, len(rows)).astype(float) for weights in (is_word, np.where(is_word, base, 0), gain))
        return pa.table([rows, *sums], ["row", "seen", "b", "g"])

    names = [part.split()[0] for part in schema.split(", ")]
    found = _saved(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(score, schema), "text-scores")
    texts = found.where("n_tokens IS NOT NULL")
    known = values.where(F.col("n") < SENT_SHARE * tree.tokens).select(_share_column("key", shares).alias("share"), "key", "base", "gain")
    rare = found.where("share IS NOT NULL").select("share", "columns").groupBy("share").cogroup(known.groupBy("share"))
    rare = rare.applyInArrow(look_up, "row long, seen double, b double, g double")
    rare = rare.groupBy("row").agg(F.sum("seen").cast("long").alias("seen"), F.sum("b").alias("b"), F.sum("g").alias("g"))
    unseen = float(np.log10(0.5) - np.log10(tree.tokens + 0.5 * (tree.types + 1)))  # of a word that the training texts lack
    zero = F.lit(0.0)
    base = F.col("base") + F.coalesce("b", zero) + F.col("n_tokens") * unseen
    return texts.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        base.alias("base_score"), (base + F.col("gain") + F.coalesce("g", zero)).alias("score"),
    )
