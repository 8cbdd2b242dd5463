"""Remove passages that repeat an earlier passage, in the same or another document, word for word.

A passage repeats when ``WINDOW`` words in a row do. Hashing every such window
is avoided with a difference cover: places in a text are numbered modulo
``PERIOD``, and shorter anchors are hashed only at the places in ``COVER``.
Whatever two places a repeated window has, some place in its first ``PERIOD``
words is in the cover for both, so both copies hash the same anchor there. Only
windows around anchors that occur twice are hashed whole, by 128 bits, and of
equal windows all but the first are removed.

Of equal texts only the first is searched; the others go as a whole. A task also
settles repeats within its own run of texts before anything is shuffled. A
passage that a third of all documents share therefore sends one row per run to
the task that compares it, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstage.llm.fragments import _Numbers, text_groups
from feedstage.llm.suffix_tree import _saved

WINDOW = 20
PERIOD, COVER = 7, (0, 1, 3)  # every difference modulo 7 is one between two of these
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
RUN_CHARS = 4_000_000  # text whose own repeats a task settles at once


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


class _Coder:
    """Hashes words, each distinct word once."""

    def __init__(self):
        self.numbers, self.hashes = _Numbers(), np.zeros(0, np.int64)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.numbers) > 1_000_000:
            self.__init__()
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if new := self.numbers.new:
            self.hashes = np.concatenate([self.hashes, np.fromiter(map(_hash, new), np.int64, len(new))])
            new.clear()
        return self.hashes[numbers]


class _Words:
    """The words of a few texts one after another, as hashes, with each word's text and place in it."""

    def __init__(self, texts: list[str], coder: _Coder):
        words = [t.encode().split() for t in texts]
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = coder([w for text in words for w in text]).view(np.uint64)
        self.text = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.codes)) - self.starts[self.text]

    def begins(self, length: int) -> np.ndarray:
        """Whether ``length`` words of one text begin at each word."""
        return self.place + length <= self.sizes[self.text]

    def hashes(self, at: np.ndarray, length: int, base: int) -> np.ndarray:
        """A hash of the ``length`` words from each of the words ``at``: a polynomial in ``base``, from sums up to each word."""
        n = len(self.codes)
        powers = np.multiply.accumulate(np.full(n, base, np.uint64))
        inverse = np.multiply.accumulate(np.full(n, pow(base, -1, 1 << 64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * powers)])
        return (sums[at + length] - sums[at]) * inverse[at]


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchors(length: int):
    """(id, version, text) to (key, id, version, place, n): the anchors; ``n`` is 2 where an equal one is known."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _Coder()
        for batch in batches:
            row = 0
            for texts in text_groups(batch.column(2), RUN_CHARS):
                words = _Words(texts, coder)
                at = np.flatnonzero(words.begins(length) & np.isin(words.place % PERIOD, COVER))
                keys = words.hashes(at, length, BASES[0])
                _, first, of, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                rows = pa.array(row + words.text[at])
                # Only the first of equal anchors meets those of other runs; the others wait under their document's own key.
                keys = np.where(first[of] == np.arange(len(keys)), keys, batch.column(1).take(rows).to_numpy().view(np.uint64))
                places, known = pa.array(words.place[at].astype(np.int32)), pa.array(np.minimum(n[of], 2).astype(np.int32))
                yield pa.record_batch([_longs(keys), batch.column(0).take(rows), batch.column(1).take(rows), places, known], ["key", "id", "version", "place", "n"])
                row += len(texts)

    return find


def _windows(length: int):
    """(id, version, text, spans) to (key, more, id, version, place, late): the windows that begin in one of the spans."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _Coder()
        for batch in batches:
            # Documents numbered in their order; rows that repeat one share its number.
            order = pc.sort_indices(pa.table([batch.column(0), batch.column(1)], ["id", "version"]), [("id", "ascending"), ("version", "ascending")])
            ids, versions = (batch.column(c).take(order) for c in (0, 1))
            new = np.ones(len(order), bool)
            if len(order) > 1:
                same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
                none = ids.is_null().to_numpy(zero_copy_only=False)
                new[1:] = ~((same | none[1:] & none[:-1]) & pc.equal(versions[1:], versions[:-1]).to_numpy(zero_copy_only=False))
            number = np.zeros(len(order), np.int64)
            number[order.to_numpy()] = np.cumsum(new)
            row = 0
            for texts in text_groups(batch.column(2), RUN_CHARS):
                words = _Words(texts, coder)
                spans = batch.column(3).slice(row, len(texts))
                edges = words.starts[pc.list_parent_indices(spans).to_numpy()] + spans.flatten().to_numpy()
                inside = np.cumsum(np.bincount(edges[::2], minlength=len(words.codes) + 1) - np.bincount(edges[1::2], minlength=len(words.codes) + 1))
                at = np.flatnonzero((inside[:-1] > 0) & words.begins(length))
                key, more = (words.hashes(at, length, base) for base in BASES)
                doc, place = number[row + words.text[at]], words.place[at]
                ordered = np.lexsort((place, doc, more, key))
                at, key, more, doc, place = (c[ordered] for c in (at, key, more, doc, place))
                begins = np.ones(len(at), bool)
                begins[1:] = (key[1:] != key[:-1]) | (more[1:] != more[:-1])
                first = np.flatnonzero(begins)[np.cumsum(begins) - 1] if len(at) else at
                late = (doc != doc[first]) | (place != place[first])
                rows = pa.array(row + words.text[at])
                key = np.where(late, batch.column(1).take(rows).to_numpy().view(np.uint64), key)
                yield pa.record_batch(
                    [_longs(key), _longs(np.where(late, np.uint64(0), more)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place.astype(np.int32)), pa.array(late)],
                    ["key", "more", "id", "version", "place", "late"],
                )
                row += len(texts)

    return find


def _without(length: int):
    """(id, text, first, spans) to (id, text, n_words, n_removed): texts without the words in the spans.

    A text that is not the ``first`` of its kind has no passage left.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, first, spans in zip(*batch.columns[1:]):
                words = text.as_py().encode().split()
                sizes.append(len(words))
                if not first.as_py():
                    words = words if len(words) < length else []
                elif spans.is_valid:
                    edges = [0, *spans.as_py(), len(words)]
                    words = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                kept.append(b" ".join(words).decode())
                removed.append(sizes[-1] - len(words))
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], ["id", "text", "n_words", "n_removed"])

    return remove


def _spans(rows: DataFrame, before: int, after: int, name: str) -> DataFrame:
    """(id, version, spans): per document what lies from ``before`` words ahead of a place up to ``after`` behind it.

    A span is two numbers, its first word and the one behind its last; spans
    ascend and don't touch. They are few, and written so that Spark knows their
    size before texts are joined to them.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for places in batch.column(2):
                at = np.sort(places.values.to_numpy()).astype(np.int64)
                new = np.flatnonzero(np.diff(at) > before + after) + 1
                begins, ends = at[np.concatenate([[0], new])] - before, at[np.concatenate([new - 1, [-1]])] + after
                found.append(np.maximum(np.stack([begins, ends], axis=1), 0).ravel().astype(np.int32))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["id", "version", "spans"])

    places = rows.groupBy("id", "version").agg(F.collect_list("place").alias("places"))
    id_type = rows.schema["id"].dataType.simpleString()
    return _saved(places.mapInArrow(join, f"id {id_type}, version long, spans array<int>"), name)


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["version"] == right["version"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, n_words, n_removed): every document without the words of passages that occur earlier.

    Words end at ASCII white space and are compared as they are. A passage of
    ``window`` words is removed when it also begins earlier: in a document with
    a smaller id, or further up in the same one. All passages are judged on the
    given texts. What is left is joined by single spaces.

    A null text counts as empty, and texts shorter than ``window`` words stay
    whole. Documents without an id come after all others. Rows that share an id
    but not their text follow each other in a fixed order, and rows equal in
    both are one document, so they keep the same words.
    """
    if window < 2 * PERIOD:
        raise ValueError(f"windows need at least {2 * PERIOD} words")
    id_type = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    document = f"id {id_type}, version long, place int"

    # Repeated texts, with the document that has each first.
    twin = F.xxhash64("text", F.lit(1)).alias("twin")
    order = F.struct(F.col("id").isNull().alias("none"), "id")
    repeated = texts.select("id", "version", twin).groupBy("version", "twin").agg(F.min(order).alias("least"), F.max(order).alias("most")).where("least < most")
    repeated = _saved(repeated.select("version", "twin", F.col("least.id").alias("first_id")), "repeated-texts")
    is_first = F.col("first_id").eqNullSafe(F.col("id")) | repeated["version"].isNull()
    same_text = (texts["version"] == repeated["version"]) & (F.xxhash64("text", F.lit(1)) == repeated["twin"])
    texts = texts.join(repeated, same_text, "left").select("id", texts["version"], "text", is_first.alias("first"))
    firsts = texts.where("first").drop("first")

    anchors = firsts.mapInArrow(_anchors(window - PERIOD + 1), f"key long, {document}, n int")
    met = anchors.withColumn("met", F.sum("n").over(Window.partitionBy("key"))).where("met > 1")
    near = _spans(met, PERIOD - 1, 1, "repeated-anchors")

    around = firsts.join(near, _same_document(firsts, near)).select(firsts["id"], firsts["version"], "text", "spans")
    windows = around.mapInArrow(_windows(window), f"key long, more long, {document}, late boolean")
    earlier = Window.partitionBy("key", "more").orderBy(F.asc_nulls_last("id"), "version", "place")
    late = windows.withColumn("rank", F.rank().over(earlier)).where("late OR rank > 1")
    removed = _spans(late, 0, window, "repeated-windows")

    marked = texts.join(removed, _same_document(texts, removed), "left").select(texts["id"], "text", "first", "spans")
    kept = marked.mapInArrow(_without(window), f"id {id_type}, text string, n_words long, n_removed long")
    return kept.withColumnsRenamed({"id": id_column, "text": text_column})
