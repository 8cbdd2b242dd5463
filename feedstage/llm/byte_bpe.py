"""Encode and decode whole texts with a byte-level BPE vocabulary, cut at forced boundaries.

BPE only ever joins two neighbouring symbols into a vocabulary token. A pair of
bytes that occurs inside no token can therefore never be joined, and the text
may be cut there: the parts are encoded independently and their ids
concatenated. Of these certain cuts the encoder uses those where the
vocabulary's word pattern also ends a word whatever surrounds it (before a
space, and between a letter or digit and a punctuation mark), so the ids equal
those of the undivided text.

Special tokens written out in a text become their own ids, as the tokenizers
library does by default.
"""

from __future__ import annotations

import functools
import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstage.llm.fragments import FragmentEncoder, text_groups

SPACES = b" \t\n\v\f\r"


def _byte_of_symbol() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """One vocabulary file, with its forced cuts and the fragments met so far."""

    def __init__(self, tokenizer_file: str):
        self.fragments = FragmentEncoder(tokenizer_file)
        tokenizer = self.fragments.tokenizer
        special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        byte = _byte_of_symbol()
        self.token_bytes = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
        for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
            self.token_bytes[i] = special[i] if i in special else bytes(byte[c] for c in token)
        self.token_sizes = np.array([len(t) for t in self.token_bytes], np.int64)
        self.special = re.compile(b"(" + b"|".join(map(re.escape, sorted(special.values(), key=len, reverse=True))) + b")") if special else None
        self.cuts = self._forced_cuts(t for i, t in enumerate(self.token_bytes) if i not in special)

    @staticmethod
    def _forced_cuts(tokens: Iterator[bytes]) -> np.ndarray:
        inside = np.zeros((256, 256), bool)
        for token in tokens:
            for a, b in zip(token, token[1:]):
                inside[a, b] = True
        word = np.isin(np.arange(256), list((string.ascii_letters + string.digits).encode()))
        mark = np.isin(np.arange(256), list(string.punctuation.replace("'", "").encode()))  # 's, 't … are words
        space = np.isin(np.arange(256), list(SPACES))
        certain = (~space[:, None] & space[None, :]) | (word[:, None] & mark[None, :])
        return (certain & ~inside).ravel()

    def _cut(self, data: bytes) -> list[bytes]:
        if not data:
            return []
        codes = np.frombuffer(data, np.uint8).astype(np.uint16)
        ends = (np.flatnonzero(self.cuts[codes[:-1] * 256 + codes[1:]]) + 1).tolist()
        return [data[a:b] for a, b in zip([0, *ends], [*ends, len(data)])]

    def _parts(self, data: bytes) -> list[bytes]:
        if self.special is None or not self.special.search(data):
            return self._cut(data)
        return [f for i, part in enumerate(self.special.split(data)) for f in ([part] if i % 2 else self._cut(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text, as unsigned 32-bit integers."""
        parts = [self._parts(t.encode()) for t in texts]
        ids, sizes = self.fragments.encode([f for p in parts for f in p])
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, parts)])]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def byte_bpe(tokenizer_file: str) -> ByteBpe:
    """The encoder of a vocabulary file, kept by each Python worker from task to task."""
    return ByteBpe(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids array<int>): the token ids of every whole text.

    One row per input row, repeated rows and null ids included; a null or empty
    text has no ids. Other columns are ignored.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_file)
        for batch in batches:
            at = 0
            for texts in text_groups(batch.column(1)):
                ids = bpe.encode(texts)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), lists], [id_column, "ids"])
                at += len(texts)

    return docs.select(id_column, F.col(text_column)).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """(id, text): the text of every row's token ids; null or no ids give an empty text."""
    schema = T.StructType([T.StructField(id_column, encoded.schema[id_column].dataType), T.StructField("text", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_file)
        for batch in batches:
            texts = [bpe.decode(np.array(ids.as_py() or [], np.int64)) for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], [id_column, "text"])

    return encoded.select(id_column, ids_column).mapInArrow(decode, schema)


def round_trip_digests(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): each text encoded and decoded again, as digests.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8. Computed batch by batch so
    that no id array leaves its task. Rows as in ``encode_texts``.
    """
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType()),
    ])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_file)
        for batch in batches:
            rows = [
                (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                for texts in text_groups(batch.column(1)) for ids in bpe.encode(texts)
            ]
            counts, of_ids, of_text = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())], schema.names)

    return docs.select(id_column, F.col(text_column)).mapInArrow(digest, schema)
