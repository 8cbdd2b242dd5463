"""Find credentials in whole texts, and blank them out.

One pass of an Aho-Corasick automaton finds every place where a credential's
keyword or prefix stands, whatever the letters' case; a regular expression is
tried only there. Long runs of hexadecimal digits have no keyword: such a run
covers four places in steps of four, so a sample of every fourth byte tells
where to look. Token formats that carry a checksum count only when it is right.
"""

from __future__ import annotations

import functools
import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checked")

ASSIGNED = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
#: Tokens of code and package hosts: 30 random characters, then the CRC-32 of those in six base-62 digits.
CHECKED = re.compile(rb"(?:gh[oprsu]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_"),
}
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 12, 18, 16
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def checksum(random_part: bytes) -> str:
    """The six base-62 digits that end a token with this random part."""
    left, digits = zlib.crc32(random_part), ""
    for _ in range(6):
        left, digit = divmod(left, 62)
        digits = BASE62[digit] + digits
    return digits


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _near_keywords(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Spans of the kinds that have keywords; a match that fails its test still hides what it covers."""
    ends = dict.fromkeys(KEYWORDS, 0)
    hits = [(last + 1 - size, kind) for last, (kind, size) in _automaton().iter(data.lower().decode("latin-1"))]
    for start, kind in sorted(hits):
        if start < ends[kind]:
            continue
        found = {"assign": ASSIGNED, "access": ACCESS, "checked": CHECKED}[kind].match(data, start)
        if not found:
            continue
        ends[kind] = found.end()
        if kind == "assign":
            right = len(found[1]) >= LEAST_ASSIGNED
        elif kind == "access":
            right = len(found[0]) >= LEAST_ACCESS
        else:
            right = checksum(found[1]) == found[2].decode()
        if right:
            yield kind, start, found.end()


def _hex_runs(data: bytes) -> Iterator[tuple[str, int, int]]:
    sample = HEX[np.frombuffer(data, np.uint8)[::4]]
    end = 0
    for at in (np.flatnonzero(sample[:-3] & sample[1:-2] & sample[2:-1] & sample[3:]) * 4).tolist():
        if at < end:
            continue
        start = at
        while start > end and HEX[data[start - 1]]:
            start -= 1
        end = at
        while end < len(data) and HEX[data[end]]:
            end += 1
        if end - start >= LEAST_HEX:
            yield "hex", start, end


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential in a text, by start and kind; offsets count code points, ends are exclusive."""
    data = (text or "").encode()
    if len(data) < LEAST_HEX:
        return []
    spans = sorted([*_near_keywords(data), *_hex_runs(data)], key=lambda s: (s[1], KINDS.index(s[0])))
    if not spans or len(data) == len(text):
        return spans
    points, at, before = {}, 0, 0
    for place in sorted({p for _, *ends in spans for p in ends}):
        before += len(data[at:place].decode())
        points[place], at = before, place
    return [(kind, points[start], points[end]) for kind, start, end in spans]


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans array<kind, start, end>): the credentials of every document, an empty array where there are none.

    Null texts count as empty. Repeated rows and null ids are scanned like any
    other; other columns are ignored.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("spans", SPANS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], schema.names)

    return docs.select(id_column, F.col(text_column)).mapInArrow(scan, schema)


def listed(spans: Column | str) -> Column:
    """An array of spans as text: ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str | None) -> str | None:
    """The text with every credential replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, all of them, with the credentials in their texts replaced; null texts stay null."""
    place = docs.columns.index(text_column)

    def blank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redact(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(blank, docs.schema)
