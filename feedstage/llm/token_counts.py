"""Count tokens per field and section of documents that are encoded once, as a whole.

Encoding every section on its own would give other tokens than the document
has. Here a document's fields are joined with line breaks and encoded together;
every token keeps its span in the joined text, and an interval join gives it to
the section (a line, with its line break) that holds it. A token that crosses a
section boundary is counted once, by the rule the caller names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedstage.llm.byte_bpe import byte_bpe
from feedstage.llm.fragments import text_groups

RULES = ("first", "most")


def _owners(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token span, and whether the span crosses a boundary; ``sections`` are ascending section starts."""
    first = np.searchsorted(sections, starts, "right") - 1
    last = np.searchsorted(sections, ends - 1, "right") - 1
    owner = first.copy()
    if rule == "most":
        bounds = np.append(sections, np.iinfo(np.int64).max)
        for i in np.flatnonzero(last > first):
            inside = [min(ends[i], bounds[s + 1]) - max(starts[i], bounds[s]) for s in range(first[i], last[i] + 1)]
            owner[i] = first[i] + int(np.argmax(inside))
    return owner, last > first


def section_token_counts(
    docs: DataFrame, tokenizer_file: str, fields: Sequence[str] = ("text",), rule: str = "first", id_column: str = "doc_id",
) -> DataFrame:
    """(id, field, section, start, length, n_tokens, n_crossing): one row per line of every field of every document.

    ``section`` counts a field's lines from 0; ``start`` and ``length`` are code
    points within the field, the closing line break included. ``rule`` gives a
    token that crosses a boundary to the section holding its first byte
    ("first") or most of its bytes ("most", ties to the earlier section);
    ``n_crossing`` says how many of a section's tokens do. The counts of a
    document add up to the tokens of its whole text. Null fields count as empty
    and have one section of no length, repeated rows each give their own
    sections, and a null id stays null.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    names = ["field", "section", "start", "length", "n_tokens", "n_crossing"]
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("field", T.StringType()),
        *(T.StructField(n, T.LongType()) for n in names[1:]),
    ])

    def spans(parts: Sequence[str], ids: np.ndarray, sizes: np.ndarray) -> list[tuple]:
        """One (field, section, start, length, n_tokens, n_crossing) per section."""
        cut = [part.splitlines(keepends=True) if part.isascii() and not set(part) & set("\r\v\f\x1c\x1d\x1e") else part.split("\n") for part in parts]
        rows, lengths = [], []
        for field, part, lines in zip(fields, parts, cut):
            if "".join(lines) != part:  # split() drops the line breaks
                lines = [line + "\n" for line in lines[:-1]] + [lines[-1]] * bool(lines[-1])
            start = 0
            for n, line in enumerate(lines or [""]):
                rows.append((field, n, start, len(line)))
                lengths.append(len(line) if line.isascii() else len(line.encode()))
                start += len(line)
            lengths[-1] += 1  # the line break that joins fields belongs to the section before it
        begins = np.cumsum([0, *lengths[:-1]])
        ends = np.cumsum(sizes[ids])
        owner, crossing = _owners(ends - sizes[ids], ends, begins, rule)
        counts, crossed = np.bincount(owner, minlength=len(rows)), np.bincount(owner[crossing], minlength=len(rows))
        return [(*row, int(n), int(x)) for row, n, x in zip(rows, counts, crossed)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_file)
        for batch in batches:
            columns = [pc.fill_null(batch.column(1 + i), "") for i in range(len(fields))]
            at = 0
            for texts in text_groups(pc.binary_join_element_wise(*columns, "\n") if len(fields) > 1 else columns[0]):
                rows, owners = [], []
                for i, ids in enumerate(bpe.encode(texts), at):
                    found = spans([c[i].as_py() for c in columns], ids, bpe.token_sizes)
                    rows += found
                    owners += [i] * len(found)
                values = list(zip(*rows))
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(values[0], pa.string()), *(pa.array(v, pa.int64()) for v in values[1:])],
                    schema.names,
                )
                at += len(texts)

    return docs.select(id_column, *fields).mapInArrow(count, schema)
