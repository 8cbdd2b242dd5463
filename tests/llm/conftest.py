"""Rows that every text operator must take, and the tokenizer files."""

from __future__ import annotations

import os
import pathlib

import pytest

# Python workers import the library too; this is read when the shared session starts.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(pathlib.Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))

LONG = "word and another, " * 12_000

ODD_TEXTS = [
    (1, "The same text, more or less, is here."), (2, "The same text,  more or less,\nis here."), (3, None), (4, ""), (5, " \n\t "), (None, "no id"), (None, None),
    (6, "one"), (6, "one"), (7, LONG), (8, LONG + "end"), (9, "é中😀 ß x  \r\n y"), (10, "ONE"), (11, "<|endoftext|> a <|endoftext|>"),
]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and extra columns named like the operators' own."""
    rows = [(i, t, 0, "x", 1.0, None, "y") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, kind string, score double, n long, fingerprint string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
