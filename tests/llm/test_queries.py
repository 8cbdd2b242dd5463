"""Operators applied to whole tables: the digests and flags that the queries derive."""

from __future__ import annotations

import hashlib
import re
import zlib

from feedstage.llm import queries
from tests.llm.test_phrases import _expected as expected_phrases
from tests.llm.test_repeats import _expected as expected_texts


def test_row_proofs_notice_changes(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "n_chars").collect()
    found = {r.doc_id: r for r in queries.row_proofs(spark, root).collect()}
    assert len(found) == len({r.doc_id for r in docs}) and len({r.root for r in found.values()}) == 1
    for r in docs:
        changed = r.n_chars is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0
        assert found[r.doc_id].verified == (not changed) == (found[r.doc_id].folded_root == found[r.doc_id].root)


def test_texts_and_phrases_of_a_whole_table(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    texts = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs]
    want = [(key, n, removed, hashlib.sha256(text.encode()).hexdigest()) for key, text, n, removed in expected_texts(texts, 20)]
    assert sorted(map(tuple, queries.unrepeated_texts(spark, root).collect())) == sorted(want)
    assert sorted(map(tuple, queries.collocations(spark, root).collect())) == sorted(expected_phrases([(r.lang, r.text) for r in docs], 30, 4, 80, 2_000))
