"""Encoding, token counts and packing, against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedstage.llm import byte_bpe, packing, token_counts
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def byte_file(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def word_file(tokenizers):
    return f"{tokenizers}/word_bpe_49k.json"


def test_cut_texts_encode_like_whole_ones(byte_file):
    draw = random.Random(1)
    letters = " \n\t'sdtreav.,!?-_|<>éß中😀 　\x851aZ"
    texts = ["".join(draw.choice(letters) for _ in range(60)) for _ in range(3_000)] + [t or "" for _, t in ODD_TEXTS]
    bpe, library = byte_bpe.ByteBpe(byte_file), Tokenizer.from_file(byte_file)
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids) == text


def test_decoding_marks_broken_characters(byte_file):
    bpe = byte_bpe.ByteBpe(byte_file)
    ids = bpe.encode(["中"])[0][:1]
    assert bpe.decode(ids) == Tokenizer.from_file(byte_file).decode(ids.tolist())


def test_encoded_and_decoded_documents(odd_docs, no_docs, byte_file):
    encoded = byte_bpe.encode_texts(odd_docs, byte_file)
    texts = Counter((r.doc_id, r.text) for r in byte_bpe.decode_ids(encoded, byte_file).collect())
    assert texts == Counter((i, t or "") for i, t in ODD_TEXTS)
    digests = byte_bpe.round_trip_digests(odd_docs, byte_file).collect()
    assert sorted(r.n_tokens for r in digests) == sorted(len(r.ids) for r in encoded.collect())
    assert byte_bpe.round_trip_digests(no_docs, byte_file).count() == 0


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_add_up(odd_docs, no_docs, byte_file, rule):
    rows = token_counts.section_token_counts(odd_docs, byte_file, rule=rule).collect()
    library, total = Tokenizer.from_file(byte_file), Counter()
    for r in rows:
        total[r.doc_id] += r.n_tokens
    want = Counter()
    for i, text in ODD_TEXTS:
        want[i] += len(library.encode(text or "", add_special_tokens=False).ids)
    assert +total == +want
    assert token_counts.section_token_counts(no_docs, byte_file, rule=rule).count() == 0


def test_tokens_go_to_their_section_by_the_rule(spark, byte_file):
    """Two line breaks are one token that crosses from the first line into the second."""
    docs = spark.createDataFrame([(1, "title", "ab\n\n")], "doc_id int, head string, text string")
    rows = token_counts.section_token_counts(docs, byte_file, fields=("head", "text")).orderBy("field", "section").collect()
    assert [(r.field, r.section, r.start, r.length, r.n_tokens, r.n_crossing) for r in rows] == [
        ("head", 0, 0, 5, 2, 0), ("text", 0, 0, 3, 2, 1), ("text", 1, 3, 1, 0, 0),
    ]
    owner, crossing = token_counts._owners(np.array([0, 2]), np.array([2, 7]), np.array([0, 3, 6]), "most")
    assert owner.tolist() == [0, 1] and crossing.tolist() == [False, True]


def test_plans_use_every_piece_and_few_bins():
    draw = random.Random(3)
    for _ in range(200):
        capacity = draw.choice([10, 20, 100])
        counts = Counter(draw.randint(1, capacity) for _ in range(draw.randint(0, 60)))
        plan, used = packing.plan_bins(dict(counts), capacity), Counter()
        for contents, n in plan:
            assert sum(contents) <= capacity
            used.update({length: n * each for length, each in Counter(contents).items()})
        assert used == counts
        assert sum(n for _, n in plan) <= sum(n for _, n in packing.best_fit(dict(counts), capacity))
    assert sum(n for _, n in packing.plan_bins({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 19)) == 2


@pytest.mark.parametrize("ranked_rows", [50_000, 2])
def test_packed_documents(odd_docs, no_docs, word_file, monkeypatch, ranked_rows):
    monkeypatch.setattr(packing, "RANKED_ROWS", ranked_rows)
    rows = packing.pack_documents(odd_docs, word_file, capacity=512).collect()
    library, want = Tokenizer.from_file(word_file), Counter()
    for i, text in ODD_TEXTS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for n, start in enumerate(range(0, len(ids), 512)):
            piece = np.array(ids[start : start + 512], "<u4")
            want[i, n, start, len(piece), zlib.crc32(piece.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) == -(-sum(r.length for r in rows) // 512)
    assert packing.pack_documents(no_docs, word_file).count() == 0
