"""Word-wise encoding gives the same ids as the tokenizers library gives for whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from feedstage.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made up for the test: marks beside letters, contractions, special tokens in either case, composed and decomposed letters.
TEXTS = [
    None, "", " ", "A", "It's the.\nThey'RE (foo) [x] DON'T", "a's,'s 'll a.'s ''s a'.b 'S.", "ab" * 5000,
    "x <|endoftext|> y,<|ENDOFTEXT|> Z", "<|startoftext|>ABC", "e\u0301, a.\u0301b E\u0301... A\u030a.b stra\u00dfe \ufb01 \u0130I",
    "1.2,3 x-1 \"q\" z\u0085\x1c k\u212a", "\u0663\u0664 \u4e2d\u6587\u3002,\u5b57 \u0928\u092e\u0938\u094d\u0924\u0947, \U0001f600a,\U0001f600", "()()((  ..,,--",
]


def test_pieces_hold_the_ids_of_whole_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: (r.length, r.ids_crc32) for r in packing.pieces(docs, VOCABULARY, end_id=1, capacity=100_000).collect()}
    whole = Tokenizer.from_file(VOCABULARY)
    for n, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[n] == (len(ids), zlib.crc32(ids.tobytes())), text
