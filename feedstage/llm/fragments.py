"""Turn lists of text fragments into token ids, remembering each distinct fragment.

Natural text repeats its words, so a task encodes every distinct fragment once
with the tokenizers library and looks the others up. The memory is bounded:
beyond ``limit`` fragments it forgets those that it has not met again.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

LATIN_END = "\u0250"  # letters before it have one code each, in every version of Unicode


class _Numbers(dict):
    """Numbers fragments in the order they first appear; ``new`` lists those not yet encoded."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, fragment):
        number = self[fragment] = len(self)
        self.new.append(fragment)
        return number


class _Spelling(dict):
    """How a vocabulary spells a character, by its code, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code):
        spelled = self[code] = "".join(part for part, _ in self.spell(chr(code)))
        return spelled


def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


class FragmentEncoder:
    """Ids of fragments (str, or UTF-8 bytes), each encoded on its own without added special tokens.

    ``joiner`` is a string without effect between fragments, such as a space
    for vocabularies that drop white space and case. New fragments are then
    encoded many at a time, and those of small Latin letters alone go straight
    to the vocabulary's merges, which is faster.
    """

    def __init__(self, tokenizer_file: str, joiner: str | None = None, limit: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.joiner = joiner
        self.spelling = _Spelling(self.tokenizer) if joiner else None
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.sizes = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep the fragments met again since they came in or were last kept, if they are few enough."""
        again = np.flatnonzero(self.uses > 1)
        known, ids, sizes = list(self.numbers), self.ids, self.sizes
        self._clear()
        if len(again) > self.limit // 2:
            return
        self.numbers.update((known[old], new) for new, old in enumerate(again.tolist()))
        self.sizes = sizes[again]
        self.ids = ids[np.repeat(np.isin(np.arange(len(sizes)), again), sizes)]
        self.uses = np.ones(len(again), np.int64)

    def _encode_new(self) -> None:
        new = self.numbers.new
        if not new:
            return
        texts = [x.decode() if isinstance(x, bytes) else x for x in new]
        flat, sizes = self._encode_words(texts) if self.joiner else self._encode_each(texts)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, flat])
        new.clear()

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of small Latin letters go straight to the vocabulary's merges, all others through its whole encoding."""
        plain = [t.isalpha() and max(t) < LATIN_END and t == t.lower() for t in texts]
        tokenize, spelling = self.tokenizer.model.tokenize, self.spelling
        merged = [[token.id for token in tokenize(t if t.isascii() else t.translate(spelling))] for t, p in zip(texts, plain) if p]
        ids, sizes = self._encode_joined([t for t, p in zip(texts, plain) if not p])
        merged, others = iter(merged), iter(np.split(ids, np.cumsum(sizes)[:-1]))
        found = [next(merged) if p else next(others).tolist() for p in plain]
        return _flat(found)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat([x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _encode_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), 1_000):
            part = texts[at : at + 1_000]
            found = self.tokenizer.encode(self.joiner.join(part), add_special_tokens=False)
            ends = np.cumsum([len(t) + len(self.joiner) for t in part])
            begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found))
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.searchsorted(ends, begins, "right"), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, fragments: list | pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The fragments' ids one after another, and how many each fragment has."""
        if len(self.numbers) > self.limit:
            self._forget()
        coded = isinstance(fragments, pa.DictionaryArray)
        distinct = fragments.dictionary.to_pylist() if coded else fragments
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        self._encode_new()
        self.uses = np.bincount(numbers, minlength=len(self.sizes)) + np.pad(self.uses, (0, len(self.sizes) - len(self.uses)))
        if coded:
            numbers = numbers[fragments.indices.to_numpy()]
        if not len(numbers):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        # Arrow copies each fragment's ids as one run of bytes, with less work than an index for every id.
        ends = np.concatenate([[0], np.cumsum(self.sizes)]) * self.ids.itemsize
        known = pa.Array.from_buffers(pa.large_binary(), len(self.sizes), [None, pa.py_buffer(ends), pa.py_buffer(self.ids)])
        sizes = self.sizes[numbers]
        return np.frombuffer(known.take(pa.array(numbers)).buffers()[2], np.uint32, int(sizes.sum())), sizes


def text_groups(texts: pa.Array, chars: int = 1_000_000) -> Iterator[list[str]]:
    """Runs of whole texts of about ``chars`` characters (a longer text forms its own run); null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= chars or len(group) >= 5_000:
            yield group
            group, size = [], 0
    if group:
        yield group
    pa.default_memory_pool().release_unused()  # a worker lives on after the task, beside its executor's heap
