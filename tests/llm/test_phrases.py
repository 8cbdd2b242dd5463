"""Collocations against a plain count of all phrases, and the summaries' guarantee."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedstage.llm import phrases


def _expected(rows: list[tuple], least: int, longest: int, share: int, top: int) -> list[tuple]:
    counts, words_of = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    out = []
    for (lang, *words), a in found.items():
        inside = lambda p: p[0] == lang and len(p) > len(words) + 1 and any(list(p[i : i + len(words)]) == words for i in range(1, len(p)))
        if any(100 * n >= share * a for p, n in found.items() if inside(p)):
            continue
        sums = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(sums))
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, words_of[lang], -score))
    return ranked


@pytest.mark.parametrize("run_chars,size", [(2_000_000, 16_000_000), (200, 2_000)])
def test_matches_a_plain_count(spark, monkeypatch, run_chars, size):
    monkeypatch.setattr(phrases, "RUN_CHARS", run_chars)
    monkeypatch.setattr(phrases, "PARTITION_BYTES", size)
    rng = random.Random(3)
    words = ["a", "New", "york", "City", "é", "ß", "of", "the", "THE", "x.y", "end\n", "it's", " ", "10,5", "?"]
    rows = [(rng.choice(["en", "fr", None, "und"]), rng.choice([" ", "\t", "  "]).join(rng.choices(words, range(15, 0, -1), k=rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "New York City of lights. " * 40), ("de", None), ("fr", "only here " * 30)]
    found = phrases.find_collocations(spark.createDataFrame(rows, "lang string, text string").repartition(5), least=8, top=25)
    expected = _expected(rows, 8, 4, 80, 25)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 60


def test_odd_rows(spark, odd_docs, no_docs):
    found = phrases.find_collocations(odd_docs, group_column="kind", least=5)
    assert found.columns == ["kind", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {r.phrase for r in found.collect()} == {"word and another"}
    assert phrases.find_collocations(no_docs, group_column="kind").count() == 0


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(5)
    keys = rng.zipf(1.3, 60_000) % 20_000
    least = 40
    whole = phrases.Summary(len(keys) // least + 1)
    for part in np.array_split(keys, 12):
        own = phrases.Summary(whole.capacity)
        for batch in np.array_split(part, 9):
            own.merge(*np.unique(batch, return_counts=True))
        whole.merge(own.keys, own.counts, own.lowered)
    exact, n = np.unique(keys, return_counts=True)
    assert set(exact[n >= least]) <= set(whole.reaching(least)) and whole.lowered < least and len(whole.keys) <= whole.capacity
