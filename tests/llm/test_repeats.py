"""Removed passages against a plain search for windows that occur earlier."""

from __future__ import annotations

import random

import pytest

from feedstage.llm import repeats


def _expected(rows: list[tuple], window: int) -> list[tuple]:
    seen, out = set(), []
    for key, text in sorted(rows):
        words = (text or "").split()
        removed = set()
        for at in range(len(words) - window + 1):
            passage = tuple(words[at : at + window])
            if passage in seen:
                removed.update(range(at, at + window))
            seen.add(passage)
        out.append((key, " ".join(w for i, w in enumerate(words) if i not in removed), len(words), len(removed)))
    return out


@pytest.mark.parametrize("window,run_chars", [(20, 4_000_000), (14, 300)])
def test_matches_a_plain_search(spark, monkeypatch, window, run_chars):
    monkeypatch.setattr(repeats, "RUN_CHARS", run_chars)
    rng = random.Random(window)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(window - 2, 3 * window))) for _ in range(8)]
    rows = []
    for key in range(120):  # any mix of shared passages, at any distance from the text's start
        parts = [rng.choice(passages) if rng.random() < 0.6 else " ".join(rng.choices("klmnopqrstu", k=rng.randint(0, 30))) for _ in range(rng.randint(0, 5))]
        rows.append((key, "\n".join(parts)))
    rows += [(200, "x " * 500), (201, "x " * (window - 1)), (202, None)]
    rng.shuffle(rows)
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), window)
    assert sorted(map(tuple, found.collect())) == _expected([(k, t or "") for k, t in rows], window)


def test_odd_rows(odd_docs, no_docs):
    found = repeats.remove_repeats(odd_docs)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == odd_docs.count()
    assert rows[3].text == rows[4].text == rows[5].text == ""
    assert rows[6].n_removed == 0 and rows[7].n_words == 36_000
    assert rows[7].text == "word and another,"  # from its fourth word on the text repeats itself
    assert rows[8].text == "end" and rows[8].n_words == 36_001
    assert repeats.remove_repeats(no_docs).count() == 0


def test_equal_rows_are_one_document_and_missing_ids_come_last(spark):
    passage = " ".join(map(str, range(25)))
    rows = [(1, passage), (1, passage), (None, passage), (2, "new " + passage)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == [(0, ""), (1, passage), (1, passage), (2, "new")]
