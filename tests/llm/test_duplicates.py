"""Equal and near-equal texts, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from feedstage.llm import exact_dedup, simhash
from tests.compare import compare
from tests.llm.conftest import ODD_TEXTS


def _plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_groups_of_equal_texts(odd_docs):
    rows = exact_dedup.duplicate_groups(odd_docs, hash_all=True).collect()
    members = defaultdict(list)
    for i, text in ODD_TEXTS:
        members[_plain(text)].append((-len(text or ""), i is None, i or 0))
    got = sorted((r.text_sha256, r.keep_id or 0, r.group_size, r.doc_id or 0, r.kept) for r in rows)
    want = []
    for i, text in ODD_TEXTS:
        group = members[_plain(text)]
        mine = (-len(text or ""), i is None, i or 0)
        want.append((hashlib.sha256(_plain(text).encode()).hexdigest(), min(group)[2], len(group), i or 0, mine == min(group)))
    assert got == sorted(want)


def test_hashes_only_where_texts_may_be_equal(odd_docs):
    hashed = {r.doc_id: r.text_sha256 is not None for r in exact_dedup.duplicate_groups(odd_docs).collect()}
    assert hashed[1] and hashed[2] and hashed[4] and not hashed[7] and not hashed[11]


def test_one_row_of_each_text_stays(odd_docs, no_docs):
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert len(rows) == len({_plain(t) for _, t in ODD_TEXTS}) == len({_plain(r.text) for r in rows})
    assert 2 in {r.doc_id for r in rows} and 1 not in {r.doc_id for r in rows}  # the longer original stays
    assert exact_dedup.drop_duplicates(no_docs).count() == 0 == exact_dedup.duplicate_groups(no_docs).count()


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_equal_texts_match_sql(spark, data_dir, store):
    docs = spark.read.parquet(f"{data_dir}/{store}/documents.parquet")
    sql = exact_dedup.DUPLICATE_GROUPS_SQL.replace("FROM documents", f"FROM read_parquet('{data_dir}/{store}/documents.parquet')")
    assert compare(exact_dedup.duplicate_groups(docs, hash_all=True), f"{data_dir}/{store}", sql) is None


def test_fingerprint_is_a_majority_of_shingle_bits():
    words = "a B c d E f g a b c d e".split()
    shingles = [" ".join(words[i : i + 4]).lower().encode() for i in range(len(words) - 3)]
    hashes = [simhash._shingle_hash(s) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("  a B c\nd E f g a\tb c d e ", 4) & (2**64 - 1) == want
    assert simhash.fingerprint("Two words", 4) & (2**64 - 1) == simhash._shingle_hash(b"two words")
    assert simhash.fingerprint(" ", 4) == simhash.fingerprint(None, 4) == 0


def _components(prints: list[int], distance: int) -> dict[int, int]:
    least = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


@pytest.mark.parametrize("share", [2_000, 16])
def test_close_fingerprints_are_linked(spark, monkeypatch, share):
    """Chains of close fingerprints and a crowd around one; small shares make crowded blocks meet in parts."""
    monkeypatch.setattr(simhash, "SHARE", share)
    draw = random.Random(5)
    flip = lambda p, n: p ^ sum(1 << b for b in draw.sample(range(64), n))
    prints = [draw.getrandbits(64) for _ in range(20)]
    prints += [flip(p, n) for p in prints for n in (3, 4, 5)]
    prints += [flip(prints[0], draw.randint(1, 5)) for _ in range(60)]
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4)
    found = {p: p for p in signed}
    pairs = [tuple(r) for r in links.collect()]
    for _ in prints:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    want = _components(prints, 4)
    same = lambda labels: sorted(sorted(g) for g in _groups(labels).values())
    assert same({p % 2**64: label for p, label in found.items()}) == same(want)


def _groups(labels: dict[int, int]) -> dict[int, list[int]]:
    groups = defaultdict(list)
    for node, label in labels.items():
        groups[label].append(node)
    return groups


def test_near_equal_documents(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS)
    of = {r.doc_id: r.component_id for r in rows if r.doc_id}
    assert of[1] == of[2] == 1 and of[3] == of[4] == of[5] == 3 and of[6] == of[10] == 6 and of[7] == of[8] == 7
    assert {r.component_id for r in rows if r.doc_id is None} == {None, 3}  # by itself, and with the empty texts
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 3, 6, 6, 7, 9, 11]
    assert simhash.near_duplicate_groups(no_docs).count() == 0
