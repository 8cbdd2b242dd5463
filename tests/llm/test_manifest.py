"""The Merkle manifest against a plain recursive one."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from feedstage.llm import manifest


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields) -> str:
    return _sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _tree(nodes: list[tuple[str, list]], fan: int) -> tuple[tuple[str, list], dict]:
    """The root of (digest, leaves) nodes, and for every leaf the digests beside its path."""
    beside = {leaf: [] for _, leaves in nodes for leaf in leaves}
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), fan):
            run = nodes[at : at + fan]
            for mine, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    beside[leaf] += [digest for other, (digest, _) in enumerate(run) if other != mine]
            parents.append((_sha(*[digest for digest, _ in run]), [leaf for _, leaves in run for leaf in leaves]))
        nodes = parents
    return nodes[0], beside


def _expected(rows: list[tuple], fan: int) -> tuple[str, list[tuple]]:
    groups: dict = {}
    for at, (key, group, *_) in enumerate(rows):
        groups.setdefault(group, []).append((key is not None, key or 0, _leaf(*rows[at]), at))
    roots, beside, root_of = [], {}, {}
    for group in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        root, inner = _tree([(digest, [at]) for *_, digest, at in sorted(groups[group])], fan)
        roots.append(root)
        beside |= inner
        root_of |= {at: root[0] for at in root[1]}
    (root, _), outer = _tree(roots, fan)
    return root, sorted((_leaf(*rows[at]), root_of[at], _sha(*beside[at], *outer[at])) for at in beside)


@pytest.mark.parametrize("fan,levels", [(2, 2), (2, 10), (3, 1)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, fan, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, "en" if i % 3 else "fr", f"text {i}") for i in range(23)]
    rows += [(None, None, None), (7, None, ""), (8, "", "é😀"), (9, "it", "alone"), (9, "zh", "x" * 100_000)]
    table = spark.createDataFrame(rows, "key long, tree string, path string").withColumn("digest", manifest.row_digest(*map(F.col, ("key", "tree", "path"))))
    whole = manifest.build_manifest(table, "digest", group="tree", order="key", fan=fan)
    proofs = manifest.prove_rows(whole).select("digest", "group_root", manifest.proof_digest(F.col("proof")).alias("sha"), manifest.folded(F.col("digest"), F.col("proof")).alias("root")).collect()
    root, expected = _expected(rows, fan)
    assert whole.root == root
    assert sorted((p.digest, p.group_root, p.sha) for p in proofs) == expected
    assert {p.root for p in proofs} == {root}


def test_repeated_rows_and_single_leaves_ask_for_any_part(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    table = spark.createDataFrame([(1, "a")] * 9 + [(2, "b")], "key long, lang string").withColumn("leaf", manifest.row_digest(F.col("key")))
    whole = manifest.build_manifest(table, "leaf", group="lang", order="key")
    some = manifest.prove_rows(whole, whole.leaves.where("place IN (0, 8)"))
    assert sorted(r.row.key for r in some.collect()) == [1, 1, 2]
    assert some.where(manifest.folded(F.col("digest"), F.col("proof")) != whole.root).count() == 0
    assert some.where(manifest.folded(F.sha2("digest", 256), F.col("proof")) == whole.root).count() == 0


def test_table_without_rows_has_no_root(spark):
    whole = manifest.build_manifest(spark.createDataFrame([], "key long, lang string, leaf string"), "leaf", group="lang", order="key")
    assert whole.root is None
    assert manifest.prove_rows(whole).count() == 0
