"""Merges into a keyed table: what changes, what stays, and which files are rewritten."""

from __future__ import annotations

import uuid

from feedstage.sinks.keyed import KeyedTable


def test_merge_rewrites_only_partitions_with_changed_rows(spark, tmp_path):
    columns = "id bigint, name string, time int, value string"
    table = KeyedTable(spark, f"keyed_{uuid.uuid4().hex[:8]}", columns, ("id", "name"), ("time",), str(tmp_path), parts=16).create()

    def merge(*rows: tuple) -> int:
        return table.merge(spark.createDataFrame(rows, columns))

    def files() -> set[str]:
        return set(table.read().inputFiles())

    first = [(i, "a", 5, f"v{i}") for i in range(200)]
    assert merge(*first, (None, "a", 9, "no key"), (1, None, 9, "no key")) == 16
    before = files()
    assert merge(*first) == 0 and merge((7, "a", 4, "older")) == 0 and files() == before
    assert merge((7, "a", 6, "newer"), (7, "a", 6, "most"), (7, "a", 5, "zzz")) == 1
    assert len(before - files()) == 1 and len(files() - before) == 1
    assert merge((7, "b", 1, None)) == 1
    found = {(r.id, r.name): r.value for r in table.read().collect()}
    assert found == {(i, "a"): f"v{i}" for i in range(200)} | {(7, "a"): "newer", (7, "b"): None}
    assert KeyedTable(spark.newSession(), table.name, columns, table.key, table.order, str(tmp_path)).create().read().count() == 201
