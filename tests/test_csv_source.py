"""Reading delivered CSV files by column name, with lineage.

The files are made up for the test: the sf0.001 store's current data lines are
written back out as CSV, one file per version, each with its own header order
(some lack columns, some list them in another order), and one version is also
written under a file name with spaces.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from feedstage.functions.parse import percent_decode
from feedstage.sources.csv_files import list_files, read_feed_folder
from feedstage.sources.tables import FeedStore, current_versions


def _render(store, folder, feed):
    versions = current_versions(store.listing(), feed).select("file_id", "path", "header").collect()
    records = store.records(feed)
    written = {}
    for v in versions:
        names = v.header.split(",")
        rows = records.where(F.col("file_id") == v.file_id).orderBy("line_number").select(*names).collect()
        base = os.path.basename(v.path)
        with open(os.path.join(folder, base), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(names)
            for r in rows:
                w.writerow(["" if x is None else x for x in r])
        written[base] = v.file_id
    return written


def _norm(v):
    return None if v is None or v == "" else v


def test_csv_round_trip_by_layout(spark, data_dir, tmp_path):
    store = FeedStore(spark, f"{data_dir}/sf0.001")
    folder = tmp_path / "Position"
    folder.mkdir()
    written = _render(store, str(folder), "Position")
    first = sorted(written)[0]
    (folder / "a b (copy).csv").write_bytes((folder / first).read_bytes())

    listed = list_files(spark, str(tmp_path))
    assert listed.count() == len(written) + 1
    assert listed.where(F.col("path").endswith("a b (copy).csv")).count() == 1

    got = read_feed_folder(spark, str(tmp_path))
    cols = [c for c in store.records("Position").columns if c not in ("file_id", "line_number")]
    got_rows = {}
    for r in got.collect():
        key = os.path.basename(r.sourcefilename)
        got_rows.setdefault(key, []).append(tuple(_norm(r[c]) if c in got.columns else None for c in cols))
    exp = store.records("Position").select("file_id", *cols).collect()
    by_file = {}
    for r in exp:
        by_file.setdefault(r.file_id, []).append(tuple(_norm(r[c]) for c in cols))
    with_lines = {b for b, fid in written.items() if by_file.get(fid)}
    assert set(got_rows) == with_lines | {"a b (copy).csv"}
    for base, fid in written.items():
        assert sorted(got_rows.get(base, []), key=repr) == sorted(by_file.get(fid, []), key=repr), base
    assert sorted(got_rows["a b (copy).csv"], key=repr) == sorted(by_file.get(written[first], []), key=repr)
    assert got.where(~F.col("sourcefilename").startswith("file:")).count() == 0


def test_percent_decode_matches_listing(spark, tmp_path):
    (tmp_path / "x y.csv").write_text("a,b\n1,2\n")
    listed = list_files(spark, str(tmp_path)).first()
    scanned = spark.read.text(str(tmp_path)).select(percent_decode(F.col("_metadata.file_path")).alias("p")).first()
    assert listed.path == scanned.p and listed.path.endswith("x y.csv")


def test_names_with_percent_signs_and_wildcards(spark, tmp_path):
    for i, name in enumerate(["a%20b.csv", "a b.csv", "x [1].csv", "x 1.csv", "{y}*?.csv"]):
        (tmp_path / name).write_text(f"k,v\n{i},{name}\n")
    got = {(r.v, r.sourcefilename.rsplit("/", 1)[1]) for r in read_feed_folder(spark, str(tmp_path)).collect()}
    assert got == {(n, n) for n in ["a%20b.csv", "a b.csv", "x [1].csv", "x 1.csv", "{y}*?.csv"]}
