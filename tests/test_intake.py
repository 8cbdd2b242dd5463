"""Files delivered as bytes: decoding, splitting into records, and taking each file in once."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from feedstage.operators.clean import spec_from_mappings
from feedstage.plans import jobs
from feedstage.sources.raw_files import records_of
from feedstage.sources.tables import FeedStore
from feedstage.streaming.intake import start_intake_stream

# All files here are made up for the test.
FILES = {
    b"A,b\n1,2\n\n3,4\r\n\r\n5,6,7\n8": [(True, ["1", "2"]), (True, ["3", "4"]), (False, ["5", "6", "7"]), (False, ["8"])],
    b'\xef\xbb\xbfa;b\r\n"x;""y""\r\nz";2,5\r\n;\r\n': [(True, ['x;"y"\r\nz', "2,5"]), (True, [None, None])],
    b'a,b\n1,"open, to\nthe end\n': [(False, None)],
    b'a,b\n1,"closed"\n""""," ""\n': [(True, ["1", "closed"]), (False, None)],
    b"a,b\n1,caf\xe9 \x80\n2,\x95x\n": [(True, ["1", "café €"]), (True, ["2", "•x"])],
    "a,b\n1,café €".encode()[:-1]: [(True, ["1", "café "])],
    b"a,b\nx\"y,\"q\"r\n,\r": [(True, ['x"y', "qr"]), (True, [None, "\r"])],
    b"a\n" + b'"' + b'""' * 50_000 + b'"\n': [(True, ['"' * 50_000])],
    b"a,b": [], b"a,b\n": [], b"": [], None: [],
}


def test_records_of_files(spark):
    files = spark.createDataFrame([(i, bytearray(c) if c is not None else None) for i, c in enumerate(FILES)], "file_id long, content binary")
    found = {}
    for row in records_of(files, ("file_id",)).orderBy("file_id", "record_number").collect():
        found.setdefault(row.file_id, []).append(row)
    for i, expected in enumerate(FILES.values()):
        rows = found.get(i, [])
        assert [r.record_number for r in rows] == list(range(1, len(expected) + 1))
        assert [(r.fits, r.fields if fields else None) for r, (_, fields) in zip(rows, expected)] == expected
        assert all(r.header == ["a", "b"][: len(r.header)] for r in rows)


def _read_by_character(content: bytes) -> list[list[str | None]]:
    """A file's records, header first, read one character at a time; an unclosed quote leaves its field None."""
    content = content.removeprefix(b"\xef\xbb\xbf")
    for cut in range(4):
        try:
            text = content[: len(content) - cut].decode()
            break
        except UnicodeDecodeError as error:
            if error.reason != "unexpected end of data":
                text = content.decode("cp1252", "replace")
                break
    separator = ";" if ";" in text.lstrip("\r\n").split("\n")[0] else ","
    records, at = [], 0
    while at < len(text):
        if text[at] == "\n" or text.startswith("\r\n", at):
            at += 1 + (text[at] == "\r")
            continue
        fields: list[str | None] = []
        while True:
            field = ""
            if text[at : at + 1] == '"':
                at += 1
                while at < len(text) and (text[at] != '"' or text[at + 1 : at + 2] == '"'):
                    field, at = field + text[at], at + 1 + (text[at] == '"')
                at += 1
            closed = at <= len(text)
            while at < len(text) and text[at] not in separator + "\n" and not text.startswith("\r\n", at):
                field, at = field + text[at], at + 1
            fields.append(field if closed else None)
            if text[at : at + 1] != separator:
                break
            at += 1
        records.append(fields)
    return records


def test_records_equal_a_reading_by_character(spark, data_dir):
    files = FeedStore(spark, f"{data_dir}/sf0.001").table("raw_deliveries")
    found = {(r.file_id, r.record_number): (r.fits, r.fields) for r in records_of(files, ("file_id",)).collect()}
    n_records = 0
    for file in files.collect():
        header, *records = _read_by_character(bytes(file.content)) or [[]]
        n_records += len(records)
        for number, fields in enumerate(records, 1):
            fits, mine = found[file.file_id, number]
            assert fits == (len(fields) == len(header) and None not in fields)
            assert not fits or mine == [f or None for f in fields]
    assert len(found) == n_records > 0


def test_intake_takes_each_file_once(spark, data_dir, tmp_path):
    store = FeedStore(spark, f"{data_dir}/odd")
    spec = spec_from_mappings(store.feed_mappings(), "Position")
    landed, history, misfits = (str(tmp_path / n) for n in ("landed", "history", "misfits"))

    def deliver(file_id: int, content: bytes) -> None:
        one = spark.createDataFrame([(file_id, f"s3://made-up/PRV30%20{file_id}.csv", bytearray(content))], "file_id long, path string, content binary")
        one.write.mode("append").parquet(landed)

    def take_in() -> tuple[list, list]:
        schema = "file_id long, path string, content binary"
        start_intake_stream(spark, landed, spark.createDataFrame([], schema).schema, spec, history, misfits, str(tmp_path / "progress")).awaitTermination()
        rows = spark.read.parquet(history).orderBy("file_id", "record_number").select("file_id", "asof", "marketvalue", "cusip", "sourcefilename").collect()
        return [tuple(r) for r in rows], [tuple(r) for r in spark.read.parquet(misfits).select("file_id", "record_number", "raw_text").collect()]

    deliver(1, b'asof,MarketValue\n01/31/2024,"-1,234.50"\nbroken\n')
    first = [(1, date(2024, 1, 31), Decimal("-1234.5"), None, "s3://made-up/PRV30 1.csv")]
    assert take_in() == (first, [(1, 2, "broken")])
    assert take_in() == (first, [(1, 2, "broken")])
    deliver(2, b"marketvalue;asof\n5;02/01/2024\n")
    assert take_in() == (first + [(2, date(2024, 2, 1), Decimal(5), None, "s3://made-up/PRV30 2.csv")], [(1, 2, "broken")])


def test_intake_of_a_store(spark, data_dir):
    rows = jobs.intake_raw_deliveries(spark, f"{data_dir}/sf0.001")
    assert rows.columns == ["file_id", "record_number", "fits", "provideraccountid", "asof", "cusip", "securityname", "marketvalue"]
    assert rows.count() == rows.select("file_id", "record_number").distinct().count() > 0
    assert rows.where("fits").where(F.col("cusip").isNotNull()).count() > rows.where("NOT fits").count() > 0


def test_records_do_not_carry_their_whole_file(spark):
    """Memory for a file grows with its size, not with its square."""
    files = spark.createDataFrame([(1, b"a,b\n1,2\n3,4\n")], "file_id long, content binary")
    found = records_of(files, keep=("file_id",))
    plan = found._jdf.queryExecution().executedPlan().toString()
    carried = re.search(r"Generate posexplode\(records#\d+\), \[([^\]]*)\]", plan).group(1)
    assert "header#" in carried and "records#" not in carried
    assert [r.raw for r in found.orderBy("record_number").collect()] == ["1,2", "3,4"]
