"""Schema conformance: mixed kinds, target schemas and defaults, field selection and null fields.

Inputs here are small made-up rows for each case.
"""

from __future__ import annotations

import pytest

from feedstage.operators.clean import FieldMapping, FeedSpec, clean
from feedstage.operators.conform import (
    TargetColumn,
    TargetSchema,
    conform_to_target,
    drop_null_fields,
    fill_to_target,
    resolve_choice,
    select_fields,
    spark_default_expr,
    spark_type_name,
    split_mixed_types,
    target_schema,
)
from feedstage.operators.profile import schema_drift
from feedstage.sinks.staging import CatalogStagingTable


def test_mixed_kinds_split_into_typed_columns(spark):
    df = spark.createDataFrame([(1, "5"), (2, "9.5"), (3, "A3"), (4, None), (5, " 007 ")], "id int, v string")
    out = resolve_choice(df, ["v"])
    assert out.columns == ["id", "v_double", "v_long", "v_string"]
    rows = {r.id: r for r in out.collect()}
    assert (rows[1].v_long, rows[1].v_double, rows[1].v_string) == (5, None, None)
    assert (rows[2].v_long, rows[2].v_double, rows[2].v_string) == (None, 9.5, None)
    assert (rows[3].v_long, rows[3].v_double, rows[3].v_string) == (None, None, "A3")
    assert (rows[4].v_long, rows[4].v_double, rows[4].v_string) == (None, None, None)
    assert rows[5].v_long == 7
    assert all(sum(x is not None for x in (r.v_long, r.v_double, r.v_string)) <= 1 for r in rows.values())


def test_single_kind_column_is_not_split(spark):
    df = spark.createDataFrame([(1, "5"), (2, "6"), (3, None)], "id int, v string")
    assert resolve_choice(df, ["v"]).columns == ["id", "v"]


def test_split_refuses_name_clash(spark):
    df = spark.createDataFrame([("5", 1)], "v string, v_long int")
    with pytest.raises(ValueError):
        split_mixed_types(df, "v")


def test_type_and_default_mapping():
    assert spark_type_name("numeric(38,8)") == "decimal(38,8)"
    assert spark_type_name("character varying") == "string"
    assert spark_type_name("character varying(255)") == "string"
    assert spark_type_name("timestamp without time zone") == "timestamp"
    assert spark_type_name("integer") == "int"
    assert spark_type_name("geometry") is None
    assert spark_default_expr("now()") == "current_timestamp()"
    assert spark_default_expr("'x'::character varying") == "'x'"
    assert spark_default_expr("nextval('s')") is None


def test_target_schema_from_column_definitions(spark, data_dir):
    tc = spark.read.parquet(f"{data_dir}/sf0.001/target_columns.parquet")
    pos = target_schema(tc, "stagposition")
    assert len(pos.columns) == 35 and pos.names[0] == "providerid" and pos.names[-1] == "sourcemodified"
    assert dict((c.name, c.default) for c in pos.columns)["datecreated"] == "current_timestamp()"
    assert len(target_schema(tc, "stagtransaction").columns) == 42


def _schema():
    return TargetSchema("t", (
        TargetColumn("id", "int", True, None),
        TargetColumn("amt", "decimal(38,8)", True, None),
        TargetColumn("name", "string", True, None),
        TargetColumn("datecreated", "timestamp", True, "current_timestamp()"),
    ))


def test_conform_casts_orders_and_leaves_out_missing(spark):
    df = spark.createDataFrame([("x", "7", "1.5", "extra")], "name string, ID string, amt string, unused string")
    out = conform_to_target(df, _schema())
    assert out.columns == ["id", "amt", "name"]
    r = out.first()
    assert (r.id, str(r.amt), r.name) == (7, "1.50000000", "x")
    filled = fill_to_target(df.drop("name"), _schema()).first()
    assert filled.name is None and filled.datecreated is not None


def test_select_fields_skips_unknown_names(spark):
    df = spark.createDataFrame([(1, "a")], "a int, B string")
    assert select_fields(df, ["b", "datecreated", "a"]).columns == ["B", "a"]


def test_drop_null_fields_keeps_rows_and_partly_null_columns(spark):
    df = spark.createDataFrame([(1, None, None), (2, "x", None)], "id int, sedol string, figi string")
    out = drop_null_fields(df)
    assert out.columns == ["id", "sedol"] and out.count() == 2
    empty = spark.createDataFrame([], "id int, sedol string, figi string")
    assert drop_null_fields(empty).columns == ["id", "sedol", "figi"]


def test_clean_tolerates_missing_and_extra_fields(spark):
    spec = FeedSpec("Position", (
        FieldMapping("providerid", "string", "providerid", "int"),
        FieldMapping("ticker", "string", "ticker", "string"),
        FieldMapping("shares", "string", "shares", "decimal(38,8)"),
        FieldMapping("sourcefilename", "string", "sourcefilename", "string"),
    ))
    df = spark.createDataFrame([("7.0", "1,000", "u", "f.csv")], "providerid string, shares string, unused string, "
                                                                  "sourcefilename string")
    out = clean(df, spec)
    assert out.columns == ["providerid", "ticker", "shares", "sourcefilename"]
    r = out.first()
    assert (r.providerid, r.ticker, str(r.shares), r.sourcefilename) == (7, None, "1000.00000000", "f.csv")
    assert dict(out.dtypes)["ticker"] == "string"


def test_unselected_target_column_takes_its_default(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS conform_t LOCATION '{tmp_path}/db'")
    table = CatalogStagingTable(spark, "conform_t.t", _schema(), str(tmp_path / "t")).create()
    table.replace(spark.createDataFrame([(1, "a")], "id int, name string"))
    r = table.read().first()
    assert (r.id, r.amt, r.name) == (1, None, "a") and r.datecreated is not None
    table.replace(spark.createDataFrame([], "id int"))
    assert table.read().count() == 0 and table.read().columns == ["id", "amt", "name", "datecreated"]


def test_schema_drift_labels(spark):
    old = spark.createDataFrame([
        ("P", "sedol", "string"), ("P", "amt", "double"), ("P", "id", "long"), ("Q", "x", "long"),
    ], "feed string, column_name string, inferred_type string")
    new = spark.createDataFrame([
        ("P", "figi", "string"), ("P", "amt", "string"), ("P", "id", "long"),
    ], "feed string, column_name string, inferred_type string")
    got = {(r.feed, r.column_name): r.status for r in schema_drift(old, new).collect()}
    assert got == {("P", "sedol"): "deprecated", ("P", "figi"): "added", ("P", "amt"): "changed",
                   ("P", "id"): "unchanged", ("Q", "x"): "deprecated"}


def test_table_level_parsers_and_preview(spark):
    from decimal import Decimal

    from feedstage.operators.clean import cast_identifiers, parse_amounts, parse_dates, parse_timestamps
    from feedstage.operators.profile import preview

    df = spark.createDataFrame([("2", "3/7/2021", "03/07/2021 09:05", "1,234.5", "007", "PX-1"),
                                ("1", "bad", None, "(1)", "x", "9")], "k string, d string, t string, a string, p string, q string")
    out = cast_identifiers(parse_amounts(parse_timestamps(parse_dates(df, ["d"]), ["t"]), ["a"]),
                           {"p": "int", "q": "string"})
    rows = preview(out, 5, ["k"]).collect()
    assert [r.k for r in rows] == ["1", "2"]
    assert rows[1].a == Decimal("1234.5") and rows[1].p == 7 and rows[1].q == "PX-1"
    assert rows[0].d is None and rows[0].a is None and rows[0].p is None
    assert dict(out.dtypes)["d"] == "date" and dict(out.dtypes)["t"] == "timestamp"


def test_catalog_append_fills_defaults(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS conform_a LOCATION '{tmp_path}/db'")
    table = CatalogStagingTable(spark, "conform_a.t", _schema(), str(tmp_path / "t")).create()
    table.append(spark.createDataFrame([(1, "a")], "id int, name string"))
    table.append(spark.createDataFrame([(2,)], "id int"))
    rows = sorted(table.read().collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2] and all(r.datecreated is not None for r in rows)
