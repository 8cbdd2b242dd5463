"""The JDBC staging sink against an in-process Derby database (no server, no port).

Derby's decimals stop at 31 digits, so amounts are declared DECIMAL(31,8); strings
are CLOB, the type Spark binds NULL strings with for Derby.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from feedstage.operators.clean import spec_from_mappings
from feedstage.operators.conform import target_schema
from feedstage.operators.ledger import LoadLedger
from feedstage.plans.load import run_load, shape_for_target
from feedstage.sinks.staging import JdbcStagingTable
from feedstage.sources.tables import FeedStore, current_versions, lines_of

DERBY_TYPES = {"int": "INTEGER", "string": "CLOB", "date": "DATE", "timestamp": "TIMESTAMP"}


def _derby_ddl(schema) -> str:
    cols = []
    for c in schema.columns:
        t = "DECIMAL(31,8)" if c.spark_type.startswith("decimal") else DERBY_TYPES[c.spark_type]
        default = " DEFAULT CURRENT_TIMESTAMP" if c.default == "current_timestamp()" else ""
        cols.append(f'"{c.name}" {t}{default}')
    return f'CREATE TABLE "stagposition" ({", ".join(cols)})'


def test_load_into_jdbc_table_keeps_definition_and_defaults(spark, data_dir, tmp_path):
    store = FeedStore(spark, f"{data_dir}/sf0.001")
    schema = target_schema(store.target_columns(), "stagposition")
    url = f"jdbc:derby:memory:stage{uuid.uuid4().hex[:8]};create=true"
    spark.read.format("jdbc").option("url", url).option("sessionInitStatement", _derby_ddl(schema)).option(
        "query", "SELECT 1 AS x FROM SYSIBM.SYSDUMMY1").load().collect()
    target = JdbcStagingTable(spark, url, '"stagposition"', schema, num_partitions=2)
    ledger = LoadLedger(spark, str(tmp_path / "ledger"), store.ledger())
    spec = spec_from_mappings(store.feed_mappings(), "Position")

    def load(n, backfill):
        return run_load(spark, job_name="jdbc", spec=spec, listing=store.listing(), records=store.records("Position"),
                        ledger=ledger, target=target, run_folder=str(tmp_path / f"run{n}"), backfill=backfill)

    first = load(1, backfill=True)
    table = target.read()
    assert table.count() == first.n_lines > 0
    assert table.where(F.col("datecreated").isNull()).count() == 0
    assert [c.lower() for c in table.columns] == schema.names
    staged = shape_for_target(lines_of(store.records("Position"), current_versions(store.listing(), "Position")), spec, schema)
    got = {(r.sourcefilename, str(r.marketvalue)) for r in table.select("sourcefilename", "marketvalue").collect()}
    exp = {(r.sourcefilename, str(r.marketvalue)) for r in staged.select("sourcefilename", "marketvalue").collect()}
    assert got == exp
    second = load(2, backfill=False)
    assert second.n_lines == 0
    assert target.read().count() == 0
    target.append(staged.select("providerid", "sourcefilename", "marketvalue"))
    target.append(staged.select("providerid", "sourcefilename", "marketvalue"))
    appended = target.read()
    assert appended.count() == 2 * staged.count()
    assert appended.where(F.col("datecreated").isNull()).count() == 0


def test_atomic_replace_keeps_old_rows_when_a_load_fails(spark, data_dir):
    schema = target_schema(FeedStore(spark, f"{data_dir}/sf0.001").target_columns(), "stagposition")
    url = f"jdbc:derby:memory:stage{uuid.uuid4().hex[:8]};create=true"
    spark.read.format("jdbc").option("url", url).option("sessionInitStatement", _derby_ddl(schema)).option(
        "query", "SELECT 1 AS x FROM SYSIBM.SYSDUMMY1").load().collect()
    target = JdbcStagingTable(spark, url, '"stagposition"', schema, num_partitions=2, atomic=True)
    rows = spark.range(50).select(F.col("id").cast("int").alias("providerid"), F.lit("1.5").cast("decimal(38,8)").alias("price"))
    target.replace(rows)
    target.replace(rows.where("providerid < 40"))
    loaded = target.read()
    assert loaded.count() == 40 and loaded.where("datecreated IS NULL OR price <> 1.5").count() == 0
    with pytest.raises(Exception, match="broke off"):
        target.replace(rows.where(F.when(F.col("providerid") < 45, True).otherwise(F.raise_error(F.lit("broke off")).cast("boolean"))))
    assert target.read().count() == 40
    tables = spark.read.format("jdbc").option("url", url).option("query", "SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'").load()
    assert [r[0] for r in tables.collect()] == ["stagposition"]
