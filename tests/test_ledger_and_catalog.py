"""The ledger after both loads commit, and the catalog entries schema jobs register."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedstage.plans import jobs
from feedstage.plans.duckdb_sql import PENDING_FILES_SQL
from tests.compare import duckdb_rows


def test_ledger_after_commit(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = spark.read.parquet(f"{root}/load_ledger.parquet")
    after = jobs.ledger_after_commit(spark, root).cache()
    _, pending = duckdb_rows(root, PENDING_FILES_SQL)
    assert after.count() == before.count() + len(pending)
    assert after.join(before, list(before.columns), "left_semi").count() == before.count()
    new = after.subtract(before)
    assert new.where(F.col("status") != "committed").count() == 0
    got = sorted((r.feed, r.path, r.length) for r in new.collect())
    assert got == sorted((f, p, n) for f, _, p, _, n in pending)
    per_feed = new.groupBy("feed").agg(F.countDistinct("run_id").alias("ids"), F.min("run_id").alias("rid")).collect()
    used = {r.run_id for r in before.select("run_id").distinct().collect()}
    assert all(r.ids == 1 and r.rid not in used for r in per_feed)
    assert len({r.rid for r in per_feed}) == len(per_feed)
    newest = before.agg(F.max("run_started")).first()[0]
    assert new.where(F.col("run_started") < F.lit(newest)).count() == 0


def test_discover_schema_registers_typed_source_views(spark, data_dir):
    prof = jobs.discover_schema(spark, f"{data_dir}/sf0.001")
    types = {(r.feed, r.column_name): r.inferred_type for r in prof.collect()}
    view = spark.table("src_position")
    dtypes = dict(view.dtypes)
    expected = {"long": "bigint", "double": "double", "string": "string", None: "string"}
    for (feed, col), t in types.items():
        if feed == "Position" and col in dtypes:
            assert dtypes[col] == expected[t], col
    assert "src_transaction" in [t.name for t in spark.catalog.listTables()]


def test_crawl_targets_registers_staging_schemas(spark, data_dir):
    out = jobs.crawl_targets(spark, f"{data_dir}/sf0.001")
    assert out.count() == 77
    dbs = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("feedstage_crawl_targets")]
    assert dbs
    cols = {c.name: c.dataType for c in spark.catalog.listColumns(f"{dbs[-1]}.stagtransaction")}
    assert len(cols) == 42 and cols["netamount"] == "decimal(38,8)" and cols["providerid"] == "int"


def test_schema_drift_updates_the_source_catalog(spark, data_dir):
    drift = jobs.schema_drift(spark, f"{data_dir}/sf0.01")
    status = {(r.feed, r.column_name): r for r in drift.collect()}
    dbs = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("feedstage_schema_drift")]
    catalog = {(r.feed, r.column_name): r for r in spark.table(f"{dbs[-1]}.source_catalog").collect()}
    assert set(catalog) == set(status)
    for key, r in status.items():
        assert catalog[key].status == r.status
        assert catalog[key].inferred_type == (r.new_type if r.new_type is not None else r.old_type)
    view = dict(spark.table("src_position").dtypes)
    for (feed, col), r in status.items():
        if feed == "Position":
            assert col in view
