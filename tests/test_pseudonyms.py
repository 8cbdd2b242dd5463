"""Stand-ins for ids: the keyed hash itself, and that copies still join."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from feedstage.operators import pseudonyms
from feedstage.plans import jobs

KEY = b"a made-up key for this test"


def test_keyed_hash_is_the_standard_one(spark):
    texts = ["", "00000417", "é中", "x" * 500]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pseudonyms.keyed_hash(KEY, F.col("t")).alias("h")).collect()
    assert {r.t: r.h for r in found} == {t: hmac.new(KEY, t.encode(), hashlib.sha256).hexdigest() for t in texts}


def test_copies_join_like_the_ids(spark, data_dir):
    root = f"{data_dir}/odd"
    copy = jobs.pseudonymised_staging(spark, root, KEY).cache()
    lines = jobs.source_file_lineage(spark, root)
    assert copy.count() == lines.count()
    raw = spark.read.parquet(f"{root}/transaction_records.parquet").select("file_id", "line_number", F.trim("provideraccountid").alias("id")).distinct()
    pairs = copy.where("feed = 'Transaction'").join(raw, ["file_id", "line_number"]).select("id", "account_alias").distinct()
    named = pairs.where("id <> ''")
    assert named.count() == named.select("id").distinct().count() == named.select("account_alias").distinct().count() > 10
    assert pairs.where("(id IS NULL OR id = '') AND account_alias IS NOT NULL").count() == 0
    again = jobs.pseudonymised_staging(spark, root, KEY).select("account_alias").distinct()
    assert again.subtract(copy.select("account_alias")).count() == 0
    other = jobs.pseudonymised_staging(spark, root).select("account_alias").where("account_alias IS NOT NULL")
    assert other.join(copy, "account_alias", "left_semi").count() == 0
    tables = [f"{d.name}.pseudonymised_stagtransaction" for d in spark.catalog.listDatabases() if d.name.startswith("feedstage_pseudonymised")]
    assert spark.table(tables[0]).where("comment IS NOT NULL OR trandescription IS NOT NULL").count() == 0
