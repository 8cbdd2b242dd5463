"""Properties: results do not depend on partitioning; connected components agree with union-find on a hub-heavy graph."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedstage.operators.graph import account_consolidation_groups, connected_components
from feedstage.plans import jobs
from tests.compare import _norm

JOBS = ["latest_positions", "position_roll_forward", "top_accounts_by_market_value", "conflicting_transaction_versions",
        "derive_security_master", "file_version_diff", "provider_delivery_timeliness"]


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", JOBS)
def test_result_does_not_depend_on_partitioning(spark, data_dir, name):
    root = f"{data_dir}/odd"
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    try:
        results = []
        for parts in ("1", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            results.append(_rows(getattr(jobs, name)(spark, root)))
        assert results[0] == results[1]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in pairs:
        ra, rc = find(("A", a)), find(("C", c))
        if ra != rc:
            parent[ra] = rc
    groups = {}
    for a, _ in pairs:
        groups.setdefault(find(("A", a)), set()).add(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


def test_components_on_hub_and_chain(spark):
    # Made-up links for the test: one consolidation id shared by 2,000 accounts (a hub), a 300-account chain
    # linked pairwise through distinct ids and bridged to the hub, isolated accounts and one separate pair.
    pairs = [(f"H{i:05d}", "C-HUB") for i in range(2000)]
    pairs += [(f"K{i:05d}", f"CH{i}") for i in range(300)] + [(f"K{i + 1:05d}", f"CH{i}") for i in range(299)]
    pairs += [(f"S{i:05d}", f"SOLO{i}") for i in range(50)]
    pairs += [("H00007", "BRIDGE"), ("K00150", "BRIDGE"), ("Z00001", "ZZ"), ("Z00002", "ZZ")]
    links = spark.createDataFrame(pairs, "provideraccountid string, consolidationid string")
    got = {r.provideraccountid: (r.group_id, r.group_size) for r in account_consolidation_groups(links).collect()}
    assert got == _union_find(pairs)


def test_components_of_long_chains_keep_small_size_estimates(spark):
    """A size estimate that multiplies from round to round would itself fill the driver's memory."""
    chains = spark.range(3_000).where("id % 500 <> 499").select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(chains)
    size = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size.bit_length() < 200
    assert found.where(F.col("component") != F.floor(F.col("node") / 500) * 500).isEmpty() and found.count() == 3_000


def test_accounts_in_long_chains_keep_small_size_estimates(spark):
    ids = spark.range(400).select(F.format_string("%04d", "id").alias("provideraccountid"), F.explode(F.array(F.col("id").cast("string"), (F.col("id") + 1).cast("string"))).alias("consolidationid"))
    found = account_consolidation_groups(ids)
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 300
    assert [tuple(r) for r in found.select("group_id", "group_size").distinct().collect()] == [("0000", 400)]
