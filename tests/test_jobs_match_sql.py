"""Every job whose result is fully determined matches its DuckDB statement.

Jobs are compared on odd, which holds nulls, repeated rows and repeated keys;
the loads also on sf0.001, the smallest regular store.
"""

from __future__ import annotations

import pytest

from feedstage.plans import jobs
from feedstage.plans.duckdb_sql import CURRENT, EXPECTED_SQL, PENDING, staging_rows_sql
from tests.compare import compare

JOB = {name: getattr(jobs, name, None) for name in EXPECTED_SQL}
JOB["split_mixed_types"] = jobs.split_mixed_types_positions
STORES = ["sf0.001", "odd"]


@pytest.mark.parametrize("store", ["odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, data_dir, store, name):
    root = f"{data_dir}/{store}"
    diff = compare(JOB[name](spark, root), root, EXPECTED_SQL[name])
    assert diff is None, diff


@pytest.mark.parametrize("store", STORES)
@pytest.mark.parametrize("name,feed,versions", [
    ("load_positions", "Position", PENDING),
    ("load_transactions", "Transaction", PENDING),
    ("backfill_positions", "Position", CURRENT),
    ("backfill_transactions", "Transaction", CURRENT),
])
def test_load_matches_sql(spark, data_dir, store, name, feed, versions):
    """Staging after a load: every column as stated; ``datecreated`` takes the table's default."""
    root = f"{data_dir}/{store}"
    table = getattr(jobs, name)(spark, root)
    diff = compare(table, root, staging_rows_sql(feed, versions), ignore=("datecreated",))
    assert diff is None, diff
    assert table.where("datecreated IS NULL").count() == 0
