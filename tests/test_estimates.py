"""Estimates stay within their promised error of the exact answers (computed in DuckDB)."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from feedstage.plans import jobs
from feedstage.plans.duckdb_sql import lines_cte, tb_sql, tu_sql
from tests.compare import duckdb_rows

STORE = "sf0.01"


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/{STORE}"


def _both(columns: str) -> str:
    return (f"WITH {lines_cte('Position')}, {lines_cte('Transaction', name='ct')} "
            f"SELECT {columns} FROM cl UNION ALL SELECT {columns} FROM ct")


def test_distinct_securities_per_provider(spark, root):
    got = {r.providerid: r for r in jobs.approx_distinct_securities_per_provider(spark, root).collect()}
    _, exact = duckdb_rows(root, f"SELECT providerid, count(*), count(DISTINCT c) FROM ({_both(f'providerid, {tu_sql(chr(34) + 'cusip' + chr(34))} AS c')}) GROUP BY 1")
    assert len(got) == len(exact)
    for pid, n, d in exact:
        assert got[pid].n_lines == n
        assert abs(got[pid].est_distinct_cusips - d) <= 0.05 * d


def test_netamount_quantiles_by_rank(spark, root):
    got = {r.trantype: r for r in jobs.approx_netamount_quantiles(spark, root).collect()}
    _, vals = duckdb_rows(root, f"WITH {lines_cte('Transaction')} SELECT {tu_sql('trantype')}, CAST(netamount AS DOUBLE) "
                                "FROM cl WHERE netamount IS NOT NULL AND trim(trantype) <> ''")
    groups: dict[str, list[float]] = {}
    for t, v in vals:
        groups.setdefault(t, []).append(v)
    assert set(groups) == set(got)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert got[t].n_values == n
        for q, est in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            lo, hi = bisect_left(values, est), bisect_right(values, est)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (t, q, est, lo, hi, n)


def test_column_profile(spark, root):
    got = {(r.feed, r.column_name): r for r in jobs.approx_column_profile(spark, root).collect()}
    for feed, table in (("Position", "position_records"), ("Transaction", "transaction_records")):
        cols, _ = duckdb_rows(root, f"SELECT * FROM {table} LIMIT 0")
        for c in cols:
            if c in ("file_id", "line_number"):
                continue
            _, ((n, d),) = duckdb_rows(
                root, f"SELECT count(v), count(DISTINCT v) FROM (SELECT {tb_sql(chr(34) + c + chr(34))} AS v FROM {table} "
                      f"WHERE file_id IN (SELECT file_id FROM feed_files WHERE superseded_time IS NULL))")
            r = got[(feed, c)]
            assert r.n_values == n, (feed, c)
            assert abs(r.est_distinct - d) <= 0.05 * d, (feed, c, r.est_distinct, d)


def test_heavy_accounts(spark, root):
    got = {r.provideraccountid: r.est_lines for r in jobs.heavy_accounts(spark, root).collect()}
    _, exact = duckdb_rows(root, f"WITH {lines_cte('Transaction')} SELECT {tb_sql('provideraccountid')} AS a, count(*) "
                                 "FROM cl WHERE a IS NOT NULL GROUP BY a")
    total = sum(n for _, n in exact)
    for acct, n in exact:
        if n > 0.01 * total:
            assert acct in got and abs(got[acct] - n) <= 0.1 * n
        if n < 0.005 * total:
            assert acct not in got


def test_review_sample(spark, root):
    first = jobs.review_sample_transactions(spark, root)
    rows = first.collect()
    assert sorted(rows) == sorted(jobs.review_sample_transactions(spark, root).collect())
    _, per = duckdb_rows(root, f"WITH {lines_cte('Transaction')} SELECT providerid, count(*) FROM cl GROUP BY 1")
    kept: dict = {}
    for r in rows:
        kept[r.providerid] = kept.get(r.providerid, 0) + 1
    for pid, n in per:
        k = kept.get(pid, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1e-9, (pid, k, n)
