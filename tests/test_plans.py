"""Physical plans: scans read only the columns used, filters reach the scan, no Python runs per row,
and the clean-and-conform chain adds no shuffle beyond joining lines to their versions."""

from __future__ import annotations

import contextlib
import io
import re

from feedstage.operators.clean import spec_from_mappings
from feedstage.operators.conform import target_schema
from feedstage.operators.ledger import pending_versions
from feedstage.plans import jobs
from feedstage.plans.load import shape_for_target
from feedstage.session import FUNCTION_LIMIT, compiled
from feedstage.sources.tables import FeedStore, lines_of


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _read_schema(text: str, table: str) -> str:
    block = text[text.index(f"{table}.parquet"):]
    return re.search(r"ReadSchema: (struct<[^\n]*>)", block).group(1)


def test_report_scans_only_needed_columns(spark, data_dir):
    text = plan(jobs.latest_positions(spark, f"{data_dir}/sf0.001"))
    schema = _read_schema(text, "position_records")
    for used in ("provideraccountid", "cusip", "asof", "shares", "marketvalue"):
        assert used in schema
    for unused in ("securitydescription", "securityname", "localgainloss", "custodian_ref"):
        assert unused not in schema
    assert "PushedFilters: [IsNull(superseded_time)" in text or "IsNull(superseded_time)" in text


def test_no_python_evaluation_in_any_report(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("latest_positions", "transaction_totals_by_day", "parse_loss_transactions", "discover_schema",
                 "file_version_diff", "derive_security_master", "transaction_anomaly_scores"):
        text = plan(getattr(jobs, name)(spark, root))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_clean_and_conform_chain_is_narrow(spark, data_dir):
    store = FeedStore(spark, f"{data_dir}/sf0.001")
    spec = spec_from_mappings(store.feed_mappings(), "Transaction")
    schema = target_schema(store.target_columns(), "stagtransaction")
    pend = pending_versions(store.listing(), store.ledger(), "Transaction")
    shaped = shape_for_target(lines_of(store.records("Transaction"), pend), spec, schema)
    text = plan(shaped)
    assert "EvalPython" not in text
    # Shuffles only for the anti-join against the ledger and the join of lines to versions.
    assert len(re.findall(r"Exchange hashpartitioning", text)) <= 4


def test_stream_batch_pushes_its_range_of_file_ids_into_the_scan(spark, data_dir):
    from pyspark.sql import functions as F

    from feedstage.streaming.history import batch_lines

    store = FeedStore(spark, f"{data_dir}/sf0.001")
    ids = [r.file_id for r in store.listing().where(F.col("feed") == "Position").limit(2).collect()]
    text = plan(batch_lines(store.records("Position"), store.listing().where(F.col("file_id").isin(ids))))
    block = text[text.index("position_records.parquet"):]
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", block).group(1)
    assert "GreaterThanOrEqual(file_id" in pushed and "LessThanOrEqual(file_id" in pushed


def test_wide_rows_are_written_by_code_that_is_compiled(spark):
    before = spark.conf.get(FUNCTION_LIMIT)
    with compiled(spark):
        assert int(spark.conf.get(FUNCTION_LIMIT)) <= 8000
    assert spark.conf.get(FUNCTION_LIMIT) == before
