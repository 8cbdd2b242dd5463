"""Estimates with fixed-size sketches, and a reproducible sample.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx``: both merge map-side, so
memory per group is fixed whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstage.functions.parse import blank_to_null, trim_upper


def approx_distinct_securities_per_provider(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cleaned provider id: exact line count and estimated distinct cusips."""
    return (
        lines.select("providerid", trim_upper("cusip").alias("cusip"))
        .groupBy("providerid")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.approx_count_distinct("cusip", rsd).cast("double").alias("est_distinct_cusips"),
        )
    )


def approx_netamount_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per transaction type: exact count and the 50th, 90th and 99th percentile of net amount.

    ``accuracy`` bounds the rank error at 1/accuracy of the group's size.
    """
    q = F.percentile_approx(F.col("netamount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        lines.select(trim_upper("trantype").alias("trantype"), "netamount")
        .where(F.col("trantype").isNotNull() & F.col("netamount").isNotNull())
        .groupBy("trantype")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select("trantype", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_accounts(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts carrying more than ``share`` of the lines that have an account.

    Counts are exact: a grouped count combines map-side, so even the hottest
    account costs one partial count per partition. The total is one scalar.
    """
    acct = lines.select(blank_to_null("provideraccountid").alias("provideraccountid")).where(
        F.col("provideraccountid").isNotNull()
    )
    counts = acct.groupBy("provideraccountid").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") > F.lit(share * total)).select(
        "provideraccountid", F.col("n").cast("double").alias("est_lines")
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Keep each line independently with probability ``fraction``.

    The draw is a hash of the seed and the line key (``file_id``,
    ``line_number``), so it does not depend on partitioning, order or reruns.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "file_id", "line_number"), F.lit(1_000_000))
    return lines.where(draw < F.lit(int(round(fraction * 1_000_000))))
