"""Reports over cleaned position lines.

Each function takes cleaned lines (``operators.clean.clean`` output plus
``file_id``, ``line_number`` and ``modification_time``) and returns a report.
Grouped sums are exact ``decimal(38,8)`` sums with map-side partial
aggregation, so a hot account costs no more than its share of the lines.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedstage.functions.parse import blank_to_null, file_name_provider, trim_upper

AMOUNT = "decimal(38,8)"


def exact_sum(c: str) -> F.Column:
    """Exact decimal sum (NULLs skipped, NULL when all are NULL or when the sum has more than 38 digits)."""
    return F.try_sum(F.col(c)).cast(AMOUNT)


def running_sum(c: str, window: WindowSpec) -> F.Column:
    """``exact_sum`` over a window."""
    return F.try_sum(F.col(c)).over(window).cast(AMOUNT)


@contextlib.contextmanager
def full_scale(df: DataFrame):
    """Within this block, DataFrames derived from ``df`` keep the scale of decimals they add or subtract.

    Spark otherwise gives up decimal places of a ``decimal(38,8)`` difference to
    make room for one more digit. An expression's type is fixed when its
    DataFrame is built, so the session's setting is changed only until then.
    """
    conf, name = df.sparkSession.conf, "spark.sql.decimalOperations.allowPrecisionLoss"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        yield
    finally:
        conf.set(name, before)


def exact_difference(a: F.Column, b: F.Column) -> F.Column:
    """``a - b`` of two ``decimal(38,8)`` values, exact within ``full_scale``; NULL beyond 38 digits."""
    return F.try_subtract(a, b).cast(AMOUNT)


def keyed(lines: DataFrame) -> DataFrame:
    """Lines with the normal account (trimmed) and cusip (trimmed, upper) keys; blank keys dropped."""
    return (
        lines.withColumn("provideraccountid", blank_to_null("provideraccountid"))
        .withColumn("cusip", trim_upper("cusip"))
        .where(F.col("provideraccountid").isNotNull() & F.col("cusip").isNotNull())
    )


def account_market_value_by_day(lines: DataFrame) -> DataFrame:
    return (
        lines.select(
            blank_to_null("provideraccountid").alias("provideraccountid"),
            "asof",
            trim_upper("basecurrency").alias("basecurrency"),
            "marketvalue",
        )
        .where(F.col("provideraccountid").isNotNull() & F.col("asof").isNotNull())
        .groupBy("provideraccountid", "asof", "basecurrency")
        .agg(exact_sum("marketvalue").alias("marketvalue"), F.count(F.lit(1)).alias("n_lines"))
    )


def assetclass_exposure(lines: DataFrame) -> DataFrame:
    return (
        lines.select("asof", trim_upper("assetclass").alias("assetclass"), "marketvalue")
        .where(F.col("asof").isNotNull())
        .groupBy("asof", "assetclass")
        .agg(exact_sum("marketvalue").alias("marketvalue"), F.count(F.lit(1)).alias("n_lines"))
    )


def top_accounts_by_market_value(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` accounts with the largest total market value per business date.

    The rank filter over a window lets Spark keep only the top ``k`` per date
    in each partition before the window's shuffle.
    """
    totals = (
        lines.select(blank_to_null("provideraccountid").alias("provideraccountid"), "asof", "marketvalue")
        .where(F.col("provideraccountid").isNotNull() & F.col("asof").isNotNull() & F.col("marketvalue").isNotNull())
        .groupBy("asof", "provideraccountid")
        .agg(exact_sum("marketvalue").alias("marketvalue"))
    )
    w = Window.partitionBy("asof").orderBy(F.col("marketvalue").desc(), F.col("provideraccountid").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("asof", F.col("rank").cast("int"), "provideraccountid", "marketvalue")
    )


def latest_positions(lines: DataFrame) -> DataFrame:
    """Each account's latest reported position per cusip.

    Latest is the greatest ``asof``; among its lines, those of the version
    landed last (then the greatest ``file_id``). Lines are first summed per
    version, then the winning version is picked per key with one max over a
    struct — two aggregates, no window.
    """
    per_version = (
        keyed(lines)
        .where(F.col("asof").isNotNull())
        .groupBy("provideraccountid", "cusip", "asof", "modification_time", "file_id")
        .agg(
            exact_sum("shares").alias("shares"),
            exact_sum("marketvalue").alias("marketvalue"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    return latest_by_version(per_version)


def latest_by_version(per_version: DataFrame) -> DataFrame:
    """Pick, per account and cusip, the per-version row with the greatest (asof, modification_time, file_id)."""
    best = F.max(F.struct("asof", "modification_time", "file_id", "shares", "marketvalue", "n_lines")).alias("b")
    return per_version.groupBy("provideraccountid", "cusip").agg(best).select(
        "provideraccountid",
        "cusip",
        F.col("b.asof").alias("asof"),
        F.col("b.shares").alias("shares"),
        F.col("b.marketvalue").alias("marketvalue"),
        F.col("b.n_lines").alias("n_lines"),
        F.col("b.file_id").alias("file_id"),
    )


def daily_shares(lines: DataFrame) -> DataFrame:
    """Exact shares per account, cusip and asof (NULL shares skipped)."""
    return (
        keyed(lines)
        .where(F.col("asof").isNotNull())
        .groupBy("provideraccountid", "cusip", "asof")
        .agg(exact_sum("shares").alias("shares"))
    )


def position_validity_intervals(lines: DataFrame) -> DataFrame:
    w = Window.partitionBy("provideraccountid", "cusip").orderBy("asof")
    return daily_shares(lines).select(
        "provideraccountid",
        "cusip",
        F.col("asof").alias("valid_from"),
        F.lead("asof").over(w).alias("valid_to"),
        "shares",
    )


def implied_fx_rates(lines: DataFrame) -> DataFrame:
    return (
        lines.select("asof", "marketvalue", "localmarketvalue", trim_upper("localcurrency").alias("localcurrency"))
        .where(
            F.col("asof").isNotNull()
            & F.col("marketvalue").isNotNull()
            & F.col("localmarketvalue").isNotNull()
            & F.col("localcurrency").isNotNull()
        )
        .groupBy("localcurrency", "asof")
        .agg(
            F.try_sum("localmarketvalue").alias("lmv"),
            F.try_sum("marketvalue").alias("mv"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .where(F.col("mv") != 0)
        .select(
            "localcurrency",
            "asof",
            (F.col("lmv").cast("double") / F.col("mv").cast("double")).alias("rate"),
            "n_lines",
        )
    )


def amount_consistency_breaks(lines: DataFrame, tolerance: str = "0.01") -> DataFrame:
    diff = exact_difference(exact_difference(F.col("marketvalue"), F.col("costbasis")), F.col("gainloss"))
    known = lines.where(F.col("marketvalue").isNotNull() & F.col("costbasis").isNotNull() & F.col("gainloss").isNotNull())
    with full_scale(lines):
        differences = known.select("file_id", "line_number", diff.alias("difference"))
    return differences.where(F.abs(F.col("difference")) > F.lit(tolerance).cast(AMOUNT))


ROLL_FORWARD_TYPES = ("BUY", "SELL", "TRANSFER IN", "TRANSFER OUT")


def position_roll_forward(position_lines: DataFrame, transaction_lines: DataFrame) -> DataFrame:
    """Check share changes between consecutive position dates against the trades in between.

    For consecutive position dates d0 < d1 of an account and cusip, ``traded``
    sums transaction shares with trade date in (d0, d1]. Each trade date is
    assigned to its interval's end d1 — the first position date on or after it
    — with one window over positions and trades of the key, ordered by date with
    trades before positions on the same date. No range join is needed.
    """
    days = daily_shares(position_lines).where(F.col("shares").isNotNull())
    w_pos = Window.partitionBy("provideraccountid", "cusip").orderBy("asof")
    pairs = days.select(
        "provideraccountid",
        "cusip",
        F.lag("asof").over(w_pos).alias("asof_from"),
        F.col("asof").alias("asof_to"),
        F.lag("shares").over(w_pos).alias("shares_from"),
        F.col("shares").alias("shares_to"),
    ).where(F.col("asof_from").isNotNull())

    trades = (
        keyed(transaction_lines)
        .where(F.col("tradedate").isNotNull() & F.upper(F.trim("trantype")).isin(*ROLL_FORWARD_TYPES))
        .groupBy("provideraccountid", "cusip", F.col("tradedate").alias("day"))
        .agg(exact_sum("shares").alias("traded"))
    )
    events = trades.select(
        "provideraccountid", "cusip", "day", F.lit(0).alias("kind"), "traded", F.lit(None).cast("date").alias("pos_day")
    ).unionByName(
        days.select(
            "provideraccountid", "cusip", F.col("asof").alias("day"), F.lit(1).alias("kind"),
            F.lit(None).cast(AMOUNT).alias("traded"), F.col("asof").alias("pos_day"),
        )
    )
    w_next = (
        Window.partitionBy("provideraccountid", "cusip")
        .orderBy("day", "kind")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    traded = (
        events.withColumn("asof_to", F.first("pos_day", ignorenulls=True).over(w_next))
        .where((F.col("kind") == 0) & F.col("asof_to").isNotNull())
        .groupBy("provideraccountid", "cusip", "asof_to")
        .agg(exact_sum("traded").alias("traded"))
    )
    out = pairs.join(traded, ["provideraccountid", "cusip", "asof_to"], "left")
    change = exact_difference(F.col("shares_to"), F.col("shares_from"))
    traded_or_zero = F.coalesce(F.col("traded"), F.lit(0).cast(AMOUNT))
    with full_scale(out):
        return out.select(
            "provideraccountid",
            "cusip",
            "asof_from",
            "asof_to",
            change.alias("position_change"),
            traded_or_zero.alias("traded"),
            (~change.eqNullSafe(traded_or_zero)).alias("is_break"),
        )


def position_breaks_by_provider(roll_forward: DataFrame, position_lines: DataFrame) -> DataFrame:
    """Pairs and breaks of ``position_roll_forward`` per provider that reported the later date.

    A provider is the number in its files' names. It counts once for a holding
    and date, however many of its lines and files report it.
    """
    reported = keyed(position_lines).where(F.col("asof").isNotNull() & F.col("shares").isNotNull()).select(
        file_name_provider("path").alias("providerid"), "provideraccountid", "cusip", "asof"
    ).distinct()
    pairs = roll_forward.withColumnRenamed("asof_to", "asof").join(reported, ["provideraccountid", "cusip", "asof"])
    return pairs.groupBy("providerid", "asof").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if("is_break").alias("n_breaks")
    ).withColumn("break_share", F.col("n_breaks") / F.col("n_pairs"))


def _held(lines: DataFrame, *columns: str) -> DataFrame:
    """Lines with the normal account and codes; lines without account or ``asof`` are dropped."""
    return lines.select(
        blank_to_null("provideraccountid").alias("provideraccountid"), "asof", trim_upper("basecurrency").alias("basecurrency"), "marketvalue", *columns,
    ).where(F.col("provideraccountid").isNotNull() & F.col("asof").isNotNull())


def market_value_as_known(lines: DataFrame) -> DataFrame:
    """Each account's market value per business date and currency over all periods in which it was known as such.

    A line counts from its version's ``modification_time`` until the version's
    ``superseded_time``. So a version is two changes to its accounts' totals,
    added up per moment before one window sums them over time. Periods with
    equal totals are one; rows with a NULL ``known_to`` hold now.
    """
    key = ("provideraccountid", "asof", "basecurrency")
    until = F.col("superseded_time")
    per_version = _held(lines, "modification_time", "superseded_time").where(until.isNull() | (until > F.col("modification_time"))).groupBy(
        *key, "modification_time", "superseded_time"
    ).agg(exact_sum("marketvalue").alias("value"), F.count("marketvalue").alias("n_values"), F.count(F.lit(1)).alias("n_lines"))

    def change(moment: str, sign: int) -> F.Column:
        value = F.coalesce("value", F.lit(0).cast(AMOUNT))
        return F.struct(
            F.col(moment).alias("moment"), (value if sign > 0 else -value).cast(AMOUNT).alias("value"),
            (F.col("n_values") * sign).alias("n_values"), (F.col("n_lines") * sign).alias("n_lines"),
        )

    changes = per_version.select(*key, F.explode(F.array(change("modification_time", 1), change("superseded_time", -1))).alias("c"))
    moments = changes.where("c.moment IS NOT NULL").groupBy(*key, F.col("c.moment").alias("known_from")).agg(
        exact_sum("c.value").alias("value"), F.sum("c.n_values").alias("n_values"), F.sum("c.n_lines").alias("n_lines")
    )
    over_time = Window.partitionBy(*key).orderBy("known_from")
    known = moments.select(
        *key, "known_from", F.sum("n_lines").over(over_time).alias("n_lines"),
        F.when(F.sum("n_values").over(over_time) > 0, running_sum("value", over_time)).alias("marketvalue"),
    )
    total = F.struct("marketvalue", "n_lines")
    changed = known.withColumn("before", F.lag(total).over(over_time)).where(~total.eqNullSafe(F.col("before")))
    return changed.withColumn("known_to", F.lead("known_from").over(over_time)).where("n_lines > 0").select(
        *key, "known_from", "known_to", "marketvalue", "n_lines"
    )


def month_end_statements(lines: DataFrame, groups: DataFrame, first: str, last: str) -> DataFrame:
    """Value per month end, client group, currency and asset class, from each account's last report by then.

    ``groups`` is (provideraccountid, group_id); an account without a group is
    its own. ``first`` and ``last`` are days in the first and last month. Each
    report date holds until the account's next one, which gives the month ends
    it answers for, so reports and month ends need no join by range.
    """
    totals = _held(lines, trim_upper("assetclass").alias("assetclass")).groupBy("provideraccountid", "asof", "basecurrency", "assetclass").agg(
        exact_sum("marketvalue").alias("marketvalue")
    )
    reports = totals.select("provideraccountid", "asof").distinct()
    following = F.lead("asof").over(Window.partitionBy("provideraccountid").orderBy("asof"))
    months = F.transform(F.sequence(F.trunc(F.lit(first).cast("date"), "month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    reports = reports.withColumn("following", following).select("provideraccountid", "asof", F.explode(F.filter(
        months, lambda day: (day >= F.col("asof")) & (F.col("following").isNull() | (day < F.col("following")))
    )).alias("month_end"))
    grouped = reports.join(groups.select("provideraccountid", "group_id"), "provideraccountid", "left").withColumn(
        "group_id", F.coalesce("group_id", "provideraccountid")
    )
    return totals.join(grouped, ["provideraccountid", "asof"]).groupBy("month_end", "group_id", "basecurrency", "assetclass").agg(
        exact_sum("marketvalue").alias("marketvalue"), F.count(F.lit(1)).alias("n_accounts"), F.min("asof").alias("oldest_asof")
    )
