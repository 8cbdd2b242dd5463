"""Match sales to the purchases they draw on, first in, first out.

Shares are numbered in the order they were bought, and so are shares drawn by
sales. Share number n drawn is share number n bought, so a sale and a purchase
belong together where their ranges of numbers overlap. A sale can only draw on
what is there: what sales up to any line exceeded purchases by, at the most, was
never drawn. All of this is running sums and a running maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstage.functions.parse import trim_upper
from feedstage.operators.positions import AMOUNT, ROLL_FORWARD_TYPES, exact_difference, full_scale, running_sum
from feedstage.operators.transactions import active_lines

KEY = ("provideraccountid", "cusip")
LINE = ("file_id", "line_number", "tradedate")


def share_movements(lines: DataFrame) -> DataFrame:
    """(account, cusip, file_id, line_number, tradedate, shares): active trades and transfers, each transaction as last delivered.

    Lines without account, cusip, trade date or shares are left out. Lines with
    a blank transaction id stand for themselves.
    """
    active = active_lines(lines).where(F.col("provideraccountid").isNotNull()).select(
        "provideraccountid", "proprietaryid", "modification_time", *LINE[:2], "tradedate", trim_upper("cusip").alias("cusip"), trim_upper("trantype").alias("trantype"), "shares",
    )
    fields = [c for c in active.columns if c not in ("provideraccountid", "proprietaryid")]
    last = active.where("proprietaryid IS NOT NULL").groupBy("provideraccountid", "proprietaryid").agg(F.max(F.struct(*fields)).alias("line"))
    moved = last.select("provideraccountid", "line.*").unionByName(active.where("proprietaryid IS NULL").select("provideraccountid", *fields))
    return moved.where(F.col("trantype").isin(*ROLL_FORWARD_TYPES) & F.col("cusip").isNotNull() & F.col("tradedate").isNotNull() & (F.col("shares") != 0)).select(
        *KEY, *LINE, "shares"
    )


def _numbered(moves: DataFrame) -> DataFrame:
    """Movements with the range of share numbers each has: ``start`` and ``part``, and for sales the ``short`` rest."""
    none = F.lit(0).cast(AMOUNT)
    in_order = Window.partitionBy(*KEY).orderBy("tradedate", "file_id", "line_number")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = F.col("shares")
    totals = moves.withColumns({"up": F.when(shares > 0, shares).otherwise(none), "down": F.when(shares < 0, (-shares).cast(AMOUNT)).otherwise(none)}).withColumns(
        {"bought": running_sum("up", so_far), "sold": running_sum("down", so_far)}
    )
    never_drawn = F.greatest(none, F.max(exact_difference(F.col("sold"), F.col("bought"))).over(so_far))
    drawn = totals.withColumn("drawn", exact_difference(F.col("sold"), never_drawn))
    drawn = drawn.withColumn("drawn_before", F.coalesce(F.lag("drawn").over(in_order), none))
    part = F.when(shares > 0, shares).otherwise(exact_difference(F.col("drawn"), F.col("drawn_before")))
    start = F.when(shares > 0, exact_difference(F.col("bought"), shares)).otherwise(F.col("drawn_before"))
    return drawn.select(*KEY, *LINE, "shares", start.alias("start"), part.alias("part")).withColumn(
        "short", F.when(shares < 0, exact_difference((-shares).cast(AMOUNT), F.col("part")))
    )


def match_share_lots(lines: DataFrame) -> DataFrame:
    """One row per sale and purchase it draws on, with the shares drawn; what no purchase covers has NULLs for it.

    ``lines`` are cleaned transaction lines. Per account and cusip they follow
    each other by trade date, file and line. Positive shares are bought and
    negative ones sold, whatever the transaction's type.
    """
    moves = share_movements(lines)
    with full_scale(moves):
        numbered = _numbered(moves)
        is_sale = F.col("shares") < 0

        def line(kind: Column) -> Column:
            return F.when(kind, F.struct(*LINE))

        # Every range of numbers between two starts belongs to the last purchase and the last sale that started.
        starts = numbered.where("part > 0").withColumn("drawn", F.when(is_sale, F.col("start") + F.col("part")).cast(AMOUNT))
        by_number = Window.partitionBy(*KEY).orderBy("start")
        begun = by_number.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        all_drawn = F.coalesce(F.max("drawn").over(Window.partitionBy(*KEY)), F.lit(0).cast(AMOUNT))
        pieces = starts.select(
            *KEY, F.last(line(is_sale), ignorenulls=True).over(begun).alias("sale"), F.last(line(~is_sale), ignorenulls=True).over(begun).alias("purchase"),
            exact_difference(F.least(F.lead("start").over(by_number), all_drawn), F.col("start")).alias("shares"),
        ).where("shares > 0")
        uncovered = numbered.where("short > 0").select(*KEY, F.struct(*LINE).alias("sale"), F.lit(None).cast(pieces.schema["purchase"].dataType).alias("purchase"), F.col("short").alias("shares"))
        return pieces.unionByName(uncovered).select(
            *KEY, *[F.col(f"{side}.{c}").alias(f"{name}_{c}" if c != "tradedate" else f"{name}_on") for side, name in (("sale", "sold"), ("purchase", "bought")) for c in LINE], "shares",
        )
