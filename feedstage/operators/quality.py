"""Parse-loss accounting: values the cleaning rules turn into NULL.

A raw value is *present* when it is non-NULL and not blank after trimming; it
is *lost* when present and its cleaned value is NULL. Counting is one aggregate
pass with one conditional count per field, so the cost does not grow with the
number of fields beyond the expressions themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstage.operators.clean import FeedSpec, lost_fields, parse_outcomes


def parse_loss(raw_lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per parsed source field (always all of them): present, parsed and lost counts."""
    outcomes = parse_outcomes(raw_lines, spec)
    fields = [m.source_name for m in spec.parsed_fields]
    aggs = []
    for f in fields:
        aggs.append(F.count_if(F.col(f"{f}__present")).alias(f"{f}__p"))
        aggs.append(F.count_if(F.col(f"{f}__lost")).alias(f"{f}__l"))
    totals = outcomes.agg(*aggs)
    stacked = totals.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(f).alias("column_name"), F.col(f"{f}__p").alias("p"), F.col(f"{f}__l").alias("l"))
                for f in fields
            ])
        ).alias("s")
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.p").cast("bigint").alias("n_present"),
        (F.col("s.p") - F.col("s.l")).cast("bigint").alias("n_parsed"),
        F.col("s.l").cast("bigint").alias("n_lost"),
    )


def quarantine(raw_lines: DataFrame, spec: FeedSpec, keep_raw: bool = False) -> DataFrame:
    """Lines with at least one lost value: the line key, the failing source fields (ascending) and their count.

    With ``keep_raw`` the line's raw fields are kept too, so the quarantined lines
    can be fixed and replayed.
    """
    bad = lost_fields(raw_lines, spec)
    base = raw_lines.withColumn("bad_fields", bad).where(F.size("bad_fields") > 0)
    cols = [F.col("file_id"), F.col("line_number"), F.col("bad_fields"), F.size("bad_fields").cast("int").alias("n_bad")]
    if keep_raw:
        cols += [F.col(f"`{c}`") for c in raw_lines.columns if c not in ("file_id", "line_number")]
    return base.select(*cols)


def quality_by_provider(raw_lines: DataFrame, spec: FeedSpec, provider: F.Column) -> DataFrame:
    """Per provider: lines, present values, lost values and lines with a lost value."""
    fields = [m.source_name for m in spec.parsed_fields]
    present = sum((F.col(f"{f}__present").cast("int") for f in fields), F.lit(0))
    lost = sum((F.col(f"{f}__lost").cast("int") for f in fields), F.lit(0))
    tagged = raw_lines.withColumn("__provider", provider)
    per_line = parse_outcomes(tagged, spec, keep=("__provider",)).select(
        F.col("__provider").alias("providerid"), present.alias("present"), lost.alias("lost")
    )
    return per_line.groupBy("providerid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("present").cast("bigint").alias("n_present"),
        F.sum("lost").cast("bigint").alias("n_lost"),
        F.count_if(F.col("lost") > 0).alias("n_bad_lines"),
    )
