"""Read amounts and dates that the loads can't, where their notation is known.

Values are rewritten as text that the loads' own rules read, so a repaired line
is cleaned like any other and values those rules can read stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstage.functions.parse import as_text, parse_amount
from feedstage.operators.clean import FeedSpec, clean_field

IN_PARENTHESES = r"(?s)^\((.*)\)\z"
YEAR_FIRST_DATE = r"^ *([0-9]{4})-([0-9]{2})-([0-9]{2})(?![0-9])"
DECIMAL_COMMA, DECIMAL_POINT = (rf"[{mark}]([0-9]{{2}}|[0-9]{{4}})\z" for mark in ",.")


def _fields(lines: DataFrame, spec: FeedSpec, kind: str) -> list[str]:
    """The source fields that the feed's mapping turns into ``kind`` and the lines have."""
    return [m.source_name for m in spec.parsed_fields if m.target_type.startswith(kind) and m.source_name in lines.columns]


def repair_values(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw lines whose failing amounts in parentheses are negative ones, and failing year-first dates month-first ones."""
    repaired = {}
    for name in _fields(lines, spec, "decimal"):
        inside = F.regexp_extract(F.trim(as_text(name)), IN_PARENTHESES, 1)
        repaired[name] = F.when(parse_amount(name).isNull(), (-parse_amount(inside)).cast("string"))
    for name in _fields(lines, spec, "date"):
        parts = [F.nullif(F.regexp_extract(as_text(name), YEAR_FIRST_DATE, i), F.lit("")) for i in (2, 3, 1)]
        repaired[name] = F.when(clean_field(F.col(name), "date").isNull(), F.concat(parts[0], F.lit("/"), parts[1], F.lit("/"), parts[2]))
    return lines.withColumns({name: F.coalesce(value, F.col(name)) for name, value in repaired.items()})


def decimal_comma_files(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """(file_id): versions of which more amounts end like decimal commas than like decimal points."""
    amounts = [F.trim(as_text(name)) for name in _fields(lines, spec, "decimal")]

    def votes(shape: str) -> Column:
        return F.sum(sum((F.coalesce(a.rlike(shape), F.lit(False)).cast("int") for a in amounts), F.lit(0)))

    counted = lines.groupBy("file_id").agg(votes(DECIMAL_COMMA).alias("commas"), votes(DECIMAL_POINT).alias("points"))
    return counted.where("commas > points").select("file_id")


def restate_decimal_commas(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw lines with all amounts read as written with decimal commas; NULL for amounts with several commas."""

    def restated(name: str) -> Column:
        text = F.replace(as_text(name), F.lit("."), F.lit(""))
        return F.when(F.regexp_count(text, F.lit(",")) <= 1, F.replace(text, F.lit(","), F.lit(".")))

    return lines.withColumns({name: restated(name) for name in _fields(lines, spec, "decimal")})
