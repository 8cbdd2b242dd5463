"""Feed specs and the clean-and-map step shared by every job.

A feed's mapping (``feed_mappings``) lists, in output order, each source field
with its declared type and the target column with its output type. The output
type decides the parser: ``decimal`` columns use the amount rule, ``date`` the
month-first date rule, ``timestamp`` the month-first minute rule and ``int``
the integer rule; ``string`` passes the raw text through unchanged. The
declared source type is advisory — whatever text arrives is parsed.

Cleaning is one ``select`` of native expressions, so Catalyst collapses it with
the scan's projection and keeps it inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstage.functions.parse import (
    as_text,
    is_present,
    parse_amount,
    parse_date,
    parse_int,
    parse_timestamp,
)

LINEAGE_COLUMN = "sourcefilename"


@dataclass(frozen=True)
class FieldMapping:
    source_name: str
    source_type: str
    target_name: str
    target_type: str

    @property
    def is_parsed(self) -> bool:
        """True when the field's text goes through a parser rather than passing through."""
        return self.target_type != "string" and self.source_name != LINEAGE_COLUMN


@dataclass(frozen=True)
class FeedSpec:
    """One feed's mapping from raw fields to typed output columns, in output order."""

    feed: str
    mappings: tuple[FieldMapping, ...]

    @property
    def target_names(self) -> list[str]:
        return [m.target_name for m in self.mappings]

    @property
    def parsed_fields(self) -> list[FieldMapping]:
        return [m for m in self.mappings if m.is_parsed]

    def mapping_for_target(self, target: str) -> FieldMapping:
        for m in self.mappings:
            if m.target_name == target:
                return m
        raise KeyError(target)


def spec_from_mappings(mappings: DataFrame, feed: str) -> FeedSpec:
    """Build a feed's spec from the mapping table.

    The mapping table is fixed configuration (a few dozen rows per feed), so it
    is read to the driver once; it never grows with the data.
    """
    rows = (
        mappings.where(F.col("feed") == F.lit(feed))
        .select("ordinal", "source_name", "source_type", "target_name", "target_type")
        .dropDuplicates(["ordinal"])
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"no mapping rows for feed {feed!r}")
    return FeedSpec(
        feed,
        tuple(FieldMapping(r.source_name, r.source_type, r.target_name, r.target_type.lower()) for r in rows),
    )


def _source(df: DataFrame, name: str) -> Column:
    """The raw source column, matched case-insensitively; a typed NULL when absent."""
    lowered = {c.lower(): c for c in df.columns}
    if name.lower() in lowered:
        return F.col(lowered[name.lower()])
    return F.lit(None).cast("string")


def clean_field(raw: Column, target_type: str) -> Column:
    """Parse one raw field to its output type."""
    t = target_type.lower()
    if t.startswith("decimal"):
        return parse_amount(raw).cast(t)
    if t == "date":
        return parse_date(raw)
    if t == "timestamp":
        return parse_timestamp(raw)
    if t in ("int", "integer"):
        return parse_int(raw)
    if t in ("long", "bigint"):
        return parse_int(raw, "bigint")
    if t == "string":
        return as_text(raw)
    return as_text(raw).try_cast(t)


def cleaned_columns(df: DataFrame, spec: FeedSpec) -> list[Column]:
    """One typed output column per mapping row, in mapping order."""
    out = []
    for m in spec.mappings:
        raw = _source(df, m.source_name)
        out.append(clean_field(raw, m.target_type).alias(m.target_name))
    return out


def clean(df: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw lines to typed, mapped rows: the columns in ``keep`` then the mapped outputs.

    The lineage column must already be on ``df`` (see ``sources.tables.lines_of``);
    a source field missing from the input becomes a typed NULL column.
    """
    return df.select(*[F.col(k) for k in keep], *cleaned_columns(df, spec))


def parse_outcomes(df: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per line and parsed field: whether the raw value is present and whether it was lost.

    Output columns: ``keep``, then ``<field>__present`` and ``<field>__lost``
    booleans per parsed source field. A value is lost when it is present (non-NULL,
    not blank after trimming) and its cleaned value is NULL.
    """
    cols = [F.col(k) for k in keep]
    for m in spec.parsed_fields:
        raw = _source(df, m.source_name)
        present = is_present(raw)
        cols.append(present.alias(f"{m.source_name}__present"))
        cols.append((present & clean_field(raw, m.target_type).isNull()).alias(f"{m.source_name}__lost"))
    return df.select(*cols)


def lost_fields(df: DataFrame, spec: FeedSpec) -> Column:
    """Array of the source names whose present value failed to parse, ascending."""
    names = sorted(m.source_name for m in spec.parsed_fields)
    by_name = {m.source_name: m for m in spec.parsed_fields}
    flags = []
    for n in names:
        raw = _source(df, n)
        lost = is_present(raw) & clean_field(raw, by_name[n].target_type).isNull()
        flags.append(F.when(lost, F.lit(n)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def parse_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each listed text column with its month-first date."""
    return df.withColumns({c: parse_date(F.col(c)) for c in columns})


def parse_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each listed text column with its month-first, 24-hour UTC timestamp."""
    return df.withColumns({c: parse_timestamp(F.col(c)) for c in columns})


def parse_amounts(df: DataFrame, columns: list[str], amount_type: str = "decimal(38,8)") -> DataFrame:
    """Replace each listed text column with its exact amount (commas deleted, half away from zero)."""
    return df.withColumns({c: parse_amount(F.col(c)).cast(amount_type) for c in columns})


def cast_identifiers(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast identifier columns: ``int``/``bigint`` by the integer rule, ``string`` as the raw text."""
    return df.withColumns({c: clean_field(F.col(c), t) for c, t in types.items()})
