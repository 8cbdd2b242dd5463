"""Shape cleaned rows to a staging table's schema.

* ``target_schema`` reads a table's column definitions (as a database reports
  them) and expresses them as Spark types, nullability and defaults.
* ``select_fields`` keeps listed fields that exist, skipping unknown names.
* ``conform_to_target`` casts shared columns to the target's types, in the
  target's order, and leaves out target columns the input lacks so that the
  target's defaults apply.
* ``null_columns`` / ``drop_null_fields`` find and drop columns that are NULL in
  every row, with one aggregate pass.
* ``split_mixed_types`` splits a field whose values are of several kinds into
  one typed column per kind; ``resolve_choice`` does so only for the listed
  columns that actually hold more than one kind.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstage.functions.parse import value_kind

# Database type names as the staging tables report them, and the Spark type
# each one is written as.
DATABASE_TYPES = {
    "integer": "int",
    "int": "int",
    "int4": "int",
    "smallint": "smallint",
    "bigint": "bigint",
    "int8": "bigint",
    "character varying": "string",
    "varchar": "string",
    "character": "string",
    "char": "string",
    "text": "string",
    "date": "date",
    "timestamp without time zone": "timestamp",
    "timestamp with time zone": "timestamp",
    "timestamp": "timestamp",
    "double precision": "double",
    "real": "float",
    "boolean": "boolean",
}

# Column defaults as the database reports them, and the Spark SQL expression
# that gives the same value.
DATABASE_DEFAULTS = {
    "now()": "current_timestamp()",
    "current_timestamp": "current_timestamp()",
    "current_date": "current_date()",
}


def spark_type_name(data_type: str | None) -> str | None:
    """Spark type name for a database type name; ``numeric(p,s)`` becomes ``decimal(p,s)``."""
    if data_type is None:
        return None
    t = data_type.strip().lower()
    m = re.fullmatch(r"(numeric|decimal)\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)", t)
    if m:
        return f"decimal({m.group(2)},{m.group(3)})"
    if t in ("numeric", "decimal"):
        return "decimal(38,18)"
    m = re.fullmatch(r"(character varying|varchar|character|char)\s*\(\s*\d+\s*\)", t)
    if m:
        return "string"
    return DATABASE_TYPES.get(t)


def spark_type_expr(data_type_col: str = "data_type"):
    """``spark_type_name`` as a Spark expression over a column of database type names."""
    t = F.lower(F.trim(F.col(data_type_col)))
    numeric = F.regexp_extract(t, r"^(numeric|decimal)\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)$", 0)
    expr = F.when(numeric != "", F.concat(F.lit("decimal("), F.regexp_extract(t, r"\(\s*(\d+)", 1), F.lit(","),
                                          F.regexp_extract(t, r",\s*(\d+)", 1), F.lit(")")))
    expr = expr.when(t.rlike(r"^(character varying|varchar|character|char)\s*\(\s*\d+\s*\)$"), F.lit("string"))
    for k, v in DATABASE_TYPES.items():
        expr = expr.when(t == F.lit(k), F.lit(v))
    return expr


def spark_default_expr(column_default: str | None) -> str | None:
    """Spark SQL default for a database default, or None when there is none or it has no equivalent."""
    if column_default is None:
        return None
    d = column_default.strip()
    if d.lower() in DATABASE_DEFAULTS:
        return DATABASE_DEFAULTS[d.lower()]
    if re.fullmatch(r"[+-]?\d+(\.\d+)?", d) or re.fullmatch(r"'[^']*'", d):
        return d
    m = re.fullmatch(r"('[^']*')::[\w\s]+", d)
    if m:
        return m.group(1)
    return None


@dataclass(frozen=True)
class TargetColumn:
    name: str
    spark_type: str
    nullable: bool
    default: str | None


@dataclass(frozen=True)
class TargetSchema:
    table_name: str
    columns: tuple[TargetColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        """Column list for ``CREATE TABLE``, with defaults."""
        parts = []
        for c in self.columns:
            part = f"`{c.name}` {c.spark_type}"
            if c.default is not None:
                part += f" DEFAULT {c.default}"
            parts.append(part)
        return ", ".join(parts)


def target_schema(target_columns: DataFrame, table_name: str) -> TargetSchema:
    """Read one table's column definitions (a fixed, small table) in column order."""
    rows = (
        target_columns.where(F.col("table_name") == F.lit(table_name))
        .dropDuplicates(["ordinal"])
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"no column definitions for table {table_name!r}")
    cols = []
    for r in rows:
        st = spark_type_name(r.data_type)
        if st is None:
            raise ValueError(f"unsupported column type {r.data_type!r} for {table_name}.{r.column_name}")
        cols.append(TargetColumn(r.column_name, st, (r.is_nullable or "YES").upper() == "YES",
                                 spark_default_expr(r.column_default)))
    return TargetSchema(table_name, tuple(cols))


def table_schema(spark: SparkSession, table: str) -> TargetSchema:
    """An existing catalog table's columns, types and defaults, in its own order."""
    columns = []
    for f in spark.table(table).schema.fields:
        columns.append(TargetColumn(f.name, f.dataType.simpleString(), f.nullable, f.metadata.get("CURRENT_DEFAULT")))
    return TargetSchema(table, tuple(columns))


def select_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the listed fields that exist (case-insensitive), in list order; unknown names are skipped."""
    lowered = {c.lower(): c for c in df.columns}
    keep = [lowered[n.lower()] for n in names if n.lower() in lowered]
    return df.select(*keep)


def conform_to_target(df: DataFrame, schema: TargetSchema) -> DataFrame:
    """Cast shared columns to the target's types, in the target's order; extra columns are dropped.

    Target columns the input lacks are left out, so a write by name lets the
    target's defaults fill them.
    """
    lowered = {c.lower(): c for c in df.columns}
    cols = []
    for c in schema.columns:
        src = lowered.get(c.name.lower())
        if src is not None:
            cols.append(F.col(src).try_cast(c.spark_type).alias(c.name))
    return df.select(*cols)


def fill_to_target(df: DataFrame, schema: TargetSchema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every target column in order: the input's value, else the column's default, else NULL; columns in ``keep`` come first."""
    lowered = {c.lower(): c for c in df.columns}
    cols = []
    for c in schema.columns:
        src = lowered.get(c.name.lower())
        if src is not None:
            cols.append(F.col(src).try_cast(c.spark_type).alias(c.name))
        elif c.default is not None:
            cols.append(F.expr(c.default).cast(c.spark_type).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.spark_type).alias(c.name))
    return df.select(*keep, *cols)


def column_counts(df: DataFrame) -> dict[str, int]:
    """Row count (key ``*``) and non-NULL count per column, in one aggregate pass."""
    row = df.agg(F.count(F.lit(1)).alias("*"), *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    return row.asDict()


def null_columns(df: DataFrame, counts: dict[str, int] | None = None) -> list[str]:
    """Columns that are NULL in every row; none when there are no rows."""
    counts = counts if counts is not None else column_counts(df)
    if counts["*"] == 0:
        return []
    return [c for c in df.columns if counts[c] == 0]


def drop_null_fields(df: DataFrame, counts: dict[str, int] | None = None) -> DataFrame:
    """Drop columns that are NULL in every row; rows are never dropped.

    With no rows at all every column is kept, so an empty batch keeps its full schema.
    """
    return df.drop(*null_columns(df, counts))


KIND_TYPES = {"long": "bigint", "double": "double", "string": "string"}


def split_mixed_types(df: DataFrame, column: str, kinds: list[str] | None = None) -> DataFrame:
    """Split a text column into ``<column>_<kind>`` columns, one per value kind.

    The kind of each trimmed, non-blank value is ``long``, ``double`` or
    ``string`` (see ``functions.parse.value_kind``). ``<column>_long`` holds the
    value as bigint, ``<column>_double`` as double and ``<column>_string`` the
    untrimmed text; at most one is set per row. ``kinds`` defaults to all three;
    pass the kinds seen (e.g. from ``discover_schema``) to create only those.
    New columns are ordered by kind name and replace the original column.
    """
    kinds = sorted(kinds or list(KIND_TYPES))
    kind = value_kind(column)
    text = F.col(column).cast("string")
    trimmed = F.trim(text)
    new_cols = []
    for k in kinds:
        name = f"{column}_{k}"
        if name in df.columns:
            raise ValueError(f"column {name!r} already exists")
        value = text if k == "string" else trimmed.try_cast(KIND_TYPES[k])
        new_cols.append(F.when(kind == F.lit(k), value).cast(KIND_TYPES[k]).alias(name))
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, *new_cols)


def kinds_present(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """The value kinds each column holds, from one aggregate pass (a few flags per column reach the driver)."""
    aggs = [
        F.max((value_kind(F.col(f"`{c}`")) == F.lit(k)).cast("int")).alias(f"{c}__{k}")
        for c in columns for k in KIND_TYPES
    ]
    row = df.agg(*aggs).first().asDict()
    return {c: [k for k in sorted(KIND_TYPES) if row[f"{c}__{k}"]] for c in columns}


def resolve_choice(df: DataFrame, columns: list[str]) -> DataFrame:
    """Split each listed column that holds values of more than one kind; single-kind columns stay whole."""
    present = kinds_present(df, columns)
    for c in columns:
        if len(present[c]) > 1:
            df = split_mixed_types(df, c, present[c])
    return df
