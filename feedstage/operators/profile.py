"""Schema discovery and data profiles of the feeds.

Profiles unpivot each line into (column, value) pairs inside the scan's
pipeline and aggregate per column name. Partial aggregation collapses every
partition to one small row per column before the shuffle, so the shuffle is
tiny whatever the data size, and each aggregate (a kind count or one
HyperLogLog sketch) is evaluated once per group rather than once per column in
one very wide aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstage.functions.parse import value_kind
from feedstage.operators.conform import spark_type_expr
from feedstage.sources.tables import FEEDS, RECORDS_TABLE, FeedStore, record_columns

KINDS = ("long", "double", "string")


def header_columns(versions: DataFrame) -> DataFrame:
    """(feed, column_name, n_files): how many versions' headers hold each column name."""
    return (
        versions.select("feed", "file_id", F.explode(F.array_distinct(F.split("header", ","))).alias("column_name"))
        .groupBy("feed", "column_name")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )


def unpivot(lines: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) per line and column, values as text."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns
    ])
    return lines.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def value_kind_counts(lines: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """(feed, column_name, n_long, n_double, n_string) over the given raw columns."""
    kinds = unpivot(lines, columns).select("column_name", value_kind("value").alias("kind"))
    return kinds.groupBy("column_name").agg(
        *[F.count_if(F.col("kind") == F.lit(k)).cast("bigint").alias(f"n_{k}") for k in KINDS]
    ).select(F.lit(feed).alias("feed"), "column_name", *[f"n_{k}" for k in KINDS])


def inferred_type() -> F.Column:
    """Widest kind seen, in the order long, double, string; NULL with no values."""
    return (
        F.when(F.col("n_string") > 0, F.lit("string"))
        .when(F.col("n_double") > 0, F.lit("double"))
        .when(F.col("n_long") > 0, F.lit("long"))
        .otherwise(F.lit(None).cast("string"))
    )


def discover_schema(versions: DataFrame, lines_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Profile of every header column of the given versions, per feed.

    ``lines_by_feed`` maps each feed to its raw data lines restricted to the
    same versions. Columns are the names in the headers, compared exactly; a
    header name with no column in the lines has no values.
    """
    headers = header_columns(versions)
    kinds = None
    for feed, lines in lines_by_feed.items():
        k = value_kind_counts(lines, feed, record_columns(lines))
        kinds = k if kinds is None else kinds.unionByName(k)
    out = headers.join(kinds, ["feed", "column_name"], "left").fillna(0, subset=[f"n_{k}" for k in KINDS])
    return out.select(
        "feed",
        "column_name",
        "n_files",
        (F.col("n_long") + F.col("n_double") + F.col("n_string")).alias("n_values"),
        "n_long",
        "n_double",
        "n_string",
        inferred_type().alias("inferred_type"),
    )


SPARK_TYPE_OF_KIND = {"long": "bigint", "double": "double", "string": "string"}


def register_source_tables(spark: SparkSession, columns: DataFrame, store: FeedStore, prefix: str) -> list[str]:
    """Create or replace one table per feed, ``<prefix><feed>``, that shows the feed's lines with typed columns.

    ``columns`` has feed, column_name, data_type and status for every column, a
    small result read to the driver. The tables are views in the catalog over
    the store's own files: they take no space, later sessions find them by name,
    and a deprecated column still shows the values of older files.
    """
    names = []
    known = columns.select("feed", "column_name", "data_type", "status").orderBy("column_name").collect()
    for feed in FEEDS:
        have, listed, selected = set(store.records(feed).columns), ["file_id", "line_number"], ["file_id", "line_number"]
        for c in (r for r in known if r.feed == feed):
            kind, name = SPARK_TYPE_OF_KIND.get(c.data_type, "string"), f"`{c.column_name.replace('`', '``')}`"
            value = "NULL" if c.column_name not in have else name if kind == "string" else f"trim({name})"
            listed.append(f"{name} COMMENT '{c.status}'")
            selected.append(f"try_cast({value} AS {kind}) AS {name}")
        view = f"{prefix}{feed.lower()}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} ({', '.join(listed)}) AS SELECT {', '.join(selected)} FROM parquet.`{store.path(RECORDS_TABLE[feed])}`")
        names.append(view)
    return names


def reconciled_catalog(drift: DataFrame) -> DataFrame:
    """The source catalog after a drift: each column's current type (the new one, else the old) and status."""
    return drift.select(
        "feed", "column_name", F.coalesce("new_type", "old_type").alias("inferred_type"), "status"
    )


def schema_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Reconcile two profiles per feed and column: added, deprecated, changed or unchanged.

    A column absent from one side's headers is absent there; deprecated columns
    are kept in the result.
    """
    o = old.select("feed", "column_name", F.col("inferred_type").alias("old_type"), F.lit(True).alias("in_old"))
    n = new.select("feed", "column_name", F.col("inferred_type").alias("new_type"), F.lit(True).alias("in_new"))
    j = o.join(n, ["feed", "column_name"], "full")
    status = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("deprecated"))
        .when(~F.col("old_type").eqNullSafe(F.col("new_type")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("feed", "column_name", "old_type", "new_type", status.alias("status"))


def header_layouts(versions: DataFrame, lines_per_file: DataFrame) -> DataFrame:
    """Versions grouped by exact header text, with their data lines and landing span.

    ``lines_per_file`` is (file_id, n_lines) — aggregated before joining, so the
    join is one row per file on both sides.
    """
    v = versions.join(lines_per_file, "file_id", "left")
    return v.groupBy("feed", "header").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.min("modification_time").alias("first_landed"),
        F.max("modification_time").alias("last_landed"),
    )


def approx_column_profile(lines: DataFrame, feed: str, rsd: float = 0.01) -> DataFrame:
    """Exact non-blank value count and estimated distinct trimmed values per raw column.

    Distinct values are estimated with HyperLogLog++ at relative standard
    deviation ``rsd``; its sketch size is fixed, whatever the data size.
    """
    cols = record_columns(lines)
    values = unpivot(lines, cols).select("column_name", F.trim("value").alias("v")).where(F.col("v") != F.lit(""))
    counted = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_values"), F.approx_count_distinct("v", rsd).cast("double").alias("est_distinct")
    )
    names = lines.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        F.lit(feed).alias("feed"), "column_name",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("est_distinct", F.lit(0.0)).alias("est_distinct"),
    )


def crawl_targets(target_columns: DataFrame) -> DataFrame:
    """Staging tables' column definitions as output column types, in table order."""
    return target_columns.select(
        "table_name",
        F.col("ordinal").cast("int").alias("ordinal"),
        "column_name",
        spark_type_expr("data_type").alias("spark_type"),
        (F.upper(F.trim("is_nullable")) == F.lit("YES")).alias("nullable"),
        F.col("column_default").isNotNull().alias("has_default"),
    ).dropDuplicates(["table_name", "ordinal"])


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a repeatable order when ``order_by`` is given (a top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
