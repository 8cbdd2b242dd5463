"""A lasting catalog of the feeds' source tables, kept up to date by repeated crawls.

The catalog is a database with one typed table per feed and a table of all
columns: type, status, and when each was added and last changed. A crawl looks
at the file versions that are current at its time. Contents of a version never
change, so each is profiled once, by the first crawl that meets it, and later
crawls only read its profile.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstage.functions.parse import value_kind
from feedstage.operators.conform import TargetColumn, TargetSchema
from feedstage.operators.profile import KINDS, register_source_tables
from feedstage.sinks.staging import CatalogStagingTable
from feedstage.sources.tables import FEEDS, FeedStore, record_columns

ACTIVE, DEPRECATED = "active", "deprecated"
COLUMNS = {"feed": "string", "column_name": "string", "data_type": "string", "status": "string", "added_at": "timestamp", "changed_at": "timestamp"}
PROFILE = "file_id long, feed string, column_name string, width int"


def version_profiles(versions: DataFrame, store: FeedStore) -> DataFrame:
    """(file_id, feed, column_name, width): the widest kind of value in each header column of each version, NULL without values."""
    named = versions.select("file_id", "feed", F.explode(F.array_distinct(F.split("header", ","))).alias("column_name"))
    widths = None
    for feed in FEEDS:
        lines = store.records(feed).join(versions.where(F.col("feed") == feed).select("file_id"), "file_id", "left_semi")
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in record_columns(lines)])).alias("v")
        width = F.array_position(F.array(*map(F.lit, KINDS)), value_kind("v.value")).cast("int")
        found = lines.select("file_id", values).groupBy("file_id", "v.column_name").agg(F.max(width).alias("width"))
        widths = found if widths is None else widths.unionByName(found)
    return named.join(widths, ["file_id", "column_name"], "left").select("file_id", "feed", "column_name", "width")


@dataclass
class SourceCatalog:
    """The catalog in ``database``, whose own files lie in ``folder``; both outlast the session."""

    spark: SparkSession
    store: FeedStore
    database: str
    folder: str
    prefix: str = "source_"

    def _columns_table(self) -> CatalogStagingTable:
        schema = TargetSchema("columns", tuple(TargetColumn(name, kind, True, None) for name, kind in COLUMNS.items()))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.folder}/catalog'")
        return CatalogStagingTable(self.spark, f"{self.database}.{self.prefix}columns", schema, f"{self.folder}/columns").create()

    def columns(self) -> DataFrame:
        """Every column any crawl has met: feed, column_name, data_type, status, added_at, changed_at."""
        return self._columns_table().read()

    def _profiles(self, versions: DataFrame) -> DataFrame:
        """The profiles of the given versions; those met for the first time are profiled and kept."""
        path = f"{self.folder}/profiles"
        self.spark.createDataFrame([], PROFILE).write.mode("append").parquet(path)
        known = self.spark.read.schema(PROFILE).parquet(path)
        version_profiles(versions.join(known, "file_id", "left_anti"), self.store).write.mode("append").parquet(path)
        return self.spark.read.schema(PROFILE).parquet(path).join(versions.select("file_id"), "file_id", "left_semi")

    def crawl(self, versions: DataFrame, moment: datetime) -> DataFrame:
        """Bring the catalog up to date with ``versions``, those current at ``moment``; the columns afterwards.

        New columns are added, known ones take the type found now, and those in
        no header are marked deprecated and keep their type. A crawl that finds
        nothing new leaves the catalog as it is.
        """
        table = self._columns_table()
        widest = F.coalesce(*[F.when(F.max("width") == width, kind) for width, kind in enumerate(KINDS, 1)])
        found = self._profiles(versions).groupBy("feed", "column_name").agg(widest.alias("found_type")).withColumn("found", F.lit(True))
        now, found_now = F.lit(moment).cast("timestamp"), F.col("found").isNotNull()
        merged = table.read().join(found, ["feed", "column_name"], "full").select(
            "feed", "column_name", F.when(found_now, F.col("found_type")).otherwise(F.col("data_type")).alias("new_type"),
            F.when(found_now, ACTIVE).otherwise(DEPRECATED).alias("new_status"), "data_type", "status", "added_at", "changed_at",
        )
        same = F.col("new_type").eqNullSafe(F.col("data_type")) & F.col("new_status").eqNullSafe(F.col("status"))
        merged = merged.select(
            "feed", "column_name", F.col("new_type").alias("data_type"), F.col("new_status").alias("status"), F.coalesce("added_at", now).alias("added_at"),
            F.when(same, F.col("changed_at")).otherwise(now).alias("changed_at"), (~same).alias("changed"),
        ).checkpoint()
        if not merged.where("changed").isEmpty():
            table.replace(merged.drop("changed"))
            register_source_tables(self.spark, merged, self.store, f"{self.database}.{self.prefix}")
        return table.read()
