"""A table with one row per key that merges rewrite in part.

Rows are dealt over the table's partitions by a hash of their key. A merge
writes new files for the partitions that hold a changed row and then points the
table at them; all other partitions keep their files. A merge that stops
half-way leaves every partition either old or new, and merging the same rows
again completes it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "key_part"


@dataclass
class KeyedTable:
    """``columns`` is the table's DDL. Of rows with one ``key``, that with the greatest ``order`` columns stays."""

    spark: SparkSession
    name: str
    columns: str
    key: tuple[str, ...]
    order: tuple[str, ...]
    folder: str
    parts: int = 64

    def create(self) -> "KeyedTable":
        """Create the table (empty) if it does not exist yet."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}, {PART} INT) USING parquet PARTITIONED BY ({PART}) LOCATION '{self.folder}/initial'")
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(PART)

    def merge(self, rows: DataFrame) -> int:
        """Insert rows with new keys and update those whose order is greater than the held row's; the number of partitions rewritten.

        Rows with a NULL in their key are skipped. Nothing is deleted.
        """
        table, key = self.spark.table(self.name), list(self.key)
        rest = [c for c in table.columns if c not in (*key, PART)]
        order = F.struct(*self.order, *[c for c in rest if c not in self.order])
        last = rows.dropna(subset=key).groupBy(*key).agg(F.max(order).alias("row")).select(*key, "row", F.pmod(F.xxhash64(*key), F.lit(self.parts)).cast("int").alias(PART))
        held = table.select(*key, PART, order.alias("held"))
        changed = last.join(held, [*key, PART], "left").where(F.col("held").isNull() | (F.col("row") > F.col("held")))
        changed = changed.select(*key, *[F.col(f"row.{c}").alias(c) for c in rest], PART).checkpoint()
        parts = sorted(r[0] for r in changed.select(PART).distinct().collect())  # no more than the table has
        if parts:
            target = f"{self.folder}/merge-{uuid.uuid4().hex[:12]}"
            kept = table.where(F.col(PART).isin(parts)).join(changed, key, "left_anti")
            kept.unionByName(changed).repartition(PART).write.partitionBy(PART).parquet(target)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({PART}={p}) LOCATION '{target}/{PART}={p}'" for p in parts))
            for p in parts:
                self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({PART}={p}) SET LOCATION '{target}/{PART}={p}'")
            self.spark.catalog.refreshTable(self.name)
        return len(parts)
