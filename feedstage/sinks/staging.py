"""Staging-table sinks: replace a table's contents with one load's rows.

Both sinks take rows that may lack some of the table's columns; those columns
get the table's defaults. Both keep the table's definition.

``CatalogStagingTable`` is a Parquet table in the Spark catalog. A replace
writes the rows to a new folder and then points the table at it, so a failed
write leaves the previous contents in place and a rerun simply writes again.

``JdbcStagingTable`` is a database table. Rows are inserted by column name, the
database filling omitted columns with their defaults. A replace truncates the
table first. It is not atomic: a failure can leave the table empty or partly
loaded, and a rerun truncates again, so each line still lands exactly once.
With ``atomic`` the rows are loaded into a table beside it, and the database
exchanges the contents in one transaction: readers see all old rows or all new
ones, and a failed load leaves the old ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedstage.operators.conform import TargetSchema, conform_to_target, fill_to_target
from feedstage.session import compiled


@dataclass
class CatalogStagingTable:
    spark: SparkSession
    name: str
    schema: TargetSchema
    data_root: str

    def create(self) -> "CatalogStagingTable":
        """Create the table (empty) if it does not exist yet."""
        if not self.spark.catalog.tableExists(self.name):
            empty = f"{self.data_root.rstrip('/')}/v-initial"
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self.schema.ddl()}) USING parquet LOCATION '{empty}'"
            )
        return self

    def _new_location(self) -> str:
        return f"{self.data_root.rstrip('/')}/v-{uuid.uuid4().hex}"

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as the table's new contents; returns the new data folder."""
        loc = self._new_location()
        with compiled(self.spark):
            fill_to_target(df, self.schema).write.mode("errorifexists").parquet(loc)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{loc}'")
        self.spark.catalog.refreshTable(self.name)
        return loc

    def append(self, df: DataFrame) -> None:
        """Add ``df``'s rows by column name; columns it lacks take the table's defaults."""
        fill_to_target(df, self.schema).write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


@dataclass
class LineTable:
    """A table in a staging table's shape to which every line of the store is added once.

    Its files also hold each line's ``file_id`` and ``line_number``, and further
    columns if given, which the table doesn't show. A repeated or resumed
    ``add`` finds there what is already written.
    """

    spark: SparkSession
    name: str
    schema: TargetSchema
    folder: str

    def create(self) -> "LineTable":
        """Create the table (empty) if it does not exist yet."""
        self.spark.createDataFrame([], "file_id long, line_number int").write.mode("append").parquet(self.folder)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.ddl()}) USING parquet LOCATION '{self.folder}'")
        return self

    def add(self, lines: DataFrame, keep: tuple[str, ...] = ()) -> None:
        """Add the lines not yet there, by column name; columns they lack take the table's defaults."""
        there = self.spark.read.schema("file_id long, line_number int").parquet(self.folder)
        new = fill_to_target(lines, self.schema, ("file_id", "line_number", *keep)).join(there, ["file_id", "line_number"], "left_anti")
        with compiled(self.spark):
            new.write.mode("append").parquet(self.folder)
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def with_places(self, columns: str) -> DataFrame:
        """The given columns of all lines, those among them that the table doesn't show."""
        return self.spark.read.schema(columns).parquet(self.folder)


@dataclass
class JdbcStagingTable:
    spark: SparkSession
    url: str
    table: str
    schema: TargetSchema
    properties: dict = field(default_factory=dict)
    num_partitions: int = 8
    batch_size: int = 10000
    atomic: bool = False

    def _write(self, df: DataFrame, mode: str, table: str | None = None) -> None:
        out = conform_to_target(df, self.schema)
        (
            out.write.format("jdbc")
            .option("url", self.url)
            .option("dbtable", table or self.table)
            .option("truncate", "true")
            .option("numPartitions", str(self.num_partitions))
            .option("batchsize", str(self.batch_size))
            .options(**self.properties)
            .mode(mode)
            .save()
        )

    def _run(self, *statements: str) -> None:
        """Run SQL statements in one transaction of the database."""
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, str(value))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _exchange(self, df: DataFrame) -> None:
        """Load ``df`` into a new table beside this one, then move its rows over in one transaction."""
        columns = ", ".join(f'"{c}"' for c in conform_to_target(df, self.schema).columns)
        beside = f'"load_{uuid.uuid4().hex[:12]}"'
        self._run(f"CREATE TABLE {beside} AS SELECT {columns} FROM {self.table} WITH NO DATA")
        try:
            self._write(df, "append", beside)
            self._run(f"DELETE FROM {self.table}", f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {beside}")
        finally:
            self._run(f"DROP TABLE {beside}")

    def replace(self, df: DataFrame) -> None:
        """Make ``df``'s rows the table's contents, by column name."""
        if self.atomic:
            self._exchange(df)
        else:
            self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Insert ``df``'s rows by column name; the database fills omitted columns with their defaults."""
        self._write(df, "append")

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", self.table)
            .options(**self.properties)
            .load()
        )
