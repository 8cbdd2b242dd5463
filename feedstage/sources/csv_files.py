"""Feed deliveries as CSV files in a folder tree: listing, headers and reading by column name.

* ``list_files`` lists delivered files with their modification time and size
  through the ``binaryFile`` source without reading their contents — the same
  (path, modification_time, length) a load ledger records.
* ``file_headers`` reads each file's header line.
* ``read_by_layout`` groups files by exact header text and reads each group
  with its own column order, then combines the groups by column name, so a
  file that lists its columns in another order, or lacks some, is still read
  correctly. Every row carries the path of its file (``sourcefilename``) taken
  at the scan, where Spark's file metadata is available.

All values are read as text, so ``007`` keeps its zeros; parsing is the
cleaning step's job. Only file paths and the distinct header layouts reach the
driver, as with any Spark file source.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstage.functions.parse import percent_decode


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Files under ``folder`` matching ``pattern``: path (as stored, not percent-encoded), modification_time, length."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length")
    )


def _literal(path: str) -> str:
    """The path with its wildcard characters escaped, so that it names one file."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, header) for each file: the first line of the file's first split."""
    lines = spark.read.text([_literal(p) for p in paths]).select(
        "value",
        percent_decode(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
    ).where(F.col("start") == 0)
    ordered = lines.withColumn("i", F.monotonically_increasing_id())
    return ordered.groupBy("path").agg(F.min_by("value", "i").alias("header"))


def _layout_schema(header: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType(), True) for name in header.split(",")])


def read_by_layout(spark: SparkSession, files: DataFrame, options: dict | None = None) -> DataFrame:
    """Read the files listed in ``files`` (columns ``path`` and ``header``) by column name.

    Returns one row per data line: every column of any layout as text (NULL
    where a file's header lacks it) and ``sourcefilename``. Fields may hold line
    breaks, so one task reads each file; where they don't, the option
    ``multiLine="false"`` lets Spark split large files.
    """
    opts = {"header": "true", "multiLine": "true", "escape": '"', "mode": "PERMISSIVE"}
    opts.update(options or {})
    layouts: dict[str, list[str]] = {}
    for r in files.select("path", "header").collect():
        layouts.setdefault(r.header, []).append(r.path)
    parts = []
    for header, paths in sorted(layouts.items()):
        df = spark.read.schema(_layout_schema(header)).options(**opts).csv([_literal(p) for p in paths])
        names = header.split(",")
        parts.append(df.select(
            *[F.col(f"`{n}`") for n in names],
            percent_decode(F.col("_metadata.file_path")).alias("sourcefilename"),
        ))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("sourcefilename", T.StringType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def read_feed_folder(spark: SparkSession, folder: str, pattern: str = "*.csv", options: dict | None = None) -> DataFrame:
    """Every delivered file under ``folder``, read by column name with its lineage."""
    listed = list_files(spark, folder, pattern)
    paths = [r.path for r in listed.select("path").collect()]
    if not paths:
        return read_by_layout(spark, spark.createDataFrame([], "path string, header string"), options)
    return read_by_layout(spark, file_headers(spark, paths), options)
