"""Take in delivered files as they land, each once.

The stream's checkpoint is the bookmark: a file belongs to one micro-batch, and
a batch that is repeated after a stop rewrites its own folders. Records that fit
their file's header are cleaned and appended to a history table; the others go
to a table of their own with their raw text, to be looked at and sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedstage.functions.parse import percent_decode
from feedstage.operators.clean import LINEAGE_COLUMN, FeedSpec, clean
from feedstage.sources.raw_files import bound, records_of

KEY = ("file_id", "record_number")


def intake_rows(files: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """(fitting, misfits): cleaned records with all mapped columns, and the raw text of those that don't fit."""
    named = files.select("file_id", "content", percent_decode("path").alias(LINEAGE_COLUMN))
    records = records_of(named, keep=("file_id", LINEAGE_COLUMN))
    names = [m.source_name for m in spec.mappings if m.source_name != LINEAGE_COLUMN]
    fitting = clean(bound(records.where("fits"), names, keep=(*KEY, LINEAGE_COLUMN)), spec, keep=KEY)
    return fitting, records.where("NOT fits").select(*KEY, LINEAGE_COLUMN, F.col("raw").alias("raw_text"))


def start_intake_stream(
    spark: SparkSession, deliveries: str, schema: StructType, spec: FeedSpec, history_path: str, misfits_path: str, checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Take in all that has landed in the Parquet files ``deliveries`` (a path or pattern) since the last run, then stop."""
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        for rows, path in zip(intake_rows(batch, spec), (history_path, misfits_path)):
            rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(deliveries).writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint_path)
    return writer.trigger(availableNow=True).start()
