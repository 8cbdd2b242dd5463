"""Where jobs keep their own files, and the session settings they are tuned for.

Jobs write intermediate and output tables under the shared folder the cluster
names in ``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint``
uses), each run in a fresh subfolder. On a cluster that setting must be made;
a local session without it gets a folder in the warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from
# measured sizes (a side is broadcast only when its measured size is under the
# threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

FUNCTION_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000  # HotSpot interprets functions with more bytecode


@contextmanager
def compiled(spark: SparkSession) -> Iterator[None]:
    """Within this, queries that parse many columns run as code that the JVM compiles.

    Spark puts the steps of a query into one function. For rows with dozens of
    parsed fields it is so long that the JVM only interprets it; with the limit
    set here such steps run one after the other, in shorter functions.
    """
    before = spark.conf.get(FUNCTION_LIMIT)
    spark.conf.set(FUNCTION_LIMIT, str(min(int(before), COMPILED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(FUNCTION_LIMIT, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a folder in the warehouse."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
