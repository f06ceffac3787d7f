"""Materialising intermediate results.

Iterative jobs (itemset levels, k-means steps) and results that several later steps
read are staged once. When the cluster names a shared checkpoint folder
(``spark.checkpoint.dir``) a stage is written there as a Parquet table and read back:
that cuts the lineage, survives the loss of the executors that computed it, costs one
job, and gives the optimizer the real size of the staged data for its join choices.
Without a checkpoint folder it falls back to a memory-and-disk cache, which Spark
recomputes from lineage if needed.
"""

from __future__ import annotations

import contextlib
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size in memory up to which a per-group side table is broadcast to every task.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session was configured with, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


_made = threading.local()


def _registry() -> list[str]:
    if not hasattr(_made, "paths"):
        _made.paths = []
    return _made.paths


def stage(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Materialise ``df`` once and return a DataFrame that reads the stored copy.

    ``partition_by`` names columns by which later steps select whole folders of it.
    """
    root = checkpoint_dir(df.sparkSession)
    if root is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{root.rstrip('/')}/tillroll-stage/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    _registry().append(path)
    # An empty table has no folders to tell its columns from.
    reader = df.sparkSession.read.schema(df.schema) if partition_by else df.sparkSession.read
    return reader.parquet(path)


@contextlib.contextmanager
def staged_tables():
    """Collect the folders staged inside the block (by this thread).

    Yields a list that fills with their paths; :func:`remove_staged` deletes them once
    nothing reads them any more (for example after the final result was written).
    """
    start = len(_registry())
    made: list[str] = []
    try:
        yield made
    finally:
        made.extend(_registry()[start:])
        del _registry()[start:]


def remove_staged(spark: SparkSession, paths: list[str]) -> None:
    """Delete staged folders this process wrote (only paths returned by :func:`staged_tables`)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job is run)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return 1 << 62


def fits_broadcast(stored: DataFrame) -> bool:
    """Whether a stored table may go through the driver to every task.

    Compressed files can be many times smaller than the rows in memory, so unless the files
    are tiny the rows are counted, which reads only the footers.
    """
    size = estimated_bytes(stored)
    if size > MAX_BROADCAST_BYTES or 32 * size <= MAX_BROADCAST_BYTES:
        return size <= MAX_BROADCAST_BYTES
    return stored.count() * (32 + 24 * len(stored.columns)) <= MAX_BROADCAST_BYTES


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", stored: bool = False) -> DataFrame:
    """Join a per-group side table, broadcasting it only when it is known to be small.

    A side table whose size the optimizer can only guess is staged first, which tells its
    real size and computes it once; ``stored`` says that this was done before. A large one is
    joined by shuffle, which adaptive execution can still split when one key is hot.
    """
    if not stored and 32 * estimated_bytes(small) > MAX_BROADCAST_BYTES:
        small = stage(small)
    return big.join(F.broadcast(small) if fits_broadcast(small) else small.hint("merge"), on, how)
