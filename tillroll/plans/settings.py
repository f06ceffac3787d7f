"""Session settings the reports are designed for.

They are applied only where the session leaves a setting unset, so a cluster's own
configuration always wins. The shape follows the data: a few very large scans and
joins (orders and lines), many small per-tenant results.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle outputs, split skewed join partitions,
    # turn joins against small runtime results into broadcast joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start with many shuffle partitions and let adaptive execution merge them, so a
    # 100 TB shuffle still lands in partitions that fit executor memory.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Keep the statically broadcast side bounded; larger sides are joined by shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Streaming state (dedupe ids, per-customer first orders) lives in RocksDB, not heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set each recommended option that the session has not set explicitly."""
    wanted = {**RECOMMENDED, **(overrides or {})}
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in wanted.items():
        if key in explicit:
            continue
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings cannot change on a running session; keep the session's value.
            pass
