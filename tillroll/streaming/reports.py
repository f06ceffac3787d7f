"""Incremental reports over order and order-line feeds.

Feeds are read with their declared schemas (streaming file sources never infer), so
rows can arrive in any order and in any number of files. The running aggregates live
in Spark's state store, keyed by the report's groups; no watermark is set because the
reports must accept an order imported long after its time (a month is never closed).
Progress is kept in the query's checkpoint folder, and results are published through
:mod:`tillroll.streaming.sink`, so a stopped query resumes without
losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.expr import month_key, ratio
from tillroll.sources.tables import LINES_SCHEMA, LINES_TABLE, ORDERS_SCHEMA, ORDERS_TABLE
from tillroll.streaming.sink import batch_writer

#: State stores of a query at most. Unlike batch shuffles they can't be merged at run time.
STATE_PARTITIONS = 400


def _feed(spark: SparkSession, source_dir: str, schema, file_glob: str | None, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern belongs to the path: it matches single files as well as folders of part files.
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}" if file_glob else source_dir)


def order_feed(spark: SparkSession, source_dir: str, file_glob: str | None = f"{ORDERS_TABLE}*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders arriving as Parquet files in ``source_dir``."""
    return _feed(spark, source_dir, ORDERS_SCHEMA, file_glob, max_files_per_trigger)


def line_feed(spark: SparkSession, source_dir: str, file_glob: str | None = f"{LINES_TABLE}*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files in ``source_dir`` (re-sent copies included)."""
    return _feed(spark, source_dir, LINES_SCHEMA, file_glob, max_files_per_trigger)


def channel_performance_updates(orders: DataFrame, tenant_id: int | None) -> DataFrame:
    """Running orders-with-total and revenue per channel (update mode rows)."""
    df = orders.filter(F.col("channel").isNotNull())
    if tenant_id is not None:
        df = df.filter(F.col("tenant_id") == F.lit(tenant_id))
    return df.groupBy("channel").agg(
        F.count("total").alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
    )


def monthly_revenue_updates(orders: DataFrame) -> DataFrame:
    """Running revenue, orders and AOV per tenant and month of ``order_ts``."""
    df = orders.filter(F.col("order_ts").isNotNull())
    agg = df.groupBy("tenant_id", month_key("order_ts").alias("month")).agg(
        F.coalesce(F.sum("total"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        F.count("total").alias("orders"),
    )
    return agg.withColumn("aov", ratio("revenue", "orders"))


def sku_revenue_updates(lines: DataFrame) -> DataFrame:
    """Running lines, units and revenue per tenant and SKU, re-sent copies ignored.

    The deduplication keeps every ``order_item_id`` seen in the state store, so a copy
    arriving any number of batches later is still recognised.
    """
    df = lines.dropDuplicates(["order_item_id"]).filter(F.col("sku").isNotNull())
    return df.groupBy("tenant_id", "sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("total"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
    )


def first_order_updates(orders: DataFrame) -> DataFrame:
    """Running time of each customer's first order; it moves back when an earlier order arrives."""
    df = orders.filter(F.col("user_id").isNotNull() & F.col("order_ts").isNotNull())
    return df.groupBy("tenant_id", "user_id").agg(F.min("order_ts").alias("first_order"))


def new_customers(first_orders: DataFrame) -> DataFrame:
    """Customers per tenant and month of their first order."""
    return first_orders.groupBy("tenant_id", month_key("first_order").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def _start(updates: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Keep the table in the folder ``table`` current; a query keeps the number of state partitions that it began with."""
    conf, name = updates.sparkSession.conf, "spark.sql.shuffle.partitions"
    batch_partitions = conf.get(name)
    conf.set(name, str(min(int(batch_partitions), STATE_PARTITIONS)))
    try:  # the query copies the session's settings when it starts
        return (
            updates.writeStream.outputMode("update")
            .foreachBatch(batch_writer(table))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
    finally:
        conf.set(name, batch_partitions)


def start_channel_performance(orders: DataFrame, table: str, checkpoint: str, tenant_id: int | None, trigger=None) -> StreamingQuery:
    """Keep ``table`` (channel, orders, revenue) current as orders arrive."""
    return _start(channel_performance_updates(orders, tenant_id), table, checkpoint, trigger)


def start_monthly_revenue(orders: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep ``table`` (tenant_id, month, revenue, orders, aov) current as orders arrive."""
    return _start(monthly_revenue_updates(orders), table, checkpoint, trigger)


def start_sku_revenue(lines: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep ``table`` (tenant_id, sku, lines, units, revenue) current as lines arrive."""
    return _start(sku_revenue_updates(lines), table, checkpoint, trigger)


def start_new_customers(orders: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep ``table`` (tenant_id, user_id, first_order) current; :func:`new_customers` counts its months."""
    return _start(first_order_updates(orders), table, checkpoint, trigger)
