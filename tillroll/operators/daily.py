"""Kept tables that answer questions about customers without reading the orders again.

One holds every customer's orders per day, fed by batches of orders. The other holds who ordered
in which month, from which the number of different customers of any period follows exactly.

Each batch is summed up per tenant, customer and day and stored in a folder of its own, so
loading one reads nothing that was loaded before, and loading it again changes nothing. The
table is the sum over its batches. That is exact whatever order the orders arrive in: a late
order adds to its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expr import money_sum, month_key

KEYS = ("tenant_id", "user_id", "order_date")


def daily_totals(orders: DataFrame) -> DataFrame:
    """Orders, orders with a total, revenue and latest time per tenant, customer and day.

    Guest orders of a tenant and day share one row without a customer. Orders without a time
    belong to no day and are left out.
    """
    timed = orders.filter(F.col("order_ts").isNotNull())
    return timed.groupBy("tenant_id", "user_id", F.col("order_ts").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("total").alias("orders_with_total"),
        money_sum("total").cast("decimal(28,2)").alias("revenue"), F.max("order_ts").alias("last_order_ts"),
    )


def _loaded(spark: SparkSession, folder: str) -> bool:
    """Whether a batch was stored completely."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def load_batch(orders: DataFrame, table: str, batch: str) -> bool:
    """Add one batch of orders to the table in the folder ``table``.

    :param batch: name of the batch, the same whenever it is delivered: letters, digits, ``-`` and ``_``
    :returns: False if the batch had been loaded before and nothing was done
    """
    if not batch or not all(c.isalnum() or c in "-_" for c in batch):
        raise ValueError(f"not a batch name: {batch!r}")
    folder = f"{table.rstrip('/')}/batch={batch}"
    if _loaded(orders.sparkSession, folder):
        return False
    # A load that broke off has left no marker; what it wrote is replaced.
    daily_totals(orders).write.mode("overwrite").parquet(folder)
    return True


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The table as it stands: one row per tenant, customer and day with at least one order."""
    return spark.read.parquet(table).groupBy(*KEYS).agg(
        F.sum("orders").alias("orders"), F.sum("orders_with_total").alias("orders_with_total"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.max("last_order_ts").alias("last_order_ts"),
    )


def customer_bitmaps(orders: DataFrame) -> DataFrame:
    """Who ordered in which month, as bitmaps: exact like a list of customers, and as easy to merge as a sketch.

    One row per tenant, month and range of 32,768 customer numbers in which somebody ordered, with
    a bit for each. Orders without a customer or a time take no part.
    """
    timed = orders.filter(F.col("user_id").isNotNull() & F.col("order_ts").isNotNull())
    return timed.groupBy("tenant_id", month_key("order_ts").alias("month"), F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("customers")
    )


def distinct_customers(bitmaps: DataFrame, first: str, last: str) -> DataFrame:
    """Exact number of different customers of each tenant in the months ``first`` to ``last`` (``yyyy-MM``)."""
    months = bitmaps.filter(F.col("month").between(first, last))
    merged = months.groupBy("tenant_id", "bucket").agg(F.bitmap_or_agg("customers").alias("customers"))
    return merged.groupBy("tenant_id").agg(F.sum(F.bitmap_count("customers")).alias("customers"))
