"""Streaming report jobs run to completion over everything that has arrived.

Each job starts its streaming query with an ``availableNow`` trigger over the feed
folder, waits until every file present at start has been processed, and returns the
published result table. Running the same job again with the same ``state`` folder picks
up only files that arrived since, so a scheduler can run it repeatedly (or with a
processing-time trigger, continuously).

``table`` and ``state`` belong together: give both to continue an earlier run, or neither
for a fresh folder under the session's shared checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.staging import checkpoint_dir
from tillroll.plans.jobs import DEFAULT_TENANT
from tillroll.streaming import reports
from tillroll.streaming.sink import newest_rows


def _folders(spark: SparkSession, name: str, table: str | None, state: str | None) -> tuple[str, str]:
    if table and state:
        return table, state
    if table or state:
        raise ValueError("give table and state folders together: a result table only continues with its own state")
    root = checkpoint_dir(spark)
    if root is None:
        raise ValueError("give table and state folders or configure spark.checkpoint.dir")
    run = f"{root.rstrip('/')}/tillroll-streams/{name}-{uuid.uuid4().hex}"
    return f"{run}/table", f"{run}/state"


def streaming_channel_performance(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, table=None, state=None) -> DataFrame:
    """Orders and revenue per channel, maintained from the order feed in ``data_dir``."""
    table, state = _folders(spark, "channel_performance", table, state)
    reports.start_channel_performance(reports.order_feed(spark, data_dir), table, state, tenant_id).awaitTermination()
    return newest_rows(spark, table, ["channel"], "channel int, orders bigint, revenue decimal(28,2)")


def streaming_monthly_revenue(spark: SparkSession, data_dir: str, table=None, state=None) -> DataFrame:
    """Revenue, orders and AOV per tenant and month, maintained from the order feed."""
    table, state = _folders(spark, "monthly_revenue", table, state)
    reports.start_monthly_revenue(reports.order_feed(spark, data_dir), table, state).awaitTermination()
    columns = "tenant_id int, month string, revenue decimal(28,2), orders bigint, aov double"
    return newest_rows(spark, table, ["tenant_id", "month"], columns)


def streaming_new_customers(spark: SparkSession, data_dir: str, table=None, state=None) -> DataFrame:
    """New customers per tenant and month of first order, maintained from the order feed.

    ``table`` keeps the first order of each customer; the result counts them by month.
    """
    table, state = _folders(spark, "new_customers", table, state)
    reports.start_new_customers(reports.order_feed(spark, data_dir), table, state).awaitTermination()
    columns = "tenant_id int, user_id bigint, first_order timestamp_ntz"
    return reports.new_customers(newest_rows(spark, table, ["tenant_id", "user_id"], columns))


def streaming_sku_revenue(spark: SparkSession, data_dir: str, table=None, state=None) -> DataFrame:
    """Lines, units and revenue per tenant and SKU, maintained from the line feed."""
    table, state = _folders(spark, "sku_revenue", table, state)
    reports.start_sku_revenue(reports.line_feed(spark, data_dir), table, state).awaitTermination()
    columns = "tenant_id int, sku string, lines bigint, units bigint, revenue decimal(28,2)"
    return newest_rows(spark, table, ["tenant_id", "sku"], columns)
