"""Orders and lines as catalog tables laid out for the reports.

Both tables are split by the month of the order, so a period reads only its own months, and
bucketed by order and tenant, so lines meet their orders without a shuffle. Loading them costs
one shuffle of each table; every later line report saves it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.expr import month_key
from tillroll.functions.scope import MONTH
from tillroll.sources.tables import CATALOG, LINES_TABLE, ORDERS_TABLE, read_lines, read_orders

#: Buckets of each month. Several months are read by one task, so a bucket is many small files
#: at worst; more of them let more tasks work on one join.
BUCKETS = 64


def store_tables(spark: SparkSession, data_dir: str, database: str, path: str | None = None, buckets: int = BUCKETS) -> str:
    """Load the tables of ``data_dir`` into ``database``, replacing earlier ones.

    Lines without an order, or with one without a time, belong to no month.

    :param path: folder for the tables; by default they are managed by the catalog
    :returns: what to give reports as their data folder
    """
    orders = read_orders(spark, data_dir).withColumn(MONTH, month_key("order_ts"))
    months = orders.select("order_id", "tenant_id", MONTH)
    lines = read_lines(spark, data_dir).join(months, ["order_id", "tenant_id"], "left")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, table in ((ORDERS_TABLE, orders), (LINES_TABLE, lines)):
        _save(table, f"`{database}`.`{name}`", f"{path.rstrip('/')}/{name}" if path else None, buckets)
    return f"{CATALOG}{database}"


def _save(table: DataFrame, name: str, path: str | None, buckets: int) -> None:
    keys = ("order_id", "tenant_id")
    # One task for each bucket, so that a bucket has one file a month.
    writer = table.repartition(buckets, *keys).write.mode("overwrite").partitionBy(MONTH).bucketBy(buckets, *keys).sortBy(*keys)
    (writer.option("path", path) if path else writer).saveAsTable(name)
