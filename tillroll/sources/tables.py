"""Typed scans of the shop tables.

Every reader applies the declared schema instead of inferring one, so a file written
with a wider or drifting type fails loudly at the cast rather than silently changing
arithmetic (money stays ``DECIMAL(18,2)``, order times stay ``TIMESTAMP_NTZ``).
Column pruning and filter pushdown are left to Catalyst: callers select and filter
on the returned DataFrame and the Parquet scan only reads what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("tenant_id", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("total", MONEY),
        T.StructField("channel", T.IntegerType()),
        T.StructField("items_count", T.IntegerType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("tenant_id", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total", MONEY),
    ]
)

AD_SPEND_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("ad_spend", MONEY)]
)

MARKETING_COST_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("marketing_cost", MONEY)]
)

ORDERS_TABLE = "store_orders"
LINES_TABLE = "store_order_lines"
AD_SPEND_TABLE = "ad_spend"
MARKETING_COST_TABLE = "marketing_cost"


#: A data folder that begins like this names a database of :mod:`tillroll.sources.store`.
CATALOG = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table and cast it to ``schema``.

    ``fmt`` is any Spark file format; CSV sheets are read with a header and the
    schema applied up front, so amounts are parsed as decimals, never inferred.
    """
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(path)
    return _typed(spark.read.format(fmt).load(path), schema)


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` exactly as stored: all columns, in their own order and types."""
    return spark.read.parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: ``order_id, tenant_id, user_id, order_ts, total, channel, items_count``.

    Tables of a catalog also have the month that they are split by.
    """
    if data_dir.startswith(CATALOG):
        return spark.table(f"`{data_dir.removeprefix(CATALOG)}`.`{ORDERS_TABLE}`")
    return read_table(spark, table_path(data_dir, ORDERS_TABLE), ORDERS_SCHEMA)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line (re-sent copies included), typed as ``LINES_SCHEMA``."""
    if data_dir.startswith(CATALOG):
        return spark.table(f"`{data_dir.removeprefix(CATALOG)}`.`{LINES_TABLE}`")
    return read_table(spark, table_path(data_dir, LINES_TABLE), LINES_SCHEMA)


def read_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly advertising spend sheet: ``month STRING, ad_spend DECIMAL(18,2)``."""
    return read_table(spark, table_path(data_dir, AD_SPEND_TABLE), AD_SPEND_SCHEMA)


def read_marketing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly marketing cost sheet: ``month STRING, marketing_cost DECIMAL(18,2)``."""
    return read_table(spark, table_path(data_dir, MARKETING_COST_TABLE), MARKETING_COST_SCHEMA)


def read_spend_csv(spark: SparkSession, path: str, amount: str) -> DataFrame:
    """A monthly spend sheet exported as CSV with a header: ``month,<amount>``.

    ``amount`` is ``ad_spend`` or ``marketing_cost``; the month stays text and the amount
    is parsed as ``DECIMAL(18,2)``.
    """
    schema = AD_SPEND_SCHEMA if amount == "ad_spend" else MARKETING_COST_SCHEMA
    return read_table(spark, path, schema, fmt="csv")
