"""Readers for the shop tables with their declared types."""

from tillroll.sources.tables import (
    AD_SPEND_SCHEMA,
    LINES_SCHEMA,
    MARKETING_COST_SCHEMA,
    ORDERS_SCHEMA,
    read_ad_spend,
    read_lines,
    read_marketing_cost,
    read_orders,
    read_table,
)

__all__ = [
    "AD_SPEND_SCHEMA",
    "LINES_SCHEMA",
    "MARKETING_COST_SCHEMA",
    "ORDERS_SCHEMA",
    "read_ad_spend",
    "read_lines",
    "read_marketing_cost",
    "read_orders",
    "read_table",
]
