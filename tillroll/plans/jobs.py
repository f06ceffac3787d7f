"""One function per report, each a complete batch job.

Every job takes the Spark session and the folder holding the tables
(``store_orders.parquet``, ``store_order_lines.parquet``, ``ad_spend.parquet``,
``marketing_cost.parquet``), reads them with their declared types, runs one report and
returns its DataFrame. Scoped jobs also take ``tenant_id``, an optional ``start`` /
``end`` period and ``as_of``, the last day of the default trailing period. With
``output`` the result is written there as Parquet and the returned DataFrame reads the
written table.

The defaults report on the platform's largest shop (tenant 616) as of the close of the
order export (2025-06-30); pass other values to report on another shop or date.
"""

from __future__ import annotations

import datetime as dt
import functools
import inspect
import logging
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.scope import Scope
from tillroll.functions.staging import checkpoint_dir, remove_staged, stage, staged_tables
from tillroll.operators import (
    acquisition,
    assortment,
    baskets,
    clustering,
    customers,
    daily,
    finance,
    marketing,
    products,
    profiling,
    propensity,
    recommend,
    retention,
    sales,
)
from tillroll.sources.tables import (
    LINES_TABLE,
    ORDERS_TABLE,
    read_ad_spend,
    read_lines,
    read_marketing_cost,
    read_orders,
    read_stored,
)

log = logging.getLogger(__name__)

DEFAULT_TENANT = 616
DEFAULT_AS_OF = dt.date(2025, 6, 30)


def write_table(df: DataFrame, output: str | None) -> DataFrame:
    """Write ``df`` to ``output`` (overwriting) and return a reader of the written table."""
    if not output:
        return df
    df.write.mode("overwrite").parquet(output)
    return df.sparkSession.read.parquet(output)


def result_folder(spark: SparkSession) -> str | None:
    """A new folder for results below the checkpoint folder, where all executors reach it."""
    root = checkpoint_dir(spark)
    return root and f"{root.rstrip('/')}/results-{uuid.uuid4().hex}"


def _written(spark: SparkSession, df: DataFrame, output: str | None) -> DataFrame:
    """Write a table that other jobs read: to ``output``, or else to a new folder."""
    return write_table(df, output or result_folder(spark))


def _cleans_up(job):
    """Run ``job``; when it wrote its result to ``output``, delete the intermediate
    tables it staged, since the returned DataFrame then reads only the output."""

    @functools.wraps(job)
    def run(spark, data_dir, *args, **kwargs):
        with staged_tables() as made:
            result = job(spark, data_dir, *args, **kwargs)
        if kwargs.get("output") and made:
            remove_staged(spark, made)
        return result

    return run


def _scope(tenant_id, start, end, as_of) -> Scope:
    return Scope(tenant_id=tenant_id, start=start, end=end, as_of=as_of)


# ---------------------------------------------------------------- marketing


def monthly_aov_trend(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Revenue, orders and AOV per month over the trailing twelve months."""
    df = marketing.monthly_aov(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def monthly_aov_all_time(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, output=None) -> DataFrame:
    """Revenue, orders and AOV per month over the tenant's whole history."""
    from tillroll.functions.scope import ALL_TIME

    df = marketing.monthly_aov(read_orders(spark, data_dir), _scope(tenant_id, start, end, None), default=ALL_TIME)
    return write_table(df, output)


def channel_performance(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Orders and revenue per sales channel, all time unless a period is given."""
    df = marketing.channel_performance(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def channel_performance_by_tenant(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Orders and revenue per tenant and sales channel, all time."""
    df = marketing.channel_performance(read_orders(spark, data_dir), Scope(), per_tenant=True)
    return write_table(df, output)


def monthly_revenue_by_tenant(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Revenue, orders and AOV per tenant and calendar month, all time."""
    from tillroll.functions.scope import ALL_TIME

    df = marketing.monthly_aov(read_orders(spark, data_dir), Scope(), default=ALL_TIME, per_tenant=True)
    return write_table(df, output)


def monthly_revenue_growth(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Month-on-month revenue growth over the trailing twelve months."""
    df = marketing.monthly_revenue_growth(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def revenue_trend(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Monthly revenue growth keeping only months whose growth is defined."""
    df = marketing.revenue_trend(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def marketing_overview(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """AOV trend, channel performance and revenue growth as one long table."""
    df = marketing.marketing_overview(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def monthly_metric_series(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """The monthly AOV trend reshaped to one row per month and metric."""
    m = marketing.monthly_aov(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(marketing.metric_series(m, "month", ["revenue", "orders", "aov"]), output)


# ---------------------------------------------------------------- finance


def monthly_financial_kpis(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """AOV, ARPU and one-year CLTV per month."""
    df = finance.monthly_kpis(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def monthly_financial_kpis_by_tenant(spark: SparkSession, data_dir: str, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """AOV, ARPU and one-year CLTV per tenant and month over the trailing twelve months."""
    df = finance.monthly_kpis(read_orders(spark, data_dir), _scope(None, start, end, as_of), per_tenant=True)
    return write_table(df, output)


def new_vs_returning_revenue_by_tenant(spark: SparkSession, data_dir: str, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Monthly new, returning and guest revenue of every tenant over the trailing twelve months."""
    df = finance.new_vs_returning_revenue(read_orders(spark, data_dir), _scope(None, start, end, as_of), per_tenant=True)
    return write_table(df, output)


def monthly_new_customers(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Customers by month of their first order inside the period."""
    df = finance.monthly_new_customers(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def revenue_cagr(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Compound annual growth of monthly revenue over the period."""
    df = finance.revenue_cagr(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def load_monthly_spend(spark: SparkSession, data_dir: str, output=None, rejected_output=None) -> DataFrame:
    """Validate and merge the two monthly spend sheets into one cost table.

    Rows with a malformed month key go to ``rejected_output`` instead of the cost table;
    by default that is ``<output>_rejected``, beside the written table. Without ``output`` the
    tables go to a new folder below the checkpoint folder.
    """
    output = output or result_folder(spark)
    if output and not rejected_output:
        rejected_output = f"{output.rstrip('/')}_rejected"
    costs, rejected = finance.monthly_spend(read_ad_spend(spark, data_dir), read_marketing_cost(spark, data_dir))
    if rejected_output:
        rejected.write.mode("overwrite").parquet(rejected_output)
    return write_table(costs, output)


def marketing_efficiency(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Monthly CAC, ROI, ROAS and LTV:CAC from orders and the spend sheets."""
    df = finance.marketing_efficiency(
        read_orders(spark, data_dir),
        _scope(tenant_id, start, end, as_of),
        ad_spend=read_ad_spend(spark, data_dir),
        marketing_cost=read_marketing_cost(spark, data_dir),
    )
    return write_table(df, output)


def financial_overview(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """One monthly finance table: KPIs, new customers, efficiency and CAGR."""
    df = finance.financial_overview(
        read_orders(spark, data_dir),
        _scope(tenant_id, start, end, as_of),
        ad_spend=read_ad_spend(spark, data_dir),
        marketing_cost=read_marketing_cost(spark, data_dir),
    )
    return write_table(df, output)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Monthly revenue from new customers, returning customers and guests."""
    df = finance.new_vs_returning_revenue(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


# ---------------------------------------------------------------- profiling


def table_overview(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Row count and ordered column list of the orders and order-lines tables."""
    df = profiling.tables_overview({name: read_stored(spark, data_dir, name) for name in (ORDERS_TABLE, LINES_TABLE)})
    return write_table(df, output)


def table_sample(spark: SparkSession, data_dir: str, n: int = 10, output=None) -> DataFrame:
    """The first ``n`` orders by order id, all columns as stored."""
    return write_table(profiling.table_sample(read_orders(spark, data_dir), n, "order_id"), output)


def order_line_orphans(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Per tenant, the lines whose order row is missing."""
    df = profiling.order_line_orphans(read_orders(spark, data_dir), read_lines(spark, data_dir))
    return write_table(df, output)


def _write_counts(spark: SparkSession, output: str, **counts: int) -> None:
    """Write a one-row table of row counts beside ``output``."""
    row = spark.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()])
    row.write.mode("overwrite").parquet(f"{output.rstrip('/')}_counts")


def dedupe_order_lines(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Order lines with re-sent copies removed.

    A one-row table ``<output>_counts`` beside the written table says how many lines were read
    and kept and how many copies were dropped. Without ``output`` the tables go to a new folder
    below the checkpoint folder.
    """
    output = output or result_folder(spark)
    lines = read_lines(spark, data_dir)
    clean = write_table(profiling.dedupe_lines(lines), output)
    if output:
        read, kept = lines.count(), clean.count()
        _write_counts(spark, output, lines_read=read, lines_kept=kept, copies_dropped=read - kept)
        log.info("dedupe_order_lines: dropped %d re-sent copies", read - kept)
    return clean


def build_sales_table(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Distinct order lines with their order's customer, time and channel.

    Lines without a usable order go to ``<output>_rejected`` with their reason, and
    ``<output>_counts`` says how many lines were kept, rejected and repeated. Without ``output``
    the tables go to a new folder below the checkpoint folder.
    """
    output = output or result_folder(spark)
    o, li = _ol(spark, data_dir)
    matched = sales.match_lines(o, li)
    if not output:
        return sales.sales(matched)
    matched = stage(matched)
    table = write_table(sales.sales(matched), output)
    rejected = write_table(sales.rejected_lines(matched, li.columns), f"{output.rstrip('/')}_rejected")
    kept, unusable = table.count(), rejected.count()
    _write_counts(spark, output, lines_kept=kept, lines_rejected=unusable, lines_repeated=li.count() - kept - unusable)
    return table


def tenant_kpi_scorecard(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """One all-time headline row per tenant."""
    return write_table(profiling.tenant_scorecard(read_orders(spark, data_dir)), output)


def monthly_active_users_approx(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Approximate distinct customers per tenant and month, with exact order counts."""
    return write_table(profiling.monthly_active_users_approx(read_orders(spark, data_dir)), output)


# ---------------------------------------------------------------- products


def _ol(spark, data_dir):
    return read_orders(spark, data_dir), read_lines(spark, data_dir)


def top_revenue_products(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, n: int = 5, output=None) -> DataFrame:
    """Top SKUs by line revenue over the trailing twelve months."""
    o, li = _ol(spark, data_dir)
    return write_table(products.top_revenue_products(o, li, _scope(tenant_id, start, end, as_of), n), output)


def top_products_by_tenant(spark: SparkSession, data_dir: str, start=None, end=None, as_of=DEFAULT_AS_OF, n: int = 5, output=None) -> DataFrame:
    """Top SKUs of every tenant over the trailing twelve months."""
    o, li = _ol(spark, data_dir)
    return write_table(products.top_products_by_tenant(o, li, _scope(None, start, end, as_of), n), output)


def pareto_products(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """SKUs making up the head of revenue (running share within 80%)."""
    o, li = _ol(spark, data_dir)
    return write_table(products.pareto(o, li, _scope(tenant_id, start, end, as_of), "sku"), output)


def pareto_categories(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Categories making up the head of revenue (running share within 80%)."""
    o, li = _ol(spark, data_dir)
    return write_table(products.pareto(o, li, _scope(tenant_id, start, end, as_of), "category"), output)


def pareto_categories_by_tenant(spark: SparkSession, data_dir: str, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Every tenant's head categories (running share within 80%) over twelve months."""
    o, li = _ol(spark, data_dir)
    return write_table(products.pareto(o, li, _scope(None, start, end, as_of), "category", per_tenant=True), output)


def pareto_products_all_time(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, output=None) -> DataFrame:
    """The SKU head of revenue over all time, orders without a time included."""
    from tillroll.functions.scope import ALL_TIME

    o, li = _ol(spark, data_dir)
    return write_table(products.pareto(o, li, Scope(tenant_id), "sku", default=ALL_TIME), output)


def pareto_summary(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """How many SKUs and categories form the head of revenue, out of how many."""
    o, li = _ol(spark, data_dir)
    return write_table(products.pareto_summary(o, li, _scope(tenant_id, start, end, as_of)), output)


def sku_cumulative_revenue_share(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Every SKU ranked by revenue with running revenue and cumulative share."""
    o, li = _ol(spark, data_dir)
    return write_table(products.sku_cumulative_revenue_share(o, li, _scope(tenant_id, start, end, as_of)), output)


def yoy_revenue_change(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, n: int = 5, output=None) -> DataFrame:
    """Year-on-year revenue change of the latest year's top SKUs."""
    o, li = _ol(spark, data_dir)
    return write_table(products.yoy_revenue_change(o, li, _scope(tenant_id, start, end, as_of), n), output)


def mom_basket_size_change(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Month-on-month percent change in mean items per order, all time by default."""
    df = products.basket_size_change(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def basket_size_delta(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Month-on-month change in mean items per order over the trailing three months."""
    df = products.basket_size_delta(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def product_overview(
    spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF,
    n: int = 10, by="product", metric="revenue", direction="top", output=None,
) -> DataFrame:
    """Top products (SKU and name) by revenue, with units."""
    o, li = _ol(spark, data_dir)
    df = products.product_overview(o, li, _scope(tenant_id, start, end, as_of), by, metric, direction, n)
    return write_table(df, output)


def category_overview(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, n: int = 10, output=None) -> DataFrame:
    """Top categories by units sold, with revenue."""
    o, li = _ol(spark, data_dir)
    df = products.product_overview(o, li, _scope(tenant_id, start, end, as_of), "category", "units", "top", n)
    return write_table(df, output)


def bottom_products_by_units(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, n: int = 10, output=None) -> DataFrame:
    """The slowest-selling products by units."""
    o, li = _ol(spark, data_dir)
    df = products.product_overview(o, li, _scope(tenant_id, start, end, as_of), "product", "units", "bottom", n)
    return write_table(df, output)


def sku_names(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, output=None) -> DataFrame:
    """One display name per SKU and the number of names it has carried."""
    return write_table(products.sku_names(read_lines(spark, data_dir), Scope(tenant_id)), output)


# ---------------------------------------------------------------- customers


def rfm_features(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Recency, frequency, monetary value and AOV per customer."""
    df = customers.rfm_features(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def rfm_segments(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """RFM scores and value segment per customer."""
    df = customers.rfm_segments(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def rfm_segments_approx(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """RFM scores and segments from approximate quantile edges."""
    df = customers.rfm_segments_approx(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def customer_segment_counts(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Customers per RFM value segment."""
    df = customers.segment_counts(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def customer_segment_aov(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Mean customer AOV per RFM value segment."""
    df = customers.segment_aov(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def customer_segment_overview(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Customer count and mean customer AOV per RFM value segment (three rows)."""
    df = customers.segment_overview(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def segment_overview_by_tenant(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """The segment overview of every tenant, each scored on its own."""
    return write_table(customers.segment_overview_by_tenant(read_orders(spark, data_dir), Scope()), output)


def rfm_cell_summary(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Customers and mean AOV per three-digit RFM code."""
    df = customers.rfm_cell_summary(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def top_rfm_cells(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, n: int = 5, output=None) -> DataFrame:
    """The most populated RFM codes."""
    df = customers.top_rfm_cells(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of), n)
    return write_table(df, output)


def order_total_quintiles(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, output=None) -> DataFrame:
    """Quintile score of every order's total."""
    return write_table(customers.order_total_quintiles(read_orders(spark, data_dir), Scope(tenant_id)), output)


def customer_spend_quantiles_approx(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Approximate percentiles of customer spend per tenant."""
    return write_table(customers.customer_spend_quantiles_approx(read_orders(spark, data_dir), Scope()), output)


def segment_channel_revenue(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, output=None) -> DataFrame:
    """Orders and revenue per RFM segment and sales channel."""
    return write_table(customers.segment_channel_revenue(read_orders(spark, data_dir), Scope(tenant_id)), output)


def segment_top_products(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, n: int = 5, output=None) -> DataFrame:
    """Top SKUs by revenue inside each RFM segment."""
    o, li = _ol(spark, data_dir)
    return write_table(customers.segment_top_products(o, li, Scope(tenant_id), n), output)


def standardized_rfm_features(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Z-scores of the RFM features per customer."""
    df = clustering.standardized_rfm_features(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of))
    return write_table(df, output)


def kmeans_segments(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, seed: int = 42, output=None) -> DataFrame:
    """Three k-means customer clusters named by spend."""
    df = clustering.kmeans_segments(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of), seed)
    return write_table(df, output)


def kmeans_segment_profile(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, seed: int = 42, output=None) -> DataFrame:
    """Size and mean features of each k-means cluster."""
    df = clustering.kmeans_segment_profile(read_orders(spark, data_dir), _scope(tenant_id, start, end, as_of), seed)
    return write_table(df, output)


def kmeans_segments_by_tenant(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """K-means segmentation fitted separately for every tenant."""
    return write_table(clustering.kmeans_segments_by_tenant(read_orders(spark, data_dir), Scope()), output)


def rfm_vs_kmeans_crosstab(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, seed: int = 42, output=None) -> DataFrame:
    """Customers per pair of RFM segment and k-means segment."""
    return write_table(clustering.rfm_vs_kmeans_crosstab(read_orders(spark, data_dir), Scope(tenant_id), seed), output)


# ---------------------------------------------------------------- baskets


def build_baskets(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, min_item_share=0.01, output=None) -> DataFrame:
    """Pruned SKU sets per order, the input of basket mining."""
    o, li = _ol(spark, data_dir)
    return write_table(baskets.build_baskets(o, li, _scope(tenant_id, start, end, as_of), min_item_share), output)


def frequent_itemsets(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, min_support=0.01, output=None) -> DataFrame:
    """Every frequent SKU set with its basket count and support."""
    o, li = _ol(spark, data_dir)
    sets, _ = baskets.mine(o, li, _scope(tenant_id, start, end, as_of), min_support)
    return write_table(sets.select("items", "freq", "support"), output)


def top_itemsets(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, min_support=0.01, n: int = 10, output=None) -> DataFrame:
    """The most frequent multi-SKU sets."""
    o, li = _ol(spark, data_dir)
    found = baskets.bundles(o, li, _scope(tenant_id, start, end, as_of), min_support)
    return write_table(found.itemsets(2, n).select("items", "freq", "support"), output)


def association_rules(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, min_support=0.01, min_lift=1.2, n: int = 10, output=None) -> DataFrame:
    """The strongest association rules by lift."""
    o, li = _ol(spark, data_dir)
    rules = baskets.bundles(o, li, _scope(tenant_id, start, end, as_of), min_support).rules(min_lift, n)
    return write_table(rules.select("antecedents", "consequents", "support", "confidence", "lift"), output)


def association_rules_by_tenant(spark: SparkSession, data_dir: str, start=None, end=None, as_of=DEFAULT_AS_OF, min_support=0.01, min_lift=1.2, n: int = 10, output=None) -> DataFrame:
    """The strongest rules of every tenant, each mined on its own baskets."""
    o, li = _ol(spark, data_dir)
    rules = baskets.bundles(o, li, _scope(None, start, end, as_of), min_support, per_tenant=True).rules(min_lift, n)
    return write_table(rules.select("tenant_id", "antecedents", "consequents", "support", "confidence", "lift"), output)


def product_bundles(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Top bundles at loose thresholds with a most-frequent-sets fallback."""
    o, li = _ol(spark, data_dir)
    return write_table(baskets.product_bundles(o, li, _scope(tenant_id, start, end, as_of)), output)


def bundle_overview(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Frequent itemsets and top rules in one tagged result."""
    o, li = _ol(spark, data_dir)
    return write_table(baskets.bundle_overview(o, li, _scope(tenant_id, start, end, as_of)), output)


def flat_bundles(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, output=None) -> DataFrame:
    """Top all-time bundle rules flattened to SKU lists with names."""
    return write_table(baskets.flat_bundles(read_lines(spark, data_dir), Scope(tenant_id)), output)


def dated_flat_bundles(spark: SparkSession, data_dir: str, tenant_id=DEFAULT_TENANT, start=None, end=None, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Top bundle rules among the orders of a period, flattened to SKU lists with names."""
    o, li = _ol(spark, data_dir)
    return write_table(baskets.flat_bundles(li, _scope(tenant_id, start, end, as_of), orders=o), output)


# ---------------------------------------------------------------- customers over time


def cohort_retention(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Returning customers and their spend per tenant, monthly cohort and months since."""
    return write_table(retention.cohort_retention(read_orders(spark, data_dir)), output)


def rfm_segment_migration(spark: SparkSession, data_dir: str, before=dt.date(2024, 6, 30), after=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Customers of every tenant per pair of value segments at two dates."""
    return write_table(retention.segment_migration(read_orders(spark, data_dir), before, after), output)


def repeat_purchase_interval(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Median days between consecutive orders per tenant and value segment."""
    return write_table(retention.repeat_purchase_interval(read_orders(spark, data_dir)), output)


def repurchase_propensity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output=None) -> DataFrame:
    """Every customer's chance to order again within 90 days, learned from the last 90."""
    return _written(spark, propensity.repurchase_propensity(read_orders(spark, data_dir), as_of), output)


def cross_sell_recommendations(spark: SparkSession, data_dir: str, start=None, end=None, as_of=DEFAULT_AS_OF, n: int = 5, output=None) -> DataFrame:
    """Products to offer each customer of every tenant next, best first."""
    o, li = _ol(spark, data_dir)
    return _written(spark, recommend.cross_sell(o, li, _scope(None, start, end, as_of), n), output)


def customer_value_forecast(spark: SparkSession, data_dir: str, then=dt.date(2024, 6, 30), now=DEFAULT_AS_OF, output=None) -> DataFrame:
    """What every tenant's customers will spend in the next twelve months, from those who looked alike a year ago."""
    return _written(spark, propensity.value_forecast(read_orders(spark, data_dir), then, now), output)


def customer_daily_totals(spark: SparkSession, data_dir: str, table=None, batch="all", output=None) -> DataFrame:
    """The kept table of customers' orders and revenue per day, after loading the orders of ``data_dir``.

    :param table: folder of the table; without it a new one is begun
    :param batch: name of this delivery; a batch that was loaded before isn't loaded again
    """
    table = table or result_folder(spark)
    daily.load_batch(read_orders(spark, data_dir), table, batch)
    return write_table(daily.read_totals(spark, table), output)


def active_customers_by_tenant(spark: SparkSession, data_dir: str, first="2024-07", last="2025-06", table=None, output=None) -> DataFrame:
    """Exact number of different customers of every tenant over some months.

    :param table: folder with the stored customers of each month; without it they are taken from
        the orders and stored first
    """
    if table is None:
        months = _written(spark, daily.customer_bitmaps(read_orders(spark, data_dir)), None)
    else:
        months = spark.read.parquet(table)
    return write_table(daily.distinct_customers(months, first, last), output)


def marketing_payback(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Months until the customers won in each month had repaid its marketing cost, all tenants together."""
    costs, _ = finance.monthly_spend(read_ad_spend(spark, data_dir), read_marketing_cost(spark, data_dir))
    return write_table(acquisition.marketing_payback(read_orders(spark, data_dir), costs), output)


def acquisition_channel_value(spark: SparkSession, data_dir: str, last_first_order=dt.date(2024, 6, 30), output=None) -> DataFrame:
    """First-year value of every tenant's customers by the channel of their first order."""
    return write_table(acquisition.acquisition_channel_value(read_orders(spark, data_dir), last_first_order), output)


# ---------------------------------------------------------------- products over time


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales(sales.match_lines(*_ol(spark, data_dir)))


def product_name_history(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Every product's names with their times, as a dimension table."""
    return _written(spark, assortment.name_history(_sales(spark, data_dir)), output)


def revenue_change_breakdown(
    spark: SparkSession, data_dir: str, before=(dt.date(2023, 6, 30), dt.date(2024, 6, 29)), after=(dt.date(2024, 6, 30), DEFAULT_AS_OF), output=None,
) -> DataFrame:
    """Each tenant's change in product revenue on the year before, by cause."""
    return write_table(assortment.revenue_change(_sales(spark, data_dir), before, after), output)


def sku_demand_forecast(spark: SparkSession, data_dir: str, last_day=dt.date(2025, 6, 29), output=None) -> DataFrame:
    """Weekly units to expect of every tenant's products."""
    return _written(spark, assortment.demand_forecast(_sales(spark, data_dir), last_day), output)


def _wrap_jobs() -> None:
    module = sys.modules[__name__]
    for name, fn in list(vars(module).items()):
        if inspect.isfunction(fn) and fn.__module__ == __name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                setattr(module, name, _cleans_up(fn))


_wrap_jobs()
