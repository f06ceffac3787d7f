"""The nightly multi-tenant batch: every per-tenant report for all tenants at once.

Each report runs once over all tenants with the tenant as a group key (quantile edges,
k-means centres, itemset floors and top-k limits are all per tenant), instead of
looping over tenants on the driver. The order and line tables are read once per report
and Catalyst prunes each scan to the columns that report needs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.scope import ALL_TIME, Scope, minus_months
from tillroll.functions.staging import remove_staged, stage, staged_tables
from tillroll.operators import (
    acquisition, assortment, baskets, clustering, customers, finance, marketing, products, profiling, propensity, recommend, retention, sales,
)
from tillroll.plans.jobs import DEFAULT_AS_OF, result_folder, write_table
from tillroll.sources.tables import read_ad_spend, read_lines, read_marketing_cost, read_orders


def tenant_reports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every per-tenant report as a lazy DataFrame with a ``tenant_id`` column."""
    orders, lines = read_orders(spark, data_dir), read_lines(spark, data_dir)
    everyone = Scope()
    trailing = Scope(as_of=as_of)
    keys = ["tenant_id"]
    sheets = {"ad_spend": read_ad_spend(spark, data_dir), "marketing_cost": read_marketing_cost(spark, data_dir)}
    # One set of baskets feeds the top itemsets and the rules.
    found = baskets.bundles(orders, lines, trailing, 0.01, per_tenant=True)
    clean_sales = stage(sales.sales(sales.match_lines(orders, lines)))
    _, today = Scope(end=as_of).period()
    year_ago = minus_months(today, 12)
    # RFM features are computed once and feed the RFM segments, their overview and k-means.
    features = stage(customers.rfm_features(orders, everyone, per_tenant=True))
    segments = stage(customers.score_rfm(features, keys))
    clusters = stage(clustering.kmeans_assign(features, keys))
    return {
        "tenant_kpi_scorecard": profiling.tenant_scorecard(orders),
        "segment_overview": customers.segment_summary(segments, keys, keys_source=orders.select("tenant_id")),
        "rfm_segments": segments.select(
            "tenant_id", "user_id", "recency", "frequency", "monetary", "aov",
            "r_score", "f_score", "m_score", "rfm_total", "segment",
        ),
        "kmeans_segments": clusters.select("tenant_id", "user_id", "segment"),
        "kmeans_segment_profile": clustering.segment_profile(clusters, keys),
        "rfm_cell_summary": customers.cell_summary(segments, keys),
        "channel_performance": marketing.channel_performance(orders, everyone, per_tenant=True),
        "monthly_revenue": marketing.monthly_aov(orders, everyone, ALL_TIME, per_tenant=True),
        "monthly_revenue_growth": marketing.monthly_revenue_growth(orders, trailing, per_tenant=True),
        "marketing_overview": marketing.marketing_overview(orders, trailing, per_tenant=True),
        "financial_overview": finance.financial_overview(orders, trailing, **sheets, per_tenant=True),
        "new_vs_returning_revenue": finance.new_vs_returning_revenue(orders, trailing, per_tenant=True),
        "monthly_active_users": profiling.monthly_active_users_approx(orders),
        "customer_spend_quantiles": customers.customer_spend_quantiles_approx(orders, everyone),
        "top_products": products.top_products_by_tenant(orders, lines, trailing),
        "sku_pareto": products.pareto(orders, lines, trailing, "sku", per_tenant=True),
        "category_pareto": products.pareto(orders, lines, trailing, "category", per_tenant=True),
        "pareto_summary": products.pareto_summary(orders, lines, trailing, per_tenant=True),
        "product_overview": products.product_overview(orders, lines, trailing, per_tenant=True),
        "category_overview": products.product_overview(orders, lines, trailing, "category", "units", per_tenant=True),
        "yoy_revenue_change": products.yoy_revenue_change(orders, lines, trailing, per_tenant=True),
        "basket_size_change": products.basket_size_change(orders, trailing, per_tenant=True),
        "basket_size_delta": products.basket_size_delta(orders, trailing, per_tenant=True),
        "closed_itemsets": found.closed().select("tenant_id", "items", "freq", "support"),
        "top_itemsets": found.itemsets().select("tenant_id", "items", "freq", "support"),
        "association_rules": found.rules().select("tenant_id", "antecedents", "consequents", "support", "confidence", "lift"),
        "product_bundles": baskets.product_bundles(orders, lines, trailing, per_tenant=True),
        "flat_bundles": baskets.flat_bundles(lines, everyone, per_tenant=True),
        "cross_sell_recommendations": recommend.cross_sell(orders, lines, trailing),
        "cohort_retention": retention.cohort_retention(orders),
        "rfm_segment_migration": retention.segment_migration(orders, year_ago, today),
        "repeat_purchase_interval": retention.repeat_purchase_interval(orders),
        "repurchase_propensity": propensity.repurchase_propensity(orders, today),
        "customer_value_forecast": propensity.value_forecast(orders, year_ago, today),
        "acquisition_channel_value": acquisition.acquisition_channel_value(orders, year_ago),
        "product_name_history": assortment.name_history(clean_sales),
        "sku_demand_forecast": assortment.demand_forecast(clean_sales, today - dt.timedelta(days=(today.weekday() + 1) % 7)),
        "revenue_change_breakdown": assortment.revenue_change(
            clean_sales, (minus_months(today, 24), year_ago - dt.timedelta(days=1)), (year_ago, today)
        ),
        "order_line_orphans": profiling.order_line_orphans(orders, lines),
    }


def tenant_analytics_report(spark: SparkSession, data_dir: str, output: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run every per-tenant report and write each to ``<output>/<report>``, one after the other.

    Without ``output`` the reports go to a new folder below the checkpoint folder. Returns an
    index of what was written: one row per report and tenant with the number of result rows.
    """
    output = output or result_folder(spark)
    written = []
    with staged_tables() as made:
        for name, df in tenant_reports(spark, data_dir, as_of).items():
            df = write_table(df, output and f"{output.rstrip('/')}/{name}")
            written.append(df.select(F.lit(name).alias("report"), "tenant_id"))
    if output and made:
        # Every report now reads its written result, so the intermediate tables can go.
        remove_staged(spark, made)
    return reduce(DataFrame.unionByName, written).groupBy("report", "tenant_id").agg(F.count(F.lit(1)).alias("rows"))
