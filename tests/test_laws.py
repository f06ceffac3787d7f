"""Laws of the reports whose exact rows are not fixed (k-means, approximations) and
invariants of the others, checked on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, sf_dir
from tillroll.functions.scope import Scope
from tillroll.operators import customers
from tillroll.plans import jobs
from tillroll.sources import read_orders

Z = ["recency_z", "frequency_z", "monetary_z", "aov_z"]


@pytest.fixture(scope="module")
def orders(spark):
    return read_orders(spark, sf_dir())


def _check_fixed_point(rows_by_group):
    for members in rows_by_group.values():
        cents = {}
        for seg, z in members:
            cents.setdefault(seg, []).append(z)
        means = {s: [sum(v[i] for v in zs) / len(zs) for i in range(4)] for s, zs in cents.items()}
        for seg, z in members:
            own = sum((z[i] - means[seg][i]) ** 2 for i in range(4))
            for other, m in means.items():
                assert own <= sum((z[i] - m[i]) ** 2 for i in range(4)) + 1e-9, (seg, other)


def test_rfm_approx_within_rank_band(spark, orders):
    scope = Scope(616)
    exact = {r.user_id: r for r in customers.rfm_segments(orders, scope).collect()}
    approx = {r.user_id: r for r in customers.rfm_segments_approx(orders, scope).collect()}
    assert approx.keys() == exact.keys()
    same = sum(1 for u in exact if (exact[u].r_score, exact[u].f_score, exact[u].m_score) == (approx[u].r_score, approx[u].f_score, approx[u].m_score))
    assert same / len(exact) > 0.9


def test_spend_quantiles_within_rank_band(spark, orders):
    got = customers.customer_spend_quantiles_approx(orders, Scope()).collect()
    spend = (
        orders.filter("order_ts is not null and user_id is not null")
        .groupBy("tenant_id", "user_id")
        .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("m"))
        .collect()
    )
    per = {}
    for r in spend:
        per.setdefault(r.tenant_id, []).append(r.m)
    for r in got:
        values = sorted(per[r.tenant_id])
        n = len(values)
        target = max(1, math.ceil(r.p * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.spend]
        assert ranks, "the estimate must be one of the customers' values"
        band = 0.001 * n
        assert ranks[0] - band <= target <= ranks[-1] + band


def test_segment_overview_by_tenant_matches_single_tenant(spark, orders):
    per = {r.segment: (r.num_customers, r.avg_aov) for r in customers.segment_overview_by_tenant(orders, Scope()).filter("tenant_id = 616").collect()}
    one = {r.segment: (r.num_customers, r.avg_aov) for r in customers.segment_overview(orders, Scope(616)).collect()}
    assert per.keys() == one.keys()
    for k in one:
        assert per[k][0] == one[k][0] and math.isclose(per[k][1], one[k][1], rel_tol=1e-9)


def test_nightly_report_covers_every_tenant(spark, orders):
    from tillroll.plans.nightly import tenant_analytics_report

    index = tenant_analytics_report(spark, sf_dir()).collect()
    tenants = {r.tenant_id for r in orders.select("tenant_id").distinct().collect()}
    reports = {}
    for r in index:
        reports.setdefault(r.report, set()).add(r.tenant_id)
    assert reports["tenant_kpi_scorecard"] == tenants
    assert reports["segment_overview"] == tenants


def test_nightly_index_only_reads_written_reports(spark):
    """All reports in one plan would hold their side tables in memory at the same time."""
    from tillroll.plans.nightly import tenant_analytics_report

    plan = _plan(tenant_analytics_report(spark, sf_dir("0.001")))
    assert "Join" not in plan and "Window" not in plan


def test_nightly_rows_of_one_tenant_equal_its_own_reports(spark):
    """Every report that also exists for a single tenant."""
    from tillroll.plans.nightly import tenant_reports

    folder = sf_dir("0.001")
    nightly = tenant_reports(spark, folder)
    own = {
        "financial_overview": "financial_overview", "marketing_overview": "marketing_overview",
        "sku_pareto": "pareto_products", "category_pareto": "pareto_categories", "pareto_summary": "pareto_summary",
        "product_overview": "product_overview", "category_overview": "category_overview", "yoy_revenue_change": "yoy_revenue_change",
        "basket_size_change": "mom_basket_size_change", "basket_size_delta": "basket_size_delta",
        "rfm_cell_summary": "rfm_cell_summary", "top_itemsets": "top_itemsets", "association_rules": "association_rules",
        "monthly_revenue_growth": "monthly_revenue_growth", "new_vs_returning_revenue": "new_vs_returning_revenue",
    }
    for report, job in own.items():
        want = getattr(jobs, job)(spark, folder)
        got = nightly[report].where("tenant_id = 616").drop("tenant_id").toDF(*want.columns)
        assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.monthly_aov_trend(spark, sf_dir()))
    pushed = plan[plan.index("PushedFilters: [") :].split("]")[0]
    for f in ("EqualTo(tenant_id,616)", "GreaterThanOrEqual(order_ts,2024-06-30T00:00)", "LessThan(order_ts,2025-07-01T00:00)"):
        assert f in pushed
    assert "ReadSchema: struct<tenant_id:int,order_ts:timestamp_ntz,total:decimal(18,2)>" in plan


@pytest.mark.parametrize("name", ["top_revenue_products", "channel_performance_by_tenant", "monthly_financial_kpis", "pareto_products"])
def test_batch_plans_have_no_python_or_cartesian_steps(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir()))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_results_do_not_depend_on_partitioning_or_other_tenants(spark, orders):
    scope = Scope(616)
    base = sorted(tuple(r) for r in customers.rfm_segments(orders, scope).collect())
    shuffled = orders.repartition(5, "user_id")
    assert sorted(tuple(r) for r in customers.rfm_segments(shuffled, scope).collect()) == base
    alone = orders.filter("tenant_id = 616")
    assert sorted(tuple(r) for r in customers.rfm_segments(alone, scope).collect()) == base


def test_results_do_not_depend_on_session_time_zone(spark, orders):
    scope = Scope(616, as_of="2025-06-30")
    before_rfm = sorted(tuple(r) for r in customers.rfm_features(orders, scope).collect())
    before_month = sorted(tuple(r) for r in jobs.monthly_aov_trend(spark, sf_dir()).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(tuple(r) for r in customers.rfm_features(orders, scope).collect()) == before_rfm
        assert sorted(tuple(r) for r in jobs.monthly_aov_trend(spark, sf_dir()).collect()) == before_month
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
