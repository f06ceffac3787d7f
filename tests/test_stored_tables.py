"""Reports over tables that are split by month and bucketed by order."""

import re

import pytest

from tests.conftest import assert_rows_equal, sf_dir
from tillroll.plans import jobs
from tillroll.sources.store import store_tables


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    yield store_tables(spark, sf_dir(), "stored_shop", str(tmp_path_factory.mktemp("stored")), buckets=4)
    spark.sql("DROP DATABASE stored_shop CASCADE")


@pytest.mark.parametrize("report", ["top_revenue_products", "product_overview", "build_baskets", "pareto_products_all_time", "monthly_aov_trend", "rfm_segments", "build_sales_table"])
def test_same_results_as_from_files(spark, stored, report):
    job = getattr(jobs, report)
    assert_rows_equal(job(spark, stored).collect(), job(spark, sf_dir()).collect())


def test_lines_meet_their_orders_without_a_shuffle(spark, stored):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.top_revenue_products(spark, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join = plan[plan.index("SortMergeJoin") :]
    assert "Exchange" not in join
    # Both scans skip the months outside the period.
    assert len(re.findall(r"PartitionFilters: \[[^]]*order_month[^]]*2024-06[^]]*2025-06", join)) == 2
