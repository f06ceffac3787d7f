"""Job-level behaviour: written outputs, cleanup of intermediate tables, the CLI."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import sf_dir
from tillroll.plans import cli, jobs


def _stage_root(spark):
    return spark.sparkContext.getCheckpointDir().replace("file:", "") + "/tillroll-stage"


def _listing(path):
    return set(os.listdir(path)) if os.path.isdir(path) else set()


def test_written_job_reads_back_and_leaves_no_intermediate_tables(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-out-"), "segments")
    before = _listing(_stage_root(spark))
    df = jobs.rfm_segments(spark, sf_dir("0.001"), output=out)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert df.count() > 0
    assert _listing(_stage_root(spark)) - before == set()


def test_cli_writes_the_report(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-cli-"), "channels")
    assert cli.main(["channel_performance", "--data", sf_dir("0.001"), "--out", out, "--tenant", "616"]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["channel", "orders", "revenue"] and got.count() > 0


def test_cli_lists_every_report():
    names = set(cli.available())
    assert {"customer_segment_overview", "streaming_sku_revenue", "tenant_analytics_report"} <= names


def test_shuffle_join_fallbacks_give_the_same_answers(spark, monkeypatch):
    """With broadcasting ruled out, side tables are joined by shuffle; results must not change."""
    import tillroll.functions.staging as staging

    names = ["segment_overview_by_tenant", "association_rules_by_tenant", "top_products_by_tenant"]
    before = {n: sorted(tuple(r) for r in getattr(jobs, n)(spark, sf_dir("0.001")).collect()) for n in names}
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    for n in names:
        assert sorted(tuple(r) for r in getattr(jobs, n)(spark, sf_dir("0.001")).collect()) == before[n]
    from tillroll.functions.scope import Scope
    from tillroll.operators import customers
    from tillroll.sources import read_orders

    seg = jobs.kmeans_segments_by_tenant(spark, sf_dir("0.001"))
    feats = customers.rfm_features(read_orders(spark, sf_dir("0.001")), Scope(), per_tenant=True)
    assert seg.count() == feats.count()


def test_many_rows_in_small_files_are_not_broadcast(spark):
    """Numbers in a row compress to a fraction of what they take in memory."""
    from tillroll.functions.staging import estimated_bytes, join_small, stage

    many = stage(spark.range(2_000_000).selectExpr("id", "id div 1000 AS part"))
    few = stage(spark.range(1000).selectExpr("id", "id div 1000 AS part"))
    assert estimated_bytes(many) < 32 * 1024 * 1024
    lookups = spark.range(3_000_000)
    assert "BroadcastHashJoin" not in join_small(lookups, many, "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in join_small(lookups, few, "id")._jdf.queryExecution().executedPlan().toString()
    assert join_small(lookups, many, "id").count() == 2_000_000
