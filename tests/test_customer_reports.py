"""Reports on customers over time, and dated bundles, against brute force and simpler reports."""

from collections import Counter, defaultdict
from statistics import median

from tests.conftest import sf_dir
from tillroll.functions.scope import Scope
from tillroll.plans import jobs
from tillroll.sources.tables import read_orders


def test_repeat_purchase_interval_matches_brute_force(spark):
    folder, times, pooled = sf_dir("0.001"), defaultdict(list), defaultdict(list)
    for r in read_orders(spark, folder).where("user_id is not null and order_ts is not null").collect():
        times[r.tenant_id, r.user_id].append(r.order_ts)
    from tillroll.operators.customers import rfm_segments

    for r in rfm_segments(read_orders(spark, folder), Scope(), per_tenant=True).collect():
        own = sorted(times[r.tenant_id, r.user_id])
        pooled[r.tenant_id, r.segment] += [(b - a).days for a, b in zip(own, own[1:])]
    want = {k: (len(v), float(median(v))) for k, v in pooled.items() if v}
    got = {(r.tenant_id, r.segment): (r.intervals, r.median_days) for r in jobs.repeat_purchase_interval(spark, folder).collect()}
    assert got == want


def test_segment_migration_adds_up_to_both_dates(spark):
    folder = sf_dir("0.01")
    rows = jobs.rfm_segment_migration(spark, folder).collect()
    orders = read_orders(spark, folder).where("user_id is not null and order_ts is not null")
    for day, kept in (("2024-06-30", [r for r in rows if r.from_segment != "New"]), ("2025-06-30", rows)):
        seen = orders.where(f"order_ts < date_add(date'{day}', 1)").select("tenant_id", "user_id").distinct()
        got = Counter()
        for r in kept:
            got[r.tenant_id] += r.num_customers
        assert got == {r.tenant_id: r["count"] for r in seen.groupBy("tenant_id").count().collect()}
