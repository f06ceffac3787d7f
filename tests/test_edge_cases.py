"""Boundary cases of quantile scores, segments, Pareto heads, growth, baskets and k-means.

Every order, line, basket and customer here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.shop import lines_df, orders_df
from tillroll.functions.scope import Scope
from tillroll.operators import  customers
from tillroll.operators.ordered import quantile_score, running_sum


def _scores(spark, values, ascending=True):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x bigint")
    out = quantile_score(df, "x", 5, ascending).orderBy("id")
    return [r.score for r in out.collect()]


@pytest.mark.parametrize(
    "values, expected",
    [
        (list(range(1, 11)), [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
        ([1, 1, 1, 2, 3], [1, 1, 1, 2, 3]),
        ([1] * 9 + [9], [1] * 10),
        ([7, 7, 7], [1, 1, 1]),
        ([1, 2], [1, 5]),
    ],
)
def test_quantile_score_cases(spark, values, expected):
    assert _scores(spark, values) == expected


def test_quantile_score_reversed(spark):
    assert _scores(spark, [1, 1, 1, 2, 3], ascending=False) == [3, 3, 3, 2, 1]
    assert _scores(spark, [7, 7, 7], ascending=False) == [1, 1, 1]


def test_quantile_score_null_scores_null(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "id int, x bigint")
    assert [r.score for r in quantile_score(df, "x").orderBy("id").collect()] == [1, None, 5]


def _exact_scores(values, q=5):
    s = sorted(values)
    n = len(s)
    edges = []
    for i in range(q + 1):
        pos = Fraction(i, q) * (n - 1)
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        edges.append(s[lo] + (pos - lo) * (s[hi] - s[lo]))
    distinct = sorted(set(edges))
    return [max(1, sum(1 for e in distinct if e < v)) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_quantile_score_matches_exact_fractions(spark, values):
    assert _scores(spark, values) == _exact_scores(values)


def test_running_sum_spreads_equal_keys_and_matches_one_window(spark):
    """Most rows share the leading sort key; they still lie in several ranges."""
    rows = [(i % 2, f"s{i:04d}", Decimal(i % 17 if i % 5 == 0 else 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, entity string, revenue decimal(28,2)")
    order = [F.col("revenue").desc(), F.col("entity").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for keys in ([], ["g"]):
            got = running_sum(df, {"run": "revenue"}, order, keys)
            window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
            want = df.withColumn("run", F.sum("revenue").over(window))
            assert {r.entity: r.run for r in got.collect()} == {r.entity: r.run for r in want.collect()}
            totals = {r.g: r.run_total for r in got.collect()}
            assert totals == {g: sum(r[2] for r in rows if not keys or r[0] == g) for g in (0, 1)}
        zero = df.where("revenue = 0").repartitionByRange(*order).groupBy(F.spark_partition_id()).count()
        assert zero.count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_identical_customers_are_low_value(spark):
    rows = [(i, 1, 100 + i, dt.datetime(2025, 1, 1, 10), Decimal("10.00"), 1, 1) for i in range(6)]
    o = orders_df(spark, [])
    o = spark.createDataFrame(rows, o.schema)
    segs = customers.rfm_segments(o, Scope(tenant_id=1)).collect()
    assert {r.segment for r in segs} == {"Low Value"}


def _pareto(spark, revenues):
    rows = [(f"S{i}", Decimal(r)) for i, r in enumerate(revenues)]
    df = spark.createDataFrame(rows, "entity string, revenue decimal(28,2)")
    order = [F.col("revenue").desc(), F.col("entity").asc()]
    cur = running_sum(df, {"run": "revenue"}, order)
    return sorted(r.entity for r in cur.filter(F.col("run") <= F.col("run_total") * F.lit(Decimal("0.8"))).collect())


def test_pareto_boundaries(spark):
    assert _pareto(spark, [50, 30, 20]) == ["S0", "S1"]
    assert _pareto(spark, [90, 10]) == []
    assert _pareto(spark, [20, 20, 20, 20, 20]) == ["S0", "S1", "S2", "S3"]


def _baskets(spark, sets):
    return spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "order_id bigint, items array<string>")


EXAMPLE = [list("ABC")] * 3 + [list("AB"), ["A"]] + [["D"]] * 4 + [list("CD")]


def _brute_force(sets, min_support):
    n = len(sets)
    floor = -(-Fraction(str(min_support)) * n // 1)
    counts = {}
    for s in sets:
        items = sorted(set(s))
        for k in range(1, len(items) + 1):
            for c in combinations(items, k):
                counts[c] = counts.get(c, 0) + 1
    return {c: f for c, f in counts.items() if f >= floor}


def _bundle_shop(spark, order_skus):
    orders = [(i + 1, 1, i + 1, dt.datetime(2025, 5, 1), Decimal("1.00"), 1, 1) for i in range(len(order_skus))]
    lines = [(i + 1, 1, s, s, "c", 1, 1) for i, skus in enumerate(order_skus) for s in skus]
    return orders_df(spark, []).sparkSession.createDataFrame(orders, orders_df(spark, []).schema), lines_df(spark, lines)


def _brute_rules(sets, min_support, min_lift):
    freq = _brute_force(sets, min_support)
    n = len(sets)
    rules = {}
    for items, f in freq.items():
        if len(items) < 2:
            continue
        for k in range(1, len(items)):
            for a in combinations(items, k):
                c = tuple(x for x in items if x not in a)
                fa, fc = freq[a], freq[c]
                if Fraction(f * n, fa * fc) >= Fraction(str(min_lift)):
                    rules[(a, c)] = (f / n, f / fa, f * n / (fa * fc))
    return rules


def test_quantiles_per_group_match_exact(spark):
    """Ranges, offsets and groups together give exact scores."""
    import random

    import tillroll.operators.ordered as ordered

    rng = random.Random(7)
    data = {g: [rng.choice([0, 1, 1, 2, 3, 5, 8, 13, 21, 21, 21]) * (g + 1) + rng.randint(0, 3) for _ in range(120)] for g in range(3)}
    rows = [(g, i, v) for g, vs in data.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "g int, i int, x bigint")
    for ascending in (True, False):
        got = {}
        for r in ordered.quantile_score(df, "x", 5, ascending, partition_by=["g"]).collect():
            got.setdefault(r.g, {})[r.i] = r.score
        for g, vs in data.items():
            want = _exact_scores(vs)
            if not ascending:
                k = max(1, len(set(_exact_edges(vs))) - 1)
                want = [k + 1 - w for w in want]
            assert [got[g][i] for i in range(len(vs))] == want
    pooled = [v for vs in data.values() for v in vs]
    flat = spark.createDataFrame(list(enumerate(pooled)), "i int, x bigint")
    scores = {r.i: r.score for r in ordered.quantile_score(flat, "x", 5).collect()}
    assert [scores[i] for i in range(len(pooled))] == _exact_scores(pooled)


def _exact_edges(values, q=5):
    s = sorted(values)
    n = len(s)
    out = []
    for i in range(q + 1):
        pos = Fraction(i, q) * (n - 1)
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        out.append(s[lo] + (pos - lo) * (s[hi] - s[lo]))
    return out
