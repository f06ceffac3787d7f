"""Hand-worked answers on the small shop: period edges, NULL keys, renamed SKUs, placeholders."""

from __future__ import annotations

import math

import pytest

from tests.shop import AS_OF, lines_df, orders_df
from tillroll.functions.scope import Scope
from tillroll.operators import customers, products

SCOPE = Scope(tenant_id=1, as_of=AS_OF)


@pytest.fixture(scope="module")
def shop(spark):
    return orders_df(spark), lines_df(spark)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rfm_scores_and_segments(shop):
    o, _ = shop
    got = _rows(customers.rfm_segments(o, SCOPE), "user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "segment")
    assert [(u, r, f, float(m), rs, fs, ms, s) for u, r, f, m, rs, fs, ms, s in got] == [
        (1, 0, 3, 500.0, 3, 3, 5, "High Value"),
        (2, 88, 2, 200.0, 1, 2, 4, "High Value"),
        (3, 88, 1, 100.0, 1, 1, 3, "Low Value"),
        (4, 68, 1, 0.0, 2, 1, 1, "Low Value"),
        (5, 0, 1, 40.0, 3, 1, 2, "Mid Value"),
    ]


def test_segment_overview(shop):
    o, _ = shop
    rows = [(r.segment, r.num_customers, round(r.avg_aov, 2)) for r in customers.segment_overview(o, SCOPE).collect()]
    assert rows == [("High Value", 2, 133.33), ("Mid Value", 1, 40.0), ("Low Value", 2, 50.0)]


def test_products(shop):
    o, li = shop
    top = [(s, float(r)) for s, r in (tuple(x) for x in products.top_revenue_products(o, li, SCOPE, n=10).collect())]
    assert top == [("A", 400.0), ("B", 170.0), ("C", 100.0), ("D", 50.0)]
    assert sorted(r.entity for r in products.pareto(o, li, SCOPE, "sku").collect()) == ["A", "B"]
    assert [(r.entity, float(r.revenue)) for r in products.pareto(o, li, SCOPE, "category").collect()] == [("tools", 500.0)]
    summary = {r["by"]: (r.head_count, r.total_count, r.head_pct) for r in products.pareto_summary(o, li, SCOPE).collect()}
    assert summary == {"sku": (2, 4, 50.0), "category": (1, 2, 50.0)}
    yoy = {r.sku: r.change_pct for r in products.yoy_revenue_change(o, li, SCOPE).collect()}
    assert round(yoy["A"], 2) == 218.18 and yoy["B"] == 325.0 and yoy["C"] is None and yoy["D"] is None
    top3 = [(r.label, float(r.revenue), r.units) for r in products.product_overview(o, li, SCOPE, n=3).collect()]
    assert top3 == [("A (Anvil)", 280.0, 4), ("B (Bolt)", 170.0, 3), ("A (Anvil XL)", 120.0, 2)]


def test_basket_size_change(shop):
    o, _ = shop
    got = {m: (round(c, 2) if c is not None else None) for m, c in _rows(products.basket_size_change(o, SCOPE), "month", "change_pct")}
    assert got == {"2024-01": 0.0, "2024-06": -50.0, "2025-01": 100.0, "2025-02": 50.0, "2025-04": -33.33}


def test_segments_by_channel_and_product(shop):
    o, li = shop
    by_channel = _rows(customers.segment_channel_revenue(o, SCOPE), "segment", "channel", "orders", "revenue")
    assert by_channel == [("High Value", 1, 4, 650), ("High Value", 2, 1, 50), ("Low Value", 2, 1, 100), ("Mid Value", 3, 1, 40)]
    top = _rows(customers.segment_top_products(o, li, SCOPE), "segment", "sku", "revenue")
    assert top == [("High Value", "A", 460), ("High Value", "B", 210), ("Low Value", "C", 100)]
