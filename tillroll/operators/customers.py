"""Customer segmentation: RFM features, quantile scores and value segments.

Recency, frequency and monetary value are computed once per customer and staged;
the three features' quintile edges are then found in one distributed pass by stacking
them into a long ``(feature, value)`` table and treating the feature as a group (and,
when every tenant is scored, ``(tenant, feature)``). Scores compare each value with the
exact edges, so equal values always share a score and no customer is ranked against
another one by one.

Segment labels, in report order.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import money_sum, real_sku
from tillroll.functions.scope import ALL_TIME, Scope, scoped_orders
from tillroll.functions.staging import join_small, stage
from tillroll.operators.ordered import (
    edge_columns,
    exact_quantiles,
    quantile_denominator,
    quintile_probs,
    score_against,
)

# The three value segments, from the best customers down.
SEGMENTS = ("High Value", "Mid Value", "Low Value")

TERTILE_PROBS = (Fraction(1, 3), Fraction(2, 3))


def _keys(per_tenant: bool) -> list[str]:
    return ["tenant_id"] if per_tenant else []


def _literal_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array()


def _attach(df: DataFrame, table: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Attach per-group columns; without groups the single row is inlined as literals."""
    if keys:
        # One row per group, stored so that no later step computes it again.
        return join_small(df, stage(table.select(*keys, *cols)), keys, "left")
    row = table.first()
    for c in cols:
        v = row[c] if row is not None else None
        if v is None:
            df = df.withColumn(c, F.lit(None).cast(table.schema[c].dataType))
        elif isinstance(v, dt.datetime):
            # Passed as text so that the wall-clock value survives any session time zone.
            df = df.withColumn(c, F.lit(v.isoformat(sep=" ")).cast(table.schema[c].dataType))
        else:
            df = df.withColumn(c, _literal_array(v) if isinstance(v, list) else F.lit(v))
    return df


def rfm_features(orders: DataFrame, scope: Scope, per_tenant: bool = False, default=ALL_TIME) -> DataFrame:
    """Recency, frequency, monetary value and AOV per customer.

    The snapshot is the latest order time among the scoped orders, guest orders
    included (per tenant when ``per_tenant``). ``recency`` is the number of whole
    24-hour periods from the customer's last order to the snapshot; ``frequency``
    counts orders, those without a total included; ``monetary`` sums non-NULL totals
    (0 if none); ``aov = monetary / frequency``. Orders without a time are ignored.
    """
    keys = _keys(per_tenant)
    df = scoped_orders(orders, scope, default, require_ts=True)
    per_user = df.groupBy(*keys, "user_id").agg(
        F.max("order_ts").alias("_last"), F.count(F.lit(1)).alias("frequency"), money_sum("total").alias("monetary")
    )
    return _features(per_user, keys)


def rfm_features_from_totals(totals: DataFrame, per_tenant: bool = True) -> DataFrame:
    """:func:`rfm_features` over all time from the daily totals of :mod:`tillroll.operators.daily`.

    Reads no orders, so a nightly run has only the new ones to load beforehand.
    """
    keys = _keys(per_tenant)
    per_user = totals.groupBy(*keys, "user_id").agg(
        F.max("last_order_ts").alias("_last"), F.sum("orders").alias("frequency"), F.sum("revenue").alias("monetary")
    )
    return _features(per_user, keys)


def _features(per_user: DataFrame, keys: list[str]) -> DataFrame:
    """Features from one row per customer; guests are one more row, whose latest order counts for the snapshot."""
    per_user = stage(per_user)
    snapshots = per_user.groupBy(*keys).agg(F.max("_last").alias("_snapshot"))
    customers = _attach(per_user.filter(F.col("user_id").isNotNull()), snapshots, keys, ["_snapshot"])
    return customers.select(
        *keys,
        "user_id",
        F.timestamp_diff("DAY", F.col("_last"), F.col("_snapshot")).cast("bigint").alias("recency"),
        "frequency",
        "monetary",
        (F.col("monetary").cast("double") / F.col("frequency").cast("double")).alias("aov"),
    )


def score_rfm(features: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``r_score, f_score, m_score, rfm_total, segment`` to RFM features.

    Frequency and monetary are scored ascending, recency reversed (recent is good).
    With ``e1, e2`` the exact tertiles of ``rfm_total``, a total up to ``e1`` is Low
    Value, up to ``e2`` Mid Value, above it High Value.
    """
    probs = quintile_probs(5)
    d = quantile_denominator(probs)
    long = features.select(
        *keys,
        F.stack(
            F.lit(3),
            F.lit("r"), F.col("recency").cast("decimal(38,2)"),
            F.lit("f"), F.col("frequency").cast("decimal(38,2)"),
            F.lit("m"), F.col("monetary").cast("decimal(38,2)"),
        ).alias("_feature", "_value"),
    )
    edges = exact_quantiles(long, "_value", probs, [*keys, "_feature"])
    of = {f: F.max(F.when(F.col("_feature") == f, F.col("_edges"))) for f in "rfm"}
    wide = edges.groupBy(*keys).agg(*[c for f, array in of.items() for c in edge_columns(array, f"_{f}", len(probs))])
    edge_names = [c for c in wide.columns if c not in keys]
    df = _attach(features, wide, keys, edge_names)
    scored = (
        df.withColumn("r_score", score_against("recency", "_r", d, len(probs), ascending=False))
        .withColumn("f_score", score_against("frequency", "_f", d, len(probs)))
        .withColumn("m_score", score_against("monetary", "_m", d, len(probs)))
        .drop(*edge_names)
        .withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    )
    td = quantile_denominator(TERTILE_PROBS)
    tertiles = exact_quantiles(scored, "rfm_total", TERTILE_PROBS, keys, few_values=True)
    with_t = _attach(scored, tertiles, keys, ["_edges"])
    scaled = F.col("rfm_total") * F.lit(td)
    segment = (
        F.when(scaled <= F.col("_edges")[0], F.lit(SEGMENTS[2]))
        .when(scaled <= F.col("_edges")[1], F.lit(SEGMENTS[1]))
        .otherwise(F.lit(SEGMENTS[0]))
    )
    return with_t.withColumn("segment", segment).drop("_edges")


def rfm_segments(orders: DataFrame, scope: Scope, per_tenant: bool = False) -> DataFrame:
    """RFM features with quintile scores, their sum and the value segment per customer."""
    keys = _keys(per_tenant)
    features = rfm_features(orders, scope, per_tenant)
    return score_rfm(features, keys).select(
        *keys, "user_id", "recency", "frequency", "monetary", "aov",
        "r_score", "f_score", "m_score", "rfm_total", "segment",
    )


def _segment_labels(keys_source: DataFrame, keys: list[str]) -> DataFrame:
    """All three segment labels with their report position, per group when grouped."""
    labels = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(i).alias("_ord")) for i, s in enumerate(SEGMENTS)])
    base = keys_source.select(*keys).distinct() if keys else keys_source.agg(F.count(F.lit(1)).alias("_n"))
    cols = [*keys, "_n"] if not keys else keys
    return base.select(*cols, F.explode(labels).alias("_l")).select(*cols, "_l.segment", "_l._ord")


def segment_summary(segments: DataFrame, keys: list[str], keys_source: DataFrame | None = None, keep_empty: bool = True) -> DataFrame:
    """Customers and mean customer AOV per segment, every label present.

    An empty segment shows 0 customers and 0 AOV. Without groups and with
    ``keep_empty=False`` the result is empty when there are no customers at all.
    """
    stats = segments.groupBy(*keys, "segment").agg(
        F.count(F.lit(1)).alias("num_customers"), F.avg("aov").alias("avg_aov")
    )
    labels = _segment_labels(keys_source if keys_source is not None else segments, keys)
    out = labels.join(stats, [*keys, "segment"], "left")
    if not keys and not keep_empty:
        out = out.filter(F.col("_n") > 0)
    return out.select(
        *keys,
        "segment",
        F.coalesce("num_customers", F.lit(0)).cast("bigint").alias("num_customers"),
        F.coalesce("avg_aov", F.lit(0.0)).alias("avg_aov"),
        "_ord",
    ).orderBy(*keys, "_ord").drop("_ord")


def segment_counts(orders: DataFrame, scope: Scope) -> DataFrame:
    """Customers per value segment; no rows when there are no customers."""
    return segment_summary(rfm_segments(orders, scope), [], keep_empty=False).select("segment", "num_customers")


def segment_aov(orders: DataFrame, scope: Scope) -> DataFrame:
    """Mean of the customers' own AOV per segment (not segment revenue / orders)."""
    return segment_summary(rfm_segments(orders, scope), [], keep_empty=False).select("segment", "avg_aov")


def segment_overview(orders: DataFrame, scope: Scope) -> DataFrame:
    """Customer count and mean customer AOV per segment; always three rows."""
    return segment_summary(rfm_segments(orders, scope), [])


def segment_overview_by_tenant(orders: DataFrame, scope: Scope) -> DataFrame:
    """:func:`segment_overview` for every tenant, each scored on its own edges.

    Every tenant present in ``orders`` gets three rows, even one without customers.
    """
    segs = rfm_segments(orders, scope, per_tenant=True)
    tenants = scoped_orders(orders, scope).select("tenant_id")
    return segment_summary(segs, ["tenant_id"], keys_source=tenants)


def cell_summary(segments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Customers and mean AOV per three-digit RFM code of scored customers."""
    keys = list(keys or [])
    code = F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")])
    return (
        segments.groupBy(*keys, code.alias("rfm_code"))
        .agg(F.count(F.lit(1)).alias("num_customers"), F.avg("aov").alias("avg_aov"))
        .orderBy(*keys, F.desc("avg_aov"), "rfm_code")
    )


def rfm_cell_summary(orders: DataFrame, scope: Scope) -> DataFrame:
    """Customers and mean AOV per three-digit RFM code (R, F, M scores)."""
    return cell_summary(rfm_segments(orders, scope))


def top_rfm_cells(orders: DataFrame, scope: Scope, n: int = 5) -> DataFrame:
    """The ``n`` most populated RFM codes, ties by code."""
    cells = rfm_cell_summary(orders, scope)
    return cells.orderBy(F.desc("num_customers"), "rfm_code").limit(n).select("rfm_code", "num_customers")


def order_total_quintiles(orders: DataFrame, scope: Scope) -> DataFrame:
    """Quintile score 1..5 of every order's total; NULL totals score NULL."""
    from tillroll.operators.ordered import quantile_score

    df = scoped_orders(orders, scope).select("order_id", "total")
    return quantile_score(df, "total", 5)


def rfm_segments_approx(orders: DataFrame, scope: Scope, accuracy: int = 10_000) -> DataFrame:
    """RFM scores and segments from approximate quantile edges.

    Each edge is a value of its column whose rank is within ``1 / accuracy`` of the
    exact position (Greenwald-Khanna summaries merged across partitions), so memory
    does not grow with the number of distinct values. Customers far from every edge
    get exactly the scores of :func:`rfm_segments`.
    """
    features = stage(rfm_features(orders, scope))
    probs = [i / 5 for i in range(6)]
    found = features.agg(
        *[F.percentile_approx(c, probs, accuracy).alias(f"_{c[0]}") for c in ("recency", "frequency", "monetary")]
    )
    edges = found.select(*[c for f in "rfm" for c in edge_columns(F.col(f"_{f}"), f"_{f}", 6)])
    df = _attach(features, edges, [], edges.columns)
    scored = (
        df.withColumn("r_score", score_against("recency", "_r", 1, 6, ascending=False))
        .withColumn("f_score", score_against("frequency", "_f", 1, 6))
        .withColumn("m_score", score_against("monetary", "_m", 1, 6))
        .withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
        .drop(*edges.columns)
    )
    scored = stage(scored)
    t = scored.agg(F.percentile_approx("rfm_total", [1 / 3, 2 / 3], accuracy).alias("_t"))
    with_t = _attach(scored, t, [], ["_t"])
    segment = (
        F.when(F.col("rfm_total") <= F.col("_t")[0], F.lit(SEGMENTS[2]))
        .when(F.col("rfm_total") <= F.col("_t")[1], F.lit(SEGMENTS[1]))
        .otherwise(F.lit(SEGMENTS[0]))
    )
    return with_t.select("user_id", "r_score", "f_score", "m_score", "rfm_total", segment.alias("segment"))


SPEND_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def customer_spend_quantiles_approx(orders: DataFrame, scope: Scope, probs=SPEND_PROBS, accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles of all-time customer spend per tenant.

    The spend at ``p`` is a customer's value whose ascending rank is within
    ``n / accuracy`` of ``ceil(p * n)``.
    """
    df = scoped_orders(orders, scope, require_ts=True).filter(F.col("user_id").isNotNull())
    spend = df.groupBy("tenant_id", "user_id").agg(money_sum("total").alias("monetary"))
    q = spend.groupBy("tenant_id").agg(F.percentile_approx("monetary", list(probs), accuracy).alias("_q"))
    pairs = F.arrays_zip(_literal_array(list(probs)).alias("p"), F.col("_q").alias("spend"))
    return q.select("tenant_id", F.explode(pairs).alias("_z")).select(
        "tenant_id", F.col("_z.p").cast("double").alias("p"), F.col("_z.spend").cast("decimal(28,2)").alias("spend")
    )


def segment_channel_revenue(orders: DataFrame, scope: Scope) -> DataFrame:
    """Orders and revenue per value segment and sales channel (customer orders only)."""
    segs = rfm_segments(orders, scope).select("user_id", "segment")
    o = scoped_orders(orders, scope, require_ts=True).filter(
        F.col("user_id").isNotNull() & F.col("channel").isNotNull()
    )
    return (
        o.select("user_id", "channel", "total")
        .join(segs, "user_id")
        .groupBy("segment", "channel")
        .agg(F.count("total").alias("orders"), money_sum("total").alias("revenue"))
    )


def segment_top_products(orders: DataFrame, lines: DataFrame, scope: Scope, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue SKUs inside each value segment, ties by SKU."""
    segs = rfm_segments(orders, scope).select("user_id", "segment")
    o = scoped_orders(orders, scope, require_ts=True).filter(F.col("user_id").isNotNull())
    o = o.select("order_id", F.col("tenant_id").alias("_ot"), "user_id").join(segs, "user_id")
    li = lines.filter(real_sku("sku"))
    if scope.tenant_id is not None:
        li = li.filter(F.col("tenant_id") == F.lit(scope.tenant_id))
    joined = li.join(o, "order_id").filter(F.col("tenant_id") == F.col("_ot"))
    per_sku = joined.groupBy("segment", "sku").agg(money_sum("total").alias("revenue"))
    w = Window.partitionBy("segment").orderBy(F.desc("revenue"), "sku")
    return per_sku.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).select("segment", "sku", "revenue")
