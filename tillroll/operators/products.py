"""Product performance: top sellers, revenue concentration, year-on-year change and
basket size trends.

Line-level reports join lines to their orders (orphan lines drop out), keep only lines
whose tenant matches their order's, and drop placeholder SKUs. Every line row counts,
so a re-sent copy counts twice; :func:`tillroll.operators.profiling.dedupe_lines`
removes copies when that is wanted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import growth_pct, month_key, money_sum, ratio, real_sku, round_half_even
from tillroll.functions.scope import ALL_TIME, THREE_MONTHS, TWELVE_MONTHS, Scope, scoped_lines, scoped_orders
from tillroll.functions.staging import join_small, stage
from tillroll.operators.ordered import running_sum


def sku_revenue(orders: DataFrame, lines: DataFrame, scope: Scope, default=TWELVE_MONTHS, per_tenant: bool = False) -> DataFrame:
    """Revenue per SKU (per tenant and SKU with ``per_tenant``) over the scoped lines."""
    keys = ["tenant_id"] if per_tenant else []
    li = scoped_lines(orders, lines, scope, default)
    return li.groupBy(*keys, "sku").agg(money_sum("total").alias("revenue"))


def top_revenue_products(orders: DataFrame, lines: DataFrame, scope: Scope, n: int = 5, default=TWELVE_MONTHS) -> DataFrame:
    """The ``n`` SKUs with the highest line revenue, ties by SKU."""
    return sku_revenue(orders, lines, scope, default).orderBy(F.desc("revenue"), "sku").limit(n)


def top_products_by_tenant(orders: DataFrame, lines: DataFrame, scope: Scope, n: int = 5, default=TWELVE_MONTHS) -> DataFrame:
    """The ``n`` top SKUs of every tenant with their rank.

    The per-tenant limit is a ranking filter, which Spark applies as a partial
    per-partition top-k before the shuffle by tenant.
    """
    per = sku_revenue(orders, lines, scope, default, per_tenant=True)
    w = Window.partitionBy("tenant_id").orderBy(F.desc("revenue"), "sku")
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("tenant_id", "rank", "sku", "revenue")
    )


def _entity_revenue(orders, lines, scope, by, default, keys=()):
    li = scoped_lines(orders, lines, scope, default)
    if by == "category":
        li = li.filter(F.col("category").isNotNull())
    elif by != "sku":
        raise ValueError("by must be 'sku' or 'category'")
    return li.groupBy(*keys, F.col(by).alias("entity")).agg(money_sum("total").alias("revenue"))


def revenue_curve(entity_revenue: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rank entities by revenue (descending, ties by entity) with running revenue.

    Adds ``rank`` (1, 2, ... without gaps), ``cumulative_revenue`` and the totals
    ``rank_total`` and ``cumulative_revenue_total``, per group of ``keys``. The running sums
    are computed range by range (see :mod:`tillroll.operators.ordered`), never in one
    window over the whole catalogue.
    """
    order = [F.col("revenue").desc(), F.col("entity").asc()]
    df = entity_revenue.withColumn("_one", F.lit(1).cast("bigint"))
    return running_sum(df, {"cumulative_revenue": "revenue", "rank": "_one"}, order, keys or []).drop("_one")


def _in_head(share: float) -> Column:
    """Whether the running revenue is still within ``share`` of the total."""
    return F.col("cumulative_revenue") <= F.col("cumulative_revenue_total") * F.lit(Decimal(str(share)))


def pareto(
    orders: DataFrame, lines: DataFrame, scope: Scope, by: str = "sku", share: float = 0.8, default=TWELVE_MONTHS, per_tenant: bool = False
) -> DataFrame:
    """Entities whose running revenue, from the top seller down, stays within ``share``.

    The entity that crosses the share is left out (so one dominant SKU yields no rows);
    landing exactly on the share is kept. NULL categories are dropped first. With
    ``per_tenant`` every tenant is measured against its own total.
    """
    keys = ["tenant_id"] if per_tenant else []
    curve = revenue_curve(_entity_revenue(orders, lines, scope, by, default, keys), keys)
    return curve.filter(_in_head(share)).select(*keys, "entity", "revenue")


def pareto_summary(
    orders: DataFrame, lines: DataFrame, scope: Scope, share: float = 0.8, default=TWELVE_MONTHS, per_tenant: bool = False
) -> DataFrame:
    """How many SKUs and categories make up the head of revenue, out of how many.

    Lines are summed by SKU and category once; both counts start from those sums.
    """
    keys = ["tenant_id"] if per_tenant else []
    li = scoped_lines(orders, lines, scope, default)
    sums = stage(li.groupBy(*keys, "sku", "category").agg(money_sum("total").alias("revenue")))
    parts = []
    for by in ("sku", "category"):
        entities = sums.filter(F.col(by).isNotNull()).groupBy(*keys, F.col(by).alias("entity")).agg(F.sum("revenue").alias("revenue"))
        counts = revenue_curve(entities, keys).groupBy(*keys).agg(
            F.count_if(_in_head(share)).alias("head_count"), F.count(F.lit(1)).alias("total_count")
        )
        parts.append(counts.select(*keys, F.lit(by).alias("by"), "head_count", "total_count"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn(
        "head_pct",
        F.when(F.col("total_count") > 0, F.lit(100.0) * F.col("head_count") / F.col("total_count")),
    )


def sku_cumulative_revenue_share(
    orders: DataFrame, lines: DataFrame, scope: Scope, default=TWELVE_MONTHS
) -> DataFrame:
    """The full revenue concentration curve: every SKU with rank, running revenue and share."""
    curve = revenue_curve(_entity_revenue(orders, lines, scope, "sku", default))
    return curve.select(
        F.col("entity").alias("sku"),
        F.col("rank").cast("bigint").alias("rank"),
        "revenue",
        F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
        ratio("cumulative_revenue", "cumulative_revenue_total").alias("cumulative_share"),
    )


def _top(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``, per group of ``keys``.

    Spark cuts both forms to ``n`` rows in every task before it shuffles.
    """
    if not keys:
        return df.orderBy(*order).limit(n)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", place).filter(F.col("_place") <= n).drop("_place")


def yoy_revenue_change(
    orders: DataFrame, lines: DataFrame, scope: Scope, n: int = 5, default=ALL_TIME, per_tenant: bool = False
) -> DataFrame:
    """Percent change on the prior year for the top ``n`` SKUs of the latest year.

    The latest year is that of the newest dated line (of each tenant with ``per_tenant``),
    even if the year is partial; it is compared with the whole previous year.
    ``change_pct`` is NULL unless the prior year's revenue is positive. Lines are summed by
    SKU and year once, and the latest year is taken from those sums.
    """
    keys = ["tenant_id"] if per_tenant else []
    li = scoped_lines(orders, lines, scope, default, order_cols=("order_ts",), require_ts=True)
    sums = stage(li.groupBy(*keys, "sku", F.year("order_ts").alias("_year")).agg(money_sum("total").alias("revenue")))
    latest = sums.groupBy(*keys).agg(F.max("_year").alias("_latest"))
    if keys:
        dated = join_small(sums, latest, keys)
    else:
        dated = sums.withColumn("_latest", F.lit(latest.first()["_latest"]).cast("int"))
    of_year = lambda back: F.sum(F.when(F.col("_year") == F.col("_latest") - back, F.col("revenue"))).cast("decimal(28,2)")
    per = (
        dated.filter(F.col("_year") >= F.col("_latest") - 1)
        .groupBy(*keys, "sku")
        .agg(of_year(0).alias("revenue_this"), F.coalesce(of_year(1), F.lit(0).cast("decimal(28,2)")).alias("revenue_last"))
        .filter(F.col("revenue_this").isNotNull())
    )
    this, last = F.col("revenue_this").cast("double"), F.col("revenue_last").cast("double")
    change = F.when(F.col("revenue_last") > 0, (this - last) / last * F.lit(100.0))
    top = _top(per, keys, [F.desc("revenue_this"), F.asc("sku")], n)
    return top.select(*keys, "sku", "revenue_this", "revenue_last", change.alias("change_pct"))


def _monthly_items(orders, scope, default, keys):
    df = scoped_orders(orders, scope, default, require_ts=True)
    return df.groupBy(*keys, month_key("order_ts").alias("month")).agg(F.avg("items_count").cast("double").alias("avg_items"))


def basket_size_change(orders: DataFrame, scope: Scope, default=ALL_TIME, per_tenant: bool = False) -> DataFrame:
    """Month-on-month percent change in the mean recorded items per order.

    NULL monthly means are carried forward from the latest earlier month before the
    change is taken; the first month's change is 0. Lines are not counted: this is the
    order's own ``items_count``.
    """
    keys = ["tenant_id"] if per_tenant else []
    m = _monthly_items(orders, scope, default, keys)
    w = Window.partitionBy(*keys).orderBy("month")
    filled = F.last("avg_items", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    m = m.withColumn("_a", filled).withColumn("_p", F.lag("_a").over(w)).withColumn("_i", F.row_number().over(w))
    change = F.when(F.col("_i") == 1, F.lit(0.0)).when(F.col("_p").isNotNull(), growth_pct("_a", "_p"))
    return m.select(*keys, "month", "avg_items", change.alias("change_pct"))


def basket_size_delta(orders: DataFrame, scope: Scope, default=THREE_MONTHS, per_tenant: bool = False) -> DataFrame:
    """Month-on-month absolute change in mean items per order, both rounded to cents first."""
    keys = ["tenant_id"] if per_tenant else []
    m = _monthly_items(orders, scope, default, keys).withColumn("avg_items", round_half_even("avg_items", 2))
    w = Window.partitionBy(*keys).orderBy("month")
    change = F.when(F.row_number().over(w) == 1, F.lit(0.0)).otherwise(F.col("avg_items") - F.lag("avg_items").over(w))
    return m.select(*keys, "month", "avg_items", change.alias("change"))


def product_overview(
    orders: DataFrame,
    lines: DataFrame,
    scope: Scope,
    by: str = "product",
    metric: str = "revenue",
    direction: str = "top",
    n: int = 10,
    default=TWELVE_MONTHS,
    per_tenant: bool = False,
) -> DataFrame:
    """Top or bottom ``n`` products or categories by revenue or units.

    A product is the pair (SKU, name) as stored, so a renamed SKU is two products and
    a line without a name is dropped; categories drop NULL categories instead. Ties are
    broken by the label ascending.
    """
    li = scoped_lines(orders, lines, scope, default)
    if by == "product":
        li = li.filter(F.col("product_name").isNotNull())
        entity = ["sku", "product_name"]
    elif by == "category":
        li = li.filter(F.col("category").isNotNull())
        entity = ["category"]
    else:
        raise ValueError("by must be 'product' or 'category'")
    keys = ["tenant_id"] if per_tenant else []
    agg = li.groupBy(*keys, *entity).agg(
        money_sum("total").alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )
    if by == "product":
        agg = agg.withColumn("label", F.concat(F.col("sku"), F.lit(" ("), F.col("product_name"), F.lit(")")))
        tie = "label"
        cols = ["label", "sku", "product_name", "revenue", "units"]
    else:
        tie = "category"
        cols = ["category", "units", "revenue"]
    m = F.col(metric)
    order = [m.desc() if direction == "top" else m.asc(), F.col(tie).asc()]
    return _top(agg, keys, order, n).select(*keys, *cols)


def sku_names(lines: DataFrame, scope: Scope) -> DataFrame:
    """One display name per real SKU (its smallest name by code point) and its name count."""
    li = lines.filter(real_sku("sku"))
    if scope.tenant_id is not None:
        li = li.filter(F.col("tenant_id") == F.lit(scope.tenant_id))
    return li.groupBy("sku").agg(
        F.min("product_name").alias("product_name"),
        F.countDistinct("product_name").alias("name_count"),
    )
