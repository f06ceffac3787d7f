"""Order-dependent operators that must scale: running totals and exact quantiles.

A window ordered over a whole table runs in a single task. Here a running total is
split by range instead: the rows are range-partitioned by their sort order, each range is
totalled, the (few) range totals are summed up, and the running window then runs inside
each range in parallel. Spark samples the rows to choose the ranges; that only decides how
evenly the work is spread, and the totals themselves are exact.

Exact quantiles (linear interpolation between order statistics, Hyndman and Fan's
definition 7) need no order of all values. These are counted by distinct value, so a value
repeated any number of times is one row, and then by bucket of similar size. The running
count over the few buckets tells which of them hold the order statistics around each
requested position, and only their values are looked at one by one. The interpolation is
done in exact decimal arithmetic. Probabilities are fractions with a common denominator ``d``; an edge
is carried as ``d * edge`` so that no rounding ever happens, and a value ``x`` lies
above the edge exactly when ``d * x > d * edge``.
"""

from __future__ import annotations

import functools
from fractions import Fraction
from math import lcm
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.staging import join_small, stage

#: Buckets between a value and its double. A bucket near 100,000.00 holds at most 2,500 amounts.
BUCKETS = 4096


def running_sum(df: DataFrame, values: dict[str, str], order: Sequence[Column], partition_by: Sequence[str] = ()) -> DataFrame:
    """Add running sums in ``order`` (row by row) and their group totals.

    ``values`` maps each new column to the column it sums; the group's total goes to
    ``<new column>_total``. ``partition_by`` restarts the sums for every group.

    The rows are sorted into ranges of the whole ``order``, so rows that are equal in its
    leading key can lie in several ranges and no task holds more than one range. The
    ranges are stored with the rows: each is then totalled, the totals (one row per range)
    are summed up to offsets, and a window runs inside every range.
    """
    keys = list(partition_by)
    ranged = stage(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy(*keys, "_range").agg(*[F.sum(v).alias(out) for out, v in values.items()])
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_range",
        *[F.sum(out).over(before).alias(f"_before_{out}") for out in values],
        *[F.sum(out).over(group).alias(f"{out}_total") for out in values],
    )
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select("*", *[F.sum(v).over(within).alias(f"_within_{out}") for out, v in values.items()])
    joined = join_small(summed, offsets, [*keys, "_range"])
    for out in values:
        start = F.coalesce(F.col(f"_before_{out}"), F.lit(0))
        joined = joined.withColumn(out, F.col(f"_within_{out}") + start).drop(f"_within_{out}", f"_before_{out}")
    return joined.drop("_range")


def _as_fractions(probs: Sequence) -> list[Fraction]:
    fr = [Fraction(p).limit_denominator(10**6) if isinstance(p, float) else Fraction(p) for p in probs]
    for p in fr:
        if not 0 <= p <= 1:
            raise ValueError(f"probability {p} outside [0, 1]")
    return fr


def quantile_denominator(probs: Sequence) -> int:
    """Common denominator ``d`` of the probabilities; edges are reported as ``d * edge``."""
    d = 1
    for p in _as_fractions(probs):
        d = lcm(d, p.denominator)
    return d


def _bucket(value: str) -> Column:
    """A whole number that never falls as the value rises, with 4096 steps for each doubling."""
    size = F.abs(F.col(value).cast("double")) + 1
    doublings = F.floor(F.log2(size))
    return F.signum(F.col(value).cast("double")).cast("long") * (
        doublings * BUCKETS + F.floor(size / F.pow(F.lit(2.0), doublings) * BUCKETS)
    )


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence, partition_by: Sequence[str] = (), few_values: bool = False
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group.

    Returns one row per group with ``_edges``: for each probability, in the given
    order, ``d * quantile`` where ``d = quantile_denominator(probs)``. NULL values are
    ignored; a group with no values has no row. The quantile at ``p`` is the value at
    position ``p * (n - 1)`` of the ascending list, interpolated between neighbours.
    With ``few_values``, for columns such as scores that can take only so many values, these are
    ordered as they are, without buckets.
    """
    keys = list(partition_by)
    fr = _as_fractions(probs)
    d = quantile_denominator(fr)
    nums = [int(p * d) for p in fr]
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_bucket", F.lit(0) if few_values else _bucket(value))
    # Probability a/d asks for position (n - 1) * a / d = low + rest / d: the value at rank
    # ``low`` and, if there is a rest, a share of the way to the next one.
    low = [F.expr(f"(_n - 1) * {a} div {d}") for a in nums]
    rest = [F.expr(f"(_n - 1) * {a} % {d}") for a in nums]
    high = [at + F.signum(r).cast("bigint") for at, r in zip(low, rest)]
    group = Window.partitionBy(*keys)
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if few_values:
        searched = counts.withColumn("_before", F.lit(0)).withColumn("_n", F.sum("_c").over(group))
    else:
        so_far = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        holds = functools.reduce(Column.__or__, [(F.col("_before") <= rank) & (rank < F.col("_cum")) for rank in (*low, *high)])
        buckets = (
            counts.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_size"))
            .select(*keys, "_bucket", "_size", F.sum("_size").over(so_far).alias("_cum"), F.sum("_size").over(group).alias("_n"))
            .withColumn("_before", F.col("_cum") - F.col("_size")).filter(holds).select(*keys, "_bucket", "_before", "_n")
        )
        searched = counts.join(buckets, [*keys, "_bucket"])
    ranked = searched.withColumn("_cum", F.col("_before") + F.sum("_c").over(within))
    # The value at a rank is the first one whose running count exceeds it.
    at = lambda rank: F.min(F.when(F.col("_cum") > rank, F.col(value)))
    found = ranked.groupBy(*keys).agg(
        F.first("_n").alias("_n"), *[at(r).alias(f"_low{i}") for i, r in enumerate(low)], *[at(r).alias(f"_high{i}") for i, r in enumerate(high)]
    )
    edges = [F.col(f"_low{i}") * F.lit(d) + r * (F.col(f"_high{i}") - F.col(f"_low{i}")) for i, r in enumerate(rest)]
    return found.select(*keys, F.array(*edges).alias("_edges"))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def edge_columns(array: Column, prefix: str, size: int) -> list[Column]:
    """The edges of an array as columns ``<prefix>0``, ``<prefix>1`` ..., as :func:`score_against` takes them."""
    return [F.get(array, F.lit(i)).alias(f"{prefix}{i}") for i in range(size)]


def score_against(x: str, edges: str, d: int, size: int, ascending: bool = True) -> Column:
    """Quantile bin of column ``x`` given the scaled edges in the columns ``<edges>0`` to ``<edges><size - 1>``.

    ``greatest(1, #distinct edges < x)``; reversed, the score is ``k + 1 - score`` with
    ``k = greatest(1, #distinct edges - 1)``. A NULL ``x`` scores NULL. Edges are
    ascending, so an edge is distinct when it differs from its predecessor. One plain SQL
    expression over plain columns, which whole-stage codegen compiles.
    """
    xs, e = _q(x), [_q(f"{edges}{i}") for i in range(size)]
    new = ["true"] + [f"({e[i]} <> {e[i - 1]})" for i in range(1, size)]
    score = f"greatest(1, {' + '.join(f'int({e[i]} < {xs} * {int(d)} AND {new[i]})' for i in range(size))})"
    if not ascending:
        score = f"(greatest(1, {' + '.join(f'int({n})' for n in new)} - 1) + 1 - {score})"
    return F.expr(f"CASE WHEN {xs} IS NOT NULL AND {e[0]} IS NOT NULL THEN {score} END")


def quintile_probs(q: int = 5) -> list[Fraction]:
    return [Fraction(i, q) for i in range(q + 1)]


def quantile_score(
    df: DataFrame,
    col: str,
    q: int = 5,
    ascending: bool = True,
    partition_by: Sequence[str] = (),
    out: str = "score",
) -> DataFrame:
    """Bin ``col`` into ``q`` value-quantile bins numbered 1..k, equal values sharing a bin.

    Edges are the exact quantiles at ``0, 1/q, ..., 1`` with duplicates dropped; bins
    are closed on the right with the minimum in bin 1, so the score is the number of
    distinct edges strictly below the value (at least 1). Bins can be empty and ``k``
    can be below ``q`` when edges coincide. With ``partition_by`` every group is binned
    on its own edges.
    """
    probs = quintile_probs(q)
    d = quantile_denominator(probs)
    edges = exact_quantiles(df, col, probs, partition_by)
    keys = list(partition_by)
    edges = edges.select(*keys, *edge_columns(F.col("_edges"), "_edge", len(probs)))
    if keys:
        with_edges = join_small(df, edges, keys, "left")
    else:
        row = edges.first()
        with_edges = df.withColumns({c: F.lit(row[c] if row else None).cast(edges.schema[c].dataType) for c in edges.columns})
    score = score_against(col, "_edge", d, len(probs), ascending)
    return with_edges.withColumn(out, score).drop(*[f"_edge{i}" for i in range(len(probs))])
