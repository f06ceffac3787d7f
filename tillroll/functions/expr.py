"""Column expressions used across the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen and
behave the same whatever the session's ANSI setting is (no expression here can raise on
a zero denominator).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder SKUs (shipping fees, gift wrap, ...) start with "nosku" in any ASCII case.
# The character classes keep the match ASCII-only: lower() would also fold look-alike
# letters such as the Kelvin sign into "k".
PLACEHOLDER_PATTERN = "^[Nn][Oo][Ss][Kk][Uu]"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``'yyyy-MM'`` text."""
    return F.date_format(col_or(ts), "yyyy-MM")


def is_placeholder(sku: Column | str) -> Column:
    """True for a NULL SKU or a fee / gift-wrap placeholder code."""
    s = col_or(sku)
    return s.isNull() | s.rlike(PLACEHOLDER_PATTERN)


def real_sku(sku: Column | str = "sku") -> Column:
    """Negation of :func:`is_placeholder`, never NULL."""
    s = col_or(sku)
    return s.isNotNull() & ~s.rlike(PLACEHOLDER_PATTERN)


def as_double(c: Column | str) -> Column:
    return col_or(c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    d = col_or(den)
    return F.when(d != 0, as_double(num) / as_double(d))


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when the denominator is positive, else 0."""
    d = col_or(den)
    return F.when(d > 0, as_double(num) / as_double(d)).otherwise(F.lit(0.0))


def finite_or_null(x: Column) -> Column:
    """Replace NaN and +-infinity by NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals the way NumPy does: scale, round half to even, unscale."""
    scale = float(10**digits)
    return F.rint(as_double(x) * F.lit(scale)) / F.lit(scale)


def growth_pct(cur: Column | str, prev: Column | str) -> Column:
    """Percent change ``(cur / prev - 1) * 100`` of one value on the previous one.

    0 when there is no previous value (the first row) and when both are 0; NULL when
    only the previous value is 0, since the change is then infinite.
    """
    c, p = as_double(cur), as_double(prev)
    return (
        F.when(p.isNull(), F.lit(0.0))
        .when(p != 0, (c / p - F.lit(1.0)) * F.lit(100.0))
        .when(c == 0, F.lit(0.0))
    )


def money_sum(c: Column | str) -> Column:
    """Sum of a money column that is 0 rather than NULL when every value is NULL."""
    return F.coalesce(F.sum(col_or(c)), F.lit(0).cast("decimal(28,2)"))
