"""Tenant, period and placeholder rules.

A :class:`Scope` names the tenant and the period a report covers. Each report has its
own default period (all time, the trailing twelve months, 365 days or three months,
always ending on ``as_of`` and including both ends); giving ``start`` or ``end``
replaces the default, and a missing side is then open.

Period filters are written as a half-open range on ``order_ts`` so that Catalyst pushes
them into the Parquet scan as plain timestamp comparisons.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expr import real_sku

#: Column that stored tables are split by: the month of the order, as ``yyyy-MM``.
MONTH = "order_month"

ALL_TIME = ("all", 0)
TWELVE_MONTHS = ("months", 12)
THREE_MONTHS = ("months", 3)
DAYS_365 = ("days", 365)


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def minus_months(day: dt.date, months: int) -> dt.date:
    """Calendar month offset, clipping the day to the target month's length."""
    idx = day.year * 12 + (day.month - 1) - months
    year, month = divmod(idx, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


@dataclass(frozen=True)
class Scope:
    """Which tenant and period a report covers.

    ``tenant_id=None`` means every tenant. ``as_of`` is the last day of a trailing
    default period and defaults to today.
    """

    tenant_id: int | None = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None
    as_of: dt.date | str | None = None

    def with_tenant(self, tenant_id: int | None) -> "Scope":
        return replace(self, tenant_id=tenant_id)

    def period(self, default=ALL_TIME) -> tuple[dt.date | None, dt.date | None]:
        """Inclusive ``(first_day, last_day)``; ``None`` on an open side."""
        start, end = _as_date(self.start), _as_date(self.end)
        if start is not None or end is not None:
            return start, end
        kind, amount = default
        if kind == "all":
            return None, None
        as_of = _as_date(self.as_of) or dt.date.today()
        if kind == "months":
            return minus_months(as_of, amount), as_of
        return as_of - dt.timedelta(days=amount), as_of


def _ts(day: dt.date) -> Column:
    # A text literal keeps the bound a wall-clock time whatever the session time zone is.
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_period(ts: Column | str, period: tuple[dt.date | None, dt.date | None]) -> Column:
    """``ts`` falls on a day of the inclusive period; always true for an open period.

    Rows with a NULL time fail any bounded period.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    start, end = period
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= _ts(start))
    if end is not None:
        cond = cond & (c < _ts(end + dt.timedelta(days=1)))
    return cond


def _in_months(df: DataFrame, period: tuple[dt.date | None, dt.date | None]) -> DataFrame:
    """``df`` without months outside the period, if it is split by month: those aren't read."""
    if MONTH not in df.columns:
        return df
    for day, keep in zip(period, (F.col(MONTH).__ge__, F.col(MONTH).__le__)):
        if day is not None:
            df = df.filter(keep(F.lit(f"{day:%Y-%m}")))
    return df


def scoped_orders(orders: DataFrame, scope: Scope, default=ALL_TIME, require_ts: bool = False) -> DataFrame:
    """Orders of the scope's tenant inside its period.

    ``require_ts`` also drops orders without a time when the period is open, as the
    monthly and customer reports do.
    """
    df = orders
    if scope.tenant_id is not None:
        df = df.filter(F.col("tenant_id") == F.lit(scope.tenant_id))
    period = scope.period(default)
    if period != (None, None):
        df = _in_months(df, period).filter(in_period("order_ts", period))
    elif require_ts:
        df = df.filter(F.col("order_ts").isNotNull())
    return df


def scoped_lines(
    orders: DataFrame,
    lines: DataFrame,
    scope: Scope,
    default=ALL_TIME,
    drop_placeholders: bool = True,
    order_cols: tuple[str, ...] = (),
    require_ts: bool = False,
) -> DataFrame:
    """Order lines joined to their order, both in the scope's tenant and period.

    Lines whose order row is missing drop out (inner join), as do lines whose tenant
    differs from their order's. ``order_cols`` are order columns to carry along
    (``order_ts``, ``user_id``, ...). Every line row counts, re-sent copies included.
    """
    o = scoped_orders(orders, scope, default, require_ts=require_ts)
    keep = ["order_id", "tenant_id"] + [c for c in order_cols if c not in ("order_id", "tenant_id")]
    li = lines
    if scope.tenant_id is not None:
        li = li.filter(F.col("tenant_id") == F.lit(scope.tenant_id))
    if drop_placeholders:
        li = li.filter(real_sku("sku"))
    li = _in_months(li, scope.period(default)).drop(MONTH)
    # Joining on both keys keeps exactly the lines whose tenant is their order's tenant.
    return li.join(o.select(*keep), ["order_id", "tenant_id"], "inner")
