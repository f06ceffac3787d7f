"""A small hand-made shop used by the unit tests (tenant 1, reported as of 2025-06-30).

The rows are invented for the tests; each one exercises a rule: a period boundary, a
NULL key, a renamed SKU, a placeholder line, an orphan line, another tenant.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources.tables import LINES_SCHEMA, ORDERS_SCHEMA

AS_OF = dt.date(2025, 6, 30)


def _ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def _money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


ORDER_ROWS = [
    (1, 1, 1, "2024-01-10 09:00:00", 100, 1, 2),
    (2, 1, 2, "2024-06-30 00:00:00", 50, 2, 1),
    (3, 1, 1, "2025-01-15 12:00:00", 200, 1, 3),
    (4, 1, 3, "2025-01-31 23:59:59", 100, 2, 1),
    (5, 1, 2, "2025-02-01 00:00:00", 150, 1, 3),
    (6, 1, 4, "2025-02-20 08:00:00", None, 2, None),
    (7, 1, None, "2025-04-05 10:00:00", 60, None, 2),
    (8, 1, 5, "2025-04-29 23:00:00", 40, 3, 1),
    (9, 1, 1, "2025-04-30 01:00:00", 200, 1, 3),
    (10, 2, 9, "2025-04-30 12:00:00", 999, 1, 1),
]

LINE_ROWS = [
    (1, 1, "A", "Anvil", "tools", 1, 60),
    (1, 1, "B", "Bolt", "parts", 1, 40),
    (2, 1, "A", "Anvil", "tools", 1, 50),
    (3, 1, "A", "Anvil", "tools", 1, 100),
    (3, 1, "B", "Bolt", "parts", 1, 60),
    (3, 1, "B", "Bolt", "parts", 1, 40),
    (4, 1, "C", "Clamp", "tools", 1, 100),
    (5, 1, "A", "Anvil XL", "tools", 2, 120),
    (5, 1, "nosku-1", "Gift wrap", None, 1, 30),
    (7, 1, "D", "Drill bit", None, 1, 50),
    (7, 1, None, "Unknown", "parts", 1, 10),
    (8, 1, "NOSKU", "Fee", "fees", 1, 40),
    (9, 1, "A", "Anvil", "tools", 2, 130),
    (9, 1, "B", "Bolt", "parts", 1, 70),
    (10, 2, "A", "Anvil", "tools", 1, 999),
    (99, 1, "A", "Anvil", "tools", 1, 500),
]


def orders_df(spark, rows=ORDER_ROWS):
    data = [(o, t, u, _ts(ts), _money(tot), ch, n) for o, t, u, ts, tot, ch, n in rows]
    return spark.createDataFrame(data, ORDERS_SCHEMA)


def lines_df(spark, rows=LINE_ROWS):
    data = [(i + 1, o, t, s, n, c, q, _money(tot)) for i, (o, t, s, n, c, q, tot) in enumerate(rows)]
    return spark.createDataFrame(data, LINES_SCHEMA)
