"""Streaming reports: files arriving in several batches, a restart from saved progress,
late earlier orders and re-sent lines must all give the batch answer.

The feeds are written from rows made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.shop import LINE_ROWS, lines_df, orders_df
from tillroll.plans import streaming_jobs
from tillroll.streaming.sink import batch_writer, newest_rows

ORDER_TYPES = pa.schema(
    [("order_id", pa.int64()), ("tenant_id", pa.int32()), ("user_id", pa.int64()), ("order_ts", pa.timestamp("us")),
     ("total", pa.decimal128(18, 2)), ("channel", pa.int32()), ("items_count", pa.int32())]
)
LINE_TYPES = pa.schema(
    [("order_item_id", pa.int64()), ("order_id", pa.int64()), ("tenant_id", pa.int32()), ("sku", pa.string()),
     ("product_name", pa.string()), ("category", pa.string()), ("quantity", pa.int64()), ("total", pa.decimal128(18, 2))]
)


def _write(folder, name, df, types):
    rows = [tuple(r) for r in df.collect()]
    cols = list(zip(*rows)) if rows else [[] for _ in types]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, types)], schema=types)
    pq.write_table(table, os.path.join(folder, name))


def _folders():
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    src = os.path.join(root, "feed")
    os.makedirs(src)
    return src, os.path.join(root, "table"), os.path.join(root, "state")


def _sorted(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_new_customer_moves_when_earlier_order_arrives(spark):
    src, table, state = _folders()
    schema = orders_df(spark, []).schema
    later = spark.createDataFrame([(1, 1, 7, dt.datetime(2025, 3, 5), Decimal("1.00"), 1, 1),
                                   (2, 1, 8, dt.datetime(2025, 3, 6), Decimal("1.00"), 1, 1)], schema)
    earlier = spark.createDataFrame([(3, 1, 7, dt.datetime(2025, 1, 2), Decimal("1.00"), 1, 1)], schema)
    _write(src, "store_orders-1.parquet", later, ORDER_TYPES)
    first = streaming_jobs.streaming_new_customers(spark, src, table=table, state=state)
    assert _sorted(first, "tenant_id", "month", "new_customers") == [(1, "2025-03", 2)]
    _write(src, "store_orders-2.parquet", earlier, ORDER_TYPES)
    final = streaming_jobs.streaming_new_customers(spark, src, table=table, state=state)
    assert _sorted(final, "tenant_id", "month", "new_customers") == [(1, "2025-01", 1), (1, "2025-03", 1)]


def test_resent_lines_count_once_across_batches(spark):
    src, table, state = _folders()
    li = lines_df(spark, LINE_ROWS)
    _write(src, "store_order_lines-1.parquet", li.filter("order_item_id <= 8"), LINE_TYPES)
    streaming_jobs.streaming_sku_revenue(spark, src, table=table, state=state)
    # The second file repeats lines 5..8 (re-sent copies) and adds the rest.
    _write(src, "store_order_lines-2.parquet", li.filter("order_item_id >= 5"), LINE_TYPES)
    final = streaming_jobs.streaming_sku_revenue(spark, src, table=table, state=state)
    got = {(r.tenant_id, r.sku): (r.lines, r.units, float(r.revenue)) for r in final.collect()}
    assert got[(1, "A")] == (6, 8, 960.0)
    assert got[(1, "B")] == (4, 4, 210.0)
    assert (1, None) not in got and got[(1, "NOSKU")] == (1, 1, 40.0)


def test_result_table_keeps_the_newest_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-table-"), "table")
    rows = lambda: dict(map(tuple, newest_rows(spark, path, ["k"], "k int, v int").collect()))
    assert rows() == {}
    write = batch_writer(path)
    for batch in range(12):
        write(spark.createDataFrame([(batch % 3, batch), (10 + batch, batch)], "k int, v int"), batch)
    want = {0: 9, 1: 10, 2: 11, **{10 + i: i for i in range(12)}}
    assert rows() == want
    write(spark.createDataFrame([(2, 11), (21, 11)], "k int, v int"), 11)  # the last batch again
    write(spark.createDataFrame([], "k int, v int"), 12)
    assert rows() == want
