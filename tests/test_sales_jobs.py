"""The sales table's side tables and the repurchase model."""

import datetime as dt

import numpy as np

from tests.conftest import sf_dir
from tillroll.plans import jobs
from tillroll.sources.tables import read_lines


def test_every_distinct_line_is_sold_or_rejected(spark, tmp_path):
    folder = sf_dir("0.01")
    kept = jobs.build_sales_table(spark, folder, output=str(tmp_path / "sales"))
    rejected = spark.read.parquet(str(tmp_path / "sales_rejected"))
    lines = read_lines(spark, folder)
    ids = kept.select("order_item_id").union(rejected.select("order_item_id"))
    assert ids.count() == ids.distinct().count() == lines.select("order_item_id").distinct().count()
    counts = spark.read.parquet(str(tmp_path / "sales_counts")).first()
    assert (counts.lines_kept, counts.lines_rejected) == (kept.count(), rejected.count())
    assert sum(counts) == lines.count() and counts.lines_repeated > 0
