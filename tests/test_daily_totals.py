"""The kept table of daily totals: any split into batches, late and repeated deliveries."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, sf_dir
from tillroll.functions.scope import Scope
from tillroll.operators.customers import rfm_features, rfm_features_from_totals
from tillroll.operators.daily import daily_totals, load_batch, read_totals
from tillroll.sources.tables import read_orders


def test_batches_add_up_however_they_are_cut(spark, tmp_path):
    orders = read_orders(spark, sf_dir())
    table = f"{tmp_path}/totals"
    for name, part in (("late", F.col("order_id") % 3 == 0), ("first", F.col("order_id") % 3 == 1), ("rest", F.col("order_id") % 3 == 2)):
        assert load_batch(orders.where(part), table, name)
    assert not load_batch(orders.where("order_id % 3 = 1"), table, "first")  # delivered again
    kept = read_totals(spark, table)
    assert_rows_equal(kept.collect(), daily_totals(orders).collect())
    assert_rows_equal(
        rfm_features_from_totals(kept).collect(), rfm_features(orders, Scope(), per_tenant=True).collect()
    )


def test_batch_names_stay_inside_the_table(spark, tmp_path):
    with pytest.raises(ValueError):
        load_batch(read_orders(spark, sf_dir()), str(tmp_path), "../other")
