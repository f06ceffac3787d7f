"""Side tables, stored columns, month keys, constant features and feeds stored as folders."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tillroll.plans import jobs, streaming_jobs
from tillroll.sources.tables import read_stored

TABLES = ("store_orders", "store_order_lines", "ad_spend", "marketing_cost")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables, each stored as a folder of part files."""
    root = tmp_path_factory.mktemp("parts")
    for name in TABLES:
        read_stored(spark, sf_dir("0.001"), name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rows(df):
    return sorted(map(str, df.collect()))


def test_streaming_reads_folders_of_part_files(spark, folders):
    assert rows(streaming_jobs.streaming_channel_performance(spark, folders)) == rows(jobs.channel_performance(spark, folders))
    assert rows(streaming_jobs.streaming_monthly_revenue(spark, folders)) == rows(jobs.monthly_revenue_by_tenant(spark, folders))
    for job in (streaming_jobs.streaming_new_customers, streaming_jobs.streaming_sku_revenue):
        assert rows(job(spark, folders)) == rows(job(spark, sf_dir("0.001"))) != []


def test_half_given_stream_folders_are_refused(spark, folders, tmp_path):
    for given in ({"table": str(tmp_path / "t")}, {"state": str(tmp_path / "s")}):
        with pytest.raises(ValueError, match="together"):
            streaming_jobs.streaming_new_customers(spark, folders, **given)


def test_rejected_months_and_dropped_copies_are_written(spark, tmp_path):
    jobs.load_monthly_spend(spark, sf_dir("0.01"), output=str(tmp_path / "spend"))
    assert spark.read.parquet(str(tmp_path / "spend_rejected")).count() == 2
    kept = jobs.dedupe_order_lines(spark, sf_dir("0.01"), output=str(tmp_path / "lines")).count()
    counts = spark.read.parquet(str(tmp_path / "lines_counts")).first()
    assert counts.lines_kept == kept and counts.copies_dropped == counts.lines_read - kept > 0


def test_overview_lists_stored_columns(spark, tmp_path):
    for name in TABLES[:2]:
        read_stored(spark, sf_dir("0.001"), name).select(F.lit(1).alias("extra"), "tenant_id", "order_id").write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    got = jobs.table_overview(spark, str(tmp_path)).where("table_name = 'store_orders'").orderBy("position").collect()
    assert [r.column_name for r in got] == ["extra", "tenant_id", "order_id"]
