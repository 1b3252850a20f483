"""Test physical plan properties that affect scalability on a large cluster."""

import re

import pytest

from tests.support import make_feed_row, final_plan, frame, product_row
from tillhouse import session
from tillhouse.operators.lookup import prepare_lookup
from tillhouse.registry import get_package_queries
from tillhouse.reports import standard
from tillhouse.reports.catalog import REPORTS
from tillhouse.schemas import FEED_SCHEMA, PRODUCT_SCHEMA
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import ParquetTable


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_forced_broadcast_and_single_partition(
    scattered, small_dir, name
):
    plan = final_plan(get_package_queries("reports")[name](scattered, small_dir))
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|time_id|received_at", plan
    )


def test_report_aggregates_quantity_before_product_join(scattered, small_dir):
    plan = final_plan(
        get_package_queries("reports")["supplier_sales_by_store"](scattered, small_dir)
    )
    assert "partial_sum(quantity" in plan.partition("Join")[2]


def test_uses_skew_join_when_product_master_cannot_be_broadcast(scattered, tmp_path):
    scattered.conf.set("spark.sql.shuffle.partitions", "32")
    scattered.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    scattered.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    feed = [make_feed_row(n, n, n % 997 if n % 3 else 0, n) for n in range(30_000)]
    data = Dataset(scattered, str(tmp_path))
    frame(scattered, feed, FEED_SCHEMA).write.parquet(data.path("transaction_feed"))
    products = map(product_row, range(997))
    frame(scattered, products, PRODUCT_SCHEMA).write.parquet(
        data.path("product_master")
    )
    assert "skew=true" in final_plan(standard.half_year_sales(data.sales()))


def test_lookup_is_broadcast_only_within_threshold(scattered):
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")

    def has_broadcast_hint(name_length):
        names_df = frame(
            scattered, enumerate(["x" * name_length] * 20), "id long, name string"
        )
        return (
            "broadcast"
            in prepare_lookup(names_df)._jdf.queryExecution().analyzed().toString()
        )

    assert has_broadcast_hint(10)
    assert not has_broadcast_hint(1000)


def test_work_dirs_are_unique_and_inside_shared_dir(spark):
    work_dir = session.resolve_work_dir(spark)
    assert work_dir.startswith(session.get_shared_dir(spark))
    assert work_dir != session.resolve_work_dir(spark)


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=session.SHARED_DIR_CONF_KEY):
        session.get_shared_dir(spark)
