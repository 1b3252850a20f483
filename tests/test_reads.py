"""Test how many times jobs scan their input. All test data is synthetic."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    make_feed_row,
    final_plan,
    frame,
    product_row,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.operators.dedup import absent_from, filter_new_rows
from tillhouse.operators.enrich import find_rejected_transactions
from tillhouse.plans import periodic
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    CUSTOMER_UPDATE_SCHEMA,
    FEED_SCHEMA,
    LINE_KEY,
    PRODUCT_SCHEMA,
    PRODUCT_UPDATE_SCHEMA,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import loads
from tillhouse.streaming.queries import stream_warehouse_load


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row):
        counter.add(1)
        return row

    return (
        df.sparkSession.createDataFrame(df.coalesce(1).rdd.map(count_row), df.schema),
        counter,
    )


@pytest.mark.parametrize(
    ("session", "passes"), [("spark", (4, 1)), ("scattered", (4, 2))]
)
def test_filter_new_rows_limits_input_scans(request, session, passes):
    spark = request.getfixturevalue(session)
    incoming_df, incoming_reads = with_read_counter(spark.range(95, 105))
    existing_df, existing_reads = with_read_counter(spark.range(100))
    assert collect_sorted_rows(filter_new_rows(incoming_df, existing_df, ["id"])) == [
        (n,) for n in range(100, 105)
    ]
    assert (incoming_reads.value / 10, existing_reads.value / 100) == passes


@pytest.mark.parametrize("session", ["spark", "scattered"])
@pytest.mark.parametrize("kind", ["long", "string"])
@pytest.mark.parametrize("ids", [[], [None], [None, 1, 1, 2, 2, -(2**63), 2**63 - 1]])
def test_filter_new_rows_handles_null_duplicate_and_boundary_ids(
    request, session, kind, ids
):
    def make_ids_df(values):
        df = frame(
            request.getfixturevalue(session), [(id_,) for id_ in values], "id long"
        )
        return df.select(F.col("id").cast(kind))

    incoming_df, (existing_df, _) = make_ids_df(ids), with_read_counter(
        make_ids_df([None, 1, 1, 3, 2**63 - 1])
    )
    expected = collect_sorted_rows(absent_from(incoming_df, existing_df, ["id"]))
    assert (
        collect_sorted_rows(filter_new_rows(incoming_df, existing_df, ["id"]))
        == expected
    )


def test_intake_year_filter_is_pushed_down(scattered, tmp_path):
    scattered.conf.set("spark.sql.maxMetadataStringLength", "1000")
    year_starts = [datetime(year, 1, 1, tzinfo=UTC) for year in (2019, 2020)]
    timestamps = [
        start - timedelta(microseconds=offset)
        for start in year_starts
        for offset in (1, 0)
    ]
    feed = [
        (n, ts, *make_feed_row(n, n, 1)[2:]) for n, ts in enumerate([*timestamps, None])
    ]
    data = Dataset(scattered, write_tables(tmp_path, transaction_feed=feed))
    intake = periodic.Intake(
        data.feed(), data.product_updates(), data.customer_updates()
    )

    assert collect_sorted_rows(intake.of_year(2019).feed, "arrival_no") == [(1,), (2,)]
    for plan in map(final_plan, intake.of_year(2019)):
        assert (
            "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan
        )


def test_sale_both_staged_and_pending_is_loaded_once(spark, warehouse, monkeypatch):
    def load_period(period, *feed):
        product_updates_df = frame(
            spark, [(period, NOON, *product_row(period))], PRODUCT_UPDATE_SCHEMA
        )
        intake = periodic.Intake(
            frame(spark, feed, FEED_SCHEMA), product_updates_df, customer_updates_df
        )
        periodic.run_period(warehouse, period, intake)

    def simulate_crash(*_):
        raise OSError("the process died")

    customer_updates_df = frame(spark, [], CUSTOMER_UPDATE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(periodic, "publish_view", simulate_crash)
        load_period(
            1, make_feed_row(1, 1, 1), make_feed_row(2, 1, 2), make_feed_row(3, 1, None)
        )
    load_period(
        2, make_feed_row(4, 1, 2), make_feed_row(5, 2, 1), make_feed_row(5, 2, 1)
    )

    facts_df = periodic.facts_by_period(warehouse)
    assert collect_sorted_rows(facts_df, *LINE_KEY, "period") == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 1, 2),
    ]


def test_stream_load_reads_new_sales_twice_and_rejected_rows_once(
    scattered, tmp_path, monkeypatch
):
    original_admit = loads.FactLoadJob.admit
    new_reads = []
    rejected_reads = []

    def spy_admit(job, segment, batch):
        df, counter = with_read_counter(original_admit(job, segment, batch))
        new_reads.append(counter)
        return df

    def spy_absent_from(df, existing_df, key):
        df = absent_from(df, existing_df, key)
        if "arrival_no" in key:
            df, counter = with_read_counter(df)
            rejected_reads.append(counter)
        return df

    monkeypatch.setattr(loads.FactLoadJob, "admit", spy_admit)
    monkeypatch.setattr(loads, "absent_from", spy_absent_from)
    sales = [(1, 1, 1), (1, 1, -(2**31)), (2, 9, 1), (3, None, 1), (4, 1, -(2**31))]
    feed = [make_feed_row(n, *sale) for n, sale in enumerate(sales)]
    products = [product_row(1, "9999999999.99")]
    data_dir = write_tables(
        tmp_path / "shop", transaction_feed=feed, product_master=products
    )
    warehouse = Warehouse(scattered, str(tmp_path / "warehouse"))

    facts_df = stream_warehouse_load(scattered, data_dir, warehouse.folder)

    assert collect_sorted_rows(facts_df, "order_id", "quantity") == [(1, 1)]
    assert collect_sorted_rows(warehouse.unmatched.read(), "order_id") == [(2,)]
    assert collect_sorted_rows(warehouse.oversized.read(), "order_id") == [(4,)]
    assert collect_sorted_rows(warehouse.rejected_feed.read()) == [feed[3]]
    assert sum(counter.value for counter in new_reads) == 2 * 3
    assert sum(counter.value for counter in rejected_reads) == 1


@pytest.mark.parametrize("count", [0, 3])
def test_extra_batch_rows_do_not_affect_rejection_reasons(scattered, count):
    sales = [
        (1, 1, 1),
        (2, 2, 1),
        (3, 9, 1),
        (1, 1, 2**31 - 1),
        (4, 8, 1),
        (5, None, None),
    ]
    feed = [make_feed_row(n, *sale) for n, sale in enumerate(sales)]
    products_df = frame(
        scattered,
        [product_row(1, "9999999999.99"), product_row(2, None)],
        PRODUCT_SCHEMA,
    )
    transactions_df, batch_df = (
        frame(scattered, rows, FEED_SCHEMA) for rows in (feed[:count], feed)
    )
    rejected = collect_sorted_rows(
        find_rejected_transactions(transactions_df, products_df, batch_df),
        "order_id",
        "reason",
    )
    assert rejected == [(2, "incomplete_product"), (3, "unknown_product")][:count]
