"""Test streaming jobs across micro-batch boundaries, failures and restarts."""

import os
import random
from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests import shop
from tests.support import (
    NOON,
    make_arrow_table,
    make_feed_row,
    frame,
    product_row,
    collect_sorted_rows,
    count_scanned_rows,
    write_tables,
)
from tillhouse.schemas import (
    CUSTOMER_SCHEMA,
    FEED_SCHEMA,
    PRODUCT_SCHEMA,
    PRODUCT_UPDATE_SCHEMA,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import history
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.segments import (
    LandingZone,
    ArchiveReplay,
    read_csv_stream,
    replay_segments,
)
from tillhouse.streaming import queries
from tillhouse.streaming.alerts import SpikeAlertJob
from tillhouse.streaming.job import FeedJob
from tillhouse.streaming.loads import (
    FactLoadJob,
    FileIngestJob,
    build_enriched_stream_writer,
)
from tillhouse.streaming.orders import OrderAssemblyJob
from tillhouse.streaming.product_changes import (
    MasterRefreshJob,
    PendingMatchJob,
    feed_with_deliveries,
)
from tillhouse.streaming.totals import (
    AffinityCountsJob,
    QuarterlyTotalsJob,
    SlidingRevenueJob,
)

MINUTES_PER_DAY = 24 * 60


class LandingFolder:
    """A test landing directory where each file written becomes one micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = count(1)
        self.landing = LandingZone(spark, str(folder), schema, files_per_segment=1)
        self.stream = self.landing.stream

    def drop(self, *rows):
        file_number = next(self.numbers)
        temp_file = self.folder / f".{file_number}"
        pq.write_table(make_arrow_table(rows, self.schema), temp_file)
        os.utime(temp_file, (file_number, file_number))
        temp_file.rename(self.folder / f"{file_number}.parquet")


@pytest.fixture
def feed(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "feed", FEED_SCHEMA)


@pytest.fixture
def deliveries(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "deliveries", PRODUCT_UPDATE_SCHEMA)


@pytest.fixture
def products(spark):
    return partial(frame, spark, [product_row(1), product_row(2)], PRODUCT_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def delivery(update_no, product_id, price, minutes):
    return (
        update_no,
        NOON + timedelta(minutes=minutes),
        *product_row(product_id, price),
    )


def test_replay_emits_all_rows_in_order_across_batches(spark, odd_dir, folder):
    archive_df = Dataset(spark, odd_dir).feed()
    batches = []
    replay = ArchiveReplay(archive_df, "arrival_no", f"{folder}/replay", min_segments=5)
    writer = replay.stream().writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df, "arrival_no"))
    )
    replay_segments(writer.start(checkpointLocation=f"{folder}/state"), [replay])
    assert len(batches) == 5
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        archive_df, "arrival_no"
    )


def test_backfilled_job_processes_live_files_with_old_mtimes(
    spark, feed, warehouse, tmp_path
):
    tables = {
        "transaction_feed": [make_feed_row(1, 1, 1)],
        "product_master": [product_row(1)],
    }
    data = Dataset(spark, write_tables(tmp_path / "archive", **tables))
    queries.stream_store_quarter_totals(spark, data.folder, warehouse.folder)

    # Landing files have modification times in 1970, long before those of the backfill files.
    feed.drop(make_feed_row(2, 1, 1), make_feed_row(3, 2, 1))
    job = QuarterlyTotalsJob(
        spark, warehouse.path("streams/quarter_totals"), data.products
    )
    job.catch_up(feed.stream())
    assert collect_sorted_rows(job.result(), "fact_count") == [(2,)]


def test_enrichment_resumes_without_data_loss_or_duplicates(
    spark, feed, products, folder
):
    for arrival_no in (1, 2):
        feed.drop(
            make_feed_row(arrival_no, 1, 1), make_feed_row(arrival_no + 10, 1, 99)
        )
        writer = build_enriched_stream_writer(
            feed.stream(), products(), frame(spark, [], CUSTOMER_SCHEMA), folder
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(folder), "arrival_no", "total_sale"
    ) == [(1, 10), (2, 10)]


def test_running_load_picks_up_master_updates_and_ignores_replayed_file(
    spark, feed, warehouse
):
    warehouse.products.replace(frame(spark, [product_row(1, "10.00")], PRODUCT_SCHEMA))
    job = FactLoadJob(warehouse, warehouse.products.read, warehouse.customers.read)
    first_file = [
        make_feed_row(0, 3, 5),
        make_feed_row(1, 1, 1),
        make_feed_row(2, 1, 99),
        make_feed_row(3, None, 1),
    ]
    feed.drop(*first_file)
    query = job.start(feed.stream())
    try:
        query.processAllAvailable()
        warehouse.products.replace(
            frame(spark, [product_row(1, "12.00"), product_row(5)], PRODUCT_SCHEMA)
        )
        feed.drop(*first_file)
        feed.drop(make_feed_row(4, 2, 1))
        # The first call may return after a directory listing that began before the files landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(job.result(), "order_id", "total_sale") == [
        (1, 10),
        (2, 12),
        (3, 10),
    ]
    assert (
        warehouse.unmatched.read().count()
        == warehouse.rejected_feed.read().count()
        == 1
    )


def test_csv_ingestion_records_row_counts_per_file(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(shop.TRANSACTIONS_CSV)
    FileIngestJob(warehouse).catch_up(read_csv_stream(spark, str(landing_dir), 1))
    # The second data line is intentionally malformed.
    lines = ["header", "1,2019-01-05,1,9,1,1", "nonsense", "12,2019-01-05,1,1,1,1"]
    (landing_dir / "b.csv").write_text("\n".join(lines) + "\n")
    (landing_dir / "c.csv").write_text("header\n")
    FileIngestJob(warehouse).catch_up(read_csv_stream(spark, str(landing_dir), 1))

    counts = [row[1:] for row in collect_sorted_rows(FileIngestJob(warehouse).result())]
    assert counts == [(14, 0, 13, 1), (3, 1, 1, 1), (0, 0, 0, 0)]
    assert collect_sorted_rows(warehouse.rejected_lines.read(), "line_id") == [(18,)]


def test_sales_more_than_a_week_late_go_to_late_output(spark, feed, products, folder):
    job = SlidingRevenueJob(spark, folder, products)
    feed.drop(
        *(
            make_feed_row(days, days, 1, minutes=days * MINUTES_PER_DAY)
            for days in (7, 8)
        )
    )
    job.catch_up(feed.stream())
    assert collect_sorted_rows(job.result(), "fact_count") == [(1,)] * 7
    assert collect_sorted_rows(job.late.read(), "order_id") == [(8,)]


def test_order_session_stays_open_for_exactly_the_inactivity_gap(spark, feed, folder):
    job = OrderAssemblyJob(spark, folder)
    feed.drop(make_feed_row(1, 1, 1), make_feed_row(2, 2, 1, minutes=30))
    job.catch_up(feed.stream())
    assert job.result().isEmpty()

    feed.drop(make_feed_row(3, 1, 2, minutes=30), make_feed_row(4, 1, 1, minutes=45))
    feed.drop(make_feed_row(5, 1, 3, minutes=61))
    job.catch_up(feed.stream())
    assert collect_sorted_rows(job.result(), "order_id", "line_count") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(job.open.latest(), "order_id", "line_count") == [(1, 1)]


def test_new_data_after_finish_replaces_flushed_output(spark, feed, folder):
    job = OrderAssemblyJob(spark, folder)
    for line in (1, 2):
        feed.drop(make_feed_row(line, 1, line, minutes=line))
        job.catch_up(feed.stream())
        job.finish()
        job.finish()
        assert collect_sorted_rows(job.result(), "order_id", "line_count") == [
            (1, line)
        ]


def test_alert_is_emitted_only_after_daily_window_closes(spark, feed, products, folder):
    job = SpikeAlertJob(spark, folder, products)

    def make_sale(order_id, product_id, day, quantity):
        return make_feed_row(
            order_id, order_id, product_id, quantity, minutes=day * MINUTES_PER_DAY
        )

    baseline_sales = [
        make_sale(2 * day + product, product, day, 1)
        for day in range(7)
        for product in (1, 2)
    ]
    feed.drop(*baseline_sales, make_sale(20, 1, 7, 5), make_sale(21, 2, 7, 5))
    job.catch_up(feed.stream())
    assert job.result().isEmpty()

    feed.drop(make_sale(22, 2, 7, -3), make_sale(23, 1, 8, 1))
    job.catch_up(feed.stream())
    assert [row[:1] + row[2:] for row in collect_sorted_rows(job.result())] == [
        (1, 50, 7, 10.0)
    ]


def test_sales_are_buffered_while_product_updates_lag(
    spark, feed, deliveries, products, folder
):
    job = MasterRefreshJob(spark, folder, products)
    combined_stream = feed_with_deliveries(feed.stream(), deliveries.stream())
    feed.drop(
        *(make_feed_row(n, n, 1, minutes=n) for n in (4, 5)),
        make_feed_row(6, 6, 9, minutes=6),
    )
    job.catch_up(combined_stream)
    assert job.result().isEmpty()

    deliveries.drop(delivery(1, 1, "11.00", minutes=5))
    deliveries.drop(
        delivery(2, 1, "12.00", minutes=5), delivery(3, 9, "1.00", minutes=7)
    )
    job.catch_up(combined_stream)
    assert collect_sorted_rows(job.result(), "order_id", "product_price") == [
        (4, 10),
        (5, 12),
    ]
    assert collect_sorted_rows(job.unmatched.read(), "order_id") == [(6,)]


def test_backfill_handles_far_out_of_order_product_update(spark, tmp_path):
    ordered_updates = [
        delivery(update_no, 2, "1.00", minutes=update_no) for update_no in range(1, 400)
    ]
    data_dir = write_tables(
        tmp_path,
        transaction_feed=[make_feed_row(1, 1, 1)],
        product_master=[product_row(1)],
        product_updates=[*ordered_updates, delivery(400, 1, "7.00", minutes=-1)],
    )
    assert collect_sorted_rows(
        queries.stream_master_refresh(spark, data_dir), "product_price"
    ) == [(7,)]


def test_feed_advances_watermark_when_max_lag_is_set(
    spark, feed, deliveries, products, folder
):
    job = MasterRefreshJob(
        spark, folder, products, max_delivery_lag=timedelta(minutes=10)
    )
    feed.drop(make_feed_row(1, 1, 1), make_feed_row(2, 2, 1, minutes=11))
    job.catch_up(feed_with_deliveries(feed.stream(), deliveries.stream()))
    assert collect_sorted_rows(job.result(), "order_id") == [(1,)]


def test_latest_update_releases_pending_sales_immediately(
    spark, feed, deliveries, products, folder
):
    job = PendingMatchJob(spark, folder, products)
    feed.drop(make_feed_row(1, 1, 7))
    deliveries.drop(delivery(1, 7, "2.00", minutes=1))
    job.catch_up(feed_with_deliveries(feed.stream(), deliveries.stream()))
    assert collect_sorted_rows(job.result()) == [(1, 7, "released", 60, 2)]


def test_pending_sale_expires_after_exactly_thirty_days(
    spark, feed, deliveries, products, folder
):
    combined_stream = feed_with_deliveries(feed.stream(), deliveries.stream())
    feed.drop(*(make_feed_row(product, 1, product) for product in (1, 7, 8, 9)))
    PendingMatchJob(spark, folder, products).catch_up(combined_stream)
    assert PendingMatchJob(spark, folder, products).open.latest().count() == 3

    ttl_minutes = 30 * MINUTES_PER_DAY
    delays = {7: 0, 8: ttl_minutes, 9: ttl_minutes + 1}
    deliveries.drop(
        *(delivery(id_, id_, "2.00", minutes) for id_, minutes in delays.items())
    )
    job = PendingMatchJob(spark, folder, products)
    job.catch_up(combined_stream)
    assert collect_sorted_rows(job.matched.read()) == [
        (1, 7, "ready", 0, 2),
        (1, 8, "released", ttl_minutes * 60, 2),
    ]
    assert collect_sorted_rows(job.expired.read()) == [(1, 9, "expired", None, None)]
    assert job.open.latest().isEmpty()


def test_sale_is_counted_once_when_product_is_added_to_master(spark, feed, warehouse):
    read_products = warehouse.products.read
    load_job, totals_job, affinity_job = jobs = [
        FactLoadJob(warehouse, read_products, warehouse.customers.read),
        QuarterlyTotalsJob(spark, warehouse.path("totals"), read_products),
        AffinityCountsJob(spark, warehouse.path("pairs"), read_products),
    ]
    batches = [
        [make_feed_row(1, 1, 1), make_feed_row(2, 1, 2, 3)],
        [make_feed_row(3, 1, 2, 7)],
        [],
    ]
    for num_products, batch in enumerate(batches, 2):
        warehouse.products.replace(
            frame(spark, map(product_row, range(num_products)), PRODUCT_SCHEMA)
        )
        feed.drop(*batch)
        run_concurrently(spark, *(partial(job.catch_up, feed.stream()) for job in jobs))

    assert collect_sorted_rows(load_job.result(), "product_id", "quantity") == [
        (1, 1),
        (2, 3),
    ]
    assert warehouse.unmatched.read().isEmpty()
    assert collect_sorted_rows(totals_job.result(), "units") == [(4,)]
    assert collect_sorted_rows(affinity_job.result()) == [(1, 2, 1, 2)]


def test_buffered_sales_are_written_once(spark, feed, deliveries, products, tmp_path):
    job = MasterRefreshJob(spark, str(tmp_path / "job"), products)
    deliveries.drop(delivery(1, 1, "11.00", minutes=0))
    for start in (100, 200, 300):
        feed.drop(
            *(make_feed_row(n, n, 1, minutes=n) for n in range(start, start + 100))
        )
    job.catch_up(feed_with_deliveries(feed.stream(), deliveries.stream()))
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("job/**/*.parquet")
    )
    assert 300 < rows_written < 310


def test_buffered_sales_lookup_skips_fully_processed_batches(
    spark, feed, deliveries, products, folder, monkeypatch
):
    original_admitted_between = MasterRefreshJob._admitted_between
    scanned_counts = []

    def spy_admitted_between(*args):
        scanned_counts.append(count_scanned_rows(original_admitted_between(*args)))
        return original_admitted_between(*args)

    monkeypatch.setattr(MasterRefreshJob, "_admitted_between", spy_admitted_between)
    job = MasterRefreshJob(spark, folder, products)
    feed.drop(*(make_feed_row(n, n, 1, minutes=n) for n in range(50)))
    deliveries.drop(delivery(1, 1, "11.00", minutes=50))
    feed.drop(make_feed_row(50, 50, 1, minutes=50))
    job.catch_up(feed_with_deliveries(feed.stream(), deliveries.stream()))
    job.finish()

    assert sum(scanned_counts) == 1
    assert collect_sorted_rows(job.result(), "product_price") == [(10,)] * 50 + [(11,)]
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_buffered_sales_are_found_regardless_of_timestamp_encoding(
    spark, feed, deliveries, products, folder, monkeypatch
):
    job = MasterRefreshJob(spark, folder, products)
    combined_stream = feed_with_deliveries(feed.stream(), deliveries.stream())
    feed.drop(
        *[make_feed_row(1, 1, 1)] * 2,
        make_feed_row(2, 2, None),
        make_feed_row(3, 3, 1, minutes=5),
    )
    deliveries.drop(delivery(1, 1, "11.00", minutes=0))
    with monkeypatch.context() as patch:
        patch.setattr(MasterRefreshJob, "admit", FeedJob.admit)
        job.catch_up(combined_stream)
    feed.drop(make_feed_row(4, 1, 1, minutes=5), make_feed_row(5, 4, 1, minutes=5))
    deliveries.drop(
        delivery(2, 1, "12.00", minutes=5), delivery(3, None, "1.00", minutes=5)
    )
    job.catch_up(combined_stream)
    job.finish()
    assert collect_sorted_rows(job.result(), "order_id", "product_price") == [
        (1, 11),
        (3, 12),
        (4, 12),
    ]


def test_reads_per_batch_stay_bounded_as_history_grows(
    spark, feed, products, warehouse, monkeypatch
):
    num_batches, batch_size = 34, 50
    for batch_id in range(num_batches):
        ids = [*range(batch_id * batch_size, (batch_id + 1) * batch_size)]
        # Add duplicates of the first order and of one from ten batches ago, plus an outlier ID.
        ids += [0, max(0, (batch_id - 10) * batch_size), 10**15]
        feed.drop(
            *(make_feed_row(100 * batch_id + n, id_, 1) for n, id_ in enumerate(ids))
        )
    original_around = history.CompactedHistory.around
    read_stats = {}

    def spy_around(log, incoming_df, before):
        result = original_around(log, incoming_df, before)
        if log.path.endswith("admitted"):
            files = [
                url.removeprefix("file://")
                for url in result.inputFiles()
                if log.path in url
            ]
            read_stats[before] = len(files), sum(
                pq.read_metadata(file).num_rows for file in files
            )
        return result

    monkeypatch.setattr(history, "ROWS_PER_FILE", 2 * batch_size)
    monkeypatch.setattr(history.CompactedHistory, "around", spy_around)
    job = FactLoadJob(warehouse, products, warehouse.customers.read)
    job.catch_up(feed.stream())

    assert job.result().count() == num_batches * batch_size + 1
    assert len(read_stats) == num_batches
    # At most eight uncompacted batches, plus one file for each of the three old orders.
    assert max(num_files for num_files, _ in read_stats.values()) <= 8 + 3
    assert (
        max(num_rows for _, num_rows in read_stats.values())
        <= 8 * batch_size + 3 * history.ROWS_PER_FILE
    )
