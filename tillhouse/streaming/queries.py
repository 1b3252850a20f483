"""Entry points that backfill the streaming jobs from the archived tables in a data directory.

Each function replays its input as bounded micro-batches, runs the job to completion and returns
the stored output. Everything is written under ``output_dir``, which defaults to a new subdirectory
of the cluster's shared directory. Rerunning with the same ``output_dir`` resumes the job where it
stopped.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import FACT_SCHEMA, LONG, columns, concat_schemas
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_input import TRANSACTION_LAYOUT
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.segments import ArchiveReplay, land_unordered, replay_segments
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.alerts import SpikeAlertJob
from tillhouse.streaming.job import MicroBatchJob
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


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage transaction files as they arrive and return per-file line counts by outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    replay = ArchiveReplay(
        dataset.lines(TRANSACTION_LAYOUT),
        "line_id",
        warehouse.path("landing/transaction_csv"),
    )
    return _run_to_completion(FileIngestJob(warehouse), replay)


def stream_enrich(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the feed with product and customer master data, without deduplicating resent rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    feed = land_unordered(dataset.feed(), warehouse.path("landing/enriched")).stream()
    sink_dir = warehouse.path("streams/enriched")
    writer = build_enriched_stream_writer(
        feed, dataset.products(), dataset.customers(), sink_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(
        concat_schemas(columns(arrival_no=LONG), FACT_SCHEMA)
    ).parquet(sink_dir)


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fact table in micro-batches, without duplicates."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = FactLoadJob(warehouse, dataset.products, dataset.customers)
    return _run_to_completion(job, _build_feed_replay(job, dataset))


def stream_store_quarter_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running sales totals per store and quarter."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = QuarterlyTotalsJob(
        spark, warehouse.path("streams/quarter_totals"), dataset.products
    )
    return _run_to_completion(job, _build_feed_replay(job, dataset))


def stream_sliding_store_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain revenue per store over seven-day sliding windows, storing late sales separately."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = SlidingRevenueJob(
        spark, warehouse.path("streams/sliding_revenue"), dataset.products
    )
    return _run_to_completion(job, _build_feed_replay(job, dataset))


def stream_affinity_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain co-purchase counts for product pairs as order lines arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = AffinityCountsJob(
        spark, warehouse.path("streams/affinity_counts"), dataset.products
    )
    return _run_to_completion(job, _build_feed_replay(job, dataset))


def stream_order_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each order's lines into deliveries that close after 30 minutes of inactivity."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = OrderAssemblyJob(spark, warehouse.path("streams/order_assembly"))
    return _run_to_completion(job, _build_feed_replay(job, dataset))


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a product's sales received in a day exceed twice its running average."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = SpikeAlertJob(spark, warehouse.path("streams/spike_alerts"), dataset.products)
    return _run_to_completion(job, _build_feed_replay(job, dataset))


def stream_master_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price each sale as of its arrival time against a changing product master."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = MasterRefreshJob(
        spark, warehouse.path("streams/master_refresh"), dataset.products
    )
    return _run_with_product_updates(job, dataset)


def stream_pending_product_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Buffer sales of unknown products until a matching product update arrives, for up to 30 days."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = PendingMatchJob(
        spark, warehouse.path("streams/pending_match"), dataset.products
    )
    return _run_with_product_updates(job, dataset)


def _build_feed_replay(job: MicroBatchJob, dataset: Dataset) -> ArchiveReplay:
    return ArchiveReplay(
        dataset.feed(), "arrival_no", f"{job.folder}/replay/transaction_feed"
    )


def _run_with_product_updates(job: MicroBatchJob, dataset: Dataset) -> DataFrame:
    replays = run_concurrently(
        dataset.spark,
        lambda: _build_feed_replay(job, dataset),
        lambda: ArchiveReplay(
            dataset.product_updates(),
            "update_no",
            f"{job.folder}/replay/product_updates",
        ),
    )
    return _run_to_completion(job, *replays)


def _run_to_completion(job: MicroBatchJob, *replays: ArchiveReplay) -> DataFrame:
    replay_segments(
        job.start(
            reduce(feed_with_deliveries, (replay.stream() for replay in replays))
        ),
        replays,
    )
    job.finish()
    return job.result()
