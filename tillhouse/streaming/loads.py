"""Streaming jobs for file ingestion, enrichment and fact table loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.operators.dedup import absent_from, prune_by_key_ranges
from tillhouse.operators.enrich import enrich, is_complete_transaction
from tillhouse.operators.lookup import is_known_small
from tillhouse.plans.fact_load import release_matched, settled_keys, store_new
from tillhouse.plans.ingest import ingest
from tillhouse.schemas import FEED_SCHEMA, LONG, TEXT, columns
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.batch_log import BatchMarker
from tillhouse.sources.csv_input import HEADER_LINE_NO, TRANSACTION_LAYOUT, number_lines
from tillhouse.sources.tables import COMPRESSION
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import FeedJob, MicroBatchJob
from tillhouse.streaming.waiting import MasterLoader, MasterChangeDetector


def build_enriched_stream_writer(
    feed: DataFrame, products: DataFrame, customers: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Build a writer that appends complete feed rows, enriched with master data, to ``output_dir``.

    Resent rows are not deduplicated; each keeps its own ``arrival_no``. The query is therefore
    stateless, and Spark's file sink alone guarantees exactly-once writes.
    """
    enriched = enrich(
        feed.filter(is_complete_transaction()), products, customers, keep=["arrival_no"]
    )
    return enriched.writeStream.format("parquet").options(
        path=output_dir,
        checkpointLocation=f"{output_dir}/_checkpoint",
        compression=COMPRESSION,
    )


class FactLoadJob(FeedJob):
    """Incrementally loads the fact table, deduplicating across micro-batches and replays.

    Each micro-batch is checked against the job's own history and the warehouse contents at job
    start, never against facts appended since then. Unmatched sales are loaded in the first
    micro-batch after their product is added to the product master.
    """

    def __init__(
        self, warehouse: Warehouse, products: MasterLoader, customers: MasterLoader
    ):
        super().__init__(
            warehouse.spark, warehouse.path("streams/fact_load"), warehouse.key
        )
        self.warehouse = warehouse
        self.products = products
        self.customers = customers
        self._watch = MasterChangeDetector()
        self._quarantined = self.history("quarantined", FEED_SCHEMA, "arrival_no")
        self._settled = self._rejected = None

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        unmatched = self.warehouse.unmatched.read_for_update()
        if self.warehouse.unmatched.exists():
            unmatched = materialize(unmatched.select(*self.warehouse.key))
        self._settled = settled_keys(self.warehouse, unmatched)
        self._rejected = self.warehouse.rejected_feed.read_for_update()
        return super().start(stream, **trigger_options)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        incomplete = batch_df.filter(~is_complete_transaction())
        already_rejected = prune_by_key_ranges(self._rejected, incomplete, "arrival_no")
        quarantined = self._quarantined.around(incomplete, batch)
        already_rejected = already_rejected.select("arrival_no").union(
            quarantined.select("arrival_no")
        )
        rejected = absent_from(incomplete, already_rejected, ["arrival_no"])
        run_concurrently(
            self.spark,
            lambda: self._load(batch_df, batch),
            lambda: self.warehouse.rejected_feed.append(
                self._quarantined.write(batch, rejected)
            ),
        )

    def result(self) -> DataFrame:
        return self.warehouse.facts.read()

    def _load(self, batch_df: DataFrame, batch: int) -> None:
        new_sales = self.admit(batch_df, batch)
        warehouse = self.warehouse
        products = self.products()
        customers = self.customers()
        if self._watch.may_have_changed(products, batch):
            release_matched(warehouse, products, customers)
        existing_keys = prune_by_key_ranges(self._settled, new_sales, "order_id")
        sales_to_load = absent_from(new_sales, existing_keys, warehouse.key)
        store_new(
            warehouse,
            sales_to_load,
            products,
            customers,
            cheap_to_reread=is_known_small(self._settled),
            drawn_from=batch_df.filter(is_complete_transaction()),
        )


class FileIngestJob(MicroBatchJob):
    """Stages transaction CSV files as they arrive and reconciles the line counts of each file.

    The input stream comes from ``read_csv_stream`` or from an archive with pre-numbered lines.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.path("streams/file_ingest"))
        self.warehouse = warehouse
        self.received = self.table("received", columns(file_name=TEXT, data_lines=LONG))
        self._last_line_id = BatchMarker(self.spark, f"{self.folder}/last_line_id")

    def process(self, batch_df: DataFrame, batch: int) -> None:
        lines = (
            batch_df
            if "line_id" in batch_df.columns
            else self._numbered(batch_df, batch)
        )
        is_data = F.col("line_no") != HEADER_LINE_NO
        line_counts = lines.groupBy("file_name").agg(
            F.count_if(is_data).alias("data_lines")
        )
        run_concurrently(
            self.spark,
            lambda: ingest(self.warehouse, {TRANSACTION_LAYOUT: lines}),
            lambda: self.received.write(batch, line_counts),
        )

    def result(self) -> DataFrame:
        """Return per-file counts of data lines: total, rejected, staged and duplicate-key."""

        def count_by_file(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("file_name").agg(F.count("*").alias(count_col))

        rejected_counts = count_by_file(self._rejected_lines(), "rejected_lines")
        staged_counts = count_by_file(
            self.warehouse.transactions.read(), "staged_lines"
        )
        duplicate_count = (
            F.col("data_lines") - F.col("rejected_lines") - F.col("staged_lines")
        )
        return (
            self.received.read()
            .groupBy("file_name")
            .agg(F.sum("data_lines").alias("data_lines"))
            .join(rejected_counts, "file_name", "left")
            .join(staged_counts, "file_name", "left")
            .fillna(0)
            .withColumn("repeated_lines", duplicate_count)
        )

    def _numbered(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Assign line IDs, continuing from the previous micro-batch or, if none, the warehouse maximum."""
        last_line_id = self._last_line_id.before(batch)
        if last_line_id is None:
            existing_dfs = (self.warehouse.transactions.read(), self._rejected_lines())
            last_line_id = max(
                df.agg(F.max("line_id")).first()[0] or 0 for df in existing_dfs
            )
        lines = number_lines(batch_df)
        self._last_line_id.write(batch, last_line_id + lines.count())
        return lines.withColumn("line_id", F.col("line_id") + last_line_id)

    def _rejected_lines(self) -> DataFrame:
        is_transaction_line = F.col("source_table") == TRANSACTION_LAYOUT.source
        return self.warehouse.rejected_lines.read().filter(is_transaction_line)
