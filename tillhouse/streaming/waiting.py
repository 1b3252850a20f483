"""Buffering of unmatched sales and detection of product master changes in a running job."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.operators.dedup import absent_from
from tillhouse.operators.enrich import is_valid_product, with_products
from tillhouse.schemas import ACCEPTED_FEED_SCHEMA, LINE_KEY
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import create_empty_df
from tillhouse.streaming.job import MicroBatchJob

# Reads a master table. Called for each micro-batch so that a running job picks up changes.
MasterLoader = Callable[[], DataFrame]


class MasterChangeDetector:
    """Compares input files to detect whether a master table may have changed since the previous batch."""

    def __init__(self):
        self._seen: tuple[int, set[str]] | None = None

    def may_have_changed(self, master_df: DataFrame, batch_id: int) -> bool:
        files = set(master_df.inputFiles())
        unchanged = files and self._seen == (batch_id - 1, files)
        self._seen = batch_id, files
        return not unchanged


class UnmatchedTransactionBuffer:
    """Buffers a job's transactions in ``unmatched`` until they match a valid product.

    Both tables are append-only: pending transactions are those in ``unmatched`` but not ``released``.
    """

    def __init__(self, job: MicroBatchJob):
        self.unmatched = job.history("unmatched", ACCEPTED_FEED_SCHEMA, *LINE_KEY)
        self.released = job.history("released", ACCEPTED_FEED_SCHEMA, *LINE_KEY)
        self._watch = MasterChangeDetector()

    def sales(
        self, new_sales: DataFrame, products: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return this batch's matched sales, new or released, joined with their products."""
        spark = self.unmatched.spark
        valid_products = products.filter(is_valid_product())
        matched = create_empty_df(spark, ACCEPTED_FEED_SCHEMA)
        if self._watch.may_have_changed(products, batch_id):
            matched = self.unmatched.read(batch_id).join(
                valid_products, "product_id", "left_semi"
            )
            matched = absent_from(matched, self.released.read(batch_id), LINE_KEY)
        released, _ = run_concurrently(
            spark,
            lambda: self.released.write(batch_id, matched),
            lambda: self.unmatched.write(
                batch_id, absent_from(new_sales, valid_products, ["product_id"])
            ),
        )
        return with_products(new_sales.unionByName(released), products)
