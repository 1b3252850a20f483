"""Jobs that join the transaction feed with a second stream of product updates (deliveries).

Either stream may run ahead of the other. Each sale is therefore buffered until the product update
watermark passes the time that determines its outcome, so results do not depend on how the streams
interleave.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import MICROS_PER_SECOND
from tillhouse.functions.money import (
    cast_to_total_sale_type,
    fits_total_sale_type,
    total_sale,
)
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.dedup import absent_from
from tillhouse.operators.enrich import is_valid_product
from tillhouse.operators.lookup import prepare_lookup
from tillhouse.schemas import (
    ACCEPTED_FEED_SCHEMA,
    DATE,
    FEED_SCHEMA,
    INT,
    LONG,
    PRICE,
    PRODUCT_UPDATE_SCHEMA,
    SALE,
    TEXT,
    columns,
)
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.batch_log import BatchLog
from tillhouse.streaming.job import (
    MAX_TIMESTAMP_MICROS,
    MIN_TIMESTAMP_MICROS,
    WatermarkedJob,
    SnapshotStateJob,
    WatermarkUpdate,
    to_micros,
    get_timestamp_bounds,
)
from tillhouse.streaming.waiting import MasterLoader

PENDING_TIMEOUT = timedelta(days=30)

PRICED_SALE_SCHEMA = columns(
    order_id=LONG,
    product_id=LONG,
    order_date=DATE,
    quantity=INT,
    update_no=LONG,
    product_price=PRICE,
    store_id=LONG,
    total_sale=SALE,
)
PENDING_SALE_SCHEMA = columns(
    order_id=LONG, product_id=LONG, status=TEXT, wait_seconds=LONG, total_sale=SALE
)


def feed_with_deliveries(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union the feed and product updates into one input stream so that one checkpoint covers both."""
    return feed.unionByName(deliveries, allowMissingColumns=True)


class _ProductUpdateJob(WatermarkedJob):
    """Stores product updates and derives the watermark from them.

    If updates are infrequent, set ``max_delivery_lag`` to the maximum time they can lag behind the
    feed, so that the feed also advances the watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        products: MasterLoader,
        clock_slack: timedelta = timedelta(0),
        max_delivery_lag: timedelta | None = None,
    ):
        super().__init__(
            spark, job_dir, columns(order_id=LONG, product_id=LONG), clock_slack
        )
        self.products = products
        self.max_delivery_lag = max_delivery_lag
        self.deliveries = self.history(
            "deliveries", PRODUCT_UPDATE_SCHEMA, "product_id", "update_no"
        )

    def intake(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, int, int]:
        is_update = F.col("update_no").isNotNull()
        new_sales, (earliest, latest) = run_concurrently(
            self.spark,
            lambda: self.admit(
                batch_df.filter(~is_update).select(*FEED_SCHEMA.names), batch_id
            ),
            lambda: get_timestamp_bounds(
                self.deliveries.write(batch_id, batch_df.filter(is_update))
            ),
        )
        if self.max_delivery_lag is not None:
            latest = max(
                latest,
                get_timestamp_bounds(new_sales)[1] - to_micros(self.max_delivery_lag),
            )
        return new_sales, earliest, latest

    def late_deliveries(self, watermark: WatermarkUpdate) -> DataFrame:
        """Return the earliest ``received_at`` per product among this batch's valid late updates."""
        is_late = is_valid_product() & (F.unix_micros("received_at") < watermark.before)
        late_updates = self.deliveries.read_batches([watermark.batch]).filter(is_late)
        return prepare_lookup(
            late_updates.groupBy("product_id").agg(
                F.min("received_at").alias("received_at")
            )
        )

    def deliveries_for(self, sales: DataFrame, watermark: WatermarkUpdate) -> DataFrame:
        """Return the valid updates received so far, covering at least the products in ``sales``."""
        end_batch_id = (
            watermark.batch
            if watermark.after == MAX_TIMESTAMP_MICROS
            else watermark.batch + 1
        )
        return self.deliveries.around(sales, end_batch_id).filter(is_valid_product())


class MasterRefreshJob(_ProductUpdateJob):
    """Prices each sale using the product version in effect when the sale arrived.

    Later updates never reprice a fact. Sales with no valid version, or whose amount overflows the
    ``total_sale`` type, go to ``unmatched``. Pending sales are not rewritten as state: they are
    read back from ``admitted`` when the watermark passes them.
    """

    @property
    def facts(self) -> BatchLog:
        return self.table("facts", PRICED_SALE_SCHEMA)

    @property
    def unmatched(self) -> BatchLog:
        return self.table("unmatched", ACCEPTED_FEED_SCHEMA)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Parquet has no min/max statistics for Spark's default INT96 timestamps, which prevents data
        # skipping on time filters. A stream has its own session, so the caller's config is unaffected.
        batch_df.sparkSession.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        return super().admit(batch_df, batch_id)

    def advance(
        self, new_sales: DataFrame, watermark: WatermarkUpdate
    ) -> dict[BatchLog, DataFrame]:
        ready_sales = new_sales.filter(F.unix_micros("received_at") < watermark.after)
        if watermark.after > watermark.before:
            ready_sales = ready_sales.unionByName(
                self._admitted_between(watermark.before, watermark.after, watermark)
            )
        if watermark.ran_back:
            ready_sales = ready_sales.unionByName(self._reopened(watermark))
        product_ids = prepare_lookup(ready_sales.select("product_id").distinct())
        versions = (
            self.deliveries_for(product_ids, watermark)
            .unionByName(
                self.products().filter(is_valid_product()), allowMissingColumns=True
            )
            .join(product_ids, "product_id", "left_semi")
            .select(
                "product_id", "received_at", "update_no", "product_price", "store_id"
            )
        )
        priced_sales = materialize(
            join_as_of(
                ready_sales,
                versions,
                key="product_id",
                time="received_at",
                event_id="arrival_no",
                version_id="update_no",
            )
        ).select(
            *ready_sales.columns,
            "in_force.update_no",
            "in_force.product_price",
            "in_force.store_id"
        )
        return {
            self.facts: priced_sales.filter(fits_total_sale_type()).withColumn(
                "total_sale", total_sale()
            ),
            self.unmatched: priced_sales.filter(~fits_total_sale_type()),
        }

    def result(self) -> DataFrame:
        return self.standing(self.facts)

    def _admitted_between(
        self, start: int, end: int, watermark: WatermarkUpdate
    ) -> DataFrame:
        sales = self.admitted.within(
            "received_at", [(start, end - 1)], before=watermark.batch
        )
        # Filter directly on the timestamp column so predicate pushdown can skip sales that are
        # already finalized or still ahead of the watermark.
        if MIN_TIMESTAMP_MICROS < start < MAX_TIMESTAMP_MICROS:
            sales = sales.filter(
                F.col("received_at") >= F.timestamp_micros(F.lit(start))
            )
        if MIN_TIMESTAMP_MICROS < end < MAX_TIMESTAMP_MICROS:
            sales = sales.filter(F.col("received_at") < F.timestamp_micros(F.lit(end)))
        return sales

    def _reopened(self, watermark: WatermarkUpdate) -> DataFrame:
        """Retract and return the finalized sales that a late product update may apply to."""
        late_updates = self.late_deliveries(watermark)
        sales = materialize(
            self._admitted_between(
                get_timestamp_bounds(late_updates)[0], watermark.before, watermark
            )
            .join(
                late_updates.withColumnRenamed("received_at", "delivered_at"),
                "product_id",
            )
            .filter(F.col("received_at") >= F.col("delivered_at"))
            .drop("delivered_at")
        )
        self.withdraw(sales, watermark.batch)
        return sales


class PendingMatchJob(_ProductUpdateJob, SnapshotStateJob):
    """Buffers sales of products missing from the master until the product's first valid update.

    A sale is ``ready`` if that update arrived no later than the sale, ``released`` if it arrives
    within ``PENDING_TIMEOUT``, and ``expired`` otherwise.
    """

    open_schema = ACCEPTED_FEED_SCHEMA

    @property
    def matched(self) -> BatchLog:
        return self.table("matched", PENDING_SALE_SCHEMA)

    @property
    def expired(self) -> BatchLog:
        return self.table("expired", PENDING_SALE_SCHEMA)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return super().admit(
            absent_from(batch_df, self.products(), ["product_id"]), batch_id
        )

    def reopened(self, new_sales: DataFrame, watermark: WatermarkUpdate) -> DataFrame:
        """Return all earlier sales of products that received an update behind the watermark."""
        previous_sales = self.admitted.read(before=watermark.batch)
        return previous_sales.join(
            self.late_deliveries(watermark), "product_id", "left_semi"
        )

    def settle(
        self, state: DataFrame, new_sales: DataFrame, watermark: WatermarkUpdate
    ) -> dict[BatchLog, DataFrame]:
        pending_sales = state.unionByName(new_sales)
        first_updates = prepare_lookup(
            self.deliveries_for(pending_sales, watermark)
            .groupBy("product_id")
            .agg(
                F.min(F.struct("received_at", "update_no", "product_price")).alias(
                    "match"
                )
            )
        )
        sold_at = F.unix_micros("received_at")
        updated_at = F.unix_micros("match.received_at")
        deadline = sold_at + to_micros(PENDING_TIMEOUT)
        is_on_time = F.coalesce(updated_at <= deadline, F.lit(False))
        # An update exactly at the watermark is final: later ones with that timestamp lose the tie-break.
        is_final = F.least(updated_at, deadline + 1) <= watermark.after
        wait_micros = F.greatest(updated_at - sold_at, F.lit(0))
        status = (
            F.when(~is_on_time, "expired")
            .when(wait_micros > 0, "released")
            .otherwise("ready")
        )

        sales = materialize(pending_sales.join(first_updates, "product_id", "left"))
        finalized_sales = (
            sales.filter(is_final)
            .withColumn("status", status)
            .withColumn(
                "wait_seconds",
                F.when(is_on_time, F.floor(wait_micros / MICROS_PER_SECOND)),
            )
            .withColumn(
                "product_price", F.when(is_on_time, F.col("match.product_price"))
            )
            .withColumn("total_sale", cast_to_total_sale_type(total_sale()))
        )
        return {
            self.matched: finalized_sales.filter(is_on_time),
            self.expired: finalized_sales.filter(~is_on_time),
            self.open: sales.filter(~is_final),
        }

    def result(self) -> DataFrame:
        return self.standing(self.matched).unionByName(self.standing(self.expired))
