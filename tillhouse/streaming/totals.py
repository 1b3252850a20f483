"""Stored aggregates that are updated incrementally with each micro-batch."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import GRACE_DAYS, arrival_delay_days
from tillhouse.functions.money import revenue
from tillhouse.operators.dedup import absent_from
from tillhouse.operators.enrich import with_products
from tillhouse.operators.pairs import pairs_within
from tillhouse.schemas import (
    ACCEPTED_FEED_SCHEMA,
    DATE,
    INT,
    LINE_KEY,
    LONG,
    REVENUE,
    columns,
    concat_schemas,
)
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.batch_log import RunningTotals
from tillhouse.streaming.job import FeedJob
from tillhouse.streaming.waiting import MasterLoader, UnmatchedTransactionBuffer

WINDOW_DAYS = 7

LATE_SALE_SCHEMA = concat_schemas(
    ACCEPTED_FEED_SCHEMA, columns(store_id=LONG, total_sale=REVENUE)
)


class _TotalsJob(FeedJob):
    """Maintains running totals with the given ``schema``, compacted every ``merge_every`` micro-batches.

    Between compactions, a micro-batch writes only its increments, so its cost does not grow with
    the totals. A sale without a valid product is counted in the first micro-batch after its product
    becomes valid.
    """

    schema: StructType
    merge_every = 16

    def __init__(self, spark: SparkSession, job_dir: str, products: MasterLoader):
        super().__init__(spark, job_dir)
        self.products = products
        self.waiting = UnmatchedTransactionBuffer(self)
        self.totals = RunningTotals(
            spark, job_dir, self.schema, self.merge, self.merge_every
        )

    @abstractmethod
    def merge(self, partial_totals: DataFrame) -> DataFrame:
        """Reduce partial totals to one row per key."""

    def new_sales(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.waiting.sales(
            self.admit(batch_df, batch_id), self.products(), batch_id
        )

    def finish(self) -> None:
        self.totals.merge_now()

    def result(self) -> DataFrame:
        return self.totals.read()


class QuarterlyTotalsJob(_TotalsJob):
    """Aggregates sales by store and order date quarter, regardless of how late they arrive."""

    schema = columns(
        store_id=LONG,
        year=INT,
        quarter=INT,
        revenue=REVENUE,
        units=LONG,
        fact_count=LONG,
    )
    merge_every = 1

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = self.new_sales(batch_df, batch_id).select(
            "store_id",
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
            F.col("total_sale").alias("revenue"),
            F.col("quantity").alias("units"),
            F.lit(1).alias("fact_count"),
        )
        self.totals.add(batch_id, increments)

    def merge(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("store_id", "year", "quarter").agg(
            revenue("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.sum("fact_count").alias("fact_count"),
        )


class SlidingRevenueJob(_TotalsJob):
    """Aggregates revenue per store over windows of ``window_days`` days with a one-day slide.

    Sales that arrive more than ``grace_days`` after their order date go to the ``late`` table
    instead. Lateness is derived from the row itself, so it does not depend on batch boundaries.
    """

    schema = columns(
        store_id=LONG,
        window_start=DATE,
        window_end=DATE,
        revenue=REVENUE,
        fact_count=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        products: MasterLoader,
        window_days: int = WINDOW_DAYS,
        grace_days: int = GRACE_DAYS,
    ):
        super().__init__(spark, job_dir, products)
        self.window_days = window_days
        self.grace_days = grace_days
        self.late = self.table("late", LATE_SALE_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = self.new_sales(batch_df, batch_id)
        is_late = arrival_delay_days() > self.grace_days
        run_concurrently(
            self.spark,
            lambda: self.totals.add(batch_id, self._in_windows(sales.filter(~is_late))),
            lambda: self.late.write(batch_id, sales.filter(is_late)),
        )

    def merge(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("store_id", "window_start", "window_end").agg(
            revenue("revenue").alias("revenue"), F.sum("fact_count").alias("fact_count")
        )

    def _in_windows(self, sales: DataFrame) -> DataFrame:
        """Assign sales to sliding windows, pre-aggregating by day to avoid exploding every sale."""
        window_start = F.date_sub("order_date", "days_in")
        return (
            sales.groupBy("store_id", "order_date")
            .agg(revenue().alias("revenue"), F.count("*").alias("fact_count"))
            .withColumn("days_in", F.explode(F.lit(list(range(self.window_days)))))
            .select(
                "store_id",
                window_start.alias("window_start"),
                F.date_add(window_start, self.window_days - 1).alias("window_end"),
                "revenue",
                "fact_count",
            )
        )


class AffinityCountsJob(_TotalsJob):
    """Counts the orders containing each product pair, regardless of how far apart their lines arrive."""

    schema = columns(
        product1=LONG, product2=LONG, purchase_count=LONG, last_arrival_no=LONG
    )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        line = F.struct("product_id", "arrival_no").alias("line")
        new_lines = materialize(
            self.new_sales(batch_df, batch_id).select(*LINE_KEY, "arrival_no")
        )
        previous_lines = self.admitted.around(new_lines, batch_id).join(
            new_lines, "order_id", "left_semi"
        )
        counted_lines = with_products(
            absent_from(previous_lines, new_lines, LINE_KEY), self.products()
        )
        order_lines = new_lines.select(
            "order_id", line, F.lit(True).alias("is_new")
        ).union(counted_lines.select("order_id", line, F.lit(False)))
        increments = pairs_within(
            materialize(order_lines), ["order_id"], "line", active=F.col("is_new")
        ).select(
            F.col("first.product_id").alias("product1"),
            F.col("second.product_id").alias("product2"),
            F.lit(1).alias("purchase_count"),
            F.greatest("first.arrival_no", "second.arrival_no").alias(
                "last_arrival_no"
            ),
        )
        self.totals.add(batch_id, increments)

    def merge(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("product1", "product2").agg(
            F.sum("purchase_count").alias("purchase_count"),
            F.max("last_arrival_no").alias("last_arrival_no"),
        )
