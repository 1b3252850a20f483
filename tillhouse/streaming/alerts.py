"""Alerts for products whose daily revenue spikes above their historical average."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import above_average, revenue
from tillhouse.operators.lookup import prepare_lookup
from tillhouse.reports.standard import SPIKE_FACTOR
from tillhouse.schemas import DATE, DOUBLE, LONG, REVENUE, columns
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.tables import create_empty_df
from tillhouse.streaming.job import (
    SnapshotStateJob,
    WatermarkUpdate,
    to_micros,
    get_timestamp_bounds,
)
from tillhouse.streaming.waiting import MasterLoader, UnmatchedTransactionBuffer

MIN_EARLIER_DAYS = 7

# One row per product and open day. A product's closed days roll up into one row with a null date.
DAILY_INTAKE_SCHEMA = columns(
    product_id=LONG, received_date=DATE, revenue=REVENUE, days=LONG
)
ALERT_SCHEMA = columns(
    product_id=LONG,
    received_date=DATE,
    daily_revenue=REVENUE,
    earlier_days=LONG,
    earlier_average=DOUBLE,
)


class SpikeAlertJob(SnapshotStateJob):
    """Compares revenue received on each closed UTC day with the product's earlier selling days."""

    open_schema = DAILY_INTAKE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: MasterLoader,
        clock_slack: timedelta = timedelta(0),
        spike_factor: float = SPIKE_FACTOR,
        min_earlier_days: int = MIN_EARLIER_DAYS,
    ):
        super().__init__(
            spark, folder, columns(product_id=LONG, received_date=DATE), clock_slack
        )
        self.products = products
        self.factor = spike_factor
        self.min_earlier_days = min_earlier_days
        self.alerts = self.table("alerts", ALERT_SCHEMA)
        self.waiting = UnmatchedTransactionBuffer(self)
        self._added = self.history(
            "added", DAILY_INTAKE_SCHEMA, "product_id", "received_date"
        )

    def intake(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, int, int]:
        """Return the batch's revenue delta per product and day, and its timestamp bounds.

        The delta is stored in case late data reopens a day.
        """
        sales = self.waiting.sales(
            self.admit(batch_df, batch_id), self.products(), batch_id
        )
        delta_df = sales.groupBy(
            "product_id", utc_date("received_at").alias("received_date")
        ).agg(revenue().alias("revenue"), F.lit(1).alias("days"))
        stored_df, timestamp_bounds = run_concurrently(
            self.spark,
            lambda: self._added.write(batch_id, delta_df),
            lambda: get_timestamp_bounds(sales),
        )
        return stored_df, *timestamp_bounds

    def nothing_new(self) -> DataFrame:
        return create_empty_df(self.spark, DAILY_INTAKE_SCHEMA)

    def settle(
        self, state_df: DataFrame, new_df: DataFrame, watermark: WatermarkUpdate
    ) -> dict[BatchLog, DataFrame]:
        daily_df = materialize(_aggregate_by_day(state_df.unionByName(new_df)))
        is_closed = _is_day_closed(watermark.after)
        next_state_df = daily_df.withColumn(
            "received_date", F.when(~is_closed, F.col("received_date"))
        )
        return {
            self.alerts: self._spikes(daily_df).filter(is_closed),
            self.open: _aggregate_by_day(next_state_df),
        }

    def reopened(self, new_df: DataFrame, watermark: WatermarkUpdate) -> DataFrame:
        """Restore each product's closed days from its earliest late date onward.

        Also returns negated rows that subtract those days from the product's rolled-up total.
        """
        was_closed = _is_day_closed(watermark.before)
        late_df = new_df.filter(was_closed)
        first_late_df = prepare_lookup(
            late_df.groupBy("product_id").agg(
                F.min("received_date").alias("first_late")
            )
        )
        history_df = self._added.around(late_df, watermark.batch).join(
            first_late_df, "product_id"
        )
        reopened_df = _aggregate_by_day(
            history_df.filter(
                was_closed & (F.col("received_date") >= F.col("first_late"))
            )
        )
        retractions_df = reopened_df.select(
            "product_id", F.lit(None), -F.col("revenue"), -F.col("days")
        )
        return reopened_df.union(retractions_df)

    def result(self) -> DataFrame:
        return self.standing(self.alerts)

    def _spikes(self, daily_df: DataFrame) -> DataFrame:
        prior_days_window = (
            Window.partitionBy("product_id")
            .orderBy(F.asc_nulls_first("received_date"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        earlier_revenue = F.col("earlier_revenue")
        earlier_days = F.col("earlier_days")
        return (
            daily_df.withColumn(
                "earlier_revenue", F.sum("revenue").over(prior_days_window)
            )
            .withColumn("earlier_days", F.sum("days").over(prior_days_window))
            .filter(earlier_days >= self.min_earlier_days)
            .filter(
                above_average(
                    F.col("revenue"), earlier_revenue, earlier_days, self.factor
                )
            )
            .withColumnRenamed("revenue", "daily_revenue")
            .withColumn(
                "earlier_average", earlier_revenue.cast("double") / earlier_days
            )
        )


def _is_day_closed(watermark_micros: int) -> Column:
    return F.unix_date("received_date") < watermark_micros // to_micros(
        timedelta(days=1)
    )


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    day_count = F.when(F.col("received_date").isNull(), F.sum("days")).otherwise(1)
    return df.groupBy("product_id", "received_date").agg(
        revenue("revenue").alias("revenue"), day_count.alias("days")
    )
