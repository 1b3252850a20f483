"""Sessionization of order lines into deliveries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.schemas import TIMESTAMP, LONG, columns
from tillhouse.session import materialize
from tillhouse.sources.batch_log import BatchLog
from tillhouse.streaming.job import SnapshotStateJob, WatermarkUpdate, to_micros

SESSION_GAP = timedelta(minutes=30)

DELIVERY_SCHEMA = columns(
    order_id=LONG,
    first_received_at=TIMESTAMP,
    last_received_at=TIMESTAMP,
    line_count=LONG,
    units=LONG,
)


class OrderAssemblyJob(SnapshotStateJob):
    """Groups each order's lines into sessions (deliveries), split by gaps longer than ``session_gap``."""

    open_schema = DELIVERY_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        clock_slack: timedelta = timedelta(0),
        session_gap: timedelta = SESSION_GAP,
    ):
        super().__init__(spark, job_dir, columns(order_id=LONG), clock_slack)
        self.quiet = to_micros(session_gap)
        self.deliveries = self.table("deliveries", DELIVERY_SCHEMA)

    def settle(
        self, state: DataFrame, new_lines: DataFrame, watermark: WatermarkUpdate
    ) -> dict[BatchLog, DataFrame]:
        sessions = materialize(
            self._join_up(state.unionByName(_lines_to_spans(new_lines)))
        )
        is_closed = F.unix_micros("last_received_at") + self.quiet < watermark.after
        return {
            self.deliveries: sessions.filter(is_closed),
            self.open: sessions.filter(~is_closed),
        }

    def reopened(self, new_lines: DataFrame, watermark: WatermarkUpdate) -> DataFrame:
        """Return spans for all earlier lines of orders that received a line behind the watermark."""
        late = new_lines.filter(F.unix_micros("received_at") < watermark.before)
        return _lines_to_spans(
            self.admitted.around(late, watermark.batch).join(
                late, "order_id", "left_semi"
            )
        )

    def result(self) -> DataFrame:
        return self.standing(self.deliveries)

    def _join_up(self, spans: DataFrame) -> DataFrame:
        """Merge each order's spans that are at most the session gap apart.

        Spans that start in the same gap-sized time bucket always belong to the same session.
        Pre-aggregating them limits the window to one row per bucket, regardless of order size.
        """
        start = F.unix_micros("first_received_at")
        end = F.unix_micros("last_received_at")
        order_window = Window.partitionBy("order_id").orderBy("first_received_at")
        prev_max_end = F.max(end).over(
            order_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        buckets = _merge_spans(spans, start - F.pmod(start, F.lit(self.quiet)))
        sessionized = buckets.withColumn(
            "after_gap", start - prev_max_end > self.quiet
        ).withColumn("delivery", F.count_if("after_gap").over(order_window))
        return _merge_spans(sessionized, F.col("delivery"))


def _lines_to_spans(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_id",
        F.col("received_at").alias("first_received_at"),
        F.col("received_at").alias("last_received_at"),
        F.lit(1).alias("line_count"),
        F.col("quantity").alias("units"),
    )


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("order_id", group_key.alias("part"))
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
        )
        .drop("part")
    )
