"""Base classes for streaming jobs.

Duplicates must be detected and new sales counted no matter how late they arrive. Spark's built-in
watermarking guarantees neither, so the jobs keep their state in tables alongside their results and
process each micro-batch with the same batch operators as the rest of the warehouse.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.operators.dedup import absent_from
from tillhouse.operators.enrich import deduplicate_feed
from tillhouse.operators.lookup import prepare_lookup
from tillhouse.schemas import ACCEPTED_FEED_SCHEMA, LINE_KEY
from tillhouse.session import (
    materialize,
    run_concurrently,
    enable_skew_join_optimization,
)
from tillhouse.sources.batch_log import BatchLog, BatchMarker
from tillhouse.sources.history import CompactedHistory
from tillhouse.sources.tables import create_empty_df

# Sentinel watermarks, in epoch microseconds, that fall before and after every timestamp.
MIN_TIMESTAMP_MICROS = -(2**62)
MAX_TIMESTAMP_MICROS = 2**62


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


class MicroBatchJob(ABC):
    """A job that processes a stream in micro-batches and keeps all its state in ``folder``.

    A new job on the same folder resumes from the last checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, it is retried with the same arguments."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query in the background, passing any options to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.foreachBatch(self._read_once).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data in micro-batches, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Finalize the job once an ended stream is fully processed. Does nothing by default."""

    def table(self, name: str, schema: StructType) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)

    def history(self, name: str, schema: StructType, *key: str) -> CompactedHistory:
        return CompactedHistory(self.spark, f"{self.folder}/{name}", schema, key)

    def _read_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.process(batch_df, batch_id)
        finally:
            batch_df.unpersist()


class FeedJob(MicroBatchJob):
    """A job that deduplicates the transaction feed across batches, keeping the first arrival."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str] = LINE_KEY):
        super().__init__(spark, folder)
        self.admitted = self.history("admitted", ACCEPTED_FEED_SCHEMA, *key)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the transactions not seen in any earlier batch."""
        key = self.admitted.key
        seen_df = self.admitted.around(batch_df, before=batch_id)
        deduplicated_df = deduplicate_feed(batch_df, key, whole=True)
        return self.admitted.write(batch_id, absent_from(deduplicated_df, seen_df, key))


class WatermarkUpdate(NamedTuple):
    """The watermark before and after a batch, and whether the batch contains late data."""

    batch: int
    before: int
    after: int
    ran_back: bool


class WatermarkedJob(FeedJob):
    """A feed job that emits a result once the ingestion-time watermark has passed it.

    The watermark is the latest ``received_at`` seen minus ``clock_slack``, and never decreases. A
    row that arrives behind the watermark reopens the results it affects: their keys are written to
    ``withdrawn``, which retracts their output from earlier batches, and they are recomputed. A
    larger ``clock_slack`` therefore only makes retractions rarer; the final result is the same.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        result_key_schema: StructType,
        clock_slack: timedelta,
    ):
        super().__init__(spark, folder)
        self.withdrawn = self.table("withdrawn", result_key_schema)
        self.slack = to_micros(clock_slack)
        self._horizon = BatchMarker(spark, f"{folder}/horizon")

    @abstractmethod
    def advance(
        self, new_df: DataFrame, watermark: WatermarkUpdate
    ) -> dict[BatchLog, DataFrame]:
        """Return the rows to write to each table, given the output of :meth:`intake`."""

    def intake(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, int, int]:
        """Return the batch's new rows and their earliest and latest ``received_at``."""
        new_df = self.admit(batch_df, batch_id)
        return new_df, *get_timestamp_bounds(new_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df, earliest, latest = self.intake(batch_df, batch_id)
        previous = self._horizon_before(batch_id)
        watermark = WatermarkUpdate(
            batch_id, previous, max(previous, latest - self.slack), earliest < previous
        )
        outputs = self.advance(new_df, watermark).items()
        writes = [partial(table.write, batch_id, df) for table, df in outputs]
        run_concurrently(
            self.spark, *writes, partial(self._horizon.write, batch_id, watermark.after)
        )

    def finish(self) -> None:
        """Flush all open results once an ended feed is fully processed.

        The results are written under the next batch ID. If the feed resumes, that batch overwrites
        them and the job continues as if it had never finished.
        """
        batch_id = self.admitted.next_batch()
        watermark = WatermarkUpdate(
            batch_id, self._horizon_before(batch_id), MAX_TIMESTAMP_MICROS, False
        )
        outputs = self.advance(self.nothing_new(), watermark).items()
        run_concurrently(
            self.spark, *(partial(table.write, batch_id, df) for table, df in outputs)
        )

    def nothing_new(self) -> DataFrame:
        return create_empty_df(self.spark, ACCEPTED_FEED_SCHEMA)

    def withdraw(self, reopened_df: DataFrame, batch_id: int) -> DataFrame:
        """Retract earlier results for the keys in ``reopened_df`` and return those keys."""
        return self.withdrawn.write(
            batch_id, reopened_df.select(*self.withdrawn.schema.names).distinct()
        )

    def standing(self, result_log: BatchLog) -> DataFrame:
        """Return the result rows that have not been retracted by a later batch."""
        if not self.withdrawn.batches():
            return result_log.read()
        key = self.withdrawn.schema.names
        retractions_df = self.withdrawn.read_numbered()
        valid_from_df = retractions_df.groupBy(*key).agg(
            F.max("batch").alias("valid_from")
        )
        return (
            result_log.read_numbered()
            .join(prepare_lookup(valid_from_df), key, "left")
            .filter(F.col("batch") >= F.coalesce("valid_from", F.lit(0)))
            .select(*result_log.schema.names)
        )

    def _horizon_before(self, batch_id: int) -> int:
        watermark_micros = self._horizon.before(batch_id)
        return MIN_TIMESTAMP_MICROS if watermark_micros is None else watermark_micros


class SnapshotStateJob(WatermarkedJob):
    """A watermarked job whose state is small enough to snapshot to ``open`` in every batch."""

    open_schema: StructType

    @property
    def open(self) -> BatchLog:
        return self.table("open", self.open_schema)

    @abstractmethod
    def settle(
        self, state_df: DataFrame, new_df: DataFrame, watermark: WatermarkUpdate
    ) -> dict[BatchLog, DataFrame]:
        """Return the rows to write to each result table, and the next state under ``self.open``."""

    @abstractmethod
    def reopened(self, new_df: DataFrame, watermark: WatermarkUpdate) -> DataFrame:
        """Return the state to restore for late data, replacing any open rows with the same keys."""

    def advance(
        self, new_df: DataFrame, watermark: WatermarkUpdate
    ) -> dict[BatchLog, DataFrame]:
        state_df = self.open.latest(before=watermark.batch)
        if watermark.ran_back:
            reopened_df = materialize(self.reopened(new_df, watermark))
            retracted_keys = self.withdraw(reopened_df, watermark.batch)
            state_df = absent_from(
                state_df, retracted_keys, retracted_keys.columns
            ).unionByName(reopened_df)
        outputs = self.settle(state_df, new_df, watermark)
        if watermark.after == MAX_TIMESTAMP_MICROS:
            del outputs[self.open]
        return outputs


def get_timestamp_bounds(df: DataFrame) -> tuple[int, int]:
    """Return the earliest and latest ``received_at`` in epoch microseconds.

    Returns ``(MAX_TIMESTAMP_MICROS, MIN_TIMESTAMP_MICROS)`` if ``df`` is empty.
    """
    received_micros = F.unix_micros("received_at")
    earliest, latest = df.agg(F.min(received_micros), F.max(received_micros)).first()
    return (
        (MAX_TIMESTAMP_MICROS, MIN_TIMESTAMP_MICROS)
        if latest is None
        else (earliest, latest)
    )
