"""Tables written idempotently, one numbered batch at a time.

Batch ``n`` reads only the output of earlier batches and overwrites the output of any previous
attempt at ``n``. Retrying a batch is therefore idempotent, which turns the at-least-once delivery
of ``foreachBatch`` into exactly-once results.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schemas import LONG, columns, concat_schemas
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.tables import ParquetTable, create_empty_df

_PREFIX = "batch="


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table with one atomically written ``batch=<n>`` partition per batch."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return its rows as read back from storage."""
        if HadoopFileSystem(self.spark, self.path).exists(self._folder(batch_id + 1)):
            raise RuntimeError(
                f"{self.path} is already past batch {batch_id}; a stream that has lost its "
                "checkpoint must start again in a new folder"
            )
        ParquetTable(self.spark, self._folder(batch_id), self.schema).replace(df)
        return self.read_batches([batch_id])

    def batches(self, before: int | None = None) -> list[int]:
        """Return the stored batch ids in ascending order."""
        dir_names = HadoopFileSystem(self.spark, self.path).names(self.path)
        batch_ids = sorted(int(name.removeprefix(_PREFIX)) for name in dir_names)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, for append-only tables."""
        return self.read_batches(self.batches(before))

    def last_batch(self, before: int | None = None) -> int:
        """Return the latest batch id, or -1. Passing ``before`` avoids a directory listing."""
        if before is None:
            return self.next_batch() - 1
        fs = HadoopFileSystem(self.spark, self.path)
        return next(
            (n for n in reversed(range(before)) if fs.exists(self._folder(n))), -1
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        last_batch_id = self.last_batch(before)
        return self.read_batches([last_batch_id] if last_batch_id >= 0 else [])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._scan([self._folder(batch_id) for batch_id in batch_ids])

    def read_numbered(self) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        schema = concat_schemas(self.schema, columns(batch=LONG))
        if not self.batches():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_PREFIX}{batch_id}"


class BatchMarker:
    """An integer persisted from one batch to the next, such as a watermark."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, columns(value=LONG))
        self._last_written: tuple[int, int] | None = None

    def before(self, batch_id: int) -> int | None:
        if self._last_written and self._last_written[0] == batch_id - 1:
            return self._last_written[1]
        row = self._log.latest(batch_id).first()
        return row.value if row else None

    def write(self, batch_id: int, value: int) -> None:
        marker_df = self._log.spark.range(1, numPartitions=1).select(
            F.lit(value).alias("value")
        )
        self._log.write(batch_id, marker_df)
        self._last_written = batch_id, value


class RunningTotals:
    """Persisted aggregates that are updated incrementally by each batch.

    ``merge`` reduces partial aggregates to one row per key. Compacted totals are written every
    ``merge_every`` batches; other batches write only their increments, which are merged on read.
    This avoids rewriting a large table for every small batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        merge_every: int = 1,
    ):
        self._totals = BatchLog(spark, f"{path}/totals", schema)
        self._increments = BatchLog(spark, f"{path}/increments", schema)
        self._merge = merge
        self._merge_every = merge_every

    def add(self, batch_id: int, increments: DataFrame) -> None:
        if (batch_id + 1) % self._merge_every:
            self._increments.write(batch_id, self._merge(increments))
        else:
            pending_increments = self._increments.read_batches(
                self._unmerged_batches(batch_id)
            )
            partial_totals = (
                self._totals.latest(batch_id)
                .unionByName(pending_increments)
                .unionByName(increments)
            )
            self._totals.write(batch_id, self._merge(partial_totals))

    def merge_now(self) -> None:
        """Compact pending increments into the totals. Do not call while a batch is in progress."""
        if batch_ids := self._unmerged_batches():
            self._totals.write(batch_ids[-1], self.read())

    def read(self) -> DataFrame:
        totals = self._totals.latest()
        if batch_ids := self._unmerged_batches():
            return self._merge(
                totals.unionByName(self._increments.read_batches(batch_ids))
            )
        return totals

    def _unmerged_batches(self, before: int | None = None) -> list[int]:
        end = self._increments.next_batch() if before is None else before
        return list(range(self._totals.last_batch(before) + 1, end))
