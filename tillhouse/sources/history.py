"""A compacted batch log whose per-batch lookup cost does not grow with the length of the log."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import prune_by_key_values, compute_extent, overlaps
from tillhouse.operators.lookup import is_known_small
from tillhouse.schemas import TIMESTAMP
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.swap import DirectorySwap
from tillhouse.sources.tables import COMPRESSION

MERGED_AT_ONCE = 8
ROWS_PER_FILE = 4_000_000


@dataclass(frozen=True)
class CompactedHistory(BatchLog):
    """Compacts every eight batches into a sorted run, every eight runs into a larger one, etc.

    Each run is range-partitioned by ``key`` and stores per-file min/max statistics. A lookup reads
    the few uncompacted batches and uses the statistics to skip run files that cannot match. Rows
    never expire. The first key column must be an integer.
    """

    key: Sequence[str]

    def write(self, batch: int, df: DataFrame) -> DataFrame:
        stored_df = super().write(batch, df)
        # Compact only earlier batches, since the current one is not final yet.
        if batch and batch % MERGED_AT_ONCE == 0:
            self._merge(batch - _max_run_length(batch), batch)
        return stored_df

    def read(self, before: int | None = None) -> DataFrame:
        return self._rows(
            *self._parts(0, self.next_batch() if before is None else before)
        )

    def around(self, incoming_df: DataFrame, before: int) -> DataFrame:
        """Return a superset of earlier rows that match ``incoming_df`` on the first key column."""
        if before <= MERGED_AT_ONCE // 2 and is_known_small(
            history_df := self.read(before)
        ):
            return history_df
        column = self.key[0]
        count, ranges = compute_extent(incoming_df, column)
        return prune_by_key_values(
            self.within(column, ranges, before), incoming_df, column, count
        )

    def within(
        self, column: str, ranges: Sequence[tuple[int, int]], before: int
    ) -> DataFrame:
        """Return earlier rows whose ``column`` falls in any of the inclusive ``ranges``.

        ``column`` is the first key column, or a timestamp column with ranges in epoch microseconds.
        """
        run_paths, paths = self._parts(0, before)
        if run_paths:
            schema = f"file string, low_{column} long, high_{column} long"
            stats_df = self.spark.read.schema(schema).parquet(
                *(f"{path}/files" for path in run_paths)
            )
            has_overlap = overlaps(
                F.col(f"low_{column}"), F.col(f"high_{column}"), ranges
            )
            # This collects only file names, which the driver needs anyway to plan the scan.
            paths += [
                f"{self.path}_runs/{row.file}"
                for row in stats_df.filter(has_overlap).collect()
            ]
        value = self._as_number(column)
        return self._scan(paths).filter(overlaps(value, value, ranges))

    def _parts(self, first: int, end: int) -> tuple[list[str], list[str]]:
        """Return the fewest run and single-batch paths that cover batches ``[first, end)``."""
        fs = HadoopFileSystem(self.spark, self.path)
        run_paths = []
        batch_paths = []
        while end > first:
            length = _max_run_length(end)
            while length > 1 and not fs.exists(self._run(end - length, end)):
                length //= MERGED_AT_ONCE
            if length > 1:
                run_paths.append(self._run(end - length, end))
            else:
                batch_paths.append(self._folder(end - 1))
            end -= length
        return run_paths, batch_paths

    def _merge(self, first: int, end: int) -> None:
        run_path = self._run(first, end)
        if HadoopFileSystem(self.spark, run_path).exists(run_path):
            return
        df = self._rows(*self._parts(first, end))
        num_files = max(1, math.ceil(df.count() / ROWS_PER_FILE))
        sorted_df = df.repartitionByRange(num_files, *self.key).sortWithinPartitions(
            *self.key
        )
        stats_cols = [
            self.key[0],
            *(field.name for field in self.schema if field.dataType == TIMESTAMP),
        ]
        bounds = [
            agg_func(self._as_number(column)).alias(f"{prefix}_{column}")
            for column in stats_cols
            for prefix, agg_func in (("low", F.min), ("high", F.max))
        ]
        with DirectorySwap(self.spark, run_path).whole() as staging_path:
            sorted_df.write.parquet(f"{staging_path}/rows", compression=COMPRESSION)
            file_path = F.concat(
                F.lit(f"{first}-{end}/rows/"), "_metadata.file_name"
            ).alias("file")
            self._rows([staging_path], []).groupBy(file_path).agg(
                *bounds
            ).write.parquet(f"{staging_path}/files")

    def _rows(self, run_paths: Sequence[str], batch_paths: Sequence[str]) -> DataFrame:
        return self._scan([*(f"{path}/rows" for path in run_paths), *batch_paths])

    def _run(self, first: int, end: int) -> str:
        return f"{self.path}_runs/{first}-{end}"

    def _as_number(self, column: str) -> Column:
        return (
            F.unix_micros(column)
            if self.schema[column].dataType == TIMESTAMP
            else F.col(column)
        )


def _max_run_length(end: int) -> int:
    """Return the maximum number of batches in a run that ends at batch ``end`` (exclusive)."""
    length = 1
    while end % (length * MERGED_AT_ONCE) == 0:
        length *= MERGED_AT_ONCE
    return length
