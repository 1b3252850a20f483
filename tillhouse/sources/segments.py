"""Stream landing folders in bounded segments (micro-batches) and replay archives through them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import task_slots
from tillhouse.sources.csv_input import with_file_metadata
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.swap import DirectorySwap
from tillhouse.sources.tables import COMPRESSION

MIN_SEGMENTS = 3
ROWS_PER_FILE = 4_000_000


@dataclass(frozen=True)
class LandingZone:
    """A landing folder of Parquet files, read oldest first with an optional per-trigger limit."""

    spark: SparkSession
    folder: str
    schema: StructType
    files_per_segment: int | None

    def stream(self) -> DataFrame:
        return (
            _build_stream_reader(self.spark, self.files_per_segment)
            .schema(self.schema)
            .parquet(self.folder)
        )


class ArchiveReplay:
    """Splits an archived table into segments to be streamed in ``order_col`` order.

    Used to backfill a streaming job. Each segment has one file per task slot and file size is
    bounded, so a larger table produces more segments rather than larger ones. A segment lands only
    after the previous one is processed, so ordering does not depend on file modification times.
    Existing segments are reused so that an interrupted backfill can resume.
    """

    def __init__(
        self,
        df: DataFrame,
        order_col: str,
        folder: str,
        min_segments: int = MIN_SEGMENTS,
    ):
        spark = df.sparkSession
        self._landing = LandingZone(spark, f"{folder}/landed", df.schema, None)
        self._waiting = f"{folder}/waiting"
        self._files = HadoopFileSystem(spark, folder)
        if not self._files.exists(self._waiting):
            partitioned_df = df.repartitionByRange(
                _file_count(df.count(), spark, min_segments), order_col
            )
            segment_id = F.format_string(
                "%010d", F.floor(F.spark_partition_id() / task_slots(spark))
            )
            with DirectorySwap(spark, self._waiting).whole() as staging_path:
                writer = partitioned_df.withColumn(
                    "segment", segment_id
                ).write.partitionBy("segment")
                writer.parquet(staging_path, compression=COMPRESSION)
        self._files.make_folder(self._landing.folder)

    def stream(self) -> DataFrame:
        return self._landing.stream()

    def waiting_segments(self) -> list[str]:
        return self._files.names(self._waiting)

    def land(self, segment: str) -> None:
        self._files.move(
            f"{self._waiting}/{segment}", f"{self._landing.folder}/{segment}"
        )


def replay_segments(query: StreamingQuery, replays: Sequence[ArchiveReplay]) -> None:
    """Replay the pending segments through a running query one at a time, then stop the query."""

    def await_processing() -> None:
        # The first call can return based on a file listing that began before the segment landed.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        await_processing()
        for segments in zip_longest(*(replay.waiting_segments() for replay in replays)):
            for replay, segment in zip(replays, segments, strict=True):
                if segment:
                    replay.land(segment)
            await_processing()
    finally:
        query.stop()


def land_unordered(
    df: DataFrame, folder: str, min_segments: int = MIN_SEGMENTS
) -> LandingZone:
    """Write an archive to a landing folder without a shuffle, for order-independent jobs."""
    spark = df.sparkSession
    if not HadoopFileSystem(spark, folder).exists(folder):
        row_count = df.count()
        rows_per_file = math.ceil(
            row_count / _file_count(row_count, spark, min_segments)
        )
        with DirectorySwap(spark, folder).whole() as staging_path:
            writer = df.write.option("maxRecordsPerFile", rows_per_file)
            writer.parquet(staging_path, compression=COMPRESSION)
    return LandingZone(spark, folder, df.schema, task_slots(spark))


def read_csv_stream(
    spark: SparkSession, folder: str, files_per_segment: int
) -> DataFrame:
    """Stream raw CSV lines from a landing folder, with source file metadata."""
    return with_file_metadata(
        _build_stream_reader(spark, files_per_segment).text(folder, lineSep="\n")
    )


def _file_count(row_count: int, spark: SparkSession, min_segments: int) -> int:
    return max(min_segments * task_slots(spark), math.ceil(row_count / ROWS_PER_FILE))


def _build_stream_reader(
    spark: SparkSession, files_per_segment: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        # By default, files modified over a week before the newest file are silently skipped.
        maxFileAge="36500d",
        # Disable partition discovery, which also lets a job switch to another landing folder.
        recursiveFileLookup=True,
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_segment)
        if files_per_segment
        else reader
    )
