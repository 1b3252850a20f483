"""Spark session configuration and helpers for partitioning, checkpointing and concurrency."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
SKEW_JOIN_CONF_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Stream segments reuse the same generated code, which exceeds the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A long-running stream would otherwise keep the checkpoints of every segment.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Spark sizes tasks by compressed bytes. A sales row is about 15 bytes compressed but 10-20x larger
# in a sort or hash table, so the default sizes would cause tasks to spill.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

_MAX_SIZE_ESTIMATE_BYTES = 2**1500

T = TypeVar("T")


def build_session(master: str | None = None, **extra_conf: str) -> SparkSession:
    """Get or create the warehouse's Spark session. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_CONF, **extra_conf}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization even if it adds a shuffle, unless already configured.

    By default Spark does not split skewed partitions when the next operator can reuse the join's
    partitioning. A join on product followed by a per-product aggregation hits this case, and would
    send every sale of the top product to one task once the product master is too big to broadcast.
    """
    if spark.conf.get(SKEW_JOIN_CONF_KEY, None) is None:
        spark.conf.set(SKEW_JOIN_CONF_KEY, "true")


def configure_task_sizes(spark: SparkSession) -> None:
    """Apply partition size settings tuned for sales tables, unless already configured."""
    for key, size in TASK_SIZE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def repartition_for_fanout(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` before a step that outputs far more rows than it reads.

    The partition count is explicit because adaptive query execution sizes partitions by input
    bytes and would coalesce this work into a few long-running tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return df.repartition(max(shuffle_partitions, task_slots(spark), at_least), *keys)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return a job's output path: ``work_dir``, or a unique path under the shared directory."""
    return (
        work_dir.rstrip("/")
        if work_dir
        else f"{get_shared_dir(spark)}/tillhouse-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    get_shared_dir(spark)
    checkpointed_df = df.checkpoint()
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop the
    # estimate's digit count doubles with each iteration, until query planning takes minutes.
    if (
        checkpointed_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < _MAX_SIZE_ESTIMATE_BYTES
    ):
        return checkpointed_df
    jdf_without_stats = spark._jsparkSession.createDataFrame(
        checkpointed_df._jdf.rdd(), checkpointed_df._jdf.schema()
    )
    return DataFrame(jdf_without_stats, spark)


def pin_partitions(df: DataFrame) -> DataFrame:
    """Run the shuffles in ``df`` once so that every later use reads the same partitions.

    No data is copied. Partitions lost with an executor are recomputed with the same boundaries.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, df._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use idle task slots.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
