"""DataFrame helpers shared by the corpus operators."""

import ctypes
import os
import platform
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField

import tillhouse
from tillhouse.llm.texts import CHUNK_BYTES, chunk_batches
from tillhouse.operators.lookup import bytes_of
from tillhouse.session import materialize, enable_skew_join_optimization

# Broadcasting metadata avoids shuffling document text, so it pays off well above Spark's threshold.
BROADCAST_CONFIG_KEY = "spark.tillhouse.llm.broadcastBytes"
BROADCAST_THRESHOLD_BYTES = 24 << 20

_BYTES_PER_ROW = 16
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


def configure_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks over long texts, without overriding user settings."""
    enable_skew_join_optimization(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")
    # Let local workers import the library from the driver's path, even if it is not installed.
    environment = spark.sparkContext.environment
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep)]
    paths.append(str(Path(tillhouse.__file__).parents[1]))
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, releasing unused worker memory before and after."""

    def transform_with_cleanup(batches: Batches) -> Batches:
        release_memory()
        yield from transform(batches)
        release_memory()

    configure_session(df.sparkSession)
    return df.mapInArrow(transform_with_cleanup, schema)


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark clean up its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        # The setting is read when a DataFrame is created, so a new one is needed.
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the estimated size is within the threshold, else a sort-merge join.

    Expects a narrow, materialized DataFrame.
    """

    def estimate_bytes(field: StructField) -> Column:
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            return 32 + 8 * F.coalesce(F.array_size(field.name), F.lit(0)).cast("long")
        return F.lit(8) if isinstance(data_type, NumericType) else bytes_of(field)

    (size,) = df.agg(F.sum(sum(map(estimate_bytes, df.schema), _BYTES_PER_ROW))).first()
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(BROADCAST_THRESHOLD_BYTES))
    )
    return F.broadcast(df) if (size or 0) <= threshold else df.hint("merge")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the lexicographically greatest text.

    Only ids are shuffled, except for rows with duplicate ids, which are shuffled in full.
    """
    configure_session(documents.sparkSession)
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = broadcast_if_small(settle(duplicate_ids))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text")))
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "left_semi")
        .select(F.struct("*").alias("document"), rank.alias("rank"))
        .filter("rank = 1")
        .select("document.*")
    )
    return valid_docs.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"))


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def filter_by_text(
    documents: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Filter with a vectorized predicate over chunks of texts. Only ``text`` is sent to Python."""
    configure_session(documents.sparkSession)

    @F.arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts})], size)
        return pa.array(np.concatenate([predicate(chunk["text"]) for chunk in chunks]))

    # Mark the UDF nondeterministic so that Spark evaluates it once and does not push it down.
    return documents.filter(
        predicate_udf.asNondeterministic()(F.col("text").cast("string"))
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``rejected``, preserving all columns."""
    rejected_ids = broadcast_if_small(settle(rejected.select("doc_id")))
    return documents.alias("kept").join(
        rejected_ids.alias("gone"),
        F.col("kept.doc_id").eqNullSafe(F.col("gone.doc_id")),
        "left_anti",
    )


def release_memory() -> None:
    """Return unused memory to the operating system.

    Arrow and libc each retain freed memory, so a process would otherwise hold both their peaks.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
