"""Prepare a derived lookup table, usually per-key aggregates, for a join with a large table.

Spark plans such joins poorly. It cannot know the lookup's size in advance, so it shuffles the
large side first, and it never applies skew join optimisation when the other side is an aggregation
on the join key. Checkpointing the lookup and measuring its size solves both problems.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampType,
)

from tillhouse.schemas import TEXT
from tillhouse.session import materialize

BYTES_PER_VALUE = 16
BYTES_PER_NESTED_CHARACTER = 8
# Estimated ratio of in-memory size to compressed file size.
FILE_EXPANSION_FACTOR = 8

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for use as a lookup table, and broadcast it if it is small enough."""
    return broadcast_if_small(materialize(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df``, which should be cheap to scan, and broadcast it if within the threshold.

    Larger inputs fall back to a shuffle join, where Spark handles skew. An empty input returns
    ``limit(0)`` so that the optimizer can eliminate the join and the operations that depend on it.
    """
    (total_bytes,) = df.agg(F.sum(reduce(add, map(bytes_of, df.schema)))).first()
    if total_bytes is None:
        return df.limit(0)
    return F.broadcast(df) if fits_broadcast(df.sparkSession, total_bytes) else df


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Whether that many bytes are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        size <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def is_known_small(df: DataFrame) -> bool:
    """Check whether a stored table fits a broadcast from its file size, without running a job."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size == 0 or fits_broadcast(df.sparkSession, size * FILE_EXPANSION_FACTOR)


def bytes_of(field: StructField) -> Column:
    """Conservatively estimate a value's size in bytes, using string length for nested types."""
    if isinstance(field.dataType, _FIXED_WIDTH):
        return F.lit(BYTES_PER_VALUE)
    string_bytes = F.coalesce(
        F.octet_length(F.col(field.name).cast("string")), F.lit(0)
    ).cast("long")
    return BYTES_PER_VALUE + string_bytes * (
        1 if field.dataType == TEXT else BYTES_PER_NESTED_CHARACTER
    )
