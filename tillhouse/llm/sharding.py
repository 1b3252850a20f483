"""Rendezvous hashing of records over weighted shards (Thaler and Ravishankar, 1998).

Each shard scores a record by hashing the record's key with the shard id. Scores are exponentially
distributed with the shard's weight as the rate, and the record goes to the lowest-scoring shard.
Shards therefore receive records in proportion to their weights, and adding, removing or reweighting
one moves records only into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import select_id_and_text, settle
from tillhouse.operators.ordered import with_preceding_sums

RECORD_OVERHEAD_BYTES = 16
_FRACTION_BITS = 52


def assign_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard id for ``key``. A shard with zero weight receives no records."""
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("shard weights must be finite, not negative and not all zero")

    def compute_score(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, shard), 64 - _FRACTION_BITS)
        return F.try_divide(-F.ln((bits + 0.5) / float(1 << _FRACTION_BITS)), weight)

    scores = F.transform(
        F.lit([float(weight) for weight in weights]),
        lambda weight, shard: F.struct(
            F.coalesce(compute_score(weight, shard), F.lit(math.inf)).alias("wait"),
            shard.alias("shard"),
        ),
    )
    return F.array_min(scores)["shard"]


def build_shard_manifest(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each document.

    Slots are consecutive from 0 within a shard, ordered by id. They are computed over range
    partitions, so no task holds a whole shard, and the texts are read once and never shuffled.

    Every row gets its own slot. Rows with the same id go to the same shard, as do rows with a null
    id. Null text counts as zero bytes, other columns are ignored, and empty input returns an empty
    manifest.
    """
    records = select_id_and_text(documents).select(
        "doc_id",
        (F.octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32("text").alias("text_crc32"),
        assign_shard(F.col("doc_id"), weights).alias("shard"),
    )
    order_cols = ["doc_id", "size", "text_crc32", "row"]
    # The row id breaks ties, so range partitioning can split any number of identical rows.
    materialized = settle(records.withColumn("row", F.monotonically_increasing_id()))
    return with_preceding_sums(
        materialized, {"slot": F.lit(1)}, order_cols, ["shard"]
    ).drop("row")


def write_shards(documents: DataFrame, weights: Sequence[float], path: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned as ``shard=<number>``.

    A large shard is written by several tasks. An input column named ``shard`` is replaced.
    """
    sharded = documents.withColumn(
        "shard", assign_shard(F.col("doc_id").cast("long"), weights)
    )
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
