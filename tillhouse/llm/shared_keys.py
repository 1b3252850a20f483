"""Find which of each row's hash keys occur more than once in the dataset, with their total counts.

Exploding, counting and joining back would cost one Spark row per shingle in the corpus. Instead,
keys are shuffled in arrays, at about nine bytes each, and keys that occur once are not sent back:

1. A task takes a block of rows and hash-partitions its keys into buckets.
2. Each bucket counts its keys, and returns those that occur more than once to their source blocks.
3. Each block passes the results to the caller, ordered by row id.

Only a key's first posting in a block is sent to the key's bucket, carrying the block's count. The
others are routed by row id and receive the total in step 3. A hot key therefore reaches its bucket
only once per block, as in a partial aggregation.

With millions of buckets, a block would send only one key to each, and a bucket would receive a hot
key from millions of blocks. In that case keys are routed in several hops, each of which resolves
one digit of the bucket id. Counts are pre-aggregated again at every hop, and the results return
along the reverse route.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import from_lists, mix64, lengths_to_offsets, to_lists
from tillhouse.llm.frames import Batches, map_batches
from tillhouse.session import task_slots

# Target size of a block or bucket, which bounds the memory use of every stage.
POSTINGS_PER_GROUP = 1 << 19
# Maximum destination buckets per hop. For word shingles, one hop handles 50 GB and two 800 TB.
FAN_OUT = 1 << 14

_MESSAGE_SCHEMA = (
    "receiver long, sender long, keys array<long>, owner_steps array<long>,"
    " tags array<int>, counts array<long>"
)
# Postings relayed between buckets must also carry the id of their source block.
_RELAYED_MESSAGE_SCHEMA = f"{_MESSAGE_SCHEMA}, blocks array<long>"


class Postings(NamedTuple):
    """Occurrences of 64-bit keys, each with its owning row's id, a caller-defined tag and a count."""

    keys: np.ndarray
    owners: np.ndarray
    tags: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, owners: np.ndarray, tags: np.ndarray) -> "Postings":
        counts = np.ones(len(keys), np.int64)
        return cls(keys.view(np.uint64), owners, tags.astype(np.int32), counts)

    def take(self, indices: np.ndarray) -> "Postings":
        return Postings(*(column.take(indices) for column in self))


class Routes(NamedTuple):
    """A routing plan in which bucket ids have ``hops`` digits in base ``radix``."""

    hops: int
    radix: int

    @classmethod
    def over(cls, num_buckets: int, fan_out: int) -> "Routes":
        """Return the plan with the fewest hops that addresses at least ``num_buckets`` buckets."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        hops = 1
        while fan_out**hops < num_buckets:
            hops += 1
        return cls(hops, min(fan_out, math.ceil(num_buckets ** (1 / hops))))

    def bucket_of(self, values: np.ndarray) -> np.ndarray:
        return (mix64(values.view(np.uint64)) % self.radix**self.hops).view(np.int64)

    def step(self, bucket: int, routing_keys: np.ndarray, hop: int) -> np.ndarray:
        """Return ``bucket`` with this hop's digit taken from each routing key's target bucket."""
        place_value = self.radix**hop
        digits = self.bucket_of(routing_keys) // place_value % self.radix
        return bucket + (digits - bucket // place_value % self.radix) * place_value


def find_shared_keys(
    df: DataFrame,
    emit_postings: Callable[[Batches], Iterable[Postings]],
    build_output: Callable[[Postings], pa.Table],
    schema: str,
    expected_postings: float,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Count the keys ``emit_postings`` extracts from ``df``, whose first column is a unique long id.

    ``build_output`` receives the postings whose key occurs at least twice, with the key's total
    count, ordered by owner and with no owner's postings split between calls. It returns rows
    matching ``schema``. ``expected_postings`` and ``fan_out`` tune the shuffles and do not affect
    the result.
    """
    num_buckets = math.ceil(expected_postings / POSTINGS_PER_GROUP)
    routes = Routes.over(max(num_buckets, 2 * task_slots(df.sparkSession)), fan_out)

    def send_postings(batches: Batches) -> Batches:
        for block in _batch_postings(emit_postings(batches)):
            block_id = block.owners[:1]
            block, routing_keys = _pre_aggregate_counts(block)
            yield _pack_messages(
                block,
                block_id[0],
                routes.step(routes.bucket_of(block_id)[0], routing_keys, 0),
            )

    def receive_totals(parcels: pa.Table) -> pa.Table:
        postings = _propagate_totals(_unpack_messages(parcels))
        return build_output(postings.take(np.argsort(postings.owners, kind="stable")))

    # Sort so that a retried task builds the same blocks as its first attempt.
    parcels = map_batches(
        df.sortWithinPartitions(df.columns[0]), send_postings, _MESSAGE_SCHEMA
    )
    for hop in range(1, routes.hops):
        parcels = _apply_by_receiver(
            parcels,
            partial(_route_forward, routes=routes, hop=hop),
            _RELAYED_MESSAGE_SCHEMA,
        )
    for hop in reversed(range(routes.hops)):
        route_back = partial(_route_back, routes=routes, hop=hop)
        parcels = _apply_by_receiver(
            parcels, route_back, _RELAYED_MESSAGE_SCHEMA if hop else _MESSAGE_SCHEMA
        )
    return _apply_by_receiver(parcels, receive_totals, schema)


def _apply_by_receiver(
    parcels: DataFrame, handler: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def apply_handler(group: pa.Table) -> pa.Table:
        return handler(group)

    return parcels.groupBy("receiver").applyInArrow(apply_handler, schema)


def _route_forward(parcels: pa.Table, routes: Routes, hop: int) -> pa.Table:
    # Sort so that a retried task picks the same postings to carry the counts.
    parcels, bucket = parcels.sort_by("sender"), parcels["receiver"][0].as_py()
    postings, routing_keys = _pre_aggregate_counts(_unpack_messages(parcels))
    receivers = routes.step(bucket, routing_keys, hop)
    return pa.table(
        _pack_messages(postings, bucket, receivers, _get_source_blocks(parcels))
    )


def _route_back(parcels: pa.Table, routes: Routes, hop: int) -> pa.Table:
    bucket = parcels["receiver"][0].as_py()
    postings = _unpack_messages(parcels)
    source_blocks = _get_source_blocks(parcels)
    if hop == routes.hops - 1:
        labels = pd.factorize(postings.keys)[0]
        totals = _sum_by_label(labels, postings.counts).take(labels) * (
            postings.counts > 0
        )
        shared_indices = np.flatnonzero(totals != 1)
        postings = postings._replace(counts=totals).take(shared_indices)
        source_blocks = source_blocks.take(shared_indices)
    else:
        postings = _propagate_totals(postings)
    if hop == 0:
        return pa.table(_pack_messages(postings, bucket, source_blocks))
    return pa.table(
        _pack_messages(
            postings, bucket, routes.step(bucket, source_blocks, hop), source_blocks
        )
    )


def _batch_postings(chunks: Iterable[Postings]) -> Iterator[Postings]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk.keys)
        if size >= POSTINGS_PER_GROUP:
            block = Postings(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer, size = [], 0
            yield block
    if size:
        yield Postings(*map(np.concatenate, zip(*buffer, strict=True)))


def _pre_aggregate_counts(postings: Postings) -> tuple[Postings, np.ndarray]:
    """Sum each key's counts into its first posting; return the postings and their routing keys."""
    labels = pd.factorize(postings.keys)[0]
    is_first = np.diff(np.maximum.accumulate(labels), prepend=-1) > 0
    counts = np.zeros_like(postings.counts)
    counts[is_first] = _sum_by_label(labels, postings.counts)
    routing_keys = np.where(counts > 0, postings.keys, postings.owners.view(np.uint64))
    return postings._replace(counts=counts), routing_keys


def _propagate_totals(postings: Postings) -> Postings:
    """Copy each key's total count from the posting that carries it to the key's other postings."""
    labels, unique_keys = pd.factorize(postings.keys)
    totals = np.zeros(len(unique_keys), np.int64)
    np.maximum.at(totals, labels, postings.counts)
    return postings._replace(counts=totals.take(labels))


def _sum_by_label(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(labels, counts).astype(np.int64)


def _pack_messages(
    postings: Postings,
    sender: int,
    receivers: np.ndarray,
    source_blocks: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack the postings into one row per receiver, preserving their order."""
    labels, unique_receivers = pd.factorize(receivers)
    order = np.argsort(
        labels.astype(np.min_scalar_type(len(unique_receivers))), kind="stable"
    )
    offsets = lengths_to_offsets(np.bincount(labels))
    keys, owners, tags, counts = postings.take(order)
    # Delta-encode the owner ids: they ascend within a block, so the deltas compress very well.
    deltas = np.diff(owners, prepend=0)
    deltas[offsets[:-1]] = owners[offsets[:-1]]
    flat_columns = {"keys": keys, "owner_steps": deltas, "tags": tags, "counts": counts}
    if source_blocks is not None:
        flat_columns["blocks"] = source_blocks.take(order)
    columns = {name: to_lists(values, offsets) for name, values in flat_columns.items()}
    senders = np.full(len(unique_receivers), sender, np.int64)
    return pa.record_batch({"receiver": unique_receivers, "sender": senders, **columns})


def _unpack_messages(parcels: pa.Table) -> Postings:
    deltas, offsets = from_lists(parcels["owner_steps"])
    owners = np.cumsum(deltas)
    owners -= np.repeat(owners[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets))
    keys, tags, counts = (
        from_lists(parcels[name])[0] for name in ("keys", "tags", "counts")
    )
    return Postings(keys.view(np.uint64), owners, tags, counts)


def _get_source_blocks(parcels: pa.Table) -> np.ndarray:
    if "blocks" in parcels.column_names:
        return from_lists(parcels["blocks"])[0]
    return parcels["sender"].to_numpy().repeat(np.diff(from_lists(parcels["tags"])[1]))
