"""Connected components of similar items, built from verified LSH candidate pairs.

Two items share an edge if they collide in a band and their weighted Jaccard similarity meets the
threshold. The components are computed exactly, without enumerating every pair in a bucket:

1. Each item is compared with its leader, the best-connected item it shares a bucket with. This
   merges any number of near-duplicates of one text with a single comparison each.
2. Buckets that span several components and several step 1 tiles are pooled by their leading
   component. Items outside that component are compared with each other and with its members, in
   tiles of two bounded-size blocks.

Each task skips pairs it has already connected and returns only edges that merged two components.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO,
    combine_hashes,
    from_lists,
    list_parent_indices,
    list_sums,
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
    generate_seeds,
    to_lists,
)
from tillhouse.llm.frames import Batches, map_batches, broadcast_if_small, settle
from tillhouse.llm.shared_keys import Postings, find_shared_keys
from tillhouse.llm.union_find import union_find
from tillhouse.session import repartition_for_fanout

SAMPLES = 100
BLOCK_ITEMS = 512
# An item with more features than this counts as multiple items when sizing blocks.
FEATURES_PER_ITEM = 2048
_FEATURES_PER_CALL = 1 << 16


class Features(NamedTuple):
    """Per-item 64-bit keys: distinct with integer weights, or unweighted with duplicates ignored."""

    keys: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray | None = None


class Banding(NamedTuple):
    """LSH parameters that split a signature into ``bands`` of ``rows`` samples each."""

    bands: int
    rows: int

    @classmethod
    def reaching(
        cls, recall: float, threshold: float, max_samples: int = SAMPLES
    ) -> "Banding":
        """Choose the most rows per band that achieve ``recall`` for pairs exactly at ``threshold``.

        Uses at most ``max_samples`` samples, unless even single-row bands require more.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")

        def build_banding(rows: int) -> Banding:
            if threshold == 1:
                return cls(1, rows)
            return cls(
                math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows))), rows
            )

        rows = 1
        while build_banding(rows + 1).samples <= max_samples:
            rows += 1
        return build_banding(rows)

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two items with this similarity collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash signatures of shape (samples, items) into bucket keys of shape (items, bands)."""
        band_hashes = combine_hashes(signatures.reshape(self.rows, self.bands, -1))
        return np.ascontiguousarray(mix64(band_hashes.T + generate_seeds(self.bands)))

    def column(self, signatures: np.ndarray) -> pa.ListArray:
        keys = self.keys(signatures)
        return to_lists(keys.ravel(), np.arange(len(keys) + 1) * self.bands)


def find_similarity_components(
    items_df: DataFrame,
    extract_features: Callable[[pa.RecordBatch], Features],
    threshold: float,
    block_items: int = BLOCK_ITEMS,
    known: DataFrame | None = None,
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the lowest id in its connected component.

    ``items_df`` must be materialized and contain a unique ``id``, bucket keys in ``bands``, a
    feature count in ``features``, and any columns ``extract_features`` needs. ``known`` is an
    optional previous result to extend.
    """

    def compute_edges(assignments_df: DataFrame) -> DataFrame:
        assigned_items_df = items_df.join(
            broadcast_if_small(settle(assignments_df)), "id"
        )
        tiles_df = repartition_for_fanout(
            assigned_items_df, "tile"
        ).sortWithinPartitions("tile", "side", F.desc("reach"), "id")
        edges_df = map_batches(
            tiles_df,
            lambda batches: _verify_candidate_pairs(
                batches, extract_features, threshold
            ),
            "id long, root long",
        )
        return settle(edges_df)

    memberships_df = _get_bucket_memberships(items_df)
    item_leaders_df = _assign_leaders(memberships_df, block_items)
    leader_edges_df = compute_edges(_assign_leader_tiles(item_leaders_df))
    initial_roots_df = union_find(
        leader_edges_df if known is None else leader_edges_df.union(known)
    )
    unresolved_df = _find_unresolved_items(
        memberships_df, item_leaders_df, initial_roots_df
    )
    pool_edges_df = compute_edges(_assign_pool_tiles(unresolved_df, block_items))
    return union_find(initial_roots_df.union(pool_edges_df))


def _get_bucket_memberships(items_df: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id``, ``load`` and ``reach`` for each member of a shared bucket.

    ``reach`` is the total size of an item's buckets. Among near-duplicates, it is highest for the
    original.
    """

    def emit_postings(batches: Batches) -> Iterator[Postings]:
        for batch in batches:
            keys, offsets = from_lists(batch["bands"])
            loads = batch["features"].to_numpy() // FEATURES_PER_ITEM + 1
            sizes = np.diff(offsets)
            yield Postings.of(
                keys, batch["id"].to_numpy().repeat(sizes), loads.repeat(sizes)
            )

    def build_memberships(shared: Postings) -> pa.Table:
        offsets = run_offsets(shared.owners)
        reach = list_sums(shared.counts, offsets).repeat(np.diff(offsets))
        columns = [shared.keys.view(np.int64), shared.owners, shared.tags, reach]
        return pa.table(columns, names=["bucket", "id", "load", "reach"])

    expected_postings = items_df.agg(F.sum(F.array_size("bands"))).first()[0] or 0
    signatures_df = items_df.select("id", "features", "bands")
    schema = "bucket long, id long, load int, reach long"
    return settle(
        find_shared_keys(
            signatures_df, emit_postings, build_memberships, schema, expected_postings
        )
    )


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _assign_leaders(memberships_df: DataFrame, block_items: int) -> DataFrame:
    """Assign each item the top-priority ``leader`` of its buckets and a comparison ``tile``."""
    bucket_leaders_df = memberships_df.groupBy("bucket").agg(
        *_leader_aggregates("id", "reach")
    )
    # A leader's reach is an upper bound on the number of items assigned to it.
    num_blocks = F.ceil(F.col("leader_reach") * F.col("load") / block_items)
    return settle(
        memberships_df.join(broadcast_if_small(settle(bucket_leaders_df)), "bucket")
        .groupBy("id", "reach", "load")
        .agg(*_leader_aggregates("leader", "leader_reach"))
        .withColumn(
            "tile", F.xxhash64("leader", num_blocks, _hash_to_block(num_blocks))
        )
    )


def _leader_aggregates(id_col: str, reach_col: str) -> list[Column]:
    leader = F.max_by(id_col, _leader_priority(id_col, reach_col))
    return [leader.alias("leader"), F.max(reach_col).alias("leader_reach")]


def _leader_priority(id_col: str, reach_col: str) -> Column:
    """Rank by reach with a hash tie-breaker. Unlike a struct, this aggregates without a sort."""
    return F.shiftleft(reach_col, 16) + F.pmod(F.xxhash64(id_col), F.lit(1 << 16))


def _assign_leader_tiles(item_leaders_df: DataFrame) -> DataFrame:
    return (
        item_leaders_df.filter("id != leader")
        .selectExpr("tile", "stack(2, id, reach, leader, leader_reach) AS (id, reach)")
        .selectExpr("id", "tile", "0 AS side", "reach", "id AS root")
        .distinct()
    )


def _find_unresolved_items(
    memberships_df: DataFrame, item_leaders_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Return items in buckets that may have undiscovered edges, with their ``root`` and ``pool``."""
    item_states_df = item_leaders_df.join(
        broadcast_if_small(roots_df), "id", "left"
    ).select("id", "tile", F.coalesce("root", "id").alias("root"))
    member_roots_df = memberships_df.join(
        broadcast_if_small(settle(item_states_df)), "id"
    )
    is_unresolved = (F.min("root") != F.max("root")) & (F.min("tile") != F.max("tile"))
    pools_df = (
        member_roots_df.groupBy("bucket")
        .agg(
            F.max_by("root", _leader_priority("root", "reach")).alias("pool"),
            is_unresolved.alias("is_open"),
        )
        .filter("is_open")
        .select("bucket", "pool")
    )
    return settle(
        member_roots_df.join(broadcast_if_small(settle(pools_df)), "bucket")
        .drop("bucket", "tile")
        .distinct()
    )


def _assign_pool_tiles(unresolved_df: DataFrame, block_items: int) -> DataFrame:
    """Assign tiles so that every cross-component pair of items within a pool shares a tile."""
    is_external = F.col("root") != F.col("pool")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("load")).otherwise(0)) / block_items
        )

    block_counts_df = unresolved_df.groupBy("pool").agg(
        count_blocks(is_external).alias("outer"),
        count_blocks(~is_external).alias("inner"),
    )
    num_external, num_internal, block, paired_block = map(
        F.col, ("outer", "inner", "own", "other")
    )
    # Blocks external to the leading component are numbered first and paired with every block.
    # Internal blocks are paired only with external ones.
    num_paired_blocks = F.when(is_external, num_external + num_internal).otherwise(
        num_external
    )
    return (
        unresolved_df.join(broadcast_if_small(settle(block_counts_df)), "pool")
        .withColumn(
            "own",
            F.when(is_external, _hash_to_block(num_external)).otherwise(
                num_external + _hash_to_block(num_internal)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(
            "id",
            F.xxhash64(
                "pool", F.least(block, paired_block), F.greatest(block, paired_block)
            ).alias("tile"),
            F.signum(block - paired_block).cast("int").alias("side"),
            "reach",
            "root",
        )
    )


def _verify_candidate_pairs(
    batches: Batches,
    extract_features: Callable[[pa.RecordBatch], Features],
    threshold: float,
) -> Batches:
    """Yield verified edges, comparing one probe item per tile with its candidates at each step."""
    for batch in _rebatch_by_tile(batches):
        tiles, sides, roots = (
            batch[name].to_numpy() for name in ("tile", "side", "root")
        )
        scorer = _JaccardScorer(extract_features(batch), tiles, threshold)
        bands = from_lists(batch["bands"])[0].reshape(len(batch), -1)
        offsets = run_offsets(tiles)
        root_indices = np.unique(roots, return_inverse=True)[1]
        components = np.unique(
            list_parent_indices(offsets) << 32 | root_indices, return_inverse=True
        )[1]
        # Side 0 is a block compared with itself. Otherwise side -1 is compared with side 1.
        probe_counts = list_sums(sides <= 0, offsets)
        candidate_starts = offsets[:-1] + list_sums(sides < 0, offsets)
        edges = [np.empty((2, 0), np.int64)]
        for step in range(probe_counts.max()):
            active_tiles = np.flatnonzero(probe_counts > step)
            probes = offsets[active_tiles] + step
            starts = np.maximum(candidate_starts[active_tiles], probes + 1)
            counts = offsets[active_tiles + 1] - starts
            pairs = np.stack([probes.repeat(counts), ranges(starts, counts)])
            pairs = scorer.possible(pairs[:, np.not_equal(*components[pairs])])
            if pairs.size:
                pairs = scorer.similar(pairs[:, np.equal(*bands[pairs]).any(axis=1)])
                merged_components, pair_indices = np.unique(
                    components[pairs[1]], return_index=True
                )
                edges.append(roots[pairs[:, pair_indices]])
                component_map = np.arange(len(components))
                component_map[merged_components] = components[pairs[0, pair_indices]]
                components = component_map[components]
        yield pa.record_batch(list(np.hstack(edges)), names=["id", "root"])


class _JaccardScorer:
    """Computes exact weighted Jaccard similarity for pairs of rows in the same tile.

    Only features shared by at least two items in a tile are stored, indexed separately per tile.
    """

    def __init__(self, features: Features, tiles: np.ndarray, threshold: float):
        keys, offsets, weights = features
        row_bits = len(tiles).bit_length()
        rows = list_parent_indices(offsets)
        # Pack the row index into the low bits so that sorting groups rows by feature.
        tile_keys = (
            keys + tiles.view(np.uint64).repeat(np.diff(offsets))
        ) * GOLDEN_RATIO
        packed_keys = tile_keys >> row_bits << row_bits | rows.view(np.uint64)
        if weights is None:
            packed_keys.sort()
            packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
            weights = np.ones(len(packed_keys), np.int8)
        else:
            order = np.argsort(packed_keys)
            packed_keys = packed_keys[order]
            weights = weights[order]
        rows = (packed_keys & (1 << row_bits) - 1).astype(
            np.min_scalar_type(len(tiles))
        )
        matches_previous = np.concatenate(
            [[False], (packed_keys[1:] ^ packed_keys[:-1]) >> row_bits == 0]
        )
        shared_indices = np.flatnonzero(
            matches_previous | np.roll(matches_previous, -1)
        )
        row_order = np.argsort(rows[shared_indices], kind="stable")

        self._threshold = threshold
        self._totals = np.bincount(rows, weights, len(tiles))
        self._labels = np.cumsum(~matches_previous[shared_indices])[row_order]
        self._weights = weights[shared_indices][row_order]
        self._sizes = np.bincount(rows[shared_indices], minlength=len(tiles))
        self._offsets = lengths_to_offsets(self._sizes)
        self._shareable = list_sums(self._weights, self._offsets)
        self._probe_weights = np.zeros(len(shared_indices) + 1, weights.dtype)

    def possible(self, pairs: np.ndarray) -> np.ndarray:
        """Prune pairs, using each item's shared weight in its tile as an upper bound on overlap."""
        return self._reaching(pairs, self._shareable[pairs].min(axis=0))

    def similar(self, pairs: np.ndarray) -> np.ndarray:
        """Return pairs that meet the threshold. All pairs in a tile must have the same first row."""
        probes = np.unique(pairs[0])
        sizes = self._sizes[pairs[1]]
        probe_indices = ranges(self._offsets[probes], self._sizes[probes])
        candidate_indices = ranges(self._offsets[pairs[1]], sizes)
        self._probe_weights[self._labels[probe_indices]] = self._weights[probe_indices]
        min_weights = np.minimum(
            self._probe_weights[self._labels[candidate_indices]],
            self._weights[candidate_indices],
        )
        self._probe_weights[self._labels[probe_indices]] = 0
        return self._reaching(pairs, list_sums(min_weights, lengths_to_offsets(sizes)))

    def _reaching(self, pairs: np.ndarray, intersection: np.ndarray) -> np.ndarray:
        union = self._totals[pairs].sum(axis=0) - intersection
        return pairs[:, intersection / union >= self._threshold]


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Regroup rows sorted by tile into moderately sized batches without splitting a tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_starts = run_offsets(rows["tile"].to_numpy())[:-1]
        batch_ids = (
            lengths_to_offsets(rows["features"].to_numpy())[tile_starts]
            // _FEATURES_PER_CALL
        )
        boundaries = tile_starts[run_offsets(batch_ids)[:-1]]
        yield from (
            rows[start:end]
            for start, end in zip(boundaries[:-1], boundaries[1:], strict=True)
        )
        pending = [rows[boundaries[-1] :]]
    yield from pending
