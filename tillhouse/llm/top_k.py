"""Exact inner-product search by branch and bound on vertically split vectors (de Vries, 2002).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a tile) is one
task. Within a tile, candidates are stored as slabs of a few dimensions each, and scores accumulate
slab by slab. The contribution of the remaining dimensions is bounded by the product of the two
residual norms (Cauchy-Schwarz), so candidates that can no longer reach the k-th best score are
pruned after each slab.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import from_lists
from tillhouse.llm.frames import configure_session
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.session import repartition_for_fanout, task_slots

SLAB_DIMENSIONS = 16
# Target number of vector components per block, regardless of dimensionality.
BLOCK_COMPONENTS = 1 << 19
_TILES_PER_SLOT = 4
_MAX_SPLITS_PER_BLOCK = 8
# The inner product of two vectors with squared norms below this cannot overflow a long.
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
# Relative tolerance for floating-point error in the bounds.
_EPSILON = 1e-9


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a long, or null if NaN or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query.

    Both inputs need a ``vec_id`` and an integer ``vector``; extra columns are ignored. The output
    columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query never matches its own id. Ties are broken by ascending id, and a query with fewer than
    ``k`` candidates returns all of them. Shorter vectors are zero-padded. Rows are deduplicated by
    id, keeping the greatest vector. A row is dropped if its id, vector or any component is null, or
    if its squared norm overflows a long. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_session(queries.sparkSession)
    queries = _get_valid_vectors(queries)
    candidates = _get_valid_vectors(candidates)
    query_blocks, candidate_blocks = compute_tile_grid(
        _size_in_blocks(queries, block_components),
        _size_in_blocks(candidates, block_components),
        task_slots(queries.sparkSession),
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_tile(vectors: DataFrame, query_block: Column, candidate_block: Column):
        tiled = vectors.select(
            "*", query_block.alias("row"), candidate_block.alias("column")
        )
        return repartition_for_fanout(tiled, "row", "column").groupBy("row", "column")

    tile_top_k = (
        group_by_tile(
            queries, hash_to_block(query_blocks), explode_blocks(candidate_blocks)
        )
        .cogroup(
            group_by_tile(
                candidates,
                explode_blocks(query_blocks),
                hash_to_block(candidate_blocks),
            )
        )
        .applyInArrow(
            lambda tile_queries, tile_candidates: _search_tile(
                tile_queries, tile_candidates, k
            ),
            "query_id long, vec_id long, score long",
        )
    )
    global_top_k = top_n_per_group(
        tile_top_k, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return global_top_k.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def compute_tile_grid(
    query_size: float, candidate_size: float, slots: int
) -> tuple[int, int]:
    """Return the number of query and candidate blocks, given input sizes in units of full blocks.

    Every candidate is shuffled once per query block, so query blocks are filled to capacity unless
    that would leave too few tiles to keep the task slots busy.
    """
    candidate_blocks = max(1, math.ceil(candidate_size))
    min_query_blocks = min(
        _TILES_PER_SLOT * slots / candidate_blocks, _MAX_SPLITS_PER_BLOCK * query_size
    )
    return math.ceil(max(1, query_size, min_query_blocks)), candidate_blocks


class VerticalBlock:
    """Candidates sorted by id and split into dimension slabs, with the residual norm after each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Order dimensions by descending sum of squares so the residual norms shrink fastest.
        self._order = np.argsort(-np.square(vectors, dtype=np.float64).sum(axis=0))
        self._slabs, self._remaining = self._split(vectors)
        self._largest_norm = np.linalg.norm(vectors, axis=1).max()
        self.slabs_read = 0

    def search(
        self, query_id: int, vector: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, excluding ``query_id``."""
        query_slabs, residual_norms = (
            array[:, 0] for array in self._split(vector[None])
        )
        tolerance = _EPSILON * np.linalg.norm(vector) * self._largest_norm
        active = np.flatnonzero(self.ids != query_id)
        scores = np.zeros(len(active), np.int64)
        lower_bound = -math.inf
        for i, (slab, query_slab) in enumerate(
            zip(self._slabs, query_slabs, strict=True)
        ):
            scores += slab.take(active, axis=0) @ query_slab
            self.slabs_read += len(active)
            if len(active) > k:
                # The minimum full score of any k candidates is a lower bound on the k-th best.
                top_indices = np.argpartition(scores, -k)[-k:]
                unread_slabs = self._slabs[i + 1 :, active[top_indices]]
                residual_scores = np.einsum(
                    "snd,sd->n", unread_slabs, query_slabs[i + 1 :]
                )
                lower_bound = max(
                    lower_bound, (scores[top_indices] + residual_scores).min()
                )
                upper_bounds = (
                    scores + self._remaining[i].take(active) * residual_norms[i]
                )
                keep_mask = upper_bounds + tolerance >= lower_bound
                active = active[keep_mask]
                scores = scores[keep_mask]
        best_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[active[best_indices]], scores[best_indices]

    def _split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        reshaped = vectors[:, self._order].reshape(len(vectors), -1, SLAB_DIMENSIONS)
        slabs = np.ascontiguousarray(reshaped.transpose(1, 0, 2))
        squared_norms = np.square(slabs, dtype=np.float64).sum(axis=2)
        residual_squared_norms = np.zeros_like(squared_norms)
        residual_squared_norms[:-1] = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
        return slabs, np.sqrt(residual_squared_norms)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    # A null component makes the whole sum null.
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        typed.filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(
            F.max(F.when(squared_norm < _MAX_SQUARED_NORM, F.col("vector"))).alias(
                "vector"
            )
        )
        .filter(F.col("vector").isNotNull())
    )


def _size_in_blocks(vectors: DataFrame, block_components: int) -> float:
    row_count, max_dim = vectors.agg(
        F.count("*"), F.max(F.array_size("vector"))
    ).first()
    return min(
        row_count, row_count * max(max_dim or 0, SLAB_DIMENSIONS) / block_components
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_matrix, candidate_matrix = _to_padded_matrices(
            queries["vector"], candidates["vector"]
        )
        block = VerticalBlock(candidates["vec_id"].to_numpy(), candidate_matrix)
        for query_id, vector in zip(
            queries["vec_id"].to_numpy(), query_matrix, strict=True
        ):
            ids, scores = block.search(query_id, vector, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices zero-padded to the same multiple of the slab width."""
    flattened = [
        (values, np.diff(offsets)) for values, offsets in map(from_lists, columns)
    ]
    max_dim = max(1, *(lengths.max() for _, lengths in flattened))
    width = math.ceil(max_dim / SLAB_DIMENSIONS) * SLAB_DIMENSIONS
    matrices = [np.zeros((len(lengths), width), np.int64) for _, lengths in flattened]
    for matrix, (values, lengths) in zip(matrices, flattened, strict=True):
        matrix[np.arange(width) < lengths[:, None]] = values
    return matrices
