"""Test exact top-k search against brute-force pairwise scoring."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.support import frame, collect_sorted_rows
from tillhouse.llm.top_k import VerticalBlock, quantize, compute_tile_grid, top_k


def test_tiled_search_handles_ties_and_edge_case_vectors(at_scale):
    rng = np.random.default_rng(1)
    valid = dict(enumerate(rng.integers(-2, 3, (90, 37)).astype(float).tolist()))
    valid |= {id_: valid[0] for id_ in range(100, 140)}
    valid |= {-1: [0.0] * 37, 200: [], 201: [-0.3, 0.9], 202: [2.0**27] * 37}
    invalid = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [3e38],
        [2.0**40],
    ]
    rows = [*valid.items(), (0, valid[0]), (None, valid[0]), *enumerate(invalid, 300)]
    vectors = frame(at_scale, rows, "vec_id long, embedding array<float>").withColumns(
        {
            "vector": quantize(F.col("embedding"), 2),
            "row": F.lit("extra"),
            "score": F.lit(0),
        }
    )

    expected = []
    for query_id, query in valid.items():
        scores = sorted(
            (
                -sum(
                    math.floor(2 * a) * math.floor(2 * b)
                    for a, b in zip(query, candidate)
                ),
                id_,
            )
            for id_, candidate in valid.items()
            if id_ != query_id
        )
        expected += [
            (query_id, n, id_, -score) for n, (score, id_) in enumerate(scores[:3], 1)
        ]
    assert collect_sorted_rows(
        top_k(vectors, vectors, 3, block_components=2000)
    ) == sorted(expected)


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = frame(spark, [(1, [2]), (2, [-3])], "vec_id long, vector array<long>")
    assert collect_sorted_rows(top_k(df, df, 5)) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert (
        top_k(df, df.limit(0), 5).collect() == top_k(df.limit(0), df, 5).collect() == []
    )


def test_query_blocks_are_split_only_when_needed_for_parallelism():
    assert compute_tile_grid(200, 10_000, slots=4000) == (200, 10_000)
    assert compute_tile_grid(2, 100, slots=4000) == (16, 100)
    assert compute_tile_grid(2, 100, slots=100) == (4, 100)
    assert compute_tile_grid(0, 0, slots=8) == (1, 1)


def test_score_bounds_prune_most_reads_when_query_has_close_neighbours():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-99, 99, (50, 128)).repeat(20, axis=0) + rng.integers(
        -5, 5, (1000, 128)
    )
    block = VerticalBlock(np.arange(1000), vectors)
    ids, _ = block.search(-1, vectors[0], 5)
    assert ids.tolist() == np.argsort(-vectors @ vectors[0], kind="stable")[:5].tolist()
    assert block.slabs_read < 0.3 * 8 * 1000
