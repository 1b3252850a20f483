"""Test the distributed deduplication steps with size limits low enough to take effect."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import find_component_roots
from tests.support import frame, collect_sorted_rows
from tillhouse.llm.arrays import from_lists
from tillhouse.llm.linking import Features, find_similarity_components
from tillhouse.llm.shared_keys import (
    FAN_OUT,
    POSTINGS_PER_GROUP,
    Postings,
    Routes,
    find_shared_keys,
)
from tillhouse.llm.union_find import union_find


@pytest.mark.parametrize("fan_out", [FAN_OUT, 5, 2])
def test_shared_keys_are_counted_over_all_blocks(at_scale, fan_out):
    rng = random.Random(1)
    rows = [
        (rng.randrange(-(2**63), 2**63), [7, *rng.sample(range(900), 4)])
        for _ in range(300)
    ]

    def emit_postings(batches):
        for batch in batches:
            keys, offsets = from_lists(batch["keys"])
            yield Postings.of(
                keys, batch["id"].to_numpy().repeat(np.diff(offsets)), keys
            )

    def to_table(shared):
        return pa.table(
            {"id": shared.owners, "key": shared.tags, "count": shared.counts}
        )

    df = frame(at_scale, rows, "id long, keys array<long>").repartition(12)
    counts = Counter(key for _, keys in rows for key in keys)
    expected = [
        (id_, key, counts[key]) for id_, keys in rows for key in keys if counts[key] > 1
    ]
    num_postings = 16 * POSTINGS_PER_GROUP
    result = find_shared_keys(
        df,
        emit_postings,
        to_table,
        "id long, key int, count long",
        num_postings,
        fan_out,
    )
    assert collect_sorted_rows(result) == sorted(expected)


def test_multi_hop_routing_bounds_fan_out_and_reaches_target_bucket():
    routes = Routes.over(30_000_000, FAN_OUT)
    keys = np.arange(POSTINGS_PER_GROUP)
    assert routes.hops == 2 and routes.radix**2 >= 30_000_000
    hop_buckets = routes.step(12_345_678, keys, 0)
    assert len(np.unique(hop_buckets)) <= FAN_OUT
    routed_keys = keys[hop_buckets == hop_buckets[0]]
    assert (
        routes.step(hop_buckets[0], routed_keys, 1) == routes.bucket_of(routed_keys)
    ).all()


def test_union_find_merges_chain_and_star_graphs_across_partitions(spark):
    ids = random.Random(2).sample(range(-500, 500), 600)
    edges = [*pairwise(ids[:200]), *((ids[200], leaf) for leaf in ids[201:500])]
    edges += [*zip(ids[500::2], ids[501::2], strict=True), (ids[0], ids[0]), edges[0]]
    expected = [
        pair for pair in find_component_roots(ids, edges).items() if pair[0] != pair[1]
    ]
    roots = union_find(frame(spark, edges, "a long, b long"), links_per_part=100)
    assert collect_sorted_rows(roots) == sorted(expected)


def test_tiling_skewed_bucket_preserves_components(spark):
    rng = random.Random(3)
    sets = {id_: set(rng.sample(range(15), 9)) for id_ in range(160)}
    bands = {id_: [int(id_ % 9 == 0), 2 + rng.randrange(20)] for id_ in sets}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if set(bands[a]) & set(bands[b])
        and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]

    def extract_features(batch):
        members, offsets = from_lists(batch["members"])
        return Features(members.view(np.uint64), offsets)

    rows = [(id_, 9, bands[id_], list(members)) for id_, members in sets.items()]
    items = frame(
        spark, rows, "id long, features long, bands array<long>, members array<long>"
    )
    expected = [
        pair for pair in find_component_roots(sets, edges).items() if pair[0] != pair[1]
    ]
    assert 40 < len(expected) < 150
    assert (
        collect_sorted_rows(
            find_similarity_components(items, extract_features, 0.8, block_items=8)
        )
        == expected
    )
