"""Test weighted shard assignment, slot numbering and rebalancing."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_edge_case_rows
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.sharding import build_shard_manifest, assign_shard, write_shards


def assert_manifest_complete(manifest, docs):
    encoded = [
        (n, (text or "").encode())
        for n, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    expected = Counter((n, len(data) + 16, zlib.crc32(data)) for n, data in encoded)
    assert (
        Counter(collect_sorted_rows(manifest, "doc_id", "size", "text_crc32"))
        == expected
    )
    shard_slots = collect_sorted_rows(manifest, "shard", "slot")
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    ]


def test_shards_sample_documents(spark, medium_dir):
    manifest = queries.document_shards(spark, medium_dir).toArrow()
    assert_manifest_complete(
        manifest, queries.read_table(spark, medium_dir, "documents")
    )
    assignments = collect_sorted_rows(manifest, "shard", "grown_shard")
    assert {shard for shard, _ in assignments} == set(range(40))
    assert {new_shard for shard, new_shard in assignments if new_shard != shard} == {40}


def test_distribution_matches_weights_and_rebalancing_is_minimal(spark):
    layouts = ([1, 2, 5], [1, 2, 5, 2], [1, 0, 5])
    assignments = collect_sorted_rows(
        spark.range(40_000).select(
            *(assign_shard(F.col("id"), w).alias(str(w)) for w in layouts)
        )
    )
    for index, weights in enumerate(layouts):
        counts = Counter(row[index] for row in assignments)
        fractions = [counts[shard] / len(assignments) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(
        after_add in (shard, 3) and shard in (after_remove, 1)
        for shard, after_add, after_remove in assignments
    )


def test_edge_case_rows_get_unique_slots_and_are_written(at_scale, tmp_path):
    docs = add_edge_case_rows(
        documents(at_scale, ["long " * 500_000, *EDGE_CASE_TEXTS])
    )
    manifest = build_shard_manifest(docs, [1, 1, 1]).toArrow()
    assert_manifest_complete(manifest, docs)
    write_shards(docs, [1, 1, 1], path := str(tmp_path / "shards"))
    written_df = at_scale.read.parquet(path)
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        manifest, "doc_id", "shard"
    )


def test_handles_empty_corpus_and_rejects_invalid_weights(spark):
    assert build_shard_manifest(documents(spark, []), [1]).collect() == []
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            assign_shard(F.col("id"), weights)
