"""Test benchmark contamination detection against a dynamic programming reference."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    perturb_words,
    add_edge_case_rows,
    split_words,
)
from tests.support import frame, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.decontamination import find_benchmark_matches, flag_contaminated
from tillhouse.llm.edit_embedding import substring_edit_distance

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(prev[j] + (symbol != pattern_symbol), prev[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 4))
)
def test_bit_parallel_distance_is_exact(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_finds_all_verbatim_items_in_sample_data(spark, medium_dir):
    tables = (
        queries.read_table(spark, medium_dir, name)
        for name in ("documents", "benchmark")
    )
    texts, items = (
        {row[0]: split_words(row.text) for row in table.collect()} for table in tables
    )
    flags = collect_sorted_rows(
        queries.benchmark_leaks(spark, medium_dir), "doc_id", "item_ids"
    )
    assert len(flags) == len(texts) and any(item_ids for _, item_ids in flags)
    for doc_id, item_ids in flags:
        text = f" {' '.join(texts[doc_id])} "
        assert {n for n, item in items.items() if f" {' '.join(item)} " in text} <= set(
            item_ids
        )
        assert all(
            reference_edit_distance(items[n], texts[doc_id]) <= 0.15 * len(items[n])
            for n in item_ids
        )


def test_recall_at_max_edit_distance(spark):
    rng = random.Random(1)
    items = [generate_words(rng, size) for size in range(7, 140, 3)]
    texts, expected = [], set()
    for item_id, item in list(enumerate(items)) * 12:
        max_edits = int(0.15 * len(item) + 1e-9)
        edited = list(item)
        for _ in range(max_edits if len(texts) % 4 else max_edits + 2):
            index = rng.randrange(len(edited))
            edited[index : index + 1] = rng.choice(
                [[], ["other"], [edited[index], "extra"]]
            )
        words = (
            generate_words(rng, rng.choice([0, 9]))
            + edited
            + generate_words(rng, item_id % 2 * 9)
        )
        if (distance := reference_edit_distance(item, words)) <= max_edits:
            expected.add((len(texts), item_id, distance))
        texts.append(" ".join(words))
    benchmark = frame(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)

    matches = set(
        collect_sorted_rows(
            find_benchmark_matches(
                documents(spark, texts), benchmark, block_bytes=12_000
            )
        )
    )

    assert matches <= expected
    assert len(matches) >= 0.96 * len(expected)


def test_handles_edge_case_documents_and_benchmark_items(at_scale):
    rng = random.Random(2)
    item = generate_text(rng, 30)
    long_item = generate_text(rng, 3000)
    null_id_item = generate_text(rng, 20)
    half = len(item) // 2
    texts = [
        item.upper(),
        item[:half],
        item[half:],
        f"{generate_text(rng, 200_000)} {item}",
    ]
    texts += [
        perturb_words(rng, long_item, 200),
        long_item[:9000],
        null_id_item,
        "ab cd",
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "?"),
    ]
    benchmark = frame(at_scale, [*items, (6, "AB, cd")], BENCHMARK_SCHEMA)

    flags = flag_contaminated(add_edge_case_rows(documents(at_scale, texts)), benchmark)

    expected = {0: [1], 3: [1], 4: [2], 6: [], 7: [6]}
    assert collect_sorted_rows(flags, "doc_id", "contaminated", "item_ids") == [
        (n, n in expected, expected.get(n, [])) for n in range(len(texts))
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            documents(spark, []), frame(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    flags = flag_contaminated(
        documents(spark, ["a"]), frame(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(flags) == [(0, False, [], None)]
