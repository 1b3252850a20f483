"""Test near-duplicate document and line detection against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_component_roots,
    generate_text,
    perturb_words,
    add_edge_case_rows,
    split_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import line_dedup, near_duplicates, queries
from tillhouse.llm.arrays import generate_seeds
from tillhouse.llm.line_dedup import dedup_lines, compute_minhash_signatures
from tillhouse.llm.linking import Banding
from tillhouse.llm.near_duplicates import (
    inverse_document_frequency,
    near_duplicate_classes,
    compute_weighted_minhash,
)


def brute_force_classes(texts, threshold=0.8):
    counts = {}
    for doc_id, text in texts:
        words = split_words(text)
        grams = [
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        ]
        counts[doc_id] = Counter(grams if words else [text or ""])
    doc_freq = Counter(gram for grams in counts.values() for gram in grams)
    idf = {
        n: int(inverse_document_frequency(n, len(counts)))
        for n in set(doc_freq.values())
    }
    tfidf = {
        doc_id: Counter({gram: n * idf[doc_freq[gram]] for gram, n in grams.items()})
        for doc_id, grams in counts.items()
    }
    edges = [
        (a, b)
        for vectors in (counts, tfidf)
        for (a, left), (b, right) in combinations(vectors.items(), 2)
        if not left.keys().isdisjoint(right)
        and (left & right).total() / (left | right).total() >= threshold
    ]
    return sorted(
        (n, root, n == root) for n, root in find_component_roots(tfidf, edges).items()
    )


def brute_force_line_dedup(texts):
    shingles = {
        (doc_id, line_no): {
            line[start : start + 5] for start in range(max(1, len(line) - 4))
        }
        for doc_id, text in texts
        for line_no, line in enumerate((text or "").split("\n"))
        if max(line, default=" ") > " "
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if 0.8 <= len(left) / len(right) <= 1.25
        and len(left & right) / len(left | right) >= 0.8
    ]
    duplicates = {
        line
        for line, root in find_component_roots(shingles, edges).items()
        if line != root
    }
    for doc_id, text in texts:
        lines = [] if text is None else text.split("\n")
        retained = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        ]
        removed = [
            line_no for line_no in range(len(lines)) if (doc_id, line_no) in duplicates
        ]
        yield doc_id, len(lines), len(removed), removed, text and "\n".join(retained)


def test_sample_documents_match_brute_force(spark, small_dir):
    texts = collect_sorted_rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_classes(texts)


def test_handles_large_clusters_transitive_matches_and_edge_cases(at_scale):
    rng = random.Random(1)
    base = generate_text(rng, 150)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 200)]
    for _ in range(12):
        chain.append(perturb_words(rng, chain[-1], 3))
    texts = [
        *(perturb_words(rng, base, n % 7) for n in range(120)),
        *rng.sample(chain, len(chain)),
        *(
            base.upper(),
            long_text,
            perturb_words(rng, long_text, 200),
            long_text[: len(long_text) // 2] + generate_text(rng, 9000),
        ),
        *(
            "Too short.",
            "too, short",
            "too short too",
            "la " * 100,
            "la " * 90,
            "la " * 50,
        ),
        *EDGE_CASE_TEXTS,
    ]
    result = near_duplicate_classes(add_edge_case_rows(documents(at_scale, texts)))
    assert collect_sorted_rows(result) == brute_force_classes(enumerate(texts))


@pytest.mark.parametrize("copies", [3, 400])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, copies):
    # Synthetic text. Each copy retains at least 176 of its 196 shingles, a similarity above 0.81.
    rng = random.Random(4)
    original = generate_text(rng, 200)
    texts = [original, *(perturb_words(rng, original, 4) for _ in range(copies))]
    clusters = near_duplicate_classes(documents(spark, texts))
    assert collect_sorted_rows(clusters, "class_id") == [(0,)] * len(texts)


def test_minhash_collision_rate_matches_weighted_jaccard():
    rng = np.random.default_rng(1)
    left, right = rng.integers(1, 9000, (2, 60))
    keys = np.concatenate([generate_seeds(70)[:60], generate_seeds(70)[10:]])
    intersection = np.minimum(left[10:], right[:50]).sum()
    signatures = compute_weighted_minhash(
        keys, np.concatenate([left, right]), np.array([0, 60, 120]), 5000
    )
    similarity = intersection / (left.sum() + right.sum() - intersection)
    assert (signatures[:, 0] == signatures[:, 1]).mean() == pytest.approx(
        similarity, abs=0.02
    )


def test_sample_lines_match_brute_force(spark, small_dir):
    texts = collect_sorted_rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.deduplicated_lines(spark, small_dir)) == list(
        brute_force_line_dedup(texts)
    )


def test_handles_frequent_near_duplicate_and_edge_case_lines(at_scale):
    rng = random.Random(2)
    footer = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        *(
            f"{generate_text(rng, 9)}\nHome\n\n{perturb_words(rng, footer, n % 3 * n % 11)}"
            for n in range(90)
        ),
        *(
            "twice\ntwice\n \n \nab\nabc\nab",
            long_text,
            f"own\n{perturb_words(rng, long_text, 50)}\n",
        ),
        *EDGE_CASE_TEXTS,
    ]
    result = collect_sorted_rows(
        dedup_lines(add_edge_case_rows(documents(at_scale, texts)))
    )
    assert sorted(result) == list(brute_force_line_dedup(list(enumerate(texts))))


def test_line_banding_matches_theoretical_recall_at_threshold():
    banding = Banding.reaching(line_dedup.TARGET_RECALL, 0.8)
    num_pairs = 3000
    hashes = generate_seeds(num_pairs * 50).astype(np.uint32).reshape(num_pairs, 50)
    left, right = (
        banding.keys(
            compute_minhash_signatures(
                subset.ravel(), np.arange(num_pairs + 1) * 45, banding.samples
            )
        )
        for subset in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.006
    )
    doc_banding = Banding.reaching(near_duplicates.RECALL, 0.8)
    assert min(banding.recall(0.8), doc_banding.recall(0.8)) > 0.99
    assert (banding, doc_banding) == ((16, 6), (20, 5))


@pytest.mark.parametrize("threshold", [0.01, 0.3, 0.5, 0.9, 0.999, 1.0])
def test_banding_meets_target_recall_at_any_threshold(threshold):
    assert Banding.reaching(0.99, threshold).recall(threshold) >= 0.99


def test_finds_all_pairs_at_low_threshold(spark):
    rng = random.Random(3)
    originals = [generate_text(rng, 200) for _ in range(30)]
    texts = [*originals, *(perturb_words(rng, text, 16) for text in originals)]
    expected = brute_force_classes(enumerate(texts), threshold=0.4)
    assert sum(not keep for _, _, keep in expected) > 25
    assert (
        collect_sorted_rows(
            near_duplicate_classes(documents(spark, texts), threshold=0.4)
        )
        == expected
    )


@pytest.mark.parametrize("operator", [near_duplicate_classes, dedup_lines])
def test_handles_empty_corpus(spark, operator):
    assert operator(documents(spark, [])).collect() == []
