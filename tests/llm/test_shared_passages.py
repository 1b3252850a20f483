"""Test shared passage detection against brute-force word n-gram counts."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_words,
    compute_shared_word_masks,
    add_edge_case_rows,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.shared_passages import find_shared_passages


def brute_force_shared_passages(texts, size):
    for doc_id, mask in compute_shared_word_masks(enumerate(texts), size).items():
        if spans := [run.span() for run in re.finditer(b"\1+", mask)]:
            yield doc_id, sum(mask), *map(list, zip(*spans, strict=True))


def test_handles_duplicates_edits_and_edge_cases(at_scale):
    rng = random.Random(1)
    passage = generate_text(rng, 200)
    intra_doc_repeat = generate_text(rng, 70)
    long_text = generate_text(rng, 40_000)
    halves = [generate_text(rng, 40), generate_text(rng, 40)]
    texts = [
        *(
            f"{generate_text(rng, n)} {perturb_words(rng, passage, n % 5)} {generate_text(rng, 9)}"
            for n in range(40)
        ),
        *(
            passage,
            passage,
            passage.upper().replace(" ", ",\n"),
            f"{intra_doc_repeat} between {intra_doc_repeat}",
        ),
        *(*halves, " ".join(halves), long_text, long_text[100_000:101_000]),
        *("la " * 50, "la " * 51, "la " * 500, "ho " * 500, *EDGE_CASE_TEXTS),
    ]
    result = find_shared_passages(add_edge_case_rows(documents(at_scale, texts)))
    assert collect_sorted_rows(result) == list(brute_force_shared_passages(texts, 51))


@pytest.mark.parametrize("min_words", [1, 12])
def test_small_vocabulary_matches_brute_force(spark, min_words):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    result = find_shared_passages(documents(spark, texts), min_words)
    assert collect_sorted_rows(result) == list(
        brute_force_shared_passages(texts, min_words)
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS, ["ho " * 500]])
def test_returns_empty_without_shared_passages(spark, texts):
    assert find_shared_passages(documents(spark, texts)).collect() == []
