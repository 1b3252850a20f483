"""Test the quality classifier against ground-truth labels that are not used in training."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_edge_case_rows,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.labellers import fit_label_model
from tillhouse.llm.quality import classify_quality, fit_quality_model


def test_accuracy_on_held_out_corpus(spark, medium_dir, large_dir):
    model = fit_quality_model(queries.read_table(spark, medium_dir, "documents"), 800)
    predictions = classify_quality(
        queries.read_table(spark, large_dir, "documents"), model
    )
    eval_pdf = predictions.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    assert ((eval_pdf.score >= 0.5) == eval_pdf.quality).mean() > 0.99
    assert eval_pdf.query("quality == 1 and toxic == 0").keep.mean() > 0.995
    assert eval_pdf.query("quality == 0").keep.mean() < 0.03


def test_labeller_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.9, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = 0
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_classifies_low_quality_toxic_and_edge_case_rows(at_scale):
    rng = random.Random(1)
    clean = [generate_text(rng, size) for size in (*range(30, 150), 40_000)]
    # Synthetic, deliberately corrupted texts. The last one has a clean prefix.
    low_quality = [text.replace(" ", "### ") for text in clean[:20]] + [
        f"ad{n} " * 80 for n in range(20)
    ]
    low_quality.append(clean[50] + " $$$ buy" * 20_000)
    # Synthetic abusive text, and a benign use of a lexicon word.
    toxic = f"{clean[60]} You IDIOT."
    benign = f"{clean[61]} Take out the trash."
    texts = [*clean, benign, *low_quality, toxic, *EDGE_CASE_TEXTS]
    docs = add_edge_case_rows(documents(at_scale, texts))

    predictions = collect_sorted_rows(classify_quality(docs), "doc_id", "keep")

    assert len(predictions) == docs.count()
    retained_texts = {
        texts[doc_id] for doc_id, keep in predictions if keep and doc_id is not None
    }
    assert retained_texts >= {*clean, benign}
    assert retained_texts.isdisjoint([*low_quality, toxic, None, "", " ", "!!!"])


def test_retains_all_documents_in_clean_corpus(spark):
    rng = random.Random(2)
    docs = documents(spark, [generate_text(rng, size) for size in range(1, 200)])
    assert classify_quality(docs).where("NOT keep").collect() == []


def test_handles_empty_corpus(spark):
    assert classify_quality(documents(spark, [])).collect() == []
