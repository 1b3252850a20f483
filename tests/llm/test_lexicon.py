"""Test learning a toxicity lexicon from labelled documents."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_words,
    add_edge_case_rows,
)
from tests.support import frame
from tillhouse.llm import queries
from tillhouse.llm.lexicon import ENGLISH_LEXICON, EMPTY_LEXICON, Lexicon, learn_lexicon
from tillhouse.llm.texts import to_code_points, words

LABEL_SCHEMA = "doc_id long, toxic int"


def abusive(lexicon, texts):
    return lexicon.matcher()(words(*to_code_points(pa.array(texts, pa.string()))))


def test_accuracy_on_held_out_labels(spark, large_dir):
    corpus = queries.read_table(spark, large_dir, "documents")
    labels = queries.read_table(spark, large_dir, "labels")
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0

    lexicon = learn_lexicon(corpus, labels.where(~is_held_out))

    eval_pdf = corpus.join(labels.where(is_held_out), "doc_id").toPandas()
    flagged = abusive(lexicon, eval_pdf.text)
    assert flagged[eval_pdf.toxic == 1].mean() > 0.9
    assert flagged[eval_pdf.toxic == 0].mean() < 0.005


def test_learns_only_toxic_word_despite_duplicates_and_edge_cases(at_scale):
    rng = random.Random(1)
    # "Grümpf" is an insult made up for the test.
    toxic = [
        f"{generate_text(rng, 20)} GRÜMPF w{n} {generate_text(rng, 20)}"
        for n in range(8)
    ]
    duplicates = [perturb_words(rng, toxic[0], 1) for _ in range(10)] + [toxic[1]] * 10
    clean = [generate_text(rng, 200) for _ in range(200)]
    texts = [*toxic, *duplicates, *EDGE_CASE_TEXTS, *clean]
    labels = [(n, int(n < len(texts) - len(clean))) for n in range(len(texts))]
    edge_case_labels = [(0, 1), (1, 0), (2, None), (None, 1), (10**9, 1)]
    corpus = add_edge_case_rows(documents(at_scale, texts)).withColumn(
        "toxic", F.lit("extra")
    )

    lexicon = learn_lexicon(
        corpus, frame(at_scale, labels + edge_case_labels, LABEL_SCHEMA)
    )

    assert lexicon.learned == ("grümpf",)


@pytest.mark.parametrize(
    "labels", [[], [(n, 0) for n in range(30)], [(n, 1) for n in range(30)]]
)
def test_learns_no_words_without_both_label_classes(spark, labels):
    rng = random.Random(2)
    corpus = documents(spark, [generate_text(rng, 100) for _ in range(30)])
    assert learn_lexicon(corpus, frame(spark, labels, LABEL_SCHEMA)) == ENGLISH_LEXICON


def test_matcher_applies_threshold_per_word_list():
    # Synthetic abusive text.
    cases = {
        "You IDIOT.": True,
        "Take out the trash.": False,
        "Stupid trash.": True,
        "Grümpf!": False,
        "Grümpf, grümpf!" + " word" * 398: True,
        "Grümpf, grümpf!" + " word" * 399: False,
        "": False,
        None: False,
    }
    assert abusive(Lexicon(learned=["grümpf"]), list(cases)).tolist() == list(
        cases.values()
    )
    assert not abusive(EMPTY_LEXICON, list(cases)).any()
