"""The toxicity lexicon used by the quality classifier.

Toxic text can be well written, so the labelling functions miss it. Built-in lists cover common
English terms; terms from other languages and communities are learned from documents labelled toxic.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import list_sums
from tillhouse.llm.frames import select_id_and_text, settle
from tillhouse.llm.texts import TokenizedTexts, to_code_points, words

MAX_LABELLED_DOCUMENTS = 20_000

# Common English insults, and ambiguous words that are insults only in some contexts.
INSULTS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "morons",
    "scum",
    "scumbag",
)
MILD_INSULTS = (
    "clown",
    "creep",
    "disgusting",
    "dumb",
    "filthy",
    "fool",
    "jerk",
    "pathetic",
    "stupid",
    "trash",
    "ugly",
    "vile",
    "worthless",
)

# Minimum support in toxic documents, and minimum lift over clean ones, for a word to be learned.
_MIN_OCCURRENCES = 4
_MIN_LIFT = 20
# Require a minimum density: some learned words are benign, and long texts contain two by chance.
_MIN_WORD_SHARE = 0.005
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


class Lexicon(NamedTuple):
    """Case-insensitive word lists for detecting toxic text.

    A text is toxic if it has at least one match in ``insults``, two in ``slights``, or two in
    ``learned``. Learned matches must also make up at least 0.5% of the text's words.
    """

    insults: Sequence[str] = INSULTS
    slights: Sequence[str] = MILD_INSULTS
    learned: Sequence[str] = ()

    def matcher(self) -> Callable[[TokenizedTexts], np.ndarray]:
        """Build a function that returns a boolean toxicity mask for tokenized texts."""
        hash_lists = [
            words(*to_code_points(pa.array(terms, pa.string()))).hashes
            for terms in self
        ]

        def is_toxic(tokens: TokenizedTexts) -> np.ndarray:
            insult_counts, mild_counts, learned_counts = (
                list_sums(np.isin(tokens.hashes, hashes), tokens.offsets)
                for hashes in hash_lists
            )
            is_dense = learned_counts >= _MIN_WORD_SHARE * np.diff(tokens.offsets)
            return (
                (insult_counts > 0)
                | (mild_counts > 1)
                | ((learned_counts > 1) & is_dense)
            )

        return is_toxic


ENGLISH_LEXICON = Lexicon()
EMPTY_LEXICON = Lexicon(insults=(), slights=())


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    labelled_documents: int = MAX_LABELLED_DOCUMENTS,
) -> Lexicon:
    """Extend the English lexicon with words that distinguish toxic from clean labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic``. Up to ``labelled_documents`` documents are
    sampled by lowest id hash and read in full. Null labels and ids missing from ``documents`` are
    ignored. Duplicate ids resolve to the maximum label and text. No words are learned unless both
    classes are present.
    """
    sample = settle(_sample_labelled_documents(documents, labels, labelled_documents))
    toxic = F.col("toxic")
    toxic_total, clean_total = sample.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    if not toxic_total:
        return ENGLISH_LEXICON

    tokenized = sample.withColumn(
        "word", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    # Cap support at the number of distinct next words, so duplicates don't inflate benign words.
    support = F.least(F.count_distinct("doc_id"), F.count_distinct("neighbour"))
    toxic_counts = (
        tokenized.filter(toxic)
        .withColumn("neighbour", F.slice("word", 2, F.array_size("word")))
        .select("doc_id", F.inline(F.arrays_zip("word", "neighbour")))
        .groupBy("word")
        .agg(support.alias("uses"))
        .filter(F.col("uses") >= _MIN_OCCURRENCES)
    )
    clean_counts = (
        tokenized.filter(~toxic)
        .select(F.explode(F.array_distinct("word")).alias("word"))
        .groupBy("word")
        .count()
    )
    clean_rate = (F.coalesce("count", F.lit(0)) + 1) / (clean_total + 1)
    toxic_terms = toxic_counts.join(clean_counts, "word", "left").filter(
        F.col("uses") / toxic_total >= _MIN_LIFT * clean_rate
    )
    return Lexicon(
        learned=tuple(sorted(row.word for row in toxic_terms.select("word").collect()))
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Deterministically sample up to ``size`` rows of ``doc_id``, ``toxic`` and ``text``."""
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(size)
    )
    return (
        select_id_and_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
