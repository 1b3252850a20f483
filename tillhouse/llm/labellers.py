"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy.

Each labelling function checks one text statistic and votes good or bad, or abstains. They overlap
by design: expectation-maximisation uses their agreements and disagreements to estimate each one's
accuracy without ground-truth labels (Dawid and Skene, 1979).
"""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import list_parent_indices, list_sums
from tillhouse.llm.texts import (
    CODE_POINTS,
    TokenizedTexts,
    to_code_points,
    hash_shingles,
    words,
)

GOOD, ABSTAIN, BAD = 1, 0, -1

# Standard punctuation. Any other non-alphanumeric, non-whitespace character counts as a symbol.
_PUNCTUATION = ".,;:'\"-()?¿«»‘’“”„–—…、。，？「」"
_OTHER, _CAPITAL, _SYMBOL = range(3)

# Prior pseudo-counts: each labelling function starts with 8 correct votes out of 10 per class.
_PRIOR_RIGHT, _PRIOR_VOTES = 8.0, 10.0
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class LabellingFunction(NamedTuple):
    """A rule that votes when a statistic is at or beyond its ``good`` or ``bad`` threshold.

    It abstains between the thresholds, and on texts with fewer than ``min_words`` words.
    """

    statistic: str
    good: float
    bad: float
    min_words: int = 0


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_share", good=0.03, bad=0.06, min_words=2),
    LabellingFunction("symbol_runs_per_word", good=0.2, bad=0.45),
    LabellingFunction("letter_share", good=0.74, bad=0.72, min_words=20),
    LabellingFunction("capital_share", good=0.2, bad=0.4, min_words=5),
    LabellingFunction("short_word_share", good=0.15, bad=0.1, min_words=25),
    LabellingFunction("echo_share", good=0.1, bad=0.3, min_words=8),
    LabellingFunction("repeated_trigram_share", good=0.3, bad=0.65, min_words=10),
    LabellingFunction("word_variety", good=4.5, bad=3.0, min_words=30),
)


class TextProfile(NamedTuple):
    """Quality features for a batch of texts.

    ``leanings`` holds each statistic scaled to 0 at its ``good`` threshold and 1 at ``bad``.
    """

    words: TokenizedTexts
    symbols: np.ndarray
    symbol_rows: np.ndarray
    leanings: np.ndarray

    @property
    def votes(self) -> np.ndarray:
        """The vote matrix, with shape (texts, labelling functions)."""
        return np.select([self.leanings <= 0, self.leanings >= 1], [GOOD, BAD]).astype(
            np.int8
        )


class LabelModel(NamedTuple):
    """The class prior for good texts and the per-class accuracy of each labelling function."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each text is good, given its votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        # Clip weights at zero so that an unreliable function's vote is ignored, never inverted.
        evidence = (votes == GOOD) @ good_weights.clip(0) - (
            votes == BAD
        ) @ bad_weights.clip(0)
        return sigmoid(np.log(self.good_share / (1 - self.good_share)) + evidence)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model by expectation-maximisation on distinct vote patterns and their counts."""

    def accuracy(mass: np.ndarray, label: int) -> np.ndarray:
        return (mass @ (votes == label) + _PRIOR_RIGHT) / (
            mass @ (votes != ABSTAIN) + _PRIOR_VOTES
        )

    # Each function detects only some defects, so initially any bad vote outweighs all good votes.
    p_good = np.where((votes == BAD).any(axis=1), 0.0, 1.0)
    for _ in range(_MAX_ITERATIONS):
        model = LabelModel(
            (counts @ p_good + 2) / (counts.sum() + 3),
            accuracy(counts * p_good, GOOD),
            accuracy(counts * (1 - p_good), BAD),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model


def profile(texts: pa.Array) -> TextProfile:
    code_points, offsets = to_code_points(texts)
    tokens = words(code_points, offsets)
    char_classes = _build_character_class_table().take(code_points, mode="clip")
    symbols = np.flatnonzero(char_classes == _SYMBOL)
    word_counts = np.diff(tokens.offsets)
    word_denom = np.maximum(word_counts, 1)
    char_denom = np.maximum(np.diff(offsets) - 1, 1)

    def count(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    trigrams = hash_shingles(tokens.hashes, tokens.offsets[:-1], tokens.offsets[1:], 3)
    unigrams = tokens.hashes, tokens.offsets
    statistics = {
        "symbol_share": count(symbols) / char_denom,
        "symbol_runs_per_word": count(symbols[np.diff(symbols, prepend=-2) > 1])
        / word_denom,
        "letter_share": list_sums(tokens.lengths, tokens.offsets) / char_denom,
        "capital_share": count(np.flatnonzero(char_classes == _CAPITAL)) / char_denom,
        "short_word_share": list_sums(tokens.lengths <= 3, tokens.offsets) / word_denom,
        "echo_share": _count_repeats(*unigrams, anywhere=False) / word_denom,
        "repeated_trigram_share": _count_repeats(*trigrams) / word_denom,
        "word_variety": (word_counts - _count_repeats(*unigrams)) / np.sqrt(word_denom),
    }
    scores = [
        np.where(
            word_counts >= min_words, (statistics[name] - good) / (bad - good), np.nan
        )
        for name, good, bad, min_words in LABELLING_FUNCTIONS
    ]
    symbol_rows = np.repeat(np.arange(len(texts)), count(symbols))
    return TextProfile(
        tokens, code_points[symbols], symbol_rows, np.column_stack(scores)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _count_repeats(
    hashes: np.ndarray, offsets: np.ndarray, anywhere: bool = True
) -> np.ndarray:
    """Count duplicate hashes per list, or only consecutive duplicates if ``anywhere`` is false."""
    keys = list_parent_indices(offsets).view(np.uint64) << 44 | hashes >> 20
    keys = np.sort(keys) if anywhere else keys
    return list_sums(np.diff(keys, prepend=~np.uint64(0)) == 0, offsets)


@cache
def _build_character_class_table() -> np.ndarray:
    def classify(character: str) -> int:
        if unicodedata.category(character)[0] in "LMN":
            return _CAPITAL if character.isupper() else _OTHER
        return _OTHER if character.isspace() or character in _PUNCTUATION else _SYMBOL

    return np.array(
        [classify(chr(code_point)) for code_point in range(CODE_POINTS)], np.uint8
    )
