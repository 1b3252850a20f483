"""Find passages shared across documents, with a minimum length in words rather than bytes.

Each sliding window of the minimum word count has an anchor (minimizer): the minimum hash of the
shorter word n-grams it contains. Identical windows have identical anchors, and consecutive windows
with the same anchor form a piece.

1. Count anchors and pieces. A piece whose anchor occurs in no other document has no shared windows.
   A piece that is identical at every occurrence of its anchor is fully shared.
2. Count individual windows only for the remaining pieces, which are mostly at passage boundaries.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    from_lists,
    hash_ngrams,
    list_parent_indices,
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
    sliding_window_min,
)
from tillhouse.llm.frames import (
    Batches,
    select_id_and_text,
    broadcast_if_small,
    deduplicate_by_id,
    settle,
    count_text_bytes,
)
from tillhouse.llm.repeats import merge_spans
from tillhouse.llm.shared_keys import Postings, find_shared_keys
from tillhouse.llm.texts import to_code_points, chunk_batches, words

MIN_WORDS = 51

# Fraction of a window in which its anchor may start.
_ANCHOR_RANGE_FRACTION = 0.64
# Only used to size shuffles; does not affect the result.
_BYTES_PER_WORD = 6

_RUN_SCHEMA = "doc_id long, start int, end int"


class _Windows(NamedTuple):
    """Per-window hashes and anchors, with text (``offsets``) and piece (``cuts``) boundaries."""

    hashes: np.ndarray
    anchors: np.ndarray
    offsets: np.ndarray
    cuts: np.ndarray


def find_shared_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find all words covered by a ``min_words``-word sequence that also occurs in another document.

    Returns one row per matching document: ``doc_id``, ``n_shared_words``, and the passages as word
    offsets in ``word_starts`` and ``word_ends``. Matching ignores case, whitespace and punctuation,
    and compares sequences by 64-bit hash. Repeats within a single document do not count.

    Null texts are treated as empty, and long texts are not truncated. Rows are deduplicated by id,
    and rows with a null id are dropped. Extra columns are ignored. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    runs = _find_shared_windows(
        select_id_and_text(deduplicate_by_id(documents)), min_words
    )
    passages = merge_spans(runs.withColumn("end", F.col("end") + min_words - 1))
    word_count = F.expr(
        "aggregate(zip_with(starts, ends, (s, e) -> e - s), 0L, (sum, n) -> sum + n)"
    )
    return settle(passages).select(
        "doc_id",
        word_count.alias("n_shared_words"),
        F.col("starts").alias("word_starts"),
        F.col("ends").alias("word_ends"),
    )


def _find_shared_windows(texts: DataFrame, size: int) -> DataFrame:
    """Return runs of start positions of windows that also occur in another document."""
    width = math.ceil(size * _ANCHOR_RANGE_FRACTION)
    windows_per_piece = (width + 1) / 2
    pieces = settle(
        find_shared_keys(
            texts,
            partial(_emit_piece_postings, size=size, width=width),
            _classify_pieces,
            _RUN_SCHEMA,
            2 * count_text_bytes(texts) / _BYTES_PER_WORD / windows_per_piece,
        )
    )
    unresolved = pieces.where(F.col("end").isNull())
    starts = settle(
        unresolved.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    )
    windows = find_shared_keys(
        texts.join(broadcast_if_small(starts), "doc_id"),
        partial(_emit_window_postings, size=size, width=width),
        _gather_shared_window_runs,
        _RUN_SCHEMA,
        unresolved.count() * windows_per_piece,
    )
    return pieces.where(F.col("end").isNotNull()).unionByName(windows)


def _windows(texts: pa.Array, size: int, width: int) -> _Windows:
    tokenized = words(*to_code_points(texts))
    counts = np.maximum(np.diff(tokenized.offsets) - size + 1, 0)
    positions = ranges(tokenized.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    anchors = sliding_window_min(
        hash_ngrams(tokenized.hashes, size - width + 1), width
    )[positions]
    hashes = mix64(hash_ngrams(tokenized.hashes, size)[positions])
    return _Windows(hashes, anchors, offsets, np.union1d(run_offsets(anchors), offsets))


def _emit_piece_postings(batches: Batches, size: int, width: int) -> Iterator[Postings]:
    """Yield each piece's anchor (tagged ``2 * start``) and hash (tagged ``2 * end - 1``)."""
    for chunk in chunk_batches(batches):
        hashes, anchors, offsets, boundaries = _windows(chunk["text"], size, width)
        rows = np.searchsorted(offsets, boundaries[:-1], side="right").repeat(2) - 1
        keys = np.column_stack(
            [anchors[boundaries[:-1]], np.add.reduceat(hashes, boundaries[:-1])]
        ).ravel()
        tags = (
            np.column_stack([2 * boundaries[:-1], 2 * boundaries[1:] - 1]).ravel()
            - 2 * offsets[rows]
        )
        yield Postings.of(keys, chunk["doc_id"].to_numpy()[rows], tags)


def _classify_pieces(shared: Postings) -> pa.Table:
    """Return runs of fully shared pieces, plus unresolved pieces marked by a null ``end``."""
    _, doc_ids, tags, counts = _filter_cross_document_postings(shared)
    positions = (tags + 1) // 2
    is_unresolved = tags % 2 == 0
    # A piece's hash directly follows its anchor. Equal counts mean the anchor has no other piece.
    fully_shared = np.flatnonzero(~is_unresolved[1:] & (counts[1:] == counts[:-1]))
    is_unresolved[fully_shared] = False
    return pa.concat_tables(
        [
            _merge_adjacent_spans(
                doc_ids[fully_shared],
                positions[fully_shared],
                positions[fully_shared + 1],
            ),
            pa.table(
                {"doc_id": doc_ids[is_unresolved], "start": positions[is_unresolved]}
            ),
        ],
        promote_options="default",
    )


def _emit_window_postings(
    batches: Batches, size: int, width: int
) -> Iterator[Postings]:
    """Yield window postings, tagged by position, for the pieces that begin at ``starts``."""
    for chunk in chunk_batches(batches):
        hashes, _, offsets, boundaries = _windows(chunk["text"], size, width)
        starts, list_offsets = from_lists(chunk["starts"])
        piece_starts = np.sort(starts + offsets[list_parent_indices(list_offsets)])
        indices = ranges(
            piece_starts,
            boundaries[np.searchsorted(boundaries, piece_starts, side="right")]
            - piece_starts,
        )
        rows = np.searchsorted(offsets, indices, side="right") - 1
        yield Postings.of(
            hashes[indices], chunk["doc_id"].to_numpy()[rows], indices - offsets[rows]
        )


def _gather_shared_window_runs(shared: Postings) -> pa.Table:
    _, doc_ids, positions, _ = _filter_cross_document_postings(shared)
    return _merge_adjacent_spans(doc_ids, positions, positions + 1)


def _filter_cross_document_postings(shared: Postings) -> Postings:
    """Return postings whose key occurs in multiple documents, sorted by document id and tag."""
    by_doc_and_key = pd.Series(shared.tags).groupby(
        [shared.owners, shared.keys], sort=False
    )
    shared = shared.take(
        np.flatnonzero(shared.counts > by_doc_and_key.transform("size").to_numpy())
    )
    return shared.take(np.lexsort([shared.tags, shared.owners]))


def _merge_adjacent_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Merge adjacent spans within each document. Spans must be in ascending order."""
    is_run_start = np.ones(len(doc_ids), bool)
    is_run_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    is_run_end = np.roll(is_run_start, -1)
    return pa.table(
        {
            "doc_id": doc_ids[is_run_start],
            "start": starts[is_run_start],
            "end": ends[is_run_end],
        }
    )
