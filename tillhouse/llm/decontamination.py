"""Benchmark decontamination: detect exact and approximate copies of benchmark items in documents.

Item-sized sliding windows over each document are hashed with a random-walk embedding and looked up
in an index of item keys. Each collision is verified by computing the exact edit distance between
the full item and the words around the window. Item lengths are rounded down to a few size classes,
so that all items in a class share the same walks.

The benchmark is indexed in blocks of bounded size, each of which is broadcast and costs one scan.
The documents are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import hash_ngrams, lengths_to_offsets, ranges, run_offsets
from tillhouse.llm.edit_embedding import substring_edit_distance, compute_walk_keys
from tillhouse.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    count_text_bytes,
    filter_by_text,
)
from tillhouse.llm.texts import TokenizedTexts, to_code_points, chunk_batches, words

MAX_EDIT_RATIO = 0.15
TARGET_RECALL = 0.98
BLOCK_BYTES = 4 << 20

WINDOW_SIZES = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64])
_CALIBRATION_TRIALS = 300
_MAX_REPETITIONS = 4096
_CHUNK_BYTES = 1 << 20


class _WindowIndex(NamedTuple):
    """Sorted LSH ``keys`` for one window size, with each key's item and position in that item."""

    size: int
    edits: int
    repetitions: int
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray


class BenchmarkIndex:
    """Locality-sensitive hashing (LSH) index over one block of benchmark items."""

    def __init__(self, items: pa.Table, max_edit_share: float, target_recall: float):
        self._ids = items["item_id"].to_pylist()
        self._hashes, _, self._offsets = words(
            *to_code_points(items["text"].combine_chunks())
        )
        self._lengths = np.diff(self._offsets)
        self._edits = np.floor(self._lengths * max_edit_share + 1e-9).astype(np.int64)

        self._slot_bits = (16 * len(self._hashes) + 1).bit_length()
        self._has_pair = np.zeros(1 << self._slot_bits, bool)
        self._has_pair[self._pair_slots(self._hashes)] = True

        buckets = np.searchsorted(WINDOW_SIZES, self._lengths, side="right") - 1
        self.classes = [
            self._index(
                np.flatnonzero(buckets == bucket),
                int(WINDOW_SIZES[bucket]),
                target_recall,
            )
            for bucket in np.unique(buckets[buckets >= 0])
        ]

    def matches(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int | None, int]]:
        """Yield the row index, item id and edit distance for each item found in a text."""
        hits = np.hstack([np.empty((3, 0), np.int64), *self._collisions(tokens)])
        rows, items, starts = np.unique(hits, axis=1)
        pair_offsets = run_offsets(rows * len(self._ids) + items)
        for first, end in zip(pair_offsets[:-1], pair_offsets[1:], strict=True):
            row, item = rows[first], items[first]
            document = tokens.hashes[tokens.offsets[row] : tokens.offsets[row + 1]]
            edits = self._distance(
                item, document, starts[first:end] - tokens.offsets[row]
            )
            if edits <= self._edits[item]:
                yield int(row), self._ids[item], edits

    def _collisions(self, tokens: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield the row index, item index and implied item start position of each LSH collision."""
        bigram_cumsum = lengths_to_offsets(
            self._has_pair.take(self._pair_slots(tokens.hashes))
        )
        for size, max_edits, repetitions, keys, items, positions in self.classes:
            # An edit breaks at most two bigrams, so prune windows with too few benchmark bigrams.
            padded = np.pad(bigram_cumsum, (0, size), mode="edge")
            bigram_counts = (padded[size - 1 :][: len(bigram_cumsum)] - bigram_cumsum)[
                :-1
            ]
            starts = np.flatnonzero(bigram_counts >= size - 1 - 2 * max_edits)
            for query_keys in compute_walk_keys(
                tokens.hashes, starts, size, repetitions
            ):
                left = np.searchsorted(keys, query_keys)
                hits = np.flatnonzero(keys.take(left, mode="clip") == query_keys)
                counts = (
                    np.searchsorted(keys, query_keys[hits], side="right") - left[hits]
                )
                entries = ranges(left[hits], counts)
                hit_pos = starts[hits].repeat(counts)
                # A window may cross a document boundary, but verification never does.
                rows = (
                    np.searchsorted(
                        tokens.offsets[:-1], hit_pos + size // 2, side="right"
                    )
                    - 1
                )
                yield np.stack([rows, items[entries], hit_pos - positions[entries]])

    def _distance(self, item: int, document: np.ndarray, starts: np.ndarray) -> int:
        """Return the item's minimum edit distance near ``starts``, which must be ascending."""
        pattern = self._words_of(item)
        margin = self._lengths[item]
        best = len(pattern)
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 3 * margin) + 1
        ):
            context = document[
                max(0, cluster[0] - margin) : max(0, cluster[-1] + 2 * margin)
            ]
            if not (
                best := min(best, substring_edit_distance(pattern, context.tolist()))
            ):
                break
        return best

    def _index(
        self, members: np.ndarray, size: int, target_recall: float
    ) -> _WindowIndex:
        items, starts = self._windows(members, size)
        repetitions = self._repetitions_for(members, size, target_recall)
        keys = compute_walk_keys(
            self._hashes, self._offsets[items] + starts, size, repetitions
        ).ravel()
        order = np.argsort(keys)
        # Pigeonhole principle: one of an item's n disjoint windows has at most 1/n of its edits.
        edits = int((self._edits[members] // (self._lengths[members] // size)).max())
        windows = order % len(items)
        return _WindowIndex(
            size, edits, repetitions, keys[order], items[windows], starts[windows]
        )

    def _windows(self, members: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the item indices and start positions of windows that fully cover each item."""
        counts = -(-self._lengths[members] // size)
        items = members.repeat(counts)
        window_indices = ranges(np.zeros_like(counts), counts)
        starts = np.minimum(window_indices * size, self._lengths[items] - size)
        return items.astype(np.int32), starts.astype(np.int32)

    def _repetitions_for(
        self, members: np.ndarray, size: int, target_recall: float
    ) -> int:
        """Estimate the fewest repetitions that reach ``target_recall`` at maximum random edits."""
        rng = np.random.default_rng(size)
        trials = rng.choice(members, _CALIBRATION_TRIALS)
        if not self._edits[trials].any():
            return 1
        # Simulate at most two windows per item, since more windows can only improve recall.
        spans = np.minimum(self._lengths[trials], 2 * size)
        edit_budgets = self._edits[trials] * spans / self._lengths[trials]
        copies = [
            _apply_random_edits(self._words_of(item)[:span], edits, rng)
            for item, span, edits in zip(trials, spans, edit_budgets, strict=True)
        ]
        offsets = lengths_to_offsets(np.array([len(copy) for copy in copies]))
        symbols = np.array([word for copy in copies for word in copy], np.uint64)
        starts = self._offsets[trials]
        window_starts = (
            (starts, offsets[:-1]),
            (starts + spans - size, offsets[1:] - size),
        )
        repetitions = 32
        while repetitions <= _MAX_REPETITIONS:
            hits = np.zeros((repetitions, len(trials)), bool)
            for item_pos, copy_pos in window_starts:
                keys = compute_walk_keys(self._hashes, item_pos, size, repetitions)
                for shift in (-1, 0, 1):
                    hits |= (
                        compute_walk_keys(symbols, copy_pos + shift, size, repetitions)
                        == keys
                    )
            recall = np.logical_or.accumulate(hits).mean(axis=1)
            if recall[-1] >= target_recall:
                return int(np.argmax(recall >= target_recall)) + 1
            repetitions *= 2
        raise ValueError("this share of edits is too large to reach the target recall")

    def _words_of(self, item: int) -> list[int]:
        return self._hashes[self._offsets[item] : self._offsets[item + 1]].tolist()

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hash_ngrams(hashes, 2) >> (64 - self._slot_bits)).view(np.int64)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = MAX_EDIT_RATIO,
    target_recall: float = TARGET_RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``edits`` for each benchmark item found in a document.

    An item matches if inserting, deleting or substituting at most ``max_edit_share`` of its words
    gives a contiguous span of the document, ignoring case and punctuation. There are no false
    positives, and exact copies are always found. The number of LSH repetitions is calibrated by
    simulation to reach ``target_recall`` on copies with the maximum edits at random positions.

    Documents and items that are null or contain no words never match. Long texts are not
    truncated.
    """
    texts = select_id_and_text(documents)
    schema = "doc_id long, item_id long, edits int"
    indexes = _broadcast_indexes(benchmark, max_edit_share, target_recall, block_bytes)
    scans = (
        map_batches(texts, partial(_search_index, index=index), schema)
        for index in indexes
    )
    return reduce(DataFrame.union, scans)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and ``min_edits`` per document.

    ``options`` are passed to :func:`find_benchmark_matches`. Documents are deduplicated by id, and
    those with a null id are dropped. Duplicate items are listed once; an item with a null id flags
    documents but is not listed. Other columns are ignored. An empty benchmark flags nothing, and an
    empty corpus returns no rows.
    """
    documents = deduplicate_by_id(documents)
    matches = (
        find_benchmark_matches(documents, benchmark, **options)
        .groupBy("doc_id")
        .agg(F.collect_set("item_id").alias("items"), F.min("edits").alias("min_edits"))
    )
    return (
        select_id_and_text(documents)
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            F.col("min_edits").isNotNull().alias("contaminated"),
            F.coalesce(F.sort_array("items"), F.array().cast("array<long>")).alias(
                "item_ids"
            ),
            "min_edits",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the documents that :func:`flag_contaminated` would not flag, with all columns."""
    documents = deduplicate_by_id(documents)
    for index in _broadcast_indexes(benchmark, **options):
        documents = filter_by_text(
            documents, partial(_is_clean, index=index), _CHUNK_BYTES
        )
    return documents


def _broadcast_indexes(
    benchmark: DataFrame,
    max_edit_share: float = MAX_EDIT_RATIO,
    target_recall: float = TARGET_RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[Broadcast]:
    """Split the benchmark into blocks of about ``block_bytes`` and broadcast an index for each."""
    if not 0 <= max_edit_share < 0.5:
        raise ValueError("max_edit_share must be at least 0 and below 0.5")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    num_blocks = max(1, math.ceil(count_text_bytes(items) / block_bytes))
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        index = BenchmarkIndex(
            block.toArrow().sort_by("text"), max_edit_share, target_recall
        )
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def _is_clean(texts: pa.Array, index: Broadcast) -> np.ndarray:
    clean_mask = np.ones(len(texts), bool)
    clean_mask[
        [row for row, _, _ in index.value.matches(words(*to_code_points(texts)))]
    ] = False
    return clean_mask


def _search_index(batches: Batches, index: Broadcast) -> Batches:
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        if matches := list(index.value.matches(words(*to_code_points(chunk["text"])))):
            rows, item_ids, edits = map(list, zip(*matches, strict=True))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "item_id": pa.array(item_ids, pa.int64()),
                    "edits": pa.array(edits, pa.int32()),
                }
            )


def _apply_random_edits(
    sequence: list[int], edits: float, rng: np.random.Generator
) -> list[int]:
    """Randomly substitute, delete or insert at ``ceil(edits)`` distinct positions, in place."""
    for position in np.sort(rng.choice(len(sequence), math.ceil(edits), replace=False))[
        ::-1
    ]:
        random_token = int(rng.integers(1, 1 << 63))
        choices = ([random_token], [], [sequence[position], random_token])
        sequence[position : position + 1] = choices[rng.integers(len(choices))]
    return sequence
