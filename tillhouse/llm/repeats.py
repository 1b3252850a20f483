"""Exact substring deduplication of long passages, using a suffix array partitioned by content.

Every window of the minimum length has an anchor (a minimizer): the position with the lowest hash
among its leading bytes. Identical windows have identical anchors, so suffixes that start with
different anchor strings never need to be compared. Adjacent windows usually share an anchor and
are shuffled together as one piece.

1. Only anchor hashes are counted. Text around an anchor that occurs once is never shuffled.
2. Identical pieces are deduplicated. If too many distinct pieces share an anchor, they are split
   again using longer anchor strings, which divides the skewed bucket without dropping any window.
3. Spark sorts the suffixes, and each bucket's interval tree is scanned for maximal repeats.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import GOLDEN_RATIO, run_offsets, to_lists, sliding_window_min
from tillhouse.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    broadcast_if_small,
    deduplicate_by_id,
    settle,
    count_text_bytes,
)
from tillhouse.llm.shared_keys import Postings, find_shared_keys
from tillhouse.llm.suffix_array import Suffix, find_maximal_repeats
from tillhouse.llm.texts import chunk_batches, to_utf8_buffer

MIN_LENGTH = 400
BUCKET_SUFFIXES = 20_000

# The fraction of a window in which its anchor may start, and the factor it shrinks by per split.
_ANCHOR_RANGE_FRACTION = 0.64
_ANCHOR_NARROWING_FACTOR = 4
_HASHED_BYTES = 8
_ROWS_PER_BATCH = 4096

_PIECE_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "piece": pa.binary(),
        "before": pa.binary(),
        "after": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "places": pa.list_(pa.int32()),
    }
)
_COVERAGE_SCHEMA = pa.schema(
    {"piece": pa.binary(), "left": pa.int32(), "right": pa.int32()}
)
_MEMBER_SCHEMA = _COVERAGE_SCHEMA.append(pa.field("repeat_id", pa.string())).append(
    pa.field("occurrences", pa.int64())
)


class _Pieces(NamedTuple):
    """Runs of windows that share an anchor, as row indices and offsets into the text buffer."""

    rows: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket_size: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs at least twice.

    Returns, per document, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the removed spans as
    ``span_starts`` and ``span_ends``, and the remaining bytes as ``kept``. That column is binary
    because a span may end inside a multi-byte character.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Null text is treated as empty, and long texts are not
    truncated. Rows are deduplicated by id, and rows with a null id are dropped. Other columns are
    ignored, and empty input returns no rows. ``max_bucket_size``, in suffixes, bounds task memory
    and does not affect the result.
    """
    texts = select_id_and_text(deduplicate_by_id(documents))
    pieces = _find_shared_pieces(texts, min_length, max_bucket_size)
    covered_spans = _expand_to_occurrences(
        pieces,
        _scan(
            pieces,
            partial(_find_covered_spans, min_length=min_length),
            _COVERAGE_SCHEMA,
        ),
    )
    return map_batches(
        texts.join(
            broadcast_if_small(settle(merge_spans(covered_spans))), "doc_id", "left"
        ),
        _remove_spans,
        "doc_id long, n_bytes long, n_removed long, n_spans long,"
        " span_starts array<int>, span_ends array<int>, kept binary",
    )


def find_repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket_size: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return every occurrence of the maximal repeats that :func:`remove_repeats` removes.

    Each row has the group's ``repeat_id`` and number of ``occurrences``, and one ``doc_id`` with
    the byte offsets ``start`` and ``end``. The repeat id identifies the first occurrence. If a long
    substring of a repeat occurs more often than the full repeat, it forms its own group, and the
    groups on either side overlap it only partially.
    """
    pieces = _find_shared_pieces(
        select_id_and_text(deduplicate_by_id(documents)), min_length, max_bucket_size
    )
    members = _scan(
        pieces, partial(_find_repeat_members, min_length=min_length), _MEMBER_SCHEMA
    )
    repeat_spans = _expand_to_occurrences(pieces, members).select(
        "repeat_id", "occurrences", "doc_id", "start", "end"
    )
    return _merge_overlapping_repeats(settle(repeat_spans))


def _find_shared_pieces(
    texts: DataFrame, length: int, max_bucket_size: int
) -> DataFrame:
    """Return pieces whose anchor may repeat, with their positions, splitting skewed buckets."""
    if length < _HASHED_BYTES:
        raise ValueError(f"min_length must be at least {_HASHED_BYTES}")
    width = min(round(length * _ANCHOR_RANGE_FRACTION), length - _HASHED_BYTES + 1)
    regions = find_shared_keys(
        texts,
        partial(_emit_anchor_postings, length=length, width=width),
        partial(_gather_candidate_regions, width=width),
        "doc_id long, edges array<int>",
        2 * count_text_bytes(texts) / width,
    )
    candidates = texts.join(broadcast_if_small(settle(regions)), "doc_id")
    schema = from_arrow_schema(_PIECE_SCHEMA)
    pieces = settle(
        map_batches(
            candidates, partial(_extract_pieces, length=length, width=width), schema
        )
    )
    finalized_pieces = []
    while width > 1:
        bucket_sizes = pieces.groupBy("anchor").agg(
            F.count_distinct("piece").alias("suffixes")
        )
        skewed_anchors = settle(
            bucket_sizes.where(F.col("suffixes") > max_bucket_size).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        skewed_anchors = broadcast_if_small(skewed_anchors)
        width = max(1, width // _ANCHOR_NARROWING_FACTOR)
        finalized_pieces.append(pieces.join(skewed_anchors, "anchor", "left_anti"))
        subdivide = partial(_subdivide_pieces, length=length, width=width)
        pieces = settle(
            map_batches(
                pieces.join(skewed_anchors, "anchor", "left_semi"), subdivide, schema
            )
        )
    return reduce(DataFrame.unionByName, finalized_pieces, pieces)


def _split_by_anchor(
    data: bytes, offsets: np.ndarray, length: int, width: int
) -> _Pieces:
    """Anchor each window of ``length`` bytes at the lowest hash in its first ``width`` positions."""
    num_windows = len(data) - length + 1
    if num_windows <= 0:
        return _Pieces(*np.empty((4, 0), np.int64))
    num_positions = num_windows + width - 1
    hashes = np.ndarray(num_positions, "<u8", data, strides=1) * GOLDEN_RATIO
    # Store the position in the low 32 bits so that ties resolve to the leftmost position.
    hashes &= np.uint64(0xFFFFFFFF00000000)
    hashes |= np.arange(num_positions, dtype=np.uint64)
    hashes = sliding_window_min(hashes, width)

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_offsets(hashes), offsets, window_ends]))
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    valid_indices = np.flatnonzero(boundaries[:-1] < window_ends[rows])
    anchors = (hashes[boundaries[valid_indices]] & np.uint64(0xFFFFFFFF)).astype(
        np.int64
    )
    return _Pieces(
        rows[valid_indices],
        boundaries[valid_indices],
        anchors,
        boundaries[valid_indices + 1] + length - 1,
    )


def _hash_anchor(data: bytes, position: int, length: int, width: int) -> int:
    """Hash the bytes starting at an anchor that all of its windows are guaranteed to contain."""
    return xxhash.xxh3_64_intdigest(data[position : position + length - width + 1]) >> 1


def _emit_anchor_postings(
    batches: Batches, length: int, width: int
) -> Iterator[Postings]:
    """Yield postings of each piece's anchor hash, tagged with the piece's start offset."""
    for chunk in chunk_batches(batches):
        data, offsets = to_utf8_buffer(chunk["text"])
        pieces = _split_by_anchor(data, offsets, length, width)
        keys = (
            _hash_anchor(data, position, length, width)
            for position in memoryview(pieces.anchors)
        )
        doc_ids = chunk["doc_id"].to_numpy()[pieces.rows]
        yield Postings.of(
            np.fromiter(keys, np.uint64), doc_ids, pieces.starts - offsets[pieces.rows]
        )


def _gather_candidate_regions(shared: Postings, width: int) -> pa.Table:
    """Return, per document, the start and end offsets of the regions where shared pieces start."""
    shared = shared.take(np.lexsort([shared.tags, shared.owners]))
    is_region_start = np.ones(len(shared.tags), bool)
    is_region_start[1:] = (shared.owners[1:] != shared.owners[:-1]) | (
        np.diff(shared.tags) > width
    )
    bounds = np.column_stack(
        [shared.tags[is_region_start], shared.tags[np.roll(is_region_start, -1)] + 1]
    )
    offsets = run_offsets(doc_ids := shared.owners[is_region_start])
    return pa.table(
        {
            "doc_id": doc_ids[offsets[:-1]],
            "edges": to_lists(bounds.ravel(), 2 * offsets),
        }
    )


def _extract_pieces(batches: Batches, length: int, width: int) -> Batches:
    """Yield the distinct pieces that start within the candidate regions of each document batch."""
    for batch in batches:
        occurrences_by_piece = defaultdict(lambda: ([], []))
        for chunk in chunk_batches([batch]):
            data, offsets = to_utf8_buffer(chunk["text"])
            pieces = _split_by_anchor(data, offsets, length, width)
            edges = chunk["edges"]
            bounds = (
                edges.flatten().to_numpy()
                + offsets[edges.value_parent_indices().to_numpy()]
            )
            in_region = np.searchsorted(bounds, pieces.starts, side="right") % 2 == 1
            doc_ids = chunk["doc_id"].to_pylist()
            doc_offsets = offsets.tolist()
            # Avoid materializing lists: a run of one repeated byte has a piece at every position.
            columns = (memoryview(column[in_region]) for column in pieces)
            for row, start, anchor, end in zip(*columns, strict=True):
                piece_doc_ids, positions = occurrences_by_piece[
                    data[start:anchor], data[anchor:end]
                ]
                piece_doc_ids.append(doc_ids[row])
                positions.append(anchor - doc_offsets[row])
        yield from _build_piece_batches(occurrences_by_piece, length, width)


def _subdivide_pieces(batches: Batches, length: int, width: int) -> Batches:
    """Split pieces again using a narrower anchor range."""
    for batch in batches:
        occurrences_by_piece = defaultdict(lambda: ([], []))
        for _, _, before, after, doc_ids, old_positions in _rows([batch]):
            data = before + after
            pieces = _split_by_anchor(data, np.array([0, len(data)]), length, width)
            for _, start, anchor, end in np.column_stack(pieces).tolist():
                piece_doc_ids, positions = occurrences_by_piece[
                    data[start:anchor], data[anchor:end]
                ]
                piece_doc_ids.extend(doc_ids)
                positions.extend(
                    position - len(before) + anchor for position in old_positions
                )
        yield from _build_piece_batches(occurrences_by_piece, length, width)


def _build_piece_batches(
    occurrences_by_piece: dict, length: int, width: int
) -> Batches:
    def build_row(before: bytes, after: bytes) -> tuple:
        digest = xxhash.xxh3_128_digest(before + after, seed=width << 32 | len(before))
        return _hash_anchor(after, 0, length, width), digest, before, after

    return _to_record_batches(
        (
            (*build_row(*piece), *occurrences)
            for piece, occurrences in occurrences_by_piece.items()
        ),
        _PIECE_SCHEMA,
    )


def _scan(
    pieces: DataFrame, process_bucket: Callable[..., Iterator], schema: pa.Schema
) -> DataFrame:
    """Sort the distinct suffixes, and apply ``process_bucket`` to each anchor's suffix array."""

    def scan_buckets(batches: Batches) -> Iterator[tuple]:
        for _, bucket in groupby(_rows(batches), itemgetter(0)):
            _, piece_ids, left_contexts, right_contexts, counts = zip(
                *bucket, strict=True
            )
            suffixes = list(
                map(
                    Suffix,
                    right_contexts,
                    (context[::-1] for context in left_contexts),
                    counts,
                )
            )
            yield from process_bucket(piece_ids, suffixes)

    suffix_array = (
        pieces.groupBy("anchor", "piece", "before", "after")
        .agg(F.sum(F.array_size("places")).alias("copies"))
        .repartition("anchor")
        .sortWithinPartitions("anchor", "after")
    )
    return map_batches(
        suffix_array,
        lambda batches: _to_record_batches(scan_buckets(batches), schema),
        from_arrow_schema(schema),
    )


def _find_repeat_members(
    names: list[bytes], suffixes: list[Suffix], min_length: int
) -> Iterator[tuple]:
    for left, right, members in find_maximal_repeats(suffixes, min_length):
        after, before, _ = suffixes[members[0]]
        repeat_id = xxhash.xxh3_128_hexdigest(before[:left][::-1] + after[:right])
        occurrences = sum(suffixes[member].copies for member in members)
        yield from (
            (names[member], left, right, repeat_id, occurrences) for member in members
        )


def _find_covered_spans(
    names: list[bytes], suffixes: list[Suffix], min_length: int
) -> Iterator[tuple]:
    """Return the extent of each piece's repeats. All contain the anchor, so they form one span."""
    left_extents = [0] * len(names)
    right_extents = [0] * len(names)
    for left, right, members in find_maximal_repeats(suffixes, min_length):
        for member in members:
            if left > left_extents[member]:
                left_extents[member] = left
            if right > right_extents[member]:
                right_extents[member] = right
    return (
        span for span in zip(names, left_extents, right_extents, strict=True) if span[2]
    )


def _expand_to_occurrences(pieces: DataFrame, matches: DataFrame) -> DataFrame:
    """Explode ``matches`` to one row per occurrence of the matched piece."""
    occurrences = F.inline(F.arrays_zip("doc_ids", "places")).alias("doc_id", "place")
    return (
        pieces.join(matches, "piece")
        .select(*matches.columns, occurrences)
        .withColumns({"start": F.expr("place - left"), "end": F.expr("place + right")})
    )


def _merge_overlapping_repeats(repeat_spans: DataFrame) -> DataFrame:
    """Merge repeats from adjacent anchors that overlap and occur in exactly the same locations."""
    first_occurrences = repeat_spans.groupBy("repeat_id").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    with_shift = repeat_spans.join(
        broadcast_if_small(settle(first_occurrences)), "repeat_id"
    ).withColumn("shift", F.col("start") - F.col("first.start"))
    # Two hash sums fingerprint each set of positions, relative to the first occurrence.
    hash_sums = [
        F.sum(F.xxhash64(F.lit(salt), "doc_id", "shift").cast("decimal(20)"))
        for salt in (1, 2)
    ]
    fingerprints = with_shift.groupBy("repeat_id").agg(
        F.array(*hash_sums).alias("layout")
    )
    with_fingerprint = with_shift.join(
        broadcast_if_small(settle(fingerprints)), "repeat_id"
    ).withColumn("first_doc", F.col("first.doc_id"))
    span = F.inline(F.arrays_zip("starts", "ends")).alias("start", "end")
    repeat_id = F.expr("concat_ws(':', first_doc, start - shift, end - shift)").alias(
        "repeat_id"
    )
    return (
        merge_spans(with_fingerprint, "layout", "shift", "first_doc", "occurrences")
        .select("*", span)
        .select(repeat_id, "occurrences", "doc_id", "start", "end")
    )


def merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans, grouped by document and any ``group_cols``."""
    key_cols = ["doc_id", *group_cols]
    ordered_window = Window.partitionBy(*key_cols).orderBy("start")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_max_end = spans.select(
        *key_cols, "start", F.max("end").over(running_window).alias("end")
    )
    is_span_start = F.col("start") > F.lag("end", default=-1).over(ordered_window)
    is_span_end = F.coalesce(
        F.lead("start").over(ordered_window) > F.col("end"), F.lit(True)
    )
    bounds = {
        "start": F.when(is_span_start, F.col("start")),
        "end": F.when(is_span_end, F.col("end")),
    }
    return (
        with_max_end.withColumns(bounds)
        .groupBy(*key_cols)
        .agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
                for bound in bounds
            )
        )
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        starts, ends = (
            [offsets or [] for offsets in batch[name].to_pylist()]
            for name in ("starts", "ends")
        )
        cleaned_texts = [
            b"".join(
                map(text.__getitem__, map(slice, [0, *span_ends], [*span_starts, None]))
            )
            for text, span_starts, span_ends in zip(texts, starts, ends, strict=True)
        ]
        sizes = np.fromiter(map(len, texts), np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "n_removed": sizes - np.fromiter(map(len, cleaned_texts), np.int64),
                "n_spans": np.fromiter(map(len, starts), np.int64),
                "span_starts": pa.array(starts, pa.list_(pa.int32())),
                "span_ends": pa.array(ends, pa.list_(pa.int32())),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows, strict=True))), schema=schema
        )
