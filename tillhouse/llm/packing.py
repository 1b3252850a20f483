"""Packing documents into training sequences using shortest-pack-first (Krell et al., 2021).

The packing plan is computed from a histogram of piece lengths, whose size depends only on the
sequence length. The plan specifies how many sequences use each pattern of lengths. A join then
assigns the n-th piece of each length to the n-th slot of that length.
"""

import heapq
import zlib
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.fragments import (
    CHUNK_BYTES,
    FragmentCache,
    PreTokenLookup,
    split_into_fragments,
    load_tokenizer,
    encode_text,
)
from tillhouse.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    settle,
)
from tillhouse.llm.texts import chunk_batches
from tillhouse.operators.ordered import with_preceding_sums

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout of (length, repeats) ``runs`` totaling ``used`` tokens, applied ``sequences`` times."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, num_sequences: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.used + length * repeats, tuple(runs.items()), num_sequences)


class DocumentEncoder:
    """Encodes texts as token ids, appending ``eos_token_id`` to each."""

    def __init__(self, tokenizer: Tokenizer, eos_token_id: int):
        self._tokenizer = tokenizer
        self._plain = PreTokenLookup(tokenizer)
        self._end = np.array([eos_token_id], _TOKEN_ID_DTYPE)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        fragments = split_into_fragments(texts)
        encoded_fragments = pa.array(
            list(map(self._memo.__getitem__, fragments.distinct)), pa.large_binary()
        )
        _, offsets, data = encoded_fragments.take(fragments.numbers).buffers()
        token_ids = np.frombuffer(data, np.uint32)
        doc_offsets = (
            np.frombuffer(offsets, np.int64)[fragments.offsets]
            // _TOKEN_ID_DTYPE.itemsize
        )
        for start, end in zip(doc_offsets[:-1], doc_offsets[1:], strict=True):
            yield np.concatenate(
                [token_ids[start:end], self._end], dtype=_TOKEN_ID_DTYPE
            )

    @cached_property
    def _memo(self) -> FragmentCache:
        tokenize = self._tokenizer.model.tokenize
        get_pre_token = self._plain.pre_token

        def encode_fragment(fragment: str) -> bytes:
            if pre_token := get_pre_token(fragment):
                return array("I", [token.id for token in tokenize(pre_token)]).tobytes()
            return array("I", encode_text(self._tokenizer, fragment)).tobytes()

        return FragmentCache(encode_fragment)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize, split and pack documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``ids_crc32``
    (checksum of the token ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` within the sequence. Set ``with_ids`` to include the token ``ids``, which
    :func:`sequences` requires.

    Only documents longer than a sequence are split. Null or empty text encodes to just
    ``eos_token_id``. Rows are deduplicated by id, and rows with a null id are dropped. Pieces of
    equal length are assigned in ``doc_id`` order. Other columns are ignored, and empty input
    returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    sc = documents.sparkSession.sparkContext
    encoder = sc.broadcast(
        DocumentEncoder(load_tokenizer(tokenizer_path), eos_token_id)
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            rows, pieces = [], []
            encoded_docs = encoder.value.encode(chunk["text"])
            for doc_id, token_ids in zip(
                chunk["doc_id"].to_pylist(), encoded_docs, strict=True
            ):
                for start in range(0, len(token_ids), capacity):
                    pieces.append(piece := token_ids[start : start + capacity])
                    rows.append(
                        (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
                    )
            columns = dict(zip(_PIECE_COLUMNS, np.array(rows, np.int64).T, strict=True))
            if with_ids:
                columns["ids"] = pa.array([piece.astype(np.int32) for piece in pieces])
            yield pa.record_batch(columns)

    schema = (
        ", ".join(f"{name} long" for name in _PIECE_COLUMNS)
        + ", ids array<int>" * with_ids
    )
    pieces_df = map_batches(
        select_id_and_text(deduplicate_by_id(documents)), tokenize_and_split, schema
    )
    return assign_pieces_to_sequences(settle(pieces_df), capacity)


def assign_pieces_to_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to each piece.

    ``pieces_df`` must be materialized and contain ``doc_id``, ``start`` and ``length``.
    """
    histogram = dict(pieces_df.groupBy("length").count().collect())
    slots = np.array(
        list(_generate_slots(plan_packing_patterns(histogram, capacity))), np.int64
    )
    columns = dict(
        zip(_SLOT_COLUMNS, slots.reshape(-1, len(_SLOT_COLUMNS)).T, strict=True)
    )
    # Safe to broadcast: each length adds at most three patterns, so capacity bounds the plan size.
    plan_df = F.broadcast(pieces_df.sparkSession.createDataFrame(pa.table(columns)))
    ranked_df = with_preceding_sums(
        pieces_df, {"rank": F.lit(1)}, ["doc_id", "start"], ["length"]
    )
    return (
        ranked_df.join(plan_df, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            *pieces_df.columns,
            F.expr("first_sequence + (rank - first_rank) DIV repeats").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % repeats * length").alias(
                "offset"
            ),
        )
    )


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs with enough remaining capacity."""
    pattern_heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        while remaining:
            if pattern_heap and pattern_heap[0].used + length <= capacity:
                shortest = heapq.heappop(pattern_heap)
                repeats = 1
                num_sequences = min(remaining, shortest.sequences)
                if num_sequences < shortest.sequences:
                    heapq.heappush(
                        pattern_heap,
                        shortest._replace(sequences=shortest.sequences - num_sequences),
                    )
            else:
                # No existing pack has room, so start a new one and fill it with this length.
                shortest = Pattern(0, (), 0)
                repeats = min(remaining, capacity // length)
                num_sequences = remaining // repeats
            heapq.heappush(
                pattern_heap, shortest.extended(length, repeats, num_sequences)
            )
            remaining -= repeats * num_sequences
    return sorted(pattern_heap, reverse=True)


def sequences(pieces_df: DataFrame) -> DataFrame:
    """Concatenate the pieces' token ``ids`` per ``sequence_id`` in offset order, without padding."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces_df.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids")
    )


def _generate_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each run of each pattern, with the range of piece ranks it holds."""
    next_rank_by_length: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + repeats * pattern.sequences
            yield length, first_rank, next_rank_by_length[
                length
            ], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.sequences
