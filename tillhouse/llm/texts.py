"""Convert text batches to flat arrays of bytes, code points or words, treating nulls as empty."""

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_RATIO,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    run_offsets,
)

# Sized so that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 17
_BYTES_PER_ROW = 64
# Unicode has no letters or digits beyond its first four planes.
CODE_POINTS = 0x40000


class TokenizedTexts(NamedTuple):
    """Words in a batch of texts: lowercased runs of letters, digits and combining marks."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        offsets = lengths_to_offsets(row_sizes)
        boundaries = run_offsets(
            offsets[:-1] * max(1, round(offsets[-1] / size)) // offsets[-1]
        )
        yield from (
            batch[start:end]
            for start, end in zip(boundaries[:-1], boundaries[1:], strict=True)
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    encoded = _to_bytes(texts)
    return b"".join(encoded), lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each terminated by a newline, and their offsets."""
    decoded = [text.decode(errors="replace") for text in _to_bytes(texts)]
    code_points = np.frombuffer(
        "\n".join([*decoded, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(np.fromiter(map(len, decoded), np.int64) + 1)


def words(code_points: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    """Tokenize the output of :func:`to_code_points` into words and hash them."""
    values = _code_point_hashes().take(code_points, mode="clip")
    boundaries = np.flatnonzero(np.diff(values != 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    powers, inverses = _rolling_hash_powers(
        max(len(code_points), 2 * CHUNK_BYTES).bit_length()
    )
    values *= powers[: len(values)]
    sums = np.diff(np.cumsum(values, out=values)[ends], prepend=np.uint64(0))
    return TokenizedTexts(
        mix64(sums * inverses[starts]), ends - starts, np.searchsorted(starts, offsets)
    )


def hash_shingles(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``size`` values in sorted spans, with per-span offsets.

    A span shorter than ``size`` produces one shingle, and an empty span produces none.
    """
    lengths = ends - starts
    hashes = hash_ngrams(values, size)
    short_spans = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short_spans):
        positions = np.arange(size)
        padded = values.take(starts[short_spans, None] + positions, mode="clip")
        padded[positions >= lengths[short_spans, None]] = 0
        hashes[starts[short_spans]] = ~hash_ngrams(padded.ravel(), size)[::size]
        hashes[starts[short_spans]] += lengths[short_spans].astype(values.dtype)
    counts = np.maximum(lengths - size + 1, lengths > 0)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, starts + counts]).ravel(), [len(values)]]
    )
    is_shingle_start = np.repeat(
        np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries)
    )
    return hashes[is_shingle_start], lengths_to_offsets(counts)


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


@cache
def _code_point_hashes() -> np.ndarray:
    """Map each code point to the hash of its lowercase form, or to zero for word separators."""
    lowercased = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(CODE_POINTS))
    ]
    return mix64(np.array(lowercased, np.uint64))


@lru_cache(maxsize=1)
def _rolling_hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the hash base and the inverses that make word hashes position-invariant."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))
    return np.cumprod(np.full(1 << bits, GOLDEN_RATIO)), np.cumprod(
        np.full(1 << bits, inverse)
    )
