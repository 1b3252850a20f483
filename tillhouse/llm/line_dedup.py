"""Corpus-wide deduplication of exact and near-duplicate lines using MinHash LSH.

Each line gets a MinHash signature of its character shingles. Only the band hashes are shuffled at
first, since a line with no band collision is always kept. The remaining candidates are joined back
to their text, deduplicated exactly, verified by exact Jaccard similarity and clustered with
union-find. The first line of each connected component is kept.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    list_parent_indices,
    run_offsets,
    generate_seeds,
    to_lists,
)
from tillhouse.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    broadcast_if_small,
    deduplicate_by_id,
    settle,
)
from tillhouse.llm.linking import Banding, Features, find_similarity_components
from tillhouse.llm.shared_keys import Postings, find_shared_keys
from tillhouse.llm.texts import to_code_points, chunk_batches, hash_shingles

SHINGLE_CHARACTERS = 5
SIMILARITY_THRESHOLD = 0.8
# Target recall for pairs exactly at the threshold. At 0.8 this requires 16 bands of 6 rows.
TARGET_RECALL = 0.99

# MinHash scans each chunk once per sample, so keep chunks small enough for the CPU cache.
_CHUNK_BYTES = 1 << 16


def dedup_lines(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_characters: int = SHINGLE_CHARACTERS,
    banding: Banding | None = None,
) -> DataFrame:
    """Remove duplicate lines and report the removals for each document.

    Returns ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` and ``text``.

    Lines are split on line feeds and numbered from 0. Lines with similarity of at least
    ``threshold`` are clustered within and across documents, and the first by ``doc_id`` and line
    number is kept. Lines containing only spaces and control characters are always kept. Lines
    shorter than a shingle only match exactly, and long lines are not truncated. Null text stays
    null and has no lines. Rows are deduplicated by id, and rows with a null id are dropped. Other
    columns are ignored, and empty input returns no rows.

    If ``banding`` is omitted, it is chosen to achieve ``TARGET_RECALL`` at ``threshold``.
    """
    texts_df = documents.select("doc_id", "text")
    return _rewrite_documents(texts_df, threshold, shingle_characters, banding).drop(
        "document"
    )


def drop_duplicate_lines(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_characters: int = SHINGLE_CHARACTERS,
    banding: Banding | None = None,
) -> DataFrame:
    """Remove duplicate lines as in :func:`dedup_lines`, preserving all input columns.

    Documents reduced to whitespace are dropped. ``n_chars`` is updated if present.
    """
    is_modified = F.col("n_removed") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("document.n_chars"))
        )
    return (
        _rewrite_documents(documents, threshold, shingle_characters, banding)
        .select("n_removed", _prevent_inlining(document).alias("document"))
        .filter(~is_modified | F.col("document.text").rlike(r"[^\x00- ]"))
        .select("document.*")
    )


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute MinHash signatures, shape (samples, lists), of non-empty 32-bit shingle hash lists."""
    mixed_hashes = hashes ^ (hashes >> 16)
    permuted = np.empty_like(mixed_hashes)
    signatures = np.empty((num_samples, len(offsets) - 1), np.uint32)
    for signature, multiplier in zip(
        signatures, generate_seeds(num_samples).astype(np.uint32) | 1, strict=True
    ):
        np.minimum.reduceat(
            np.multiply(mixed_hashes, multiplier, out=permuted),
            offsets[:-1],
            out=signature,
        )
    return signatures


def _rewrite_documents(
    documents: DataFrame, threshold: float, size: int, banding: Banding | None
) -> DataFrame:
    """Return the :func:`dedup_lines` columns plus the input row as a ``document`` struct."""
    banding = banding or Banding.reaching(TARGET_RECALL, threshold)
    documents = deduplicate_by_id(documents)
    removals_df = _find_lines_to_remove(
        select_id_and_text(documents), threshold, size, banding
    )
    lines = F.col("lines")
    removed_indices = F.coalesce("removed", F.array().cast("array<int>"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), removed_indices
    )
    return (
        documents.select("doc_id", F.struct("*").alias("document"))
        .join(broadcast_if_small(removals_df), "doc_id", "left")
        .withColumn("lines", F.split(F.col("document.text").cast("string"), "\n"))
        .select(
            "doc_id",
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.array_size(removed_indices).cast("long").alias("n_removed"),
            removed_indices.alias("removed_lines"),
            F.when(F.col("removed").isNull(), F.col("document.text"))
            .otherwise(
                F.array_join(
                    F.transform(retained_indices, lambda index: lines[index]), "\n"
                )
            )
            .alias("text"),
            "document",
        )
    )


def _prevent_inlining(column: Column) -> Column:
    """Wrap a column in a single-row generator so Spark cannot inline and re-evaluate it."""
    return F.explode(F.array(column))


def _find_lines_to_remove(
    texts_df: DataFrame, threshold: float, size: int, banding: Banding
) -> DataFrame:
    """Return each ``doc_id`` that has lines to remove, with their line numbers as ``removed``."""
    without_newlines = F.replace("text", F.lit("\n"))
    line_count = texts_df.agg(
        F.sum(F.octet_length("text") - F.octet_length(without_newlines) + 1)
    ).first()[0]
    candidates_df = settle(
        find_shared_keys(
            texts_df,
            partial(_emit_band_postings, size=size, banding=banding),
            _gather_candidate_lines,
            "doc_id long, numbers array<int>",
            (line_count or 0) * banding.bands,
        )
    )
    distinct_lines_df = (
        texts_df.join(broadcast_if_small(candidates_df), "doc_id")
        .select(
            "doc_id", "numbers", _prevent_inlining(F.split("text", "\n")).alias("lines")
        )
        .select(
            "doc_id",
            F.expr("inline(transform(numbers, n -> struct(n, lines[n] AS text)))"),
        )
        .groupBy("text")
        .agg(F.min(F.struct("doc_id", "n")).alias("first"))
    )
    banded_df = map_batches(
        distinct_lines_df.select("text", "first.*"),
        partial(_compute_lsh_bands, size=size, banding=banding),
        "text string, doc_id long, n int, features long, bands array<long>",
    )
    lines_df = settle(banded_df.withColumn("id", F.monotonically_increasing_id()))
    roots_df = find_similarity_components(
        lines_df.drop("doc_id", "n"), partial(_extract_features, size=size), threshold
    )
    retained_df = (
        lines_df.join(broadcast_if_small(roots_df), "id", "left")
        .groupBy(F.coalesce("root", "id"))
        .agg(F.min(F.struct("doc_id", "n")).alias("first"))
        .groupBy("first.doc_id")
        .agg(F.collect_list("first.n").alias("staying"))
    )
    removed_indices = F.coalesce(F.array_except("numbers", "staying"), "numbers")
    return settle(
        candidates_df.join(retained_df, "doc_id", "left")
        .select("doc_id", removed_indices.alias("removed"))
        .filter(F.array_size("removed") > 0)
    )


def _emit_band_postings(
    batches: Batches, size: int, banding: Banding
) -> Iterator[Postings]:
    """Yield the LSH band keys of each non-blank line, tagged with its line number."""
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        code_points, offsets = to_code_points(chunk["text"])
        line_ends = np.flatnonzero(code_points == ord("\n"))
        line_starts = np.concatenate([[0], line_ends[:-1] + 1])
        doc_line_offsets = np.searchsorted(line_starts, offsets)
        non_blank = np.flatnonzero(
            np.maximum.reduceat(code_points, line_starts) > ord(" ")
        )
        doc_indices = list_parent_indices(doc_line_offsets)[non_blank]
        hashes, hash_offsets = hash_shingles(
            code_points, line_starts[non_blank], line_ends[non_blank], size
        )
        yield Postings.of(
            banding.keys(
                compute_minhash_signatures(hashes, hash_offsets, banding.samples)
            ).ravel(),
            chunk["doc_id"].to_numpy()[doc_indices].repeat(banding.bands),
            (non_blank - doc_line_offsets[doc_indices]).repeat(banding.bands),
        )


def _gather_candidate_lines(shared: Postings) -> pa.Table:
    offsets = run_offsets(shared.owners)
    line_keys = np.sort(list_parent_indices(offsets) << 32 | shared.tags)
    line_keys = line_keys[run_offsets(line_keys)[:-1]]
    line_numbers = to_lists(line_keys.astype(np.int32), run_offsets(line_keys >> 32))
    return pa.table({"doc_id": shared.owners[offsets[:-1]], "numbers": line_numbers})


def _compute_lsh_bands(batches: Batches, size: int, banding: Banding) -> Batches:
    for lines in chunk_batches(batches, _CHUNK_BYTES):
        hashes, offsets = _shingle_lines(lines, size, np.uint32)
        bands = banding.column(
            compute_minhash_signatures(hashes, offsets, banding.samples)
        )
        with_feature_counts = lines.append_column(
            "features", pa.array(np.diff(offsets))
        )
        yield with_feature_counts.append_column("bands", bands)


def _extract_features(lines: pa.RecordBatch, size: int) -> Features:
    return Features(*_shingle_lines(lines, size, np.uint64))


def _shingle_lines(
    lines: pa.RecordBatch, size: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = to_code_points(lines["text"])
    return hash_shingles(
        code_points.astype(dtype, copy=False), offsets[:-1], offsets[1:] - 1, size
    )
