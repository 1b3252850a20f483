"""Near-duplicate document detection using improved consistent weighted sampling (Ioffe, 2010).

Each document is represented as a weighted set of word shingles. The probability that two documents
produce the same sample equals their weighted Jaccard similarity. LSH banding finds candidate pairs,
whose similarity is then computed exactly.

Two weighting schemes are used, and a pair can match under either. TF-IDF detects the same content
inside different boilerplate. However, heavily duplicated content gets a low IDF, like boilerplate,
so a few changed words can outweigh it. Raw term frequency covers that case, detecting duplicates
regardless of how many there are.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    combine_hashes,
    from_lists,
    list_parent_indices,
    list_sums,
    mix64,
    lengths_to_offsets,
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
    count_text_bytes,
    exclude_documents,
)
from tillhouse.llm.linking import Banding, Features, find_similarity_components
from tillhouse.llm.shared_keys import Postings, find_shared_keys
from tillhouse.llm.texts import to_code_points, chunk_batches, hash_shingles, words

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Target recall for pairs exactly at the threshold. At 0.8 this requires 20 bands of 5 rows.
RECALL = 0.9995

# Fixed-point scale. Integer weights make similarities independent of summation order.
_WEIGHT_UNIT = 1024
_BYTES_PER_WORD = 6
# Sentinel key that every document emits with its shingle count. Its frequency is the corpus size.
_DOCUMENT_COUNT_KEY = np.uint64(0)
_FEATURES_PER_STEP = 1 << 15


def inverse_document_frequency(
    doc_frequency: np.ndarray | int, num_documents: int
) -> np.ndarray:
    """Return the fixed-point IDF weight for one occurrence of a shingle.

    The square root dampens the standard log IDF. Without it, text duplicated thousands of times
    would have such a low weight that a few changed words would prevent a match.
    """
    return np.rint(
        _WEIGHT_UNIT * np.sqrt(np.log1p(num_documents / doc_frequency))
    ).astype(np.int64)


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    banding: Banding | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``keep`` for each document.

    A class is a connected component of pairs with similarity of at least ``threshold`` under either
    weighting. Its id is its lowest ``doc_id``, which is also the document to keep. Case and
    punctuation are ignored. Text shorter than a shingle is treated as a single shingle. Text with
    no words only matches exactly, with null treated as empty. Long texts are not truncated. Rows
    are deduplicated by id, and rows with a null id are dropped. Other columns are ignored, and
    empty input returns no rows.

    If ``banding`` is omitted, it is chosen to achieve ``RECALL`` at ``threshold``.
    """
    texts_df = select_id_and_text(deduplicate_by_id(documents))
    duplicates_df = _find_duplicates(texts_df, threshold, shingle_words, banding)
    return (
        texts_df.select("doc_id")
        .join(broadcast_if_small(duplicates_df), "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.col("class_id").isNull().alias("keep"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    banding: Banding | None = None,
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_classes`, preserving all input columns."""
    documents = deduplicate_by_id(documents)
    duplicates_df = _find_duplicates(
        select_id_and_text(documents), threshold, shingle_words, banding
    )
    return exclude_documents(documents, duplicates_df)


def compute_weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute weighted MinHash signatures, shape (samples, sets), of non-empty weighted sets.

    Each sample is a hash of the selected (key, level) pair.
    """
    gamma, log_gamma = _build_gamma_table()
    log_weights = np.log(weights, dtype=np.float32)
    starts, sizes = offsets[:-1], np.diff(offsets)
    signatures = np.empty((num_samples, len(starts)), np.uint64)
    for signature, seed in zip(signatures, generate_seeds(num_samples), strict=True):
        random_bits = mix64(keys ^ seed).view(np.uint16).reshape(-1, 4).T
        step = gamma.take(random_bits[0])
        shift = random_bits[1] * np.float32(2.0**-16)
        level = np.floor(log_weights / step + shift)
        log_scores = log_gamma.take(random_bits[2]) - step * (level - shift + 1)
        min_indices = np.flatnonzero(
            log_scores == np.minimum.reduceat(log_scores, starts).repeat(sizes)
        )
        sample_hashes = combine_hashes(
            [keys[min_indices], level[min_indices].astype(np.int64).view(np.uint64)]
        )
        signature[:] = np.minimum.reduceat(
            sample_hashes, np.searchsorted(min_indices, starts)
        )
    return signatures


def _find_duplicates(
    texts_df: DataFrame, threshold: float, shingle_words: int, banding: Banding | None
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for all but the lowest-id document in each class."""
    banding = banding or Banding.reaching(RECALL, threshold)
    vectors_df = settle(
        find_shared_keys(
            texts_df,
            partial(_emit_shingle_postings, size=shingle_words),
            partial(_build_weighted_vectors, threshold=threshold),
            "id long, digest binary, keys array<long>, by_count array<int>, by_rarity array<long>",
            count_text_bytes(texts_df) / _BYTES_PER_WORD,
        )
    )
    # Deduplicate identical vectors so that only the lowest id of each is sampled and compared.
    canonical_ids_df = settle(vectors_df.groupBy("digest").agg(F.min("id").alias("id")))
    distinct_vectors_df = vectors_df.join(
        broadcast_if_small(canonical_ids_df.select("id")), "id", "left_semi"
    ).drop("digest")
    roots_df = None
    for weight_col in ("by_count", "by_rarity"):
        weights = F.col(weight_col).cast("array<long>").alias("weights")
        banded_df = map_batches(
            distinct_vectors_df.select("id", "keys", weights).where(
                F.size("weights") > 0
            ),
            partial(_compute_lsh_bands, banding=banding),
            "id long, keys array<long>, weights array<long>, features long, bands array<long>",
        )
        roots_df = find_similarity_components(
            settle(banded_df), _extract_features, threshold, known=roots_df
        )
    return settle(
        vectors_df.select(F.col("id").alias("doc_id"), "digest")
        .join(broadcast_if_small(canonical_ids_df), "digest")
        .join(broadcast_if_small(roots_df), "id", "left")
        .select("doc_id", F.coalesce("root", "id").alias("class_id"))
        .where("doc_id != class_id")
    )


def _emit_shingle_postings(batches: Batches, size: int) -> Iterator[Postings]:
    """Yield each document's distinct shingles, tagged with their term frequency."""
    for chunk in chunk_batches(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        tokens = words(*to_code_points(chunk["text"]))
        keys, offsets = hash_shingles(
            tokens.hashes, tokens.offsets[:-1], tokens.offsets[1:], size
        )
        shingle_counts = np.diff(offsets)
        if len(wordless_rows := np.flatnonzero(shingle_counts == 0)):
            raw_texts = (
                chunk["text"].take(wordless_rows).cast(pa.large_binary()).to_pylist()
            )
            text_hashes = np.array(
                [xxhash.xxh3_64_intdigest(text) for text in raw_texts], np.uint64
            )
            keys = np.insert(keys, offsets[wordless_rows], text_hashes)
            shingle_counts[wordless_rows] = 1
        shingle_doc_ids = doc_ids.repeat(shingle_counts)
        labels = pd.factorize(keys + shingle_doc_ids.view(np.uint64))[0]
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(labels), prepend=-1)
        )
        doc_starts = np.searchsorted(
            first_indices, lengths_to_offsets(shingle_counts)[:-1]
        )
        yield Postings.of(
            np.insert(keys[first_indices], doc_starts, _DOCUMENT_COUNT_KEY),
            np.insert(shingle_doc_ids[first_indices], doc_starts, doc_ids),
            np.insert(np.bincount(labels), doc_starts, shingle_counts),
        )


def _build_weighted_vectors(shared: Postings, threshold: float) -> pa.Table:
    """Build weighted vectors for documents with enough shared weight to meet the threshold.

    Shingles unique to a document cannot match, so they are collapsed into one feature with their
    total weight, which leaves similarities unchanged. Because they have the highest IDF, a document
    may qualify only under ``by_count``, in which case its ``by_rarity`` weights are empty.
    """
    offsets = run_offsets(shared.owners)
    sentinel_indices = np.flatnonzero(shared.keys == _DOCUMENT_COUNT_KEY)
    num_documents = shared.counts[sentinel_indices[0]]
    term_counts = shared.tags.astype(np.int64)
    term_counts[sentinel_indices] = 0
    weights = term_counts * inverse_document_frequency(shared.counts, num_documents)
    shared_weight = list_sums(weights, offsets)
    shared_count = list_sums(term_counts, offsets)
    term_counts[sentinel_indices] = shared.tags[sentinel_indices] - shared_count
    weights[sentinel_indices] = term_counts[
        sentinel_indices
    ] * inverse_document_frequency(1, num_documents)
    shared.keys[sentinel_indices] = mix64(
        ~shared.owners[sentinel_indices].view(np.uint64)
    )
    is_eligible = shared_count / shared.tags[sentinel_indices] >= threshold
    is_tfidf_eligible = (
        shared_weight / (shared_weight + weights[sentinel_indices]) >= threshold
    )[is_eligible]

    retained_indices = np.flatnonzero(
        is_eligible[list_parent_indices(offsets)] & (weights > 0)
    )
    keys = shared.keys[retained_indices]
    doc_ids = shared.owners[retained_indices]
    weights = weights[retained_indices]
    offsets = run_offsets(doc_ids)
    sizes = np.diff(offsets)
    tfidf_weights = weights[is_tfidf_eligible.repeat(sizes)]
    # Two sums of hashes form a 128-bit digest that is independent of feature order.
    feature_hashes = mix64(keys) + weights.view(np.uint64)
    digest_halves = [
        list_sums(mix64(feature_hashes ^ seed).view(np.int64), offsets)
        for seed in generate_seeds(2)
    ]
    return pa.table(
        {
            "id": doc_ids[offsets[:-1]],
            "digest": pa.array(map(bytes, np.column_stack(digest_halves)), pa.binary()),
            "keys": to_lists(keys, offsets),
            "by_count": to_lists(term_counts[retained_indices], offsets).cast(
                pa.list_(pa.int32())
            ),
            "by_rarity": to_lists(
                tfidf_weights, lengths_to_offsets(sizes * is_tfidf_eligible)
            ),
        }
    )


def _compute_lsh_bands(batches: Batches, banding: Banding) -> Batches:
    for batch in batches:
        boundaries = run_offsets(
            from_lists(batch["keys"])[1][:-1] // _FEATURES_PER_STEP
        )
        for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
            vectors = batch[start:end]
            keys, offsets = from_lists(vectors["keys"])
            weights, _ = from_lists(vectors["weights"])
            signatures = compute_weighted_minhash(
                keys.view(np.uint64), weights, offsets, banding.samples
            )
            with_feature_counts = vectors.append_column(
                "features", pa.array(np.diff(offsets))
            )
            yield with_feature_counts.append_column("bands", banding.column(signatures))


def _extract_features(vectors: pa.RecordBatch) -> Features:
    keys, offsets = from_lists(vectors["keys"])
    return Features(keys.view(np.uint64), offsets, from_lists(vectors["weights"])[0])


@cache
def _build_gamma_table() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of Gamma(2, 1) samples and their logs, indexed by 16 bits of a hash."""
    uniform = ((generate_seeds(2 << 16) >> 12) + 0.5) / 2.0**52
    samples = -np.log(uniform).reshape(2, -1).sum(axis=0)
    return samples.astype(np.float32), np.log(samples).astype(np.float32)
