"""Exact token counting that skips BPE merges for words known to encode to a single token.

A vocabulary entry does not always encode to one token, because the merge order may never produce
it. Every entry is therefore tokenized once up front. Pre-tokens that match a verified single-token
entry count as one token without running the merges again.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import list_sums
from tillhouse.llm.fragments import (
    CHUNK_BYTES,
    FragmentCache,
    PreTokenLookup,
    get_added_tokens,
    split_into_fragments,
    load_tokenizer,
    pre_tokenize,
    encode_text,
)
from tillhouse.llm.frames import Batches, select_id_and_text, map_batches
from tillhouse.llm.texts import chunk_batches


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(entry for entry in vocabulary if len(tokenize(entry)) == 1)


class TokenCounter:
    """Token counter with precomputed single-token strings. Size is bounded by the vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._added = [token.lower() for token in get_added_tokens(tokenizer)]
        self._plain = PreTokenLookup(tokenizer)
        self._whole = find_single_token_strings(tokenizer)

    def counts(self, texts: pa.Array) -> np.ndarray:
        fragments = split_into_fragments(texts)
        token_counts = np.fromiter(
            map(self._memo.__getitem__, fragments.distinct), np.int32
        )
        return list_sums(token_counts[fragments.numbers], fragments.offsets)

    @cached_property
    def _memo(self) -> FragmentCache:
        tokenizer = self._tokenizer
        tokenize = self._tokenizer.model.tokenize

        def count_bpe_tokens(pre_token: str) -> int:
            return 1 if pre_token in self._whole else len(tokenize(pre_token))

        def count_fragment_tokens(fragment: str) -> int:
            if word := self._plain.pre_token(fragment):
                return count_bpe_tokens(word)
            if any(token in fragment.lower() for token in self._added):
                return len(encode_text(tokenizer, fragment))
            return sum(map(count_bpe_tokens, pre_tokenize(tokenizer, fragment)))

        return FragmentCache(count_fragment_tokens)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row, without a shuffle.

    No BOS or EOS token is added, and a special token within a text counts as one token. Null and
    empty texts have zero tokens, and long texts are not truncated. Duplicate rows and null ids are
    passed through. Extra columns are ignored. Empty input returns no rows.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_counter = sc.broadcast(TokenCounter(load_tokenizer(tokenizer_path)))

    def count_batch_tokens(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "n_tokens": broadcast_counter.value.counts(chunk["text"]),
                }
            )

    counts = map_batches(
        select_id_and_text(documents),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
