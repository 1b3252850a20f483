"""Test token counting and packing against full-text encoding by the tokenizer library."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_edge_case_rows,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.fragments import load_tokenizer, encode_text, resolve_tokenizer_path
from tillhouse.llm.packing import (
    DocumentEncoder,
    pack_documents,
    plan_packing_patterns,
    sequences,
)
from tillhouse.llm.queries import COUNTING_VOCABULARY, PACKING_VOCABULARY
from tillhouse.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\r\n.,;:!?'<|>sAé1Σ日🙂\x00\x1c\x7f\x85\xa0\u0301\u1680\u2003\u2028\u3000\ufeff",
    *("  ", "'ll", "word", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
TEXT_STRATEGY = st.text() | st.text(
    st.characters(max_codepoint=0x530, categories=["L", "Zs"])
)


@cache
def tokenizer(name):
    return load_tokenizer(resolve_tokenizer_path(name))


@cache
def shortcuts(name):
    return TokenCounter(tokenizer(name)), DocumentEncoder(tokenizer(name), 2)


@pytest.mark.parametrize("name", [COUNTING_VOCABULARY, PACKING_VOCABULARY])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | TEXT_STRATEGY,
        min_size=1,
    )
)
def test_fragment_tokenization_matches_full_text(name, texts):
    counter, encoder = shortcuts(name)
    expected = [encode_text(tokenizer(name), text) for text in texts]
    assert counter.counts(pa.array(texts)).tolist() == [len(ids) for ids in expected]
    assert [ids.tolist()[:-1] for ids in encoder.encode(pa.array(texts))] == expected


def test_vocabulary_entry_unreachable_by_merges_is_not_single_token():
    vocabulary = {
        token: id_ for id_, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    bpe_tokenizer = Tokenizer(
        models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    bpe_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert find_single_token_strings(bpe_tokenizer) == vocabulary.keys() - {"abc"}
    assert TokenCounter(bpe_tokenizer).counts(pa.array(["abc ab"])).tolist() == [3]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    modified_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    modified_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    modified_tokenizer.save(path := str(tmp_path / "changed.json"))
    with pytest.raises(ValueError, match="pre-token"):
        load_tokenizer(path)


def expected_counts(texts):
    for doc_id, text in texts:
        num_tokens = len(encode_text(tokenizer(COUNTING_VOCABULARY), text or ""))
        yield doc_id, len((text or "").encode()), num_tokens, num_tokens > 1024


def test_counts_tokens_in_sample_documents(spark, small_dir):
    texts = collect_sorted_rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.token_counts(spark, small_dir)) == list(
        expected_counts(texts)
    )


def test_counts_tokens_in_edge_case_rows(spark):
    texts = [
        " a" * 1024,
        " a" * 1025,
        generate_text(random.Random(1), 30_000),
        "z" * 9000,
        *EDGE_CASE_TEXTS,
    ]
    docs = add_edge_case_rows(documents(spark, texts))
    result = collect_sorted_rows(
        count_tokens(docs, resolve_tokenizer_path(COUNTING_VOCABULARY))
    )
    assert Counter(result) == Counter(
        expected_counts(collect_sorted_rows(docs, "doc_id", "text"))
    )


def assert_valid_packing(pieces, texts, capacity):
    """Validate the packed pieces against the source texts and return each sequence's token IDs."""
    ids = {
        n: [*encode_text(tokenizer(PACKING_VOCABULARY), text or ""), 2]
        for n, text in texts
    }
    next_start, packed = Counter(), defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            next_start[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        next_start[piece.doc_id] += piece.length
    assert next_start == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        piece_tokens = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4"))
        assert piece.offset == len(packed[piece.sequence_id])
        packed[piece.sequence_id] += piece_tokens
    assert sorted(packed) == list(range(len(packed)))
    assert max(map(len, packed.values())) <= capacity
    return packed


def test_sample_documents_are_packed_with_little_padding(spark, medium_dir):
    texts = collect_sorted_rows(
        queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    packed = assert_valid_packing(pieces, texts, 4096)
    assert sum(map(len, packed.values())) > 0.99 * 4096 * len(packed)


def test_edge_case_rows_round_trip_through_packing(at_scale):
    rng = random.Random(2)
    texts = [
        *(generate_text(rng, n) for n in (1, 5, 9, 9000)),
        "a " * 63,
        *["same"] * 200,
        *EDGE_CASE_TEXTS,
    ]
    docs = add_edge_case_rows(documents(at_scale, texts))
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), 64, 2, with_ids=True
    )
    packed = assert_valid_packing(pieces.collect(), enumerate(texts), 64)
    assert dict(collect_sorted_rows(sequences(pieces))) == packed


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    bin_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if bin_loads and min(bin_loads) + length <= 20:
            bin_loads[bin_loads.index(min(bin_loads))] += length
        else:
            bin_loads.append(length)
    patterns = plan_packing_patterns(histogram, 20)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: count * pattern.sequences for length, count in pattern.runs}
        )
    assert packed_counts == histogram
    assert sorted(p.used for p in patterns for _ in range(p.sequences)) == sorted(
        bin_loads
    )
    assert len(patterns) <= 3 * len(histogram)


def test_handles_empty_corpus(spark):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(PACKING_VOCABULARY)
    assert count_tokens(empty_df, path).collect() == []
    assert pack_documents(empty_df, path, 64, 2).collect() == []
