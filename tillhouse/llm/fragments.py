"""Tokenize each distinct word of a corpus once, instead of once per occurrence.

Texts are split only where a standard pre-tokenizer would start a new pre-token: at the start of
whitespace, and between a letter and a punctuation mark. Concatenating the tokens of the fragments
therefore gives the tokens of the original text.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.texts import to_utf8_buffer

# Larger chunks contain more repeated words, so they deduplicate better.
CHUNK_BYTES = 4 << 20
CACHE_BYTES = 64 << 20
_CACHE_FILLS_PER_RESET = 16
_BYTES_PER_ENTRY = 150

# Latin, Greek and Cyrillic letters lie below this code point, and none combines with another.
_PLAIN_LETTERS_END = 0x530

_PROBE_TEXT = "It's  A word,\tand\r\n\nanother: 12 345.6; ÉTÉ?! x  y 　 Σ'll ... end. "


class Fragments(NamedTuple):
    """Dictionary-encoded fragments: ``numbers`` index ``distinct``; ``offsets`` delimit texts."""

    distinct: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


class FragmentCache(dict):
    """Size-bounded cache of per-fragment results, computed on first access.

    Frequent words tend to appear early, so a full cache stops admitting entries instead of evicting
    them, and is only cleared periodically.
    """

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._work_out = compute
        self._size = 0

    def __missing__(self, fragment: bytes) -> object:
        result = self._work_out(fragment.decode(errors="replace"))
        self._size += _BYTES_PER_ENTRY + 2 * len(fragment)
        if self._size <= CACHE_BYTES:
            self[fragment] = result
        elif self._size > _CACHE_FILLS_PER_RESET * CACHE_BYTES:
            self.clear()
            self._size = 0
        return result


class PreTokenLookup:
    """Pre-tokenizes plain words by table lookup, which is much faster than calling the tokenizer.

    The table is built by probing the tokenizer with each letter, then validated on all of them.
    """

    def __init__(self, tokenizer: Tokenizer):
        table = {}
        for letter in filter(str.isalpha, map(chr, range(_PLAIN_LETTERS_END))):
            mapped = "".join(pre_tokenize(tokenizer, letter))
            if mapped and pre_tokenize(tokenizer, f"a{letter}a") == [f"a{mapped}a"]:
                table[letter] = mapped
        letters = "".join(table)
        table[" "] = "".join(pre_tokenize(tokenizer, " a")).removesuffix("a")
        self._table = [
            table.get(chr(code_point)) for code_point in range(_PLAIN_LETTERS_END)
        ]
        valid = pre_tokenize(tokenizer, f" {letters}") == [
            f" {letters}".translate(self._table)
        ]
        # An alphabetic added token could occur inside a word, which makes the lookup unsafe.
        valid = valid and not any(
            token.strip().isalpha() for token in get_added_tokens(tokenizer)
        )
        self._pattern = re.compile(f" ?[{letters}]+" if letters and valid else "(?!)")

    def pre_token(self, fragment: str) -> str | None:
        """Return the pre-token for plain letters with an optional leading space, else ``None``."""
        return (
            fragment.translate(self._table)
            if self._pattern.fullmatch(fragment)
            else None
        )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled.

    Raises ``ValueError`` if the tokenizer merges across fragment boundaries.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _PROBE_TEXT.join(["", *get_added_tokens(tokenizer), ""])
    split = split_into_fragments(pa.array([probe]))
    parts = [
        encode_text(tokenizer, part.decode()) for part in split.distinct[split.numbers]
    ]
    if [token for part in parts for token in part] != encode_text(tokenizer, probe):
        raise ValueError(
            f"{path} does not start a new pre-token at white space and punctuation"
        )
    return tokenizer


def encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ]


def get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def split_into_fragments(texts: pa.Array) -> Fragments:
    utf8_bytes, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[_find_safe_split_points(utf8_bytes)] = True
    splits = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(utf8_bytes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, buffers
    ).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return Fragments(
        distinct, encoded.indices.to_numpy(), np.searchsorted(splits, offsets)
    )


def _find_safe_split_points(utf8_bytes: bytes) -> np.ndarray:
    data = np.frombuffer(utf8_bytes, np.uint8)
    is_delimiter = bytes(byte in b" \t\r\n.,;:!?" for byte in range(256))
    positions = np.flatnonzero(np.frombuffer(utf8_bytes.translate(is_delimiter), bool))
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    # Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
    maybe_multibyte_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    after_non_space = (prev1 > ord(" ")) & ((prev1 < 0x80) | ~maybe_multibyte_space)
    return positions[after_letter | (after_non_space & (data[positions] <= ord(" ")))]
