"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

The array is sparse: it holds only the suffixes that start at anchors. A repeat therefore usually
begins before its suffixes do, and each interval is extended to the left until its occurrences are
preceded by different bytes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Suffix(NamedTuple):
    """A suffix starting at an anchor, its reversed left context, and the pair's frequency."""

    after: bytes
    before: bytes
    copies: int


class Repeat(NamedTuple):
    """A repeat from ``left`` bytes before an anchor to ``right`` after, with its suffix indices."""

    left: int
    right: int
    members: list[int]


def find_maximal_repeats(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[Repeat]:
    """Yield repeats of at least ``min_length`` bytes that are both left- and right-maximal.

    ``suffixes`` must be sorted by ``after``; each repeat's ``members`` are indices into it.
    """
    right_contexts, left_contexts, counts = zip(*suffixes, strict=True)
    min_right = min_length - max(map(len, left_contexts))
    for right, start, end in iter_lcp_intervals(right_contexts, counts, min_right):
        min_left = min_length - right
        candidates = (i for i in range(start, end) if len(left_contexts[i]) >= min_left)
        left_order = sorted(candidates, key=left_contexts.__getitem__)
        extensions = iter_lcp_intervals(
            [left_contexts[i] for i in left_order],
            [counts[i] for i in left_order],
            min_left,
        )
        # Each of these intervals is left-maximal: it ends where the preceding bytes differ.
        for left, sub_start, sub_end in extensions:
            members = left_order[sub_start:sub_end]
            # Members that also share the next byte were already reported by a deeper interval.
            next_byte = right_contexts[min(members)][right : right + 1]
            if (
                not next_byte
                or next_byte != right_contexts[max(members)][right : right + 1]
            ):
                yield Repeat(left, right, members)


def iter_lcp_intervals(
    strings: Sequence[bytes], counts: Sequence[int], min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Traverse the longest common prefix (LCP) interval tree of sorted strings in post-order.

    Yields ``(depth, start, end)``, where ``strings[start:end]`` have an LCP of exactly ``depth``
    bytes. A string with a count above one forms its own node. Nodes shallower than ``min_depth``
    are skipped.
    """
    if not strings:
        return
    lcp_lengths = [common_prefix_length(a, b) for a, b in pairwise(strings)] + [-1]
    stack = [(-1, 0)]
    for i, depth in enumerate(lcp_lengths):
        if counts[i] > 1 and len(strings[i]) > stack[-1][0]:
            stack.append((len(strings[i]), i))
        start = i
        while stack[-1][0] > depth:
            node_depth, start = stack.pop()
            if node_depth >= min_depth:
                yield node_depth, start, i + 1
        if stack[-1][0] < depth:
            stack.append((depth, start))


def common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (diff_bits.bit_length() + 7) // 8
