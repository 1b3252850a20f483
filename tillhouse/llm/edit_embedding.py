"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans a sequence: at each step it emits the current symbol, and a random bit derived
from the step and the symbol decides whether to advance. Walks over similar sequences resynchronize
after an edit, so a small edit distance becomes a small Hamming distance. A few sampled steps of
the walk form a hash key, and independent repetitions increase recall.
"""

import numpy as np

from tillhouse.llm.arrays import GOLDEN_RATIO, mix64, generate_seeds

SAMPLED_STEPS = 5
_CELLS_PER_WALK = 1 << 16


def compute_walk_keys(
    symbols: np.ndarray, starts: np.ndarray, length: int, repetitions: int
) -> np.ndarray:
    """Compute LSH keys for the windows of ``length`` hashed symbols beginning at ``starts``.

    The result has shape (repetitions, windows). Adding repetitions does not change earlier rows.
    """
    # A walk advances once every two steps on average.
    steps = 2 * length
    seeds = (
        mix64(generate_seeds(repetitions * steps) + np.uint64(length)).reshape(
            repetitions, steps
        )
        | 1
    )
    is_sampled = np.argsort(np.argsort(mix64(seeds), axis=1), axis=1) < SAMPLED_STEPS
    keys = np.repeat(seeds[:, :1], len(starts), axis=1)
    batch_size = max(1, _CELLS_PER_WALK // repetitions)
    for batch_start in range(0, len(starts), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        # Each window ends in a zero sentinel, which a walk never advances past.
        windows = symbols.take(starts[batch, None] + np.arange(length + 1), mode="clip")
        windows[:, -1] = 0
        positions = np.tile(np.arange(len(windows)) * (length + 1), (repetitions, 1))
        for step in range(steps):
            current = windows.take(positions)
            sampled = np.flatnonzero(is_sampled[:, step])
            keys[sampled, batch] = (
                keys[sampled, batch] + current[sampled]
            ) * GOLDEN_RATIO
            current *= seeds[:, step, None]
            positions += current.view(np.int64) < 0
    return keys


def substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999). ``vp``/``vn`` and ``hp``/``hn`` mark positive
    and negative vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    best = distance = len(pattern)
    for symbol in text:
        matches = symbol_masks.get(symbol, 0) | vn
        d0 = ((matches & vp) + vp) ^ vp | matches
        hp, hn = vn | ~(d0 | vp) & full_mask, d0 & vp
        distance += (hp >> last_bit) - (hn >> last_bit)
        best = min(best, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
    return best
