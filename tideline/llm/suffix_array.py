"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets of a sequence of positive integers, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    pairs = _composite_sort_key(padded[:-1], padded[1:])
    sample, is_mod1 = _sort_sample(padded, pairs, size)

    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    # Suffixes at offsets 0 and 1 (mod 3) can be compared by one symbol followed by a sample rank.
    # Suffixes at offsets 0 and 2 need two symbols before both reach a sampled position.
    mod1_keys = _composite_sort_key(padded[:size], rank[1 : size + 1])
    mod2_keys = _composite_sort_key(pairs[:size], rank[2 : size + 2])
    nonsample = 3 * np.argsort(mod1_keys[::3])
    insert_positions = np.searchsorted(
        mod1_keys[np.compress(is_mod1, sample)], mod1_keys[nonsample]
    )
    insert_positions += np.searchsorted(
        mod2_keys[np.compress(~is_mod1, sample)], mod2_keys[nonsample]
    )
    return np.insert(sample, insert_positions, nonsample)


def _sort_sample(
    padded: np.ndarray, pairs: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes at offsets 1 and 2 (mod 3), and a mask of the mod-1 suffixes."""
    # The mod-1 triples must end in padding so that comparisons never run into the mod-2 triples.
    mod1_starts = np.arange(1, size + 1, 3)
    sample = np.concatenate([mod1_starts, np.arange(2, size, 3)])
    triples = _composite_sort_key(pairs[sample], padded[sample + 2])
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        ranks = np.empty_like(sorted_ranks)
        ranks[order] = sorted_ranks
        order = suffix_array(ranks)
    if mod1_starts[-1] == size:
        order = order[1:]
    return sample[order], order < len(mod1_starts)


def _composite_sort_key(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Encode ``(primary, secondary)`` pairs as integers with the same sort order."""
    base = int(secondary.max()) + 1
    if (int(primary.max()) + 1) * base >= 1 << 63:
        primary = np.unique(primary, return_inverse=True)[1]
    return primary * base + secondary
