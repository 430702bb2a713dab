"""Suffix array construction and binary search over a single shard of word ids."""

from collections.abc import Iterator

import numpy as np


def suffix_array(word_ids: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last word must be a unique sentinel.

    Uses prefix doubling (Manber and Myers, 1993), re-sorting only the suffixes that are still tied.
    """
    size = len(word_ids)
    bits_per_word = max(1, int(word_ids.max(initial=0)).bit_length())
    prefix_length = min(4, 63 // bits_per_word)
    padded = np.pad(word_ids, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_word | padded[offset : offset + size]

    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        positions = order[tied[sort_indices]]
        order[tied] = positions
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[positions] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0))
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = ranks[order[tied]] * size + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order


def matching_ranges(
    word_ids: np.ndarray, order: np.ndarray, query: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Search for all suffixes of ``query`` at once, one word per step. ``query`` must end in a negative sentinel.

    Yields ``length, suffixes, low, high``, where the first ``length`` words of each query suffix occur at
    the positions ``order[low:high]``. Each suffix is yielded up to the length of its longest match.
    """
    suffixes = np.flatnonzero(query >= 0)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(order))
    for depth in range(len(query)):
        targets = query[suffixes + depth]
        low = _lower_bound(word_ids[depth:], order, targets, low, high)
        high = _lower_bound(word_ids[depth:], order, targets + 1, low, high)
        has_match = low < high
        if not has_match.any():
            return
        suffixes = suffixes[has_match]
        low = low[has_match]
        high = high[has_match]
        yield depth + 1, suffixes, low, high


def _lower_bound(
    word_ids: np.ndarray,
    order: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_below = word_ids[order[mid]] < targets[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
    return low
