"""Find maximal repeats in a bounded set of strings using an enhanced suffix array.

Suffixes with a common prefix form an interval of the suffix array, and these intervals nest like
the nodes of a suffix tree. A single stack-based pass over the longest common prefix (LCP) array
visits them bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval's prefix cannot be
extended to the right. It is a maximal repeat if it is also left-diverse, meaning that its
occurrences are not all preceded by the same byte.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from hoopcast.llm.arrays import lengths_to_offsets, run_start_mask

# Sentinel for a preceding byte that differs between occurrences or is absent (start of a string).
LEFT_DIVERSE = -1
NO_GROUP = -1


@dataclass(frozen=True)
class RepeatTree:
    """Groups of suffixes that start with the same maximal repeat, stored in post-order.

    Suffix `i` starts at `offset[i]` of string `string[i]`, and `deepest[i]` is its longest group.
    Group `g` contains the suffixes in `[low[g], high[g])`, which share `length[g]` bytes. Every
    whole string is also a group, since a caller may use it to represent several copies.
    """

    string: np.ndarray
    offset: np.ndarray
    deepest: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    parent: np.ndarray

    def fold(self, values: np.ndarray, agg_fn: Callable[[int, int], int]) -> np.ndarray:
        """Aggregate per-suffix `values` for each group. `agg_fn` is `min` or `max`."""
        aggregates = values[self.low].tolist()
        for group, value in zip(self.deepest.tolist(), values.tolist()):
            aggregates[group] = agg_fn(aggregates[group], value)
        for group, parent in enumerate(self.parent.tolist()):
            if parent != NO_GROUP:
                aggregates[parent] = agg_fn(aggregates[parent], aggregates[group])
        return np.array(aggregates, np.int64)

    def next_change(self, values: np.ndarray) -> np.ndarray:
        """Return each group's nearest ancestor with a different value, or NO_GROUP."""
        parents = self.parent.tolist()
        group_values = values.tolist()
        ancestors = [NO_GROUP] * len(parents)
        for group in reversed(range(len(parents))):
            if (parent := parents[group]) != NO_GROUP:
                ancestors[group] = (
                    parent
                    if group_values[parent] != group_values[group]
                    else ancestors[parent]
                )
        return np.array(ancestors, np.int64)


def build_repeat_tree(strings: Sequence[bytes], min_length: int) -> RepeatTree:
    """Build the tree of maximal repeats of at least `min_length` bytes.

    Every input string must be at least `min_length` bytes long.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets(map(len, strings))
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    suffix_array, ranks = _build_suffix_array(data, suffix_lengths)
    suffix_array = suffix_array[suffix_lengths[suffix_array] >= min_length]
    shifted_data = np.roll(data, 1).astype(np.int16)
    shifted_data[offsets[:-1]] = LEFT_DIVERSE
    left_bytes = shifted_data[suffix_array]

    # Most top-level intervals lie inside a longer repeat, so their suffixes share a preceding byte.
    # They cannot contain a maximal repeat, and pruning them leaves only a few suffixes to scan.
    level = min_length.bit_length() - 1
    rank = ranks[min(level, len(ranks) - 1)]
    is_interval_start = run_start_mask(rank[suffix_array]) | run_start_mask(
        rank[suffix_array + min_length - (1 << level)]
    )
    is_left_diverse = (left_bytes == LEFT_DIVERSE) | (
        run_start_mask(left_bytes) & ~is_interval_start
    )
    is_candidate = np.logical_or.reduceat(
        is_left_diverse, np.flatnonzero(is_interval_start)
    )[np.cumsum(is_interval_start) - 1]
    suffix_array = suffix_array[is_candidate]
    left_bytes = left_bytes[is_candidate]

    lcp = np.append(
        _common_prefix_lengths(
            suffix_array[:-1], suffix_array[1:], ranks, suffix_lengths
        ),
        0,
    )
    lcp[lcp < min_length] = 0
    intervals = list(
        _maximal_intervals(
            lcp.tolist(), left_bytes.tolist(), suffix_lengths[suffix_array].tolist()
        )
    )
    deepest, parent = _find_enclosing_intervals(intervals, len(suffix_array))
    string_idx = np.searchsorted(offsets, suffix_array, "right") - 1
    return RepeatTree(
        string_idx,
        suffix_array - offsets[string_idx],
        deepest,
        *np.array(intervals).T,
        parent,
    )


def _build_suffix_array(
    data: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling and return it with the ranks from each pass.

    `ranks[j]` ranks suffixes by their first `2**j` bytes. Suffix `i` ends after `suffix_lengths[i]`
    bytes. Each pass sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(data))
    tied = np.arange(len(data))
    ranks = [data.astype(np.int32) + 1]
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        rank = ranks[-1].copy()
        second_half_rank = rank.take(suffixes + prefix_length, mode="clip") * (
            suffix_lengths[suffixes] > prefix_length
        )
        keys = rank[suffixes].astype(np.int64) << 32 | second_half_rank
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start) + 1
        ranks.append(rank)
        prefix_length *= 2
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_unique & (suffix_lengths[suffixes] >= prefix_length)]
    return suffix_array, ranks


def _common_prefix_lengths(
    left: np.ndarray,
    right: np.ndarray,
    ranks: list[np.ndarray],
    suffix_lengths: np.ndarray,
) -> np.ndarray:
    """Compute the LCP length of each pair of suffixes by binary lifting over `ranks`."""
    max_lcp = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lcp = np.zeros_like(max_lcp)
    for level, rank in reversed(list(enumerate(ranks))):
        is_match = rank.take(left + lcp, mode="clip") == rank.take(
            right + lcp, mode="clip"
        )
        lcp += (is_match & (lcp + (1 << level) <= max_lcp)) * (1 << level)
    return lcp


def _maximal_intervals(
    lcp: list[int], left_bytes: list[int], suffix_lengths: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start and exclusive end of each left-diverse interval in post-order.

    Suffix `i` has `suffix_lengths[i]` bytes, is preceded by `left_bytes[i]` and shares `lcp[i]`
    bytes with the next suffix.
    """
    stack = [(0, 0, LEFT_DIVERSE)]
    for i, (next_lcp, left_byte) in enumerate(zip(lcp, left_bytes)):
        low = i
        if left_byte == LEFT_DIVERSE and suffix_lengths[i] > max(
            stack[-1][0], next_lcp
        ):
            yield suffix_lengths[i], i, i + 1
        while stack and stack[-1][0] >= next_lcp:
            length, low, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else LEFT_DIVERSE
            if length > next_lcp and left_byte == LEFT_DIVERSE:
                yield length, low, i + 1
        stack.append((next_lcp, low, left_byte))


def _find_enclosing_intervals(
    intervals: list[tuple[int, int, int]], n_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the innermost interval containing each suffix, and the parent of each interval."""
    deepest = np.full(n_suffixes, NO_GROUP)
    parent = np.full(len(intervals), NO_GROUP)
    roots = []
    for group, (_, low, high) in enumerate(intervals):
        while roots and intervals[roots[-1]][1] >= low:
            child = roots.pop()
            parent[child] = group
            deepest[intervals[child][2] : high] = group
            high = intervals[child][1]
        deepest[low:high] = group
        roots.append(group)
    return deepest, parent
