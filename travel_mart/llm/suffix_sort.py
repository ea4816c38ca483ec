"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a lightweight suffix array
construction algorithm", 2004), vectorized across all buckets in a task.

Multikey quicksort orders each bucket by its first few bytes. Suffixes that are still tied share a
long prefix, which would cost quicksort one pass per digit. A blind trie skips these common prefixes
by comparing suffixes only at the positions where they diverge.
"""

import numpy as np

from travel_mart.llm.arrays import mark_run_starts, uint64_windows, find_runs

DIGIT_BYTES = 8


def deep_shallow_sort(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by bucket, then by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long. Returns the sort order as indices into
    ``starts``, and a mask marking each sorted suffix that differs from the previous one.
    """
    shallow_depth = min(shallow_depth, depth) // DIGIT_BYTES * DIGIT_BYTES
    ordering = _PartialOrder(starts, buckets)
    _multikey_quicksort(ordering, data, shallow_depth)
    _descend_blind_tries(ordering, data, shallow_depth, depth)
    return ordering.order, ordering.is_first


class _PartialOrder:
    """Groups of suffixes that are sorted relative to each other but not yet internally."""

    def __init__(self, starts: np.ndarray, buckets: np.ndarray):
        self.starts = starts
        self.order = np.argsort(buckets, kind="stable")
        self.is_first = mark_run_starts(buckets[self.order])

    def suffixes(self, positions: np.ndarray) -> np.ndarray:
        return self.starts[self.order[positions]]

    def tied(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the positions in groups of two or more. ``positions`` must cover whole groups."""
        is_first = self.is_first if positions is None else self.is_first[positions]
        is_tied = ~(is_first & np.roll(is_first, -1))
        return np.flatnonzero(is_tied) if positions is None else positions[is_tied]

    def split(self, positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Split each group at ``positions`` by a one-byte key and return the reordered keys."""
        permutation = np.argsort(
            np.cumsum(self.is_first[positions]) * 256 + keys, kind="stable"
        )
        self.order[positions] = self.order[positions[permutation]]
        self.is_first[positions] |= mark_run_starts(keys[permutation])
        return keys[permutation]


def _multikey_quicksort(ordering: _PartialOrder, data: np.ndarray, depth: int) -> None:
    """Sort groups by three-way partitioning; suffixes equal to the pivot advance one digit."""
    digits = uint64_windows(data, ">")
    prefix_lengths = np.zeros(len(ordering.order), np.int64)
    positions = ordering.tied()
    while len(positions := ordering.tied(positions[prefix_lengths[positions] < depth])):
        group_starts, group_sizes = find_runs(ordering.is_first[positions])
        digit = digits[ordering.suffixes(positions) + prefix_lengths[positions]].astype(
            np.uint64
        )
        pivot = np.repeat(digit[group_starts + group_sizes // 2], group_sizes)
        partitions = ordering.split(
            positions, (digit >= pivot).astype(np.uint8) + (digit > pivot)
        )
        prefix_lengths[positions[partitions == 1]] += DIGIT_BYTES


def _descend_blind_tries(
    ordering: _PartialOrder, data: np.ndarray, prefix_length: int, depth: int
) -> None:
    """Sort each group by building its blind trie top-down, one level at a time.

    Each node is the first mismatch offset of its suffixes, with children keyed by the byte there.
    """
    limbs = uint64_windows(data)
    positions = ordering.tied()
    while len(positions):
        group_starts, group_sizes = find_runs(ordering.is_first[positions])
        suffixes = ordering.suffixes(positions)
        mismatch_offsets = np.full(len(group_starts), depth)
        for offset in reversed(range(prefix_length, depth, DIGIT_BYTES)):
            limb = limbs[suffixes + offset]
            diff_bits = np.bitwise_or.reduceat(
                limb ^ np.repeat(limb[group_starts], group_sizes), group_starts
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            mismatch_offsets = np.where(
                diff_bits != 0, offset + equal_bytes.astype(np.int64), mismatch_offsets
            )
        mismatch_offsets = np.repeat(mismatch_offsets, group_sizes)
        has_mismatch = mismatch_offsets < depth
        ordering.split(
            positions[has_mismatch], data[(suffixes + mismatch_offsets)[has_mismatch]]
        )
        positions = ordering.tied(positions[has_mismatch])
