"""A prefix tree (trie) of ordered sets for Jaccard similarity joins."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

# Maximum number of cells in the element-by-probe membership matrix.
MEMBERSHIP_CELLS = 1 << 24


@dataclass
class Node:
    """A run of elements shared by all sets in a subtree, with size bounds used for pruning."""

    elements: np.ndarray
    longest_rest: int
    smallest_size: int
    ending_here: list[int] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)


class SetTrie:
    """A compressed trie of sets of small integers, which must all use the same element order.

    A set's size may also count unlisted elements that occur in no other set.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        self.roots: list[Node] = []
        order = np.array(
            sorted(range(len(sets)), key=lambda index: sets[index].tobytes()), int
        )
        lengths = np.array([len(sets[index]) for index in order])
        prefix_lengths = np.array(
            [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(order)]
        )
        stack = [(self.roots, 0, len(order), 0)] if len(order) else []
        while stack:
            siblings, low, high, depth = stack.pop()
            end = (
                prefix_lengths[low : high - 1].min() if high - low > 1 else lengths[low]
            )
            max_suffix = lengths[low:high].max() - end
            min_size = sizes[order[low:high]].min()
            siblings.append(
                node := Node(sets[order[low]][depth:end], max_suffix, min_size)
            )
            branch_starts = (
                low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == end)
            )
            for child_low, child_high in pairwise([low, *branch_starts, high]):
                if lengths[child_low] == end:
                    node.ending_here.append(order[child_low])
                else:
                    stack.append((node.children, child_low, child_high, end))

    def join(
        self,
        probes: Sequence[np.ndarray],
        probe_sizes: np.ndarray,
        universe_size: int,
        percent: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, indices of probes with Jaccard similarity of at least ``percent``).

        Probes traverse the trie in batches. A node's overlap with each probe is computed once and
        reused for all sets below it. A probe is pruned from a subtree as soon as even the longest
        suffix could not reach the overlap required by the subtree's smallest set.
        """
        batch_size = max(MEMBERSHIP_CELLS // universe_size, 1)
        for offset in range(0, len(probes), batch_size):
            batch = probes[offset : offset + batch_size]
            membership = np.zeros((universe_size, len(batch)), np.uint8)
            for column, elements in enumerate(batch):
                membership[elements, column] = 1
            for set_index, matches in self._walk(
                membership, probe_sizes[offset : offset + batch_size], percent
            ):
                yield set_index, offset + matches

    def _walk(
        self, membership: np.ndarray, probe_sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, set_size: int
        ) -> np.ndarray:
            return (100 + percent) * overlap >= percent * (
                probe_sizes[active] + set_size
            )

        stack = [
            (root, np.arange(len(probe_sizes)), np.zeros(len(probe_sizes), int))
            for root in self.roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            overlap = (
                overlap + membership[node.elements].sum(axis=0, dtype=np.uint32)[active]
            )
            max_overlap = np.minimum(overlap + node.longest_rest, probe_sizes[active])
            is_candidate = meets_threshold(max_overlap, active, node.smallest_size)
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                stack += [(child, active, overlap) for child in node.children]
                for set_index in node.ending_here:
                    yield set_index, active[
                        meets_threshold(overlap, active, self.sizes[set_index])
                    ]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())
