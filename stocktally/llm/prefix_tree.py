"""Set similarity join over one tile of ordered sets, using a path-compressed prefix tree."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from stocktally.llm.arrays import lengths_to_offsets, run_offsets
from stocktally.llm.linkage import union_labels


class Node(NamedTuple):
    """A tree node. The sorted sets in ``[first, stop)`` share its ``edge``, and those before ``ended`` terminate here."""

    edge: np.ndarray
    first: int
    ended: int
    stop: int
    smallest_size: int
    longest_rest: int
    children: list


def link_similar_sets(
    labels: np.ndarray,
    sizes: Sequence[int],
    shingles: Sequence[bytes],
    frequencies: Sequence[bytes],
    percent: int,
) -> None:
    """Merge the labels of all sets whose Jaccard similarity is at least ``percent`` percent.

    Each set is packed as 64-bit shingles and their 32-bit frequencies, ordered by frequency and then by shingle.
    Shingles unique to one set are omitted and only count towards its size, so near-duplicates share long paths.
    """
    flat_shingles = np.frombuffer(b"".join(shingles), np.uint64)
    flat_frequencies = np.frombuffer(b"".join(frequencies), np.uint32)
    distinct, first_indices, inverse = np.unique(
        flat_shingles, return_index=True, return_inverse=True
    )
    ranks = np.empty(len(distinct), np.int64)
    ranks[np.argsort(flat_frequencies[first_indices], kind="stable")] = np.arange(
        len(distinct)
    )
    paths = np.split(
        ranks[inverse],
        lengths_to_offsets([len(packed) // 8 for packed in shingles])[1:-1],
    )

    order = sorted(
        range(len(paths)), key=lambda index: paths[index].astype(">u4").tobytes()
    )
    tree = PrefixTree(
        [paths[index] for index in order],
        [sizes[index] for index in order],
        len(distinct),
    )
    sorted_labels = labels[order]
    for probe in range(1, len(order)):
        for match_index in tree.partners(probe, sorted_labels, percent):
            union_labels(sorted_labels, probe, match_index)
    labels[order] = sorted_labels


class PrefixTree:
    """A prefix tree over sorted ``paths``, each an ascending array of ranks below ``universe_size``."""

    def __init__(self, paths: list[np.ndarray], sizes: list[int], universe_size: int):
        self._paths = paths
        self._sizes = sizes
        self._roots = []
        self._in_probe = np.zeros(universe_size, bool)
        stack = [(0, len(paths), 0, self._roots)]
        while stack:
            start, stop, depth, siblings = stack.pop()
            # The paths are sorted, so the common prefix of the first and last is common to the whole range.
            prefix_end = min(len(paths[start]), len(paths[stop - 1]))
            if len(
                mismatches := np.flatnonzero(
                    paths[start][depth:prefix_end] != paths[stop - 1][depth:prefix_end]
                )
            ):
                prefix_end = depth + int(mismatches[0])
            lengths = [len(path) for path in paths[start:stop]]
            terminal_stop = start + lengths.count(prefix_end)
            node = Node(
                paths[start][depth:prefix_end],
                start,
                terminal_stop,
                stop,
                min(sizes[start:stop]),
                max(lengths) - prefix_end,
                [],
            )
            siblings.append(node)
            child_offsets = (
                terminal_stop
                + run_offsets(
                    np.array([path[prefix_end] for path in paths[terminal_stop:stop]])
                )
            ).tolist()
            stack += [
                (low, high, prefix_end, node.children)
                for low, high in zip(child_offsets, child_offsets[1:])
            ]

    def partners(self, probe: int, labels: np.ndarray, percent: int) -> Iterator[int]:
        """Yield the indices of similar sets before ``probe``, skipping subtrees that already have its label.

        The overlap with an edge is computed once for all sets below it. A subtree is pruned if that overlap, plus the
        shorter of the probe's and the subtree's remaining lengths, misses the threshold even for its smallest set.
        """
        path = self._paths[probe]
        size = self._sizes[probe]

        def meets_threshold(overlap: int, other_size: int) -> bool:
            return 100 * overlap >= percent * (size + other_size - overlap)

        self._in_probe[path] = True
        stack = [(self._roots[0], 0)]
        while stack:
            node, overlap = stack.pop()
            if (labels[node.first : min(node.stop, probe)] == labels[probe]).all():
                continue
            overlap += np.count_nonzero(self._in_probe[node.edge])
            num_consumed = (
                int(path.searchsorted(node.edge[-1], "right")) if len(node.edge) else 0
            )
            if meets_threshold(
                overlap + min(len(path) - num_consumed, node.longest_rest),
                node.smallest_size,
            ):
                terminal_indices = range(node.first, min(node.ended, probe))
                yield from (
                    candidate
                    for candidate in terminal_indices
                    if meets_threshold(overlap, self._sizes[candidate])
                )
                stack += [
                    (child, overlap) for child in node.children if child.first < probe
                ]
        self._in_probe[path] = False
