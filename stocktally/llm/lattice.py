"""Subword segmentation lattices, with sums over all segmentations computed by the forward algorithm.

A word of n bytes has nodes 0 to n, and an edge for every piece that matches the bytes between two nodes. Traversal
is vectorised across words, one byte at a time. Weights are in log space to avoid underflow on long words.
"""

from base64 import b64decode
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd

from stocktally.llm.arrays import run_offsets


class Vocabulary:
    """A trie of byte-level pieces. All single bytes are included, so every word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
            )
        )
        # States are numbered with complete pieces first, followed by their remaining prefixes.
        proper_prefixes = (
            piece[:end] for piece in self.pieces for end in range(2, len(piece))
        )
        prefixes = dict.fromkeys([*self.pieces, *proper_prefixes])
        states = {prefix: state for state, prefix in enumerate(prefixes)} | {b"": -1}
        self._moves = pd.Index(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Read a tiktoken file, in which each line holds a Base64-encoded piece and its rank."""
        return cls(
            b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def follow(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte, returning -1 where there is no transition."""
        return self._moves.get_indexer(256 * states + next_bytes)


class Lattice:
    """Segmentation lattice for words given as a ragged byte array. Each edge has a ``piece`` and a ``word`` index."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        word_ids = np.arange(len(offsets) - 1)
        byte_to_word = np.repeat(word_ids, np.diff(offsets))
        depths = np.arange(len(data)) - offsets[byte_to_word]
        matches = list(
            _iter_piece_matches(vocabulary, data, depths, offsets[1:][byte_to_word])
        )
        starts, self.piece = map(np.concatenate, zip(*matches))
        self.word = byte_to_word[starts]
        self._first = offsets[:-1] + word_ids
        self._last = offsets[1:] + word_ids
        self._nodes = len(data) + len(word_ids)
        lengths = np.repeat(
            np.arange(1, len(matches) + 1),
            [len(match_starts) for match_starts, _ in matches],
        )
        self._source = starts + self.word
        self._target = self._source + lengths
        # A step is a run of edges with the same length and depth, so it has at most one edge per word.
        runs = run_offsets(depths[starts] * len(matches) + lengths)
        order = np.argsort(depths[starts[runs[:-1]]], kind="stable")
        self._steps = np.column_stack([runs[:-1][order], runs[1:][order]])

    def log_sums(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log total weight over all segmentations, given per-edge ``log_weights``.

        If each edge has a row of weights, the result has a row of sums per word.
        """
        return self._sweep(
            log_weights, self._first, self._source, self._target, self._steps
        )[self._last]

    def posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability within its word, using the forward-backward algorithm."""
        forward = self._sweep(
            log_weights, self._first, self._source, self._target, self._steps
        )
        backward = self._sweep(
            log_weights, self._last, self._target, self._source, self._steps[::-1]
        )
        return np.exp(
            forward[self._source]
            + log_weights
            + backward[self._target]
            - forward[self._last][self.word]
        )

    def _sweep(
        self,
        log_weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        sums = np.full((self._nodes, *log_weights.shape[1:]), -np.inf)
        sums[start_nodes] = 0
        for start, stop in steps:
            step_targets = targets[start:stop]
            incoming = sums.take(sources[start:stop], axis=0) + log_weights[start:stop]
            sums[step_targets] = np.logaddexp(
                sums.take(step_targets, axis=0), incoming, out=incoming
            )
        return sums


def _iter_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, depths: np.ndarray, word_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and piece ids of the matches of each length from 1, ordered by position in the word."""
    starts = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    states, length = data[starts].astype(np.int64), 1
    while len(starts):
        is_piece = states < len(vocabulary)
        yield starts[is_piece], states[is_piece]
        states = vocabulary.follow(states, data.take(starts + length, mode="clip"))
        can_extend = (states >= 0) & (starts + length < word_ends[starts])
        starts = starts[can_extend]
        states = states[can_extend]
        length = length + 1
