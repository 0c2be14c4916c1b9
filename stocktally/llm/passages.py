"""Find candidate boundaries of copied passages, using only the text itself and corpus statistics for its phrases.

A *phrase* is a word n-gram. Every text containing a passage shows the same signal at its boundaries: the phrases
start to repeat, or the documents containing them change. Each text therefore segments the passage the same way,
without pairwise comparisons. Positions are word indices, and a phrase is indexed by its first word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stocktally.llm.arrays import lengths_to_offsets, run_offsets


@dataclass(frozen=True)
class ParagraphConfig:
    """Settings for paragraph segmentation and near-duplicate matching.

    A paragraph is a line of at least ``min_words`` words. Copied text can also be embedded in a line or split across
    short lines, so a passage of that length counts as a paragraph too. A passage begins and ends with ``phrase_words``
    words that occur elsewhere, and may contain new words in between.

    Two paragraphs are near-duplicates if the Jaccard similarity of their ``width``-word shingles, after ASCII
    lowercasing, is at least ``percent`` percent. A pair exactly at that threshold collides in an LSH band with
    probability at least ``recall``.
    """

    min_words: int = 40
    phrase_words: int = 8
    width: int = 5
    percent: int = 75
    recall: float = 0.999

    def __post_init__(self):
        sizes_valid = (
            0 < self.width <= self.min_words and 1 < self.phrase_words <= self.min_words
        )
        if not (sizes_valid and 0 < self.percent < 100 and 0 < self.recall < 1):
            raise ValueError(f"impossible settings: {self}")


class PhraseStats(NamedTuple):
    """Corpus statistics for the phrase starting at each word of a batch. All fields are 0 where no full phrase fits."""

    repeated: np.ndarray
    # Whether the phrase occurs earlier, and whether it is very frequent.
    seen: np.ndarray
    common: np.ndarray
    # The hash of the first document containing the phrase, and the sum of document hashes over its other occurrences.
    first_holder: np.ndarray
    other_holders: np.ndarray


def segment_passages(
    phrase_stats: PhraseStats, offsets: np.ndarray, settings: ParagraphConfig
) -> np.ndarray:
    """Return three rows: each passage's start word index, exclusive stop index, and whether it allows fuzzy matching.

    Copies are segmented by whether their phrases occurred earlier, and also by the document where they first occurred.
    Originals are segmented by whether their phrases repeat at all, and also by the documents that repeat them.

    Two kinds of passage are limited to exact matching, because they would produce a large number of partially similar
    pairs: the unedited parts of an edited passage, and mixtures of common phrases from several sources, such as a
    block of boilerplate lines.
    """
    repeated = phrase_stats.repeated
    seen = phrase_stats.seen
    is_original = repeated & ~seen
    original_cumsum = lengths_to_offsets(is_original)
    common_cumsum = lengths_to_offsets(phrase_stats.common)

    def generate_candidates() -> Iterator[tuple[np.ndarray, np.ndarray | bool]]:
        for mask in (seen, repeated):
            runs, (starts, stops) = _find_runs_and_chains(mask, offsets, settings)
            yield runs, False
            yield (starts, stops), 100 * (
                common_cumsum[stops] - common_cumsum[starts]
            ) <= (100 - settings.percent) * (stops - starts)
        for labels in (
            seen * (phrase_stats.first_holder + 1),
            is_original * (phrase_stats.other_holders + 1),
            is_original,
        ):
            yield from zip(
                _find_runs_and_chains(labels, offsets, settings), (False, True)
            )
        quoted_spans = _find_quoted_spans(phrase_stats)
        yield quoted_spans[
            :, original_cumsum[quoted_spans[1]] > original_cumsum[quoted_spans[0]]
        ], False

    passages = np.hstack(
        [
            np.vstack([*spans, np.broadcast_to(is_fuzzy, len(spans[0]))])
            for spans, is_fuzzy in generate_candidates()
        ]
    )
    passages[1] += settings.phrase_words - 1
    passages = passages[:, passages[1] - passages[0] >= settings.min_words]
    passages = passages[:, np.lexsort((-passages[2], passages[1], passages[0]))]
    return passages[:, run_offsets(passages[0] * (len(seen) + 1) + passages[1])[:-1]]


def _find_runs_and_chains(
    labels: np.ndarray, offsets: np.ndarray, settings: ParagraphConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of phrases with the same nonzero label, and chains of those runs, as start and stop indices.

    A chain merges same-label runs within a text if the gap between them is shorter than ``min_words`` and shorter
    than both adjacent runs.
    """
    boundaries = run_offsets(labels)
    runs = np.array([boundaries[:-1], boundaries[1:]])[:, labels[boundaries[:-1]] != 0]
    starts, stops = runs = runs[:, np.argsort(labels[runs[0]], kind="stable")]
    doc_indices = np.searchsorted(offsets, starts, "right")
    word_stops = stops + settings.phrase_words - 1
    gap_limits = np.minimum(word_stops - starts, settings.min_words)
    is_chain_start = np.ones(len(starts) + 1, bool)
    is_chain_start[1:-1] = starts[1:] - word_stops[:-1] >= np.minimum(
        gap_limits[1:], gap_limits[:-1]
    )
    is_chain_start[1:-1] |= (labels[starts[1:]] != labels[starts[:-1]]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return runs, np.array([starts[is_chain_start[:-1]], stops[is_chain_start[1:]]])


def _find_quoted_spans(phrase_stats: PhraseStats) -> np.ndarray:
    """Return the spans quoted by another text, including overlapping ones.

    ``other_holders`` increases by the quoting document's hash where the quotation starts, and decreases by the same
    amount where it ends.
    """
    deltas = np.diff(phrase_stats.other_holders, prepend=0).astype(np.int16)
    change_points = np.flatnonzero(deltas)
    change_points = change_points[
        np.argsort(np.abs(deltas[change_points]), kind="stable")
    ]
    starts, stops = spans = np.array([change_points[:-1], change_points[1:]])
    repeated_cumsum = lengths_to_offsets(phrase_stats.repeated)
    return spans[
        :,
        (deltas[starts] == -deltas[stops])
        & (repeated_cumsum[stops] - repeated_cumsum[starts] == stops - starts),
    ]
