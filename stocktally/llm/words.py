"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from string import ascii_lowercase, ascii_uppercase, punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stocktally.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_ragged_bytes,
    hash_spans,
)


def _make_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        (ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TRANSLATION = _make_translation_table(whitespace)
PUNCTUATION_TRANSLATION = _make_translation_table(whitespace + punctuation)


class WordBatch(NamedTuple):
    """The words of text ``i`` begin at index ``offsets[i]``. ``starts`` and ``ends`` are byte offsets into the batch."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
) -> WordBatch:
    """Split texts into hashed words, lowercasing ASCII letters. ``texts`` must not contain nulls."""
    data, text_offsets = to_ragged_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return WordBatch(
        hash_spans(data, starts, ends),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes, ignoring text boundaries."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.full(count, ngram_size, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[shift : shift + count]
    return mix64(ngram_hashes)


def build_shingle_sets(
    words: WordBatch, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a ragged array. A short, non-empty text yields one shingle."""
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(lengths + ngram_size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes
    counts = np.maximum(lengths - ngram_size + 1, np.minimum(lengths, 1))
    shingles = hash_ngrams(padded, ngram_size)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
