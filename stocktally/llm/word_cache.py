"""Word-level tokenisation cache: each worker encodes a distinct word once and reuses the result."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from stocktally.llm.arrays import to_binary_array, to_ragged_bytes

Built = TypeVar("Built")

# Possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path to a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class WorkerSingleton(Generic[Built]):
    """Broadcast a tokenizer file and lazily build one object from it per Python worker, reused across tasks."""

    def __init__(self, spark: SparkSession, path: str, factory: Callable[[str], Built]):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._build = factory

    def get(self) -> Built:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["definition"])
        return state["built"]


class WordCache:
    """Encode texts word by word through an LRU cache. A word includes its leading whitespace.

    The result is exact as long as no token spans a non-whitespace character and the whitespace that follows it.
    ``encode_words`` takes distinct words and returns their token ids. When the cache exceeds ``max_bytes``, the
    least recently used half of the words is evicted.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 40 * 2**20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._last_used = np.zeros(0, np.int32)
        self._clock = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids as a ragged array of values and offsets. ``texts`` must not contain nulls."""
        data, text_offsets = to_ragged_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_half()
        # Growing the cache reallocates its arrays, and Arrow's memory pool would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_words = distinct_words.take(misses)
            cache_indices[misses] = len(self._words) + np.arange(len(new_words))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.cast(pa.string()).to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._last_used = np.pad(self._last_used, (0, len(new_words)))
        self._clock += 1
        self._last_used[cache_indices] = self._clock
        return cache_indices

    def _forget_half(self) -> None:
        most_recent = np.argsort(-self._last_used, kind="stable")[
            : len(self._words) // 2
        ]
        self._words, self._ids, self._last_used = (
            self._words.take(most_recent),
            self._ids.take(most_recent),
            self._last_used[most_recent],
        )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: at text boundaries, and before ASCII whitespace that follows a known non-whitespace character."""
    space_indices = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13)))
    prev_byte = data.take(space_indices - 1, mode="clip")
    second_prev_byte = data.take(space_indices - 2, mode="clip")
    may_follow_space = (prev_byte <= 32) | (
        (prev_byte >= 0x80) & np.isin(second_prev_byte, _UNICODE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~may_follow_space]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
