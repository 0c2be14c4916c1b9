"""Look up corpus-wide occurrence statistics for every phrase, with work linear in the size of the corpus.

Texts are packed into slices in id order. Each slice sends one lookup request per distinct phrase, packed into blocks,
so even the most frequent phrase cannot skew the hash bucket that handles it.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stocktally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    hash_to_bucket,
    mix64,
    concat_ranges,
    to_ragged_bytes,
    run_offsets,
    split_text_batches,
)
from stocktally.llm.corpus import estimate_num_buckets
from stocktally.llm.passages import ParagraphConfig, PhraseStats
from stocktally.llm.steps import stored
from stocktally.llm.words import WordBatch, hash_ngrams, split_words

# One task handles the phrase lookups for this many bytes of text.
BUCKET_BYTES = 8 * 2**20
# Minimum number of occurrences for a phrase to count as common.
COMMON_PHRASE_THRESHOLD = 32

# 32 bits suffice for a phrase hash within a bucket, and 16 for a document: a collision can only shift a passage boundary.
_REQUEST_DTYPES = {
    "hashes": np.uint32,
    "first_holders": np.uint16,
    "further_holders": np.uint16,
    "counts": np.uint8,
}
_RESPONSE_DTYPE = np.dtype(
    [("count", "u1"), ("earlier", "?"), ("first_holder", "<u2"), ("holders", "<u2")]
)


def lookup_phrase_stats(texts: DataFrame, settings: ParagraphConfig) -> DataFrame:
    """Return one row per slice with its ``ids``, ``texts``, and the ``answers`` for `SlicePhraseIndex.with_answers`."""
    num_buckets = estimate_num_buckets(texts, BUCKET_BYTES)

    def pack_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            list_columns = [
                pa.ListArray.from_arrays([0, len(batch)], column)
                for column in batch.columns
            ]
            yield pa.record_batch(
                [batch["doc_id"][:1], *list_columns], ["slice", "ids", "texts"]
            )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_id, doc_ids, slice_texts in zip(*batch.columns):
                blocks = SlicePhraseIndex(
                    doc_ids.values.to_numpy(), split_words(slice_texts.values), settings
                ).questions(num_buckets)
                yield blocks.append_column("slice", pa.repeat(slice_id, len(blocks)))

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    slices = stored(
        sorted_texts.mapInArrow(
            pack_slices, "slice long, ids array<long>, texts array<string>"
        )
    )
    requests = slices.mapInArrow(
        build_requests,
        f"bucket long, {' binary, '.join(_REQUEST_DTYPES)} binary, slice long",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        answer, "slice long, bucket long, answers binary"
    )
    slice_responses = stored(
        responses.groupBy("slice").agg(
            expr("listagg(answers) within group (order by bucket) as answers")
        )
    )
    return slices.join(slice_responses.hint("merge"), "slice").drop("slice")


def answer(blocks: pa.Table) -> pa.Table:
    """Aggregate each requested phrase's statistics over the other slices, returning zeros if none contains it."""
    blocks = blocks.sort_by("slice")
    columns = [
        to_ragged_bytes(blocks[name].combine_chunks()) for name in _REQUEST_DTYPES
    ]
    hashes, first_doc_hashes, other_doc_hash_sums, counts = (
        data.view(dtype) for (data, _), dtype in zip(columns, _REQUEST_DTYPES.values())
    )
    codes, _ = pd.factorize(hashes)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    responses = np.zeros(len(codes), _RESPONSE_DTYPE)
    doc_hash_sums = first_doc_hashes + other_doc_hash_sums
    responses["count"] = np.minimum(
        np.bincount(codes, counts)[codes] - counts, COMMON_PHRASE_THRESHOLD
    )
    responses["earlier"] = ~is_first
    responses["first_holder"] = first_doc_hashes[is_first][codes] * ~is_first
    responses["holders"] = (
        np.bincount(codes, doc_hash_sums).astype(np.int64).astype(np.uint16)[codes]
        - doc_hash_sums
    )
    return blocks.select(["slice", "bucket"]).append_column(
        "answers", to_binary_array(responses, columns[-1][1])
    )


class SlicePhraseIndex:
    """An index of the phrases in one slice, sorted by hash so that equal phrases are adjacent."""

    def __init__(
        self, doc_ids: np.ndarray, words: WordBatch, settings: ParagraphConfig
    ):
        phrases_per_doc = np.maximum(
            np.diff(words.offsets) - settings.phrase_words + 1, 0
        )
        positions = concat_ranges(words.offsets[:-1], phrases_per_doc)
        doc_indices = np.repeat(np.arange(len(phrases_per_doc)), phrases_per_doc)
        hashes = hash_ngrams(words.hashes, settings.phrase_words)[positions]
        order = np.argsort(hashes)
        group_offsets = run_offsets(hashes[order])
        doc_hashes = mix64(doc_ids.view(np.uint64) + GOLDEN_RATIO_64).astype(np.uint16)
        self._words = words
        self._min_words = settings.min_words
        self._counts = np.diff(group_offsets)
        self._distinct = hashes[order[group_offsets[:-1]]]
        self._places = positions[order]
        self._texts = doc_indices[order]
        self._holders = doc_hashes[self._texts]
        self._sums = np.add.reduceat(self._holders, group_offsets[:-1], dtype=np.uint16)
        self._first_places = np.minimum.reduceat(self._places, group_offsets[:-1])
        self._first_holders = np.repeat(doc_hashes, np.diff(words.offsets))[
            self._first_places
        ]

    def questions(self, num_buckets: int) -> pa.RecordBatch:
        """Build one block of lookup requests for each non-empty bucket."""
        bucket_ids = hash_to_bucket(self._distinct, num_buckets)
        block_offsets = run_offsets(bucket_ids)
        payload = (
            self._distinct,
            self._first_holders,
            self._sums - self._first_holders,
            np.minimum(self._counts, COMMON_PHRASE_THRESHOLD),
        )
        columns = {
            name: to_binary_array(values.astype(dtype), block_offsets)
            for values, (name, dtype) in zip(payload, _REQUEST_DTYPES.items())
        }
        return pa.record_batch({"bucket": bucket_ids[block_offsets[:-1]], **columns})

    def with_answers(self, responses: bytes) -> PhraseStats:
        """Combine this slice's statistics with the lookup responses.

        Within one text, a phrase counts as seen only ``min_words`` or more words after its first occurrence.
        """
        remote_stats = np.frombuffer(responses, _RESPONSE_DTYPE)

        def expand_to_occurrences(per_phrase_values: np.ndarray) -> np.ndarray:
            return np.repeat(per_phrase_values, self._counts)

        def scatter_to_words(values: np.ndarray, dtype: type) -> np.ndarray:
            result = np.zeros(len(self._words.hashes), dtype)
            result[self._places] = values
            return result

        counts = expand_to_occurrences(self._counts + remote_stats["count"])
        seen_cutoffs = np.maximum(
            self._places - self._min_words, self._words.offsets[self._texts] - 1
        )
        first_doc_hashes = np.where(
            remote_stats["earlier"], remote_stats["first_holder"], self._first_holders
        )
        return PhraseStats(
            scatter_to_words(counts > 1, bool),
            scatter_to_words(
                expand_to_occurrences(remote_stats["earlier"])
                | (expand_to_occurrences(self._first_places) <= seen_cutoffs),
                bool,
            ),
            scatter_to_words(counts >= COMMON_PHRASE_THRESHOLD, bool),
            scatter_to_words(expand_to_occurrences(first_doc_hashes), np.int32),
            scatter_to_words(
                expand_to_occurrences(self._sums + remote_stats["holders"])
                - self._holders,
                np.int32,
            ),
        )
