"""Count 64-bit hashes that are too numerous to shuffle as rows, by shuffling partial counts in packed blocks.

Each text slice is pre-aggregated and emits every hash once, so even the most frequent hash cannot skew its bucket.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from stocktally.llm.arrays import (
    to_binary_array,
    hash_to_bucket,
    to_ragged_bytes,
    run_offsets,
)

BLOCK_SCHEMA = "bucket long, hashes binary, counts binary"


class BucketCounts(NamedTuple):
    """A bucket's distinct ``hashes`` and their ``counts``.

    ``places`` is a ragged array, delimited by ``block_offsets``, that maps each block's entries to indices into both.
    """

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    block_offsets: np.ndarray


def build_count_blocks(hashes: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Build one block of partial counts per non-empty bucket. In bucket order, they hold the sorted distinct hashes."""
    sorted_hashes = np.sort(hashes)
    runs = run_offsets(sorted_hashes)
    distinct_hashes = sorted_hashes[runs[:-1]]
    counts = np.diff(runs).astype(np.uint32)
    bucket_ids = hash_to_bucket(distinct_hashes, num_buckets)
    offsets = run_offsets(bucket_ids)
    columns = [
        bucket_ids[offsets[:-1]],
        to_binary_array(distinct_hashes, offsets),
        to_binary_array(counts, offsets),
    ]
    return pa.record_batch(columns, ["bucket", "hashes", "counts"])


def merge_count_blocks(blocks: pa.Table) -> BucketCounts:
    (hashes, byte_offsets), (counts, _) = (
        to_ragged_bytes(blocks[name].combine_chunks()) for name in ("hashes", "counts")
    )
    codes, distinct_hashes = pd.factorize(hashes.view(np.uint64))
    return BucketCounts(
        distinct_hashes,
        np.bincount(codes, counts.view(np.uint32)).astype(np.int64),
        codes,
        byte_offsets // 8,
    )
