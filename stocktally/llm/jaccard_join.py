"""Near-duplicate detection using an exact Jaccard similarity join on word n-grams.

1. A prefilter drops documents that have too many unique shingles to be similar to any other document.
2. The remaining sets are sorted in one global order, rarest shingles first, and identical sets are deduplicated.
3. Prefix filtering: two similar sets must share a shingle in their prefixes (Xiao et al., WWW 2008). `linkage`
   partitions the sets into tiles by those shingles, and `prefix_tree` runs the join within each tile.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, posexplode

from stocktally.llm.arrays import (
    to_binary_array,
    hash_to_bucket,
    map_partition_rows,
    lengths_to_offsets,
    to_ragged_bytes,
    run_offsets,
    split_text_batches,
)
from stocktally.llm.corpus import estimate_num_buckets, select_texts
from stocktally.llm.counting import BLOCK_SCHEMA, merge_count_blocks, build_count_blocks
from stocktally.llm.linkage import link_items, shared_keys
from stocktally.llm.prefix_tree import link_similar_sets
from stocktally.llm.steps import stored, stored_step
from stocktally.llm.words import build_shingle_sets, split_words
from stocktally.operators.joins import skew_aware_join

# Bytes of text per counting bucket, which amounts to at most four million shingles.
BUCKET_BYTES = 8 * 2**20

_PACKED_FIELDS = dict.fromkeys(["digest", "shingles", "frequencies"], pa.binary())
_SHINGLE_SET_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), **_PACKED_FIELDS}
)
_PREFIX_SCHEMA = pa.schema(
    {"item": pa.int64(), "front": pa.list_(pa.int64()), "leading": pa.int64()}
)


@stored_step
def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in each document's connected component.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``percent`` percent. The
    result is exact except for 64-bit shingle hash collisions. A text without words is never linked.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    shingle_sets = _build_ordered_shingle_sets(select_texts(docs), width, percent)
    candidates = shingle_sets.where("digest is not null")
    representatives = stored(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("item"))
    )
    items = candidates.select(
        col("doc_id").alias("item"), "n_shingles", "shingles", "frequencies"
    )
    prefix_keys = _select_prefix_shingles(items, representatives, percent)
    roots = link_items(
        items, prefix_keys, partial(link_similar_sets, percent=percent), block_size
    )

    components = representatives.join(roots, "item", "left").select(
        "digest", coalesce("root", "item").alias("root")
    )
    members = skew_aware_join(
        candidates.select("doc_id", "digest"), components, ["digest"]
    )
    all_docs = shingle_sets.select("doc_id", "n_shingles").join(
        members, "doc_id", "left"
    )
    return all_docs.select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


@stored_step
def _build_ordered_shingle_sets(
    texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each document's ``n_shingles``, plus a ``digest`` of its set if enough shingles occur in other documents.

    Rows with a digest also have the shared ``shingles``, rarest first, and their ``frequencies``, packed as binary.
    """

    def sort_by_frequency(slices: Iterable[tuple]) -> Iterator[tuple]:
        for _, doc_ids, sizes, offsets, shingles, frequencies in slices:
            shingles = np.frombuffer(shingles, np.uint64)
            frequencies = np.frombuffer(frequencies or b"", np.uint32)[
                np.unique(shingles, return_inverse=True)[1]
            ]
            for doc_id, size, start, stop in zip(
                doc_ids.tolist(), sizes.tolist(), offsets, offsets[1:]
            ):
                doc_shingles = shingles[start:stop]
                counts = frequencies[start:stop]
                shared_order = np.argsort(counts, kind="stable")[
                    np.count_nonzero(counts == 1) :
                ]
                if size and 100 * len(shared_order) >= percent * size:
                    digest = blake2b(doc_shingles, digest_size=16).digest()
                    yield doc_id, size, digest, doc_shingles[
                        shared_order
                    ].tobytes(), counts[shared_order].tobytes()
                else:
                    yield doc_id, size, None, None, None

    buckets = estimate_num_buckets(texts, BUCKET_BYTES)
    slices = _prefilter_slices(texts, width, percent, buckets)
    return map_partition_rows(
        slices.join(_count_shingle_frequencies(slices, buckets), "slice", "left"),
        sort_by_frequency,
        _SHINGLE_SET_SCHEMA,
    )


@stored_step
def _prefilter_slices(
    texts: DataFrame, width: int, percent: int, buckets: int
) -> DataFrame:
    """Return one row per slice of texts: document ids, shingle counts, and the packed sets that pass the prefilter."""

    def prefilter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = build_shingle_sets(split_words(batch["text"]), width)
            doc_ids = batch["doc_id"].to_numpy()
            sizes = np.diff(offsets)
            is_candidate = (
                100 * (sizes - batch["lone"].fill_null(0).to_numpy()) >= percent * sizes
            )
            row = {
                "slice": doc_ids[0],
                "ids": doc_ids,
                "sizes": sizes,
                "offsets": lengths_to_offsets(sizes * is_candidate),
                "shingles": shingles[np.repeat(is_candidate, sizes)].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    schema = "slice long, ids array<long>, sizes array<long>, offsets array<long>, shingles binary"
    # This table has a row for nearly every document, so it should never be broadcast.
    singleton_counts = _count_singleton_shingles(texts, width, buckets).hint(
        "shuffle_hash"
    )
    return texts.join(singleton_counts, "doc_id", "left").mapInArrow(prefilter, schema)


@stored_step
def _count_singleton_shingles(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Return ``doc_id`` and ``lone``, a lower bound on the number of shingles unique to that document.

    This is the only shuffle of all shingles, so they are packed into blocks and reduced to a bucket plus a 32-bit
    fingerprint. A collision can only undercount singletons. Shingles are deduplicated within each slice, which keeps
    frequent ones from skewing a bucket.
    """

    def partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = build_shingle_sets(split_words(batch["text"]), width)
            codes, distinct = pd.factorize(shingles)
            doc_ids = np.empty(len(distinct), np.int64)
            doc_ids[codes] = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            bucket_ids = hash_to_bucket(distinct, buckets)
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            block_offsets = run_offsets(bucket_ids[order])
            columns = {
                "marks": distinct.astype(np.uint32),
                "owners": doc_ids,
                "once": np.bincount(codes) == 1,
            }
            packed = {
                name: to_binary_array(values[order], block_offsets)
                for name, values in columns.items()
            }
            yield pa.record_batch(
                {"bucket": bucket_ids[order[block_offsets[:-1]]], **packed}
            )

    def find_singleton_doc_ids(blocks: pa.Table) -> pa.Table:
        fingerprints, doc_ids, once_in_slice = (
            to_ragged_bytes(blocks[name].combine_chunks())[0]
            for name in ("marks", "owners", "once")
        )
        is_singleton = once_in_slice.view(bool) & ~pd.Index(
            fingerprints.view(np.uint32)
        ).duplicated(keep=False)
        return pa.table({"doc_id": doc_ids.view(np.int64)[is_singleton]})

    bucketed = texts.mapInArrow(
        partition_shingles, "bucket long, marks binary, owners binary, once binary"
    )
    singletons = bucketed.groupBy("bucket").applyInArrow(
        find_singleton_doc_ids, "doc_id long"
    )
    return singletons.groupBy("doc_id").agg(count("*").alias("lone"))


@stored_step
def _count_shingle_frequencies(slices: DataFrame, buckets: int) -> DataFrame:
    """Count the prefiltered sets that contain each shingle, packed per slice in the order of its distinct shingles."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_id, shingles in zip(*batch.columns):
                blocks = build_count_blocks(
                    np.frombuffer(shingles.as_py(), np.uint64), buckets
                )
                yield blocks.append_column("slice", pa.repeat(slice_id, len(blocks)))

    def compute_global_counts(blocks: pa.Table) -> pa.Table:
        totals = merge_count_blocks(blocks)
        counts = np.minimum(totals.counts, 2**32 - 1).astype(np.uint32)[totals.places]
        return blocks.select(["slice", "bucket"]).append_column(
            "counts", to_binary_array(counts, totals.block_offsets)
        )

    requests = slices.select("slice", "shingles").mapInArrow(
        build_requests, f"{BLOCK_SCHEMA}, slice long"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        compute_global_counts, "slice long, bucket long, counts binary"
    )
    return responses.groupBy("slice").agg(
        expr("listagg(counts) within group (order by bucket) as frequencies")
    )


@stored_step
def _select_prefix_shingles(
    items: DataFrame, wanted: DataFrame, percent: int
) -> DataFrame:
    """Select each set's prefix: the shingles that could be its first match with a similar set.

    ``leads`` flags the shorter prefix that applies when the other set is at least as large.
    """

    def extract_prefixes(shingle_sets: Iterable[tuple]) -> Iterator[tuple]:
        for item, size, shingles in shingle_sets:
            shingles = np.frombuffer(shingles, np.int64)
            min_overlap = -(-percent * size // 100)
            min_overlap_with_larger = -(-2 * percent * size // (100 + percent))
            yield item, shingles[: len(shingles) - min_overlap + 1], len(
                shingles
            ) - min_overlap_with_larger + 1

    prefixes = stored(
        map_partition_rows(
            items.drop("frequencies"), extract_prefixes, _PREFIX_SCHEMA
        ).join(wanted, "item", "left_semi")
    )
    keys = prefixes.select("item", "leading", posexplode("front").alias("place", "key"))
    return shared_keys(
        keys.select("item", "key", (col("place") < col("leading")).alias("leads"))
    )
