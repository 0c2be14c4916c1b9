"""Score texts with an n-gram model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and the n-gram is inserted once for every level up to that
one. Probing successive levels until the first miss recovers the count to within a factor of sqrt(2), apart from rare
overestimates caused by false positives.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    log10,
    posexplode,
)

from stocktally.llm.arrays import (
    to_binary_array,
    iter_chunk_ranges,
    hash_to_bucket,
    to_list_array,
    map_partition_rows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_ragged_bytes,
    batches_to_rows,
    run_offsets,
    split_text_batches,
)
from stocktally.llm.bloom import (
    block_indices,
    required_blocks,
    key_bit_masks,
    might_contain,
)
from stocktally.llm.corpus import estimate_num_buckets, select_texts
from stocktally.llm.counting import BLOCK_SCHEMA, merge_count_blocks, build_count_blocks
from stocktally.llm.steps import broadcast_for_step, stored, stored_step
from stocktally.llm.words import WordBatch, hash_ngrams, split_words
from stocktally.operators.joins import skew_aware_join, union_all
from stocktally.sources.scratch import materialize

# Bytes of text per bucket. A bucket's n-grams (at most four million) are counted together and share a filter segment.
BUCKET_BYTES = 8 * 2**20
# Limits on how many n-grams a task probes at once and how many bytes of lookup requests it deduplicates at once.
PROBE_BATCH_SIZE = 2**15
LOOKUP_BATCH_BYTES = 5 * 2**20
# Minimum count for each quantisation level, starting at level 0.
LEVEL_LOWER_BOUNDS = np.unique(
    [0, *np.ceil(2 ** (np.arange(124) / 2)).astype(np.int64)]
)

# Sentinel word hashes for the start and end of a text.
_START, _END = 0, 1
_SCORE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_tokens": pa.int64(), "score": pa.float64()}
)
# Sentinel `part` value for the row that records which filter part each n-gram of a slice was routed to.
_ROUTING_MARKER = -1


@dataclass(frozen=True)
class BloomModel:
    """An n-gram model whose ``segments`` hold the filter ``bits`` for each n-gram ``width`` and hash bucket.

    ``level_counts`` has one row per width, with the mean n-gram count at each level. Decoding levels to these means
    makes the quantised counts sum to the true total.
    """

    segments: DataFrame
    level_counts: np.ndarray
    buckets: int
    texts: int
    tokens: int
    vocabulary: int


def train_bloom_model(
    docs: DataFrame, min_counts: Sequence[int] = (1, 1, 1), bits_per_entry: int = 12
) -> BloomModel:
    """Compute exact n-gram counts over all documents and store them in a Bloom filter sized to fit.

    Tokens are the words, with ASCII letters lowercased, plus an end token, so a null or empty text has one token.
    ``min_counts`` gives the minimum count to store for each width, from 1 up to the model's order.
    """
    texts = select_texts(docs)
    buckets = estimate_num_buckets(texts, BUCKET_BYTES)
    schema = "bucket long, grams array<long>, occurrences array<long>, bits binary"
    segments = []
    for width, min_count in enumerate(min_counts, 1):
        build = partial(
            _build_segment, min_count=min_count, bits_per_entry=bits_per_entry
        )
        segments.append(
            stored(
                _count_ngrams(texts, width, buckets, build, schema).withColumn(
                    "width", lit(width)
                )
            )
        )
    segments = union_all(segments)
    by_level = segments.select(
        "width", posexplode(arrays_zip("grams", "occurrences")).alias("level", "held")
    )
    grams, occurrences = totals = np.zeros(
        (2, len(min_counts), len(LEVEL_LOWER_BOUNDS)), np.int64
    )
    sums = F.sum("held.grams"), F.sum("held.occurrences")
    for width, level, *level_totals in (
        by_level.groupBy("width", "level").agg(*sums).collect()
    ):
        totals[:, width - 1, level] = level_totals
    level_counts = np.where(
        grams > 0, occurrences / np.maximum(grams, 1), LEVEL_LOWER_BOUNDS
    )
    return BloomModel(
        segments,
        level_counts,
        buckets,
        texts.count(),
        int(occurrences[0].sum()),
        int(grams[0].sum()),
    )


@stored_step
def score(
    docs: DataFrame,
    model: BloomModel,
    trust: float = 0.4,
    prior: float = 200,
    part_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of each document.

    Unigrams use add-0.5 smoothing. The relative frequency of each higher-order n-gram is then interpolated with weight
    ``trust * c / (c + prior)``, where c is the context count, so every text has a finite score. Ignoring false
    positives, unigram probabilities sum to 1, and conditional probabilities do so up to quantisation error.

    The filter is broadcast in parts of at most ``part_bytes`` (or one segment). Each part is probed only with its own
    n-grams, so the cost stays linear in the corpus size, and the scores do not depend on the number of parts.
    """
    texts = select_texts(docs)
    level_counts = model.level_counts
    widths = range(1, len(level_counts) + 1)
    probed = union_all(
        _probe(texts, model, width, part_bytes).withColumn("width", lit(width))
        for width in widths
    )
    probed = probed.groupBy("doc_id").agg(
        expr("listagg(levels) within group (order by width) as levels")
    )
    start_count = model.texts
    mass = _smoothed_mass(model.tokens, model.vocabulary)

    def score_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, levels in rows:
            counts, *higher_order_counts = map(
                np.take,
                level_counts,
                np.frombuffer(levels, np.uint8).reshape(len(widths), -1),
            )
            probs = (counts + 0.5) / mass
            for ngram_counts in higher_order_counts:
                context_counts = np.concatenate([[start_count], counts[:-1]])
                # An n-gram cannot be more frequent than its prefix or suffix; clamping corrects most false positives.
                counts = np.minimum(np.minimum(counts, context_counts), ngram_counts)
                probs += (
                    trust * (counts - context_counts * probs) / (context_counts + prior)
                )
            yield doc_id, len(probs), np.log10(np.minimum(probs, 1)).sum()

    return map_partition_rows(probed, score_rows, _SCORE_SCHEMA)


@stored_step
def unigram_scores(
    docs: DataFrame, training_docs: DataFrame, broadcast_words: int = 1_000_000
) -> DataFrame:
    """Score documents with a baseline model: exact unigram counts with add-0.5 smoothing.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a log10 probability.
    Up to ``broadcast_words`` of the most frequent tokens are broadcast; the rest are looked up with a join.
    """
    spark = docs.sparkSession
    training = select_texts(training_docs)

    def to_count_table(_: int, grams: np.ndarray, counts: np.ndarray) -> pa.Table:
        return pa.table({"gram": grams.view(np.int64), "count": counts})

    token_counts = stored(
        _count_ngrams(
            training,
            1,
            estimate_num_buckets(training, BUCKET_BYTES),
            to_count_table,
            "gram long, count long",
        )
    )
    num_tokens, vocab_size = token_counts.agg(F.sum("count"), count("*")).first()
    mass = _smoothed_mass(num_tokens or 0, vocab_size)
    frequent_tokens = token_counts.where(
        col("count") >= _find_count_threshold(token_counts, broadcast_words)
    ).toArrow()

    def look_up_frequent(
        batches: Iterable[pa.RecordBatch], counts_bc: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(counts_bc.value[0])
        weights = np.append(np.log10(2 * counts_bc.value[1] + 1), 0)
        for batch in split_text_batches(batches):
            grams, offsets = _token_ngrams(split_words(batch["text"]), 1)
            positions = index.get_indexer(grams.view(np.int64))
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "weight": np.add.reduceat(weights[positions], offsets[:-1]),
                "rare": to_list_array(
                    grams[positions < 0].view(np.int64),
                    lengths_to_offsets(positions < 0)[offsets],
                ),
            }
            yield pa.record_batch(columns)

    with broadcast_for_step(
        spark, [column.to_numpy() for column in frequent_tokens.columns]
    ) as counts_bc:
        schema = "doc_id long, n_tokens long, weight double, rare array<long>"
        looked_up = stored(
            select_texts(docs).mapInArrow(
                partial(look_up_frequent, counts_bc=counts_bc), schema
            )
        )
    # A token's weight is its log10 probability minus that of an out-of-vocabulary token.
    rare_tokens = skew_aware_join(
        looked_up.select("doc_id", explode("rare").alias("gram")),
        token_counts,
        ["gram"],
        "inner",
    )
    partial_scores = looked_up.selectExpr(
        "doc_id", "n_tokens", "n_tokens - size(rare) as n_known", "weight"
    ).union(rare_tokens.selectExpr("doc_id", "0", "1", "log10(2 * count + 1)"))
    return partial_scores.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        (F.sum("weight") + F.sum("n_tokens") * log10(lit(0.5 / mass))).alias(
            "base_score"
        ),
    )


def _smoothed_mass(num_tokens: int, vocab_size: int) -> float:
    return num_tokens + 0.5 * (vocab_size + 1)


def _find_count_threshold(counted: DataFrame, rows: int) -> int:
    """Return the smallest power of two such that at most ``rows`` counts are greater than or equal to it."""
    for bit_length, num_rows in sorted(
        counted.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        rows -= num_rows
        if rows < 0:
            return 2**bit_length
    return 1


def _token_ngrams(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each token, as a ragged array with one row per text."""
    lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(lengths + width)
    padded = np.full(offsets[-1], _START, np.uint64)
    padded[concat_ranges(offsets[:-1] + width - 1, lengths)] = words.hashes
    padded[offsets[1:] - 1] = _END
    return hash_ngrams(padded, width)[
        concat_ranges(offsets[:-1], lengths + 1)
    ], lengths_to_offsets(lengths + 1)


def _count_ngrams(
    texts: DataFrame,
    width: int,
    buckets: int,
    finalize: Callable[[int, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Count n-grams by bucket, then call ``finalize`` with each bucket id, its distinct n-grams and their counts."""

    def count_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield build_count_blocks(
                _token_ngrams(split_words(batch["text"]), width)[0], buckets
            )

    def merge_bucket(key: tuple, blocks: pa.Table) -> pa.Table:
        totals = merge_count_blocks(blocks)
        return finalize(key[0].as_py(), totals.hashes, totals.counts)

    partial_counts = texts.mapInArrow(count_slices, BLOCK_SCHEMA)
    return partial_counts.groupBy("bucket").applyInArrow(merge_bucket, schema)


def _level_keys(grams: np.ndarray, level: int) -> np.ndarray:
    """Derive the filter keys for ``level`` from the low 32 bits of each hash.

    The high bits already select the segment. Within one, 32-bit collisions are far rarer than filter false positives.
    """
    return mix64((grams << 32) + np.uint64(level))


def _build_segment(
    bucket: int,
    grams: np.ndarray,
    counts: np.ndarray,
    min_count: int,
    bits_per_entry: int,
) -> pa.Table:
    levels = np.searchsorted(LEVEL_LOWER_BOUNDS, counts, "right") - 1
    occurrences = np.bincount(levels, counts).astype(np.int64)
    summary = {
        "bucket": [bucket],
        "grams": [np.bincount(levels)],
        "occurrences": [occurrences],
    }
    entries = []
    for level in range(1, levels.max() + 1):
        meets_threshold = counts >= max(LEVEL_LOWER_BOUNDS[level], min_count)
        grams = grams[meets_threshold]
        counts = counts[meets_threshold]
        entries.append(_level_keys(grams, level))
    keys = np.concatenate(entries)
    bits = np.zeros(required_blocks(len(keys), bits_per_entry), np.uint64)
    np.bitwise_or.at(bits, block_indices(keys, len(bits)), key_bit_masks(keys))
    return pa.table(summary | {"bits": [bits.tobytes()]})


def _probe_levels(
    grams: np.ndarray, blocks: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each n-gram's level by probing its segment (``sizes`` blocks at ``starts``) until the first miss."""
    levels = np.zeros(len(grams), np.uint8)
    for batch_start in range(0, len(grams), PROBE_BATCH_SIZE):
        active = np.arange(batch_start, min(batch_start + PROBE_BATCH_SIZE, len(grams)))
        level = 0
        while len(active) and (level := level + 1) < len(LEVEL_LOWER_BOUNDS):
            keys = _level_keys(grams.take(active), level)
            active = active.compress(
                might_contain(
                    blocks.take(
                        starts.take(active) + block_indices(keys, sizes.take(active))
                    ),
                    keys,
                )
            )
            levels[active] = level
    return levels


@stored_step
def _probe(
    texts: DataFrame, model: BloomModel, width: int, part_bytes: int
) -> DataFrame:
    """Return each ``doc_id`` with the ``levels`` of its n-grams of the given ``width``, one byte per n-gram.

    A single scan partitions each slice's n-grams by the filter part that covers them. Each part is then broadcast
    and probed by its own partition, and the slice's routing row is used to restore the results to token order.
    """
    segments = model.segments.where(col("width") == width)
    buckets = model.buckets
    buckets_per_part = min(
        max(part_bytes // (segments.agg(F.max(length("bits"))).first()[0] or 1), 1),
        buckets,
    )
    route_dtype = np.min_scalar_type(buckets // buckets_per_part)
    request_dtype = np.dtype(
        [("segment", np.min_scalar_type(buckets_per_part)), ("lower_half", "<u4")]
    )

    def partition_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            grams, offsets = _token_ngrams(split_words(batch["text"]), width)
            routes = (hash_to_bucket(grams, buckets) // buckets_per_part).astype(
                route_dtype
            )
            order = np.argsort(routes, kind="stable")
            requests = np.empty(len(grams), request_dtype)
            requests["lower_half"] = grams = grams[order]
            requests["segment"] = hash_to_bucket(grams, buckets) % buckets_per_part
            block_offsets = run_offsets(routes[order])
            doc_ids = batch["doc_id"].to_numpy()
            first_row_offsets = np.minimum(np.arange(len(block_offsets) + 1), 1)
            columns = {
                "slice": np.full(len(block_offsets), doc_ids[0]),
                "ids": to_list_array(doc_ids, first_row_offsets * len(doc_ids)),
                "offsets": to_list_array(offsets, first_row_offsets * len(offsets)),
                "data": pa.concat_arrays(
                    [
                        pa.array([routes.tobytes()]),
                        to_binary_array(requests, block_offsets),
                    ]
                ),
                "part": np.append(
                    _ROUTING_MARKER, routes[order[block_offsets[:-1]]].astype(np.int64)
                ),
            }
            yield pa.record_batch(columns)

    def look_up_levels(
        batches: Iterable[pa.RecordBatch], part_bc: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        blocks, starts, sizes = part_bc.value
        for batch in _batch_lookup_requests(batches):
            data, byte_offsets = to_ragged_bytes(batch["data"])
            requests = data.view(request_dtype)
            codes, grams = pd.factorize(
                requests["segment"].astype(np.uint64) << 32 | requests["lower_half"]
            )
            segment_ids = (grams >> 32).view(np.int64)
            levels = _probe_levels(
                grams, blocks, starts[segment_ids], sizes[segment_ids]
            )[codes]
            responses = to_binary_array(levels, byte_offsets // request_dtype.itemsize)
            yield batch.drop_columns("data").append_column("levels", responses)

    def restore_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, routes, responses in batches_to_rows(batches):
            levels = np.empty(len(responses), np.uint8)
            levels[np.argsort(np.frombuffer(routes, route_dtype), kind="stable")] = (
                np.frombuffer(responses, np.uint8)
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "levels": to_binary_array(levels, offsets)}
            )

    partitioned = texts.mapInArrow(
        partition_ngrams,
        "slice long, ids array<long>, offsets array<long>, data binary, part long",
    )
    partitioned = materialize(partitioned, partition_by="part")
    responses = []
    for part_id, first_bucket in enumerate(range(0, buckets, buckets_per_part)):
        part_requests = partitioned.where(col("part") == part_id).select(
            "slice", "part", "data"
        )
        bucket_range = range(
            first_bucket, min(first_bucket + buckets_per_part, buckets)
        )
        with broadcast_for_step(
            texts.sparkSession, _load_segments(segments, bucket_range)
        ) as part_bc:
            lookup_fn = partial(look_up_levels, part_bc=part_bc)
            responses.append(
                stored(
                    part_requests.mapInArrow(
                        lookup_fn, "slice long, part long, levels binary"
                    )
                )
            )
    slice_levels = (
        union_all(responses)
        .groupBy("slice")
        .agg(expr("listagg(levels) within group (order by part) as levels"))
    )
    routed = partitioned.where(col("part") == _ROUTING_MARKER).join(
        slice_levels.hint("merge"), "slice"
    )
    return routed.select("ids", "offsets", "data", "levels").mapInArrow(
        restore_order, "doc_id long, levels binary"
    )


def _batch_lookup_requests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield requests several slices at a time, so frequent n-grams, which take many probes, share one lookup."""
    for batch in batches:
        yield from (
            batch[start:stop]
            for start, stop in iter_chunk_ranges(
                to_ragged_bytes(batch["data"])[1], LOOKUP_BATCH_BYTES
            )
        )


def _load_segments(
    segments: DataFrame, held: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the filter blocks for the buckets in ``held``, along with each segment's start offset and size."""
    # Block 0 is an empty placeholder for segments that have no n-grams.
    blocks = bytearray(8)
    starts = np.zeros(len(held), np.int64)
    sizes = np.ones_like(starts)
    selected = segments.where(col("bucket").between(held[0], held[-1])).select(
        "bucket", "bits"
    )
    for bucket, bits in selected.toLocalIterator():
        starts[bucket - held.start], sizes[bucket - held.start] = (
            len(blocks) // 8,
            len(bits) // 8,
        )
        blocks += bits
    return np.frombuffer(blocks, np.uint64), starts, sizes
