"""Distributed suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen et al., JACM 2006).

Each level sorts the triples at the sampled positions, assigns them lexicographic names, recurses on the names, and
merges in the remaining suffixes with a sample sort (Kulla and Sanders, 2007).

The text is a table of ``doc_id``, ``position`` and a non-negative long ``symbol``. A suffix ends at the first
missing position in its document. Each recursion level keeps the original positions and reads them ``stride`` apart.
During the merge, suffixes are represented as matrix rows and shuffled in packed blocks.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from stocktally.llm.arrays import to_binary_array, to_ragged_bytes, run_offsets
from stocktally.llm.steps import broadcast_for_step, stored, stored_step
from stocktally.operators.joins import skew_aware_join

END_SENTINEL = -1
SAMPLES_PER_BUCKET = 16
# Caps the size of the collected sample and the broadcast splitters. Past this limit, buckets get larger instead.
MAX_BUCKETS = 2**18
# Keep stored blocks small, because Spark reads a few thousand of them per batch.
BLOCK_ROWS = 32

_SUFFIX_KEYS = ["doc_id", "position"]
_TRIPLE_COLUMNS = ["symbol", "second", "third"]
# Leading columns of a suffix matrix. Any remaining columns hold each suffix's prefix symbols.
_MERGE_KEYS = [
    *_SUFFIX_KEYS,
    "phase",
    "symbol",
    "second",
    "rank",
    "second_rank",
    "third_rank",
]


class _DocumentBatch:
    """A batch of complete documents: their ``symbols``, contiguous for each suffix, and the sampled suffixes' ``ranks``."""

    def __init__(self, text: pa.Table, ranks: np.ndarray, stride: int):
        doc_ids, positions, self.symbols = (
            text[name].to_numpy() for name in [*_SUFFIX_KEYS, "symbol"]
        )
        self.doc_ids, self.positions = doc_ids, positions
        self.ranks = ranks
        self.phases = positions.astype(np.int64) // stride % 3
        is_boundary = (np.diff(doc_ids) != 0) | (np.diff(positions) != stride)
        run_ends = np.append(np.flatnonzero(is_boundary) + 1, len(positions))
        self._lengths = np.repeat(run_ends, np.diff(run_ends, prepend=0)) - np.arange(
            len(positions)
        )

    def ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value at ``offset`` within each suffix, or `END_SENTINEL` if the suffix is too short."""
        return np.where(self._lengths > offset, np.roll(values, -offset), END_SENTINEL)


@stored_step
def longest_matches(
    text: DataFrame, depth: int, bucket_rows: int = 100_000
) -> DataFrame:
    """Compute each suffix's longest common prefix (LCP) with any other suffix, capped at ``depth`` symbols.

    Returns ``doc_id``, ``position`` and the LCP length ``shared``, omitting suffixes with an LCP of 0. Suffixes
    are sorted by their first ``depth`` symbols only, which takes about log3(``depth``) recursion levels regardless
    of how long the repeats are.
    """
    suffixes = _with_merge_keys(text, 1, depth, bucket_rows, prefix=depth)
    schema = "doc_id long, position int, shared int, is_splitter boolean"
    matches = _sample_sort(
        suffixes, depth, bucket_rows, _compare_adjacent_suffixes, schema
    )
    # A splitter has neighbours in two buckets, so take its maximum across buckets.
    splitter_matches = (
        matches.filter("is_splitter").groupBy(*_SUFFIX_KEYS).agg(F.max("shared"))
    )
    return matches.filter("not is_splitter").drop("is_splitter").union(splitter_matches)


@stored_step
def _with_merge_keys(
    text: DataFrame, stride: int, depth: int, bucket_rows: int, prefix: int = 0
) -> DataFrame:
    """Pack each suffix's `_MERGE_KEYS` and first ``prefix`` symbols into a ``block`` column, with its row count in ``rows``.

    The ``rank`` of a sampled suffix is consistent with the lexicographic order of its first ``depth`` symbols.
    """
    ranks = _rank_sampled_triples(text, stride)
    if depth > 3:
        sampled_suffixes = _with_merge_keys(
            ranks, 3 * stride, (depth + 2) // 3, bucket_rows
        )
        ranks = _sample_sort(
            sampled_suffixes,
            0,
            bucket_rows,
            _number,
            "doc_id long, position int, rank long",
        )

    def build_key_blocks(documents: _DocumentBatch) -> pa.RecordBatch:
        rank = np.full(len(documents.symbols), END_SENTINEL)
        rank[documents.phases != 0] = documents.ranks
        symbols = [
            documents.ahead(documents.symbols, offset)
            for offset in range(max(prefix, 2))
        ]
        sort_keys = (
            documents.phases,
            *symbols[:2],
            *(documents.ahead(rank, offset) for offset in range(3)),
        )
        matrix = np.column_stack(
            [documents.doc_ids, documents.positions, *sort_keys, *symbols[:prefix]]
        )
        row_offsets = np.append(np.arange(0, len(matrix), BLOCK_ROWS), len(matrix))
        return pa.record_batch(
            {
                "rows": np.diff(row_offsets),
                "block": to_binary_array(matrix.ravel(), row_offsets * matrix.shape[1]),
            }
        )

    return _map_document_batches(
        text, ranks, stride, build_key_blocks, "rows long, block binary"
    )


@stored_step
def _rank_sampled_triples(text: DataFrame, stride: int) -> DataFrame:
    """Build the next recursion level's text by replacing each sampled triple with an order-preserving symbol."""

    def extract_sampled_triples(documents: _DocumentBatch) -> pa.RecordBatch:
        symbols = (documents.ahead(documents.symbols, offset) for offset in range(3))
        triples = pa.record_batch(
            [documents.doc_ids, documents.positions, *symbols],
            [*_SUFFIX_KEYS, *_TRIPLE_COLUMNS],
        )
        return triples.filter(documents.phases != 0)

    schema = "doc_id long, position int, symbol long, second long, third long"
    triples = stored(
        _map_document_batches(
            text, text.limit(0), stride, extract_sampled_triples, schema
        )
    )
    sorted_triples = (
        triples.select(*_TRIPLE_COLUMNS).distinct().orderBy(*_TRIPLE_COLUMNS)
    )
    triple_names = stored(
        sorted_triples.withColumn("name", monotonically_increasing_id())
    )
    return skew_aware_join(triples, triple_names, _TRIPLE_COLUMNS, "inner").select(
        *_SUFFIX_KEYS, col("name").alias("symbol")
    )


def _map_document_batches(
    text: DataFrame,
    ranks: DataFrame,
    stride: int,
    func: Callable[[_DocumentBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete documents. Each task holds one batch in memory at a time."""

    def process_documents(rows: pa.Table) -> pa.RecordBatch:
        is_rank = rows["is_rank"]
        return func(
            _DocumentBatch(
                rows.filter(pc.invert(is_rank)),
                rows["symbol"].filter(is_rank).to_numpy(),
                stride,
            )
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            last_doc_start = int(np.searchsorted(doc_ids, doc_ids[-1]))
            if last_doc_start:
                yield process_documents(
                    pa.Table.from_batches([*buffered, batch[:last_doc_start]])
                )
                buffered = []
            buffered.append(batch[last_doc_start:])
        if buffered:
            yield process_documents(pa.Table.from_batches(buffered))

    rows = text.select(*_SUFFIX_KEYS, "symbol", lit(False).alias("is_rank")).union(
        ranks.select("*", lit(True))
    )
    sorted_rows = rows.repartition("doc_id").sortWithinPartitions(
        "doc_id", col("position") % stride, "position"
    )
    return sorted_rows.mapInArrow(process_partition, schema)


def _argsort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Return the indices that sort an arbitrary set of suffixes.

    Sampled suffixes are compared by rank. An unsampled suffix is compared with a phase 1 suffix at offset 1 and
    with a phase 2 suffix at offset 2, where both positions are sampled. It is placed after the last sampled suffix
    that precedes it.
    """
    doc_id, position, phase, symbol, second, rank, second_rank, third_rank = suffixes.T[
        : len(_MERGE_KEYS)
    ].copy()
    is_unsampled, merge_rank = phase == 0, rank.copy()
    for sampled_phase, keys in [
        (1, [symbol, second_rank]),
        (2, [symbol, second, third_rank]),
    ]:
        indices = np.flatnonzero(is_unsampled | (phase == sampled_phase))
        indices = indices[np.lexsort([key[indices] for key in reversed(keys)])]
        predecessor_rank = np.maximum(
            merge_rank[indices], np.maximum.accumulate(rank[indices])
        )
        merge_rank[indices] = np.where(
            is_unsampled[indices], predecessor_rank, rank[indices]
        )
    return np.lexsort([position, doc_id, second_rank, symbol, is_unsampled, merge_rank])


def _sample_sort(
    suffixes: DataFrame,
    prefix: int,
    bucket_rows: int,
    process_bucket: Callable[[int, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Range-partition suffixes into buckets and call ``process_bucket`` with each bucket's id, its rows and all splitters.

    Ties between equal suffixes are broken by position, so a frequent suffix is spread across buckets to avoid skew.
    """
    total_rows = suffixes.agg(F.sum("rows")).first()[0] or 0
    num_columns = len(_MERGE_KEYS) + prefix
    num_buckets = min(total_rows // bucket_rows + 1, MAX_BUCKETS)
    sample_fraction = SAMPLES_PER_BUCKET * num_buckets / (total_rows + 1)

    def unpack_blocks(blocks: pa.Array) -> np.ndarray:
        return (
            to_ragged_bytes(blocks)[0].view(np.int64).reshape(-1, num_columns)
            if len(blocks)
            else np.zeros((0, num_columns), np.int64)
        )

    def sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (unpack_blocks(batch["block"]) for batch in batches):
            random_values = np.random.default_rng(rows[0, :2].view(np.uint64)).random(
                len(rows)
            )
            yield pa.record_batch(
                {"block": [rows[random_values < sample_fraction].tobytes()]}
            )

    sample = unpack_blocks(
        suffixes.mapInArrow(sample_batches, "block binary")
        .toArrow()["block"]
        .combine_chunks()
    )
    step = max(len(sample) // num_buckets, 1)
    with broadcast_for_step(
        suffixes.sparkSession, sample[_argsort_suffixes(sample)[step::step]]
    ) as splitters:

        def assign_buckets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (unpack_blocks(batch["block"]) for batch in batches):
                order = _argsort_suffixes(np.vstack([rows, splitters.value]))
                is_input_row = order < len(rows)
                bucket_ids = np.cumsum(~is_input_row)[is_input_row]
                bucket_offsets = run_offsets(bucket_ids)
                blocks = to_binary_array(
                    rows[order[is_input_row]].ravel(), bucket_offsets * num_columns
                )
                yield pa.record_batch(
                    {"bucket": bucket_ids[bucket_offsets[:-1]], "block": blocks}
                )

        def sort_bucket(key: tuple, blocks: pa.Table) -> pa.Table:
            return process_bucket(
                key[0].as_py(),
                unpack_blocks(blocks["block"].combine_chunks()),
                splitters.value,
            )

        bucketed = suffixes.mapInArrow(assign_buckets, "bucket long, block binary")
        return stored(bucketed.groupBy("bucket").applyInArrow(sort_bucket, schema))


def _build_suffix_table(suffixes: np.ndarray, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "doc_id": suffixes[:, 0],
            "position": suffixes[:, 1].astype(np.int32),
            **columns,
        }
    )


def _number(bucket: int, rows: np.ndarray, _: np.ndarray) -> pa.Table:
    return _build_suffix_table(
        rows[_argsort_suffixes(rows)], rank=(bucket << 32) + np.arange(len(rows))
    )


def _compare_adjacent_suffixes(
    bucket: int, rows: np.ndarray, splitters: np.ndarray
) -> pa.Table:
    """Compute each suffix's longest common prefix (LCP) with its neighbours in sorted order.

    A suffix's LCP with a splitter is at least its LCP with any suffix beyond that splitter, so splitters can
    represent the other buckets. Two are used on each side, since the nearer one may be the suffix itself.
    """
    nearby_splitters = splitters[max(bucket - 2, 0) : bucket + 2]
    is_splitter = (
        (rows[:, :1] == nearby_splitters[:, 0])
        & (rows[:, 1:2] == nearby_splitters[:, 1])
    ).any(axis=1)
    rows = np.vstack([nearby_splitters, rows[~is_splitter]])
    order = _argsort_suffixes(rows)
    prefixes = rows[order, len(_MERGE_KEYS) :]
    is_equal = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != END_SENTINEL)
    lcp = np.pad(
        np.logical_and.accumulate(is_equal, axis=1).sum(axis=1, dtype=np.int32), 1
    )
    max_lcp = np.maximum(lcp[:-1], lcp[1:])
    return _build_suffix_table(
        rows[order, :2], shared=max_lcp, is_splitter=order < len(nearby_splitters)
    ).filter(max_lcp > 0)
