"""Remove long duplicate substrings using a distributed suffix array.

A byte-level suffix array would shuffle roughly a hundred times the corpus size. Instead, texts are split into
phrases by content-defined chunking and the suffix array is built over the phrases. Identical windows of ``min_bytes``
bytes contain the same cut points, from one near the start of the window (its *anchor*) to one near the end.

Comparing adjacent suffixes confirms repeats made of whole phrases and rules out windows whose inner phrases are
unique. The remaining bytes at the match boundaries are verified by direct comparison. One suffix array supports
multiple window lengths. Word-level matching reduces to byte-level matching by encoding words as fixed-width codes.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stocktally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    iter_chunk_ranges,
    sliding_uint64,
    to_list_array,
    map_partition_rows,
    lengths_to_offsets,
    concat_ranges,
    to_ragged_bytes,
    run_offsets,
    hash_spans,
    split_text_batches,
    winnow,
)
from stocktally.llm.corpus import select_texts, deduplicate_documents
from stocktally.llm.difference_cover import longest_matches
from stocktally.llm.spans import remove_spans, merge_spans, with_span_bytes
from stocktally.llm.sparse_join import bloom_filter_join
from stocktally.llm.steps import stored, stored_step
from stocktally.llm.words import PUNCTUATION_TRANSLATION, split_words
from stocktally.operators.joins import skew_aware_join, union_all

# Size of the byte n-grams that are hashed to select cut points.
GRAM_BYTES = 8
# A window spans about six phrases, so sorting deeper would resolve few extra windows. Depth does not affect the result.
SORT_DEPTH = 9
# Chunk size for cut point selection, small enough to keep the hashes in the CPU cache.
PARSE_BYTES = 2**16

# Converts the ``text`` column to the bytes that are searched for repeats.
ToBytesFn = Callable[[DataFrame], DataFrame]

_SPAN_FIELDS = {
    "doc_id": pa.int64(),
    "start": pa.int32(),
    "end": pa.int32(),
    "min_bytes": pa.int32(),
}
_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "n_bytes": pa.int32(),
    "cuts": pa.binary(),
    "firsts": pa.binary(),
}
_PHRASE_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, "symbols": _LONGS, "digest": pa.binary()}
)
_REPEATED_PHRASE_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, "positions": _INTS, "symbols": _LONGS}
)
_PIECE_SCHEMA = pa.schema(
    {
        **_SPAN_FIELDS,
        "anchor": pa.int64(),
        "windows": pa.int32(),
        "in_doubt": pa.bool_(),
    }
)
_COMPARISON_SCHEMA = pa.schema(
    {**_SPAN_FIELDS, "anchor": pa.int64(), "part": pa.int64(), "witnesses": pa.binary()}
)
_WITNESS_DTYPE = np.dtype(
    [("digest", "S16"), ("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")]
)
_WORD_CODE_DTYPE = np.dtype("<u4")


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the spans found by `find_repeated_spans`. See `remove_spans` for the output columns."""
    docs = deduplicate_documents(docs)
    return remove_spans(docs, find_repeated_spans(docs, min_bytes))


def remove_repeated_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Remove the spans found by `repeated_word_spans`. See `remove_spans` for the output columns."""
    docs = deduplicate_documents(docs)
    return remove_spans(docs, repeated_word_spans(docs, min_words))


def find_repeated_spans(
    docs: DataFrame, min_bytes: int | Sequence[int] = 400, group_size: int = 512
) -> DataFrame:
    """Return repeated UTF-8 byte spans as ``doc_id``, ``start``, ``end`` and ``min_bytes``. Spans may overlap.

    The spans cover exactly the substrings of ``min_bytes`` bytes that also occur at another position, in the same
    document or a different one. Every occurrence is reported, including the first. Matches never cross document
    boundaries, and null or shorter texts have no matches. Multiple lengths share one suffix array, and each gets
    its own spans. Tasks compare about ``group_size`` match boundaries at a time.
    """
    lengths = [min_bytes] if isinstance(min_bytes, int) else sorted(set(min_bytes))
    return _find_repeats(
        select_texts(docs),
        lambda df: df.selectExpr("doc_id", "binary(text) as text"),
        lengths,
        group_size,
    )


@stored_step
def repeated_word_spans(
    docs: DataFrame, min_words: int, group_size: int = 512
) -> DataFrame:
    """Like `find_repeated_spans`, but match ``min_words`` consecutive words regardless of their byte length.

    Whitespace and ASCII punctuation act only as delimiters, and matching ignores ASCII case. A span runs from
    the first byte of its first word to the last byte of its last word.
    """
    texts = select_texts(docs)
    code_width = _WORD_CODE_DTYPE.itemsize

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], PUNCTUATION_TRANSLATION)
            codes = to_binary_array(
                words.hashes.astype(_WORD_CODE_DTYPE), words.offsets
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": codes})

    def to_byte_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, (_, text_offsets) = split_words(
                batch["text"], PUNCTUATION_TRANSLATION
            ), to_ragged_bytes(batch["text"])
            row_indices = batch["runs"].value_parent_indices().to_numpy()
            first, stop = (
                words.offsets[row_indices] + column.to_numpy()
                for column in batch["runs"].flatten().flatten()
            )
            starts, ends = (
                np.int32(pos - text_offsets[row_indices])
                for pos in (words.starts[first], words.ends[stop - 1])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "end": ends,
                }
            )

    def to_word_codes(df: DataFrame) -> DataFrame:
        return stored(df.mapInArrow(encode_words, "doc_id long, text binary"))

    code_spans = _find_repeats(
        texts, to_word_codes, [code_width * min_words], group_size
    )
    word_range = expr(
        f"struct((start + {code_width - 1}) div {code_width} as first, end div {code_width} as stop)"
    )
    runs = stored(
        code_spans.groupBy("doc_id").agg(collect_list(word_range).alias("runs"))
    )
    return bloom_filter_join(texts, runs, "doc_id", "inner").mapInArrow(
        to_byte_spans, "doc_id long, start int, end int"
    )


@stored_step
def _find_repeats(
    texts: DataFrame, as_bytes: ToBytesFn, lengths: list[int], group_size: int
) -> DataFrame:
    """Return the repeated spans for each of ``lengths``, which must be in ascending order.

    The bytes are computed twice, for phrase splitting and boundary verification, so they use no disk during the sort.
    """
    if lengths[0] < GRAM_BYTES + 3:
        raise ValueError(f"a repeat must have at least {GRAM_BYTES + 3} bytes")
    pieces = _classify_spans_by_phrases(texts, as_bytes, lengths)
    confirmed = pieces.where("anchor is null").select(*_SPAN_FIELDS)
    return union_all(
        [
            confirmed,
            _verify_boundary_windows(
                pieces.where("anchor is not null"), as_bytes(texts), lengths, group_size
            ),
        ]
    )


def _max_phrase_length(lengths: list[int]) -> int:
    """Return a phrase length limit that fits two whole phrases in the longest window and one in the shortest."""
    return min((lengths[-1] - GRAM_BYTES) // 3, (lengths[0] - GRAM_BYTES) // 2)


def _last_trigger_offset(length: int, lengths: list[int]) -> int:
    """Return the offset of the last winnowing window that fits entirely within a window of ``length`` bytes."""
    return length - GRAM_BYTES - _max_phrase_length(lengths) + 1


@stored_step
def _classify_spans_by_phrases(
    texts: DataFrame, as_bytes: ToBytesFn, lengths: list[int]
) -> DataFrame:
    """Return confirmed spans (null ``anchor``) and, per anchor, pieces: spans of ``windows`` that may be repeated.

    An exact duplicate text is a repeat in its entirety, so only its first copy is included in the suffix sort.
    """

    def classify_matches(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (
            doc_id,
            n_bytes,
            cuts,
            window_starts,
            sorted_positions,
            symbols,
            packed_matches,
        ) in rows:
            cuts, window_starts = np.frombuffer(cuts, np.int32), np.frombuffer(
                window_starts, np.int32
            )
            positions, match_lengths = np.divmod(
                np.sort(packed_matches), SORT_DEPTH + 1
            )
            anchors = symbols[np.searchsorted(sorted_positions, positions)]
            yield from (
                (doc_id, *piece)
                for piece in _iter_match_pieces(
                    n_bytes,
                    cuts,
                    window_starts,
                    anchors,
                    positions,
                    match_lengths,
                    lengths,
                )
            )

    phrases = _split_into_phrases(texts, as_bytes, lengths)
    digest_groups = phrases.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    duplicates = skew_aware_join(
        phrases, digest_groups.where("copies > 1"), ["digest"], "inner"
    )
    duplicates = stored(duplicates.select("doc_id", "n_bytes", "first"))
    full_doc_spans = duplicates.selectExpr("doc_id", "0 as start", "n_bytes as end")
    full_doc_spans = full_doc_spans.withColumn(
        "min_bytes", explode(lit(lengths))
    ).where("min_bytes <= end")

    repeated_runs = _select_repeated_phrase_runs(
        phrases, duplicates.where("doc_id != first").select("doc_id"), lengths
    )
    symbols_df = repeated_runs.select(
        "doc_id", inline(arrays_zip("positions", "symbols")).alias("position", "symbol")
    )
    packed_matches = collect_list(
        col("position").cast("long") * (SORT_DEPTH + 1) + col("shared")
    )
    matches_by_doc = (
        longest_matches(symbols_df, SORT_DEPTH).groupBy("doc_id").agg(packed_matches)
    )
    return union_all(
        [
            map_partition_rows(
                repeated_runs.join(matches_by_doc, "doc_id"),
                classify_matches,
                _PIECE_SCHEMA,
            ),
            full_doc_spans,
        ]
    )


@stored_step
def _split_into_phrases(
    texts: DataFrame, as_bytes: ToBytesFn, lengths: list[int]
) -> DataFrame:
    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            chunks = (
                batch[start:stop]
                for start, stop in iter_chunk_ranges(
                    to_ragged_bytes(batch["text"])[1], PARSE_BYTES
                )
            )
            yield pa.concat_batches(
                [
                    _parse_phrase_batch(chunk, _max_phrase_length(lengths))
                    for chunk in chunks
                ]
            )

    return (
        as_bytes(texts)
        .where(F.length("text") >= lengths[0])
        .mapInArrow(parse_batches, from_arrow_schema(_PHRASE_SCHEMA))
    )


def _parse_phrase_batch(texts: pa.RecordBatch, max_length: int) -> pa.RecordBatch:
    """Split a batch of texts into phrases. Only winnowing windows entirely within a text select its cut points."""
    data, text_offsets = to_ragged_bytes(texts["text"])
    cuts, window_starts = winnow(sliding_uint64(data) * GOLDEN_RATIO_64, max_length)
    first_cuts = np.searchsorted(window_starts, text_offsets[:-1], "right") - 1
    counts = (
        np.searchsorted(
            window_starts, text_offsets[1:] - GRAM_BYTES - max_length + 1, "right"
        )
        - first_cuts
    )
    cut_indices = concat_ranges(first_cuts, counts)
    phrase_indices = concat_ranges(first_cuts, counts - 1)
    text_starts = np.repeat(text_offsets[:-1], counts)
    offset_columns = (
        to_binary_array(
            np.int32(offsets[cut_indices] - text_starts).clip(0),
            lengths_to_offsets(counts),
        )
        for offsets in (cuts, window_starts)
    )
    symbols = (
        hash_spans(data, cuts[phrase_indices], cuts[phrase_indices + 1]) >> 1
    ).view(np.int64)
    digests = [
        blake2b(text, digest_size=16).digest()
        for text in np.split(data, text_offsets[1:-1])
    ]
    columns = [
        texts["doc_id"],
        np.diff(text_offsets),
        *offset_columns,
        to_list_array(symbols, lengths_to_offsets(counts - 1)),
        digests,
    ]
    return pa.record_batch(columns, schema=_PHRASE_SCHEMA)


@stored_step
def _select_repeated_phrase_runs(
    phrases: DataFrame, left_out: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the documents with the ``positions`` and ``symbols`` to include in the suffix sort.

    A unique phrase terminates any match, so only runs of repeated phrases are kept, and only those long enough
    to contain all the cut points of at least one window.
    """

    def filter_long_runs(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, n_bytes, cuts, window_starts, symbols, positions in rows:
            positions = np.sort(positions)
            runs = run_offsets(positions - np.arange(len(positions)))
            bounds = np.append(
                np.frombuffer(window_starts, np.int32),
                n_bytes - _max_phrase_length(lengths),
            )
            run_extents = (
                bounds[positions[runs[1:] - 1] + 2] - bounds[positions[runs[:-1]]]
            )
            kept_positions = positions[
                np.repeat(
                    run_extents > _last_trigger_offset(lengths[0], lengths),
                    np.diff(runs),
                )
            ]
            if len(kept_positions):
                yield doc_id, n_bytes, cuts, window_starts, kept_positions, symbols[
                    kept_positions
                ]

    distinct_docs = bloom_filter_join(
        phrases.select("doc_id", "symbols"), left_out, "doc_id", "left_anti"
    )
    occurrences = distinct_docs.select(
        "doc_id", posexplode("symbols").alias("position", "symbol")
    )
    repeated_symbols = stored(
        occurrences.groupBy("symbol").count().where("count > 1").select("symbol")
    )
    repeated_occurrences = skew_aware_join(
        occurrences, repeated_symbols.hint("shuffle_hash"), ["symbol"], "left_semi"
    )
    positions_by_doc = (
        repeated_occurrences.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("position"))
    )
    return map_partition_rows(
        phrases.drop("digest").join(positions_by_doc, "doc_id"),
        filter_long_runs,
        _REPEATED_PHRASE_SCHEMA,
    )


def _iter_match_pieces(
    n_bytes: int,
    cuts: np.ndarray,
    window_starts: np.ndarray,
    anchors: np.ndarray,
    positions: np.ndarray,
    shared: np.ndarray,
    lengths: list[int],
) -> Iterator[tuple]:
    """Yield a document's spans and pieces. Windows starting in ``[window_starts[i], window_starts[i + 1])`` have anchor ``i``."""
    matches = list(zip(cuts[positions].tolist(), cuts[positions + shared].tolist()))
    starts = window_starts[positions]
    bounds = np.append(window_starts, n_bytes)
    stops, ends, unverified = starts, starts, np.zeros(len(starts), bool)
    for length in lengths:
        confirmed = _merge_sorted_spans(
            (start, end) for start, end in matches if end - start >= length
        )
        yield from ((start, end, length, None, None, False) for start, end in confirmed)

        # A window can be repeated only if its last cut point lies within its anchor's match.
        match_limits = bounds[positions + shared + 1] - _last_trigger_offset(
            length, lengths
        )
        candidate_stops = np.minimum(bounds[positions + 1], n_bytes - length + 1)
        candidate_stops = np.where(
            shared < SORT_DEPTH,
            np.minimum(candidate_stops, match_limits),
            candidate_stops,
        )
        candidate_ends = np.where(
            starts < candidate_stops, candidate_stops - 1 + length, 0
        )
        confirmed_starts, confirmed_ends = np.array([[0, 0], *confirmed]).T
        unverified |= (
            candidate_ends
            > confirmed_ends[np.searchsorted(confirmed_starts, starts, "right") - 1]
        )
        stops, ends = np.maximum(stops, candidate_stops), np.maximum(
            ends, candidate_ends
        )

    # Periodic text repeats the same anchor every few bytes. Merge those pieces so each does not carry a full window.
    pieces_by_anchor = defaultdict(list)
    for anchor, *piece in zip(
        *(column.tolist() for column in (anchors, starts, stops, ends, unverified))
    ):
        if piece[0] < piece[1]:
            anchor_pieces = pieces_by_anchor[anchor]
            if anchor_pieces and piece[1] - anchor_pieces[-1][0] <= lengths[0]:
                anchor_pieces[-1][1:] = map(max, anchor_pieces[-1][1:], piece[1:])
            else:
                anchor_pieces.append(piece)
    for anchor, anchor_pieces in pieces_by_anchor.items():
        yield from (
            (start, end, None, anchor, stop - start, is_unverified)
            for start, stop, end, is_unverified in anchor_pieces
        )


@stored_step
def _verify_boundary_windows(
    pieces: DataFrame, texts: DataFrame, lengths: list[int], group_size: int
) -> DataFrame:
    """Find the repeated windows among those that share an anchor with an unverified piece.

    Pieces of a frequent anchor are salted into parts by position. Each part finds its local repeats and emits one
    representative (witness) per distinct window. These are repartitioned by digest to find repeats across parts.
    """

    def compare_pieces(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (anchor, _, num_parts), group in groupby(rows, key=lambda row: row[:3]):
            spans, witnesses = _find_repeated_windows(
                (row[3:] for row in group), lengths
            )
            yield from ((*span, None, None, None) for span in spans)
            if num_parts > 1:
                witnesses_by_part = defaultdict(list)
                for window, doc_id, start in witnesses:
                    digest = blake2b(window, digest_size=16).digest()
                    witnesses_by_part[int.from_bytes(digest, "big") % num_parts].append(
                        (digest, doc_id, start, len(window))
                    )
                for part, entries in witnesses_by_part.items():
                    yield None, None, None, None, anchor, part, np.array(
                        entries, _WITNESS_DTYPE
                    ).tobytes()

    def compare_witnesses(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda row: row[:2]):
            witnesses = np.frombuffer(b"".join(row[2] for row in group), _WITNESS_DTYPE)
            _, inverse, counts = np.unique(
                witnesses["digest"], return_inverse=True, return_counts=True
            )
            for _, doc_id, start, length in witnesses[counts[inverse] > 1].tolist():
                yield doc_id, start, start + length, length

    def repartition_by_part(df: DataFrame, *columns: str) -> DataFrame:
        keys = ["anchor", "part"]
        return df.select(*keys, *columns).repartition(*keys).sortWithinPartitions(*keys)

    candidates = _select_unverified_pieces(pieces, texts, group_size)
    candidates = candidates.withColumn(
        "part", pmod(xxhash64("doc_id", "start"), "parts")
    )
    partitioned = repartition_by_part(
        candidates, "parts", "doc_id", "start", "in_doubt", "windows", "bytes"
    )
    compared = stored(
        map_partition_rows(partitioned, compare_pieces, _COMPARISON_SCHEMA)
    )
    witnesses = repartition_by_part(
        compared.where("witnesses is not null"), "witnesses"
    )
    local_spans = compared.where("witnesses is null").select(*_SPAN_FIELDS)
    return union_all(
        [
            local_spans,
            map_partition_rows(witnesses, compare_witnesses, pa.schema(_SPAN_FIELDS)),
        ]
    )


@stored_step
def _select_unverified_pieces(
    pieces: DataFrame, texts: DataFrame, group_size: int
) -> DataFrame:
    """Return all pieces of anchors that need verification, with their ``bytes`` and the anchor's number of ``parts``."""
    anchors = pieces.groupBy("anchor").agg(
        bool_or("in_doubt").alias("in_doubt"),
        ceil(count("*") / group_size).alias("parts"),
    )
    candidates = skew_aware_join(
        pieces, anchors.where("in_doubt").drop("in_doubt"), ["anchor"], "inner"
    )
    return with_span_bytes(candidates, texts)


def _find_repeated_windows(
    pieces: Iterable[tuple], lengths: list[int]
) -> tuple[Iterator[tuple], Iterator[tuple]]:
    """Return the spans of repeated windows in unverified pieces, and one occurrence of each distinct window."""
    occurrences_by_content = defaultdict(list)
    for doc_id, start, is_unverified, num_windows, text in pieces:
        occurrences_by_content[num_windows, text].append((doc_id, start, is_unverified))
    window_groups = [
        (
            occurrences,
            length,
            [
                text[offset : offset + length]
                for offset in range(min(num_windows, len(text) - length + 1))
            ],
        )
        for (num_windows, text), occurrences in occurrences_by_content.items()
        for length in lengths
    ]
    counts = Counter(
        chain.from_iterable(
            windows * min(len(occurrences), 2)
            for occurrences, _, windows in window_groups
        )
    )

    def iter_spans() -> Iterator[tuple]:
        for occurrences, length, windows in window_groups:
            unverified = [
                (doc_id, start)
                for doc_id, start, is_unverified in occurrences
                if is_unverified
            ]
            # A piece's windows start close enough together that the repeated ones form a single span.
            if unverified and (
                repeat_offsets := [
                    offset
                    for offset, window in enumerate(windows)
                    if counts[window] > 1
                ]
            ):
                for doc_id, start in unverified:
                    yield doc_id, start + repeat_offsets[0], start + repeat_offsets[
                        -1
                    ] + length, length

    def iter_witnesses() -> Iterator[tuple]:
        location_by_window = {
            window: (doc_id, start + offset)
            for ((doc_id, start, _), *_), _, windows in window_groups
            for offset, window in enumerate(windows)
        }
        yield from (
            (window, *location) for window, location in location_by_window.items()
        )

    return iter_spans(), iter_witnesses()


def _merge_sorted_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
