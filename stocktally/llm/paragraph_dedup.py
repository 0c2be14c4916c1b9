"""Remove duplicate and near-duplicate paragraphs, using MinHash LSH to find candidates and verifying them exactly."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from stocktally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_ragged_bytes,
    split_text_batches,
)
from stocktally.llm.corpus import select_texts, deduplicate_documents
from stocktally.llm.linkage import link_items, shared_keys
from stocktally.llm.passages import ParagraphConfig, segment_passages
from stocktally.llm.phrase_holders import SlicePhraseIndex, lookup_phrase_stats
from stocktally.llm.spans import remove_spans, with_span_bytes
from stocktally.llm.steps import stored, stored_step
from stocktally.llm.words import WordBatch, hash_ngrams, build_shingle_sets, split_words
from stocktally.operators.joins import skew_aware_join

_SPAN_KEYS = ["doc_id", "start", "end"]
_SIGNATURE_SCHEMA = "doc_id long, start int, end int, reach int, is_line boolean, removable boolean, digest binary, bands array<long>"


def tune_bands(
    similarity: float, recall: float, max_hashes: int = 64
) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) within ``max_hashes`` that reach ``recall`` at ``similarity``."""

    def required_bands(rows_per_band: int) -> int:
        return ceil(log(1 - recall) / log(1 - similarity**rows_per_band))

    rows_per_band = 1
    while required_bands(rows_per_band + 1) * (rows_per_band + 1) <= max_hashes:
        rows_per_band += 1
    return required_bands(rows_per_band), rows_per_band


def remove_repeated_paragraphs(
    docs: DataFrame, settings: ParagraphConfig = ParagraphConfig()
) -> DataFrame:
    """Apply `remove_spans` to the paragraphs that `repeated_paragraphs` marks as removed, and return its output."""
    docs = deduplicate_documents(docs)
    return remove_spans(docs, repeated_paragraphs(docs, settings).where("removed"))


@stored_step
def repeated_paragraphs(
    docs: DataFrame, settings: ParagraphConfig = ParagraphConfig()
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``is_line``, ``kept_in`` and ``removed`` for each duplicated paragraph.

    Exact duplicates are first collapsed to one representative. Representatives that collide in an LSH band and meet
    the similarity threshold are linked, lines with lines and passages with passages. The first paragraph of each
    connected component, by document and byte offset, is the canonical one, and ``kept_in`` is its document. The others
    are marked ``removed``. Paragraphs may overlap. Null and short texts have no paragraphs.
    """
    texts = select_texts(docs)
    paragraphs = _compute_paragraph_signatures(texts, settings)
    members = paragraphs.drop("bands")
    span = struct(*_SPAN_KEYS, "reach")
    exact_groups = paragraphs.groupBy("digest").agg(
        coalesce(F.min(when(size("bands") > 0, col("item"))), F.min("item")).alias(
            "item"
        ),
        F.min(span).alias("first"),
        F.max(when(col("removable"), span)).alias("last"),
    )
    exact_groups = stored(exact_groups)

    representatives = paragraphs.select("item", "bands").join(
        exact_groups, "item", "left_semi"
    )
    collisions = shared_keys(
        representatives.select(
            "item", explode("bands").alias("key"), lit(True).alias("leads")
        )
    )
    candidates = paragraphs.select(*_SPAN_KEYS, "item", "bands").join(
        collisions.select("item").distinct(), "item", "left_semi"
    )
    items = _with_shingles(candidates, texts, settings.width)
    roots = link_items(
        items, collisions, partial(_link_similar_paragraphs, percent=settings.percent)
    )

    labeled_groups = stored(
        exact_groups.join(roots, "item", "left").withColumn(
            "root", coalesce("root", "item")
        )
    )
    components = labeled_groups.groupBy("root").agg(
        F.min("first").alias("keeper"), F.max("last").alias("latest")
    )
    duplicate_components = components.where(_is_after_canonical(col("latest")))
    canonical_spans = skew_aware_join(
        labeled_groups, duplicate_components, ["root"], "inner"
    ).select("digest", "keeper")
    is_removed = col("removable") & _is_after_canonical(span)
    duplicates = skew_aware_join(members, canonical_spans, ["digest"], "inner").where(
        is_removed | (span == col("keeper"))
    )
    return duplicates.select(
        *_SPAN_KEYS,
        "is_line",
        col("keeper.doc_id").alias("kept_in"),
        is_removed.alias("removed")
    )


def compute_slice_signatures(
    doc_ids: pa.Array, texts: pa.Array, responses: bytes, settings: ParagraphConfig
) -> pa.RecordBatch:
    """Compute the ``digest`` and LSH ``bands`` keys of each line and passage in one slice from `lookup_phrase_stats`.

    Similar lines share long runs of words, so lines without a repeated phrase are skipped.
    A passage is ``removable`` if its first and last phrases both occurred earlier. A span in the same document that
    starts before ``reach`` is another segmentation of the same words and does not count as a duplicate.
    """
    (data, byte_offsets), words = to_ragged_bytes(texts), split_words(texts)
    phrase_stats = SlicePhraseIndex(doc_ids.to_numpy(), words, settings).with_answers(
        responses
    )
    lines = _find_long_line_spans(data, words, settings.min_words)
    repeated_cumsum = lengths_to_offsets(phrase_stats.repeated)
    lines = lines[
        :,
        repeated_cumsum[lines[1] - settings.phrase_words + 1]
        > repeated_cumsum[lines[0]],
    ]
    starts, stops, fuzzy_flags = np.hstack(
        [
            [*lines, np.ones_like(lines[0])],
            segment_passages(phrase_stats, words.offsets, settings),
        ]
    )
    is_line = np.arange(len(starts)) < lines.shape[1]
    last_phrase = stops - settings.phrase_words
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1

    num_bands, rows_per_band = tune_bands(settings.percent / 100, settings.recall)
    shingles = hash_ngrams(words.hashes, settings.width)
    counts = stops - starts - settings.width + 1
    is_fuzzy = fuzzy_flags > 0
    band_keys = _compute_band_keys(
        shingles[concat_ranges(starts[is_fuzzy], counts[is_fuzzy])],
        lengths_to_offsets(counts[is_fuzzy]),
        num_bands,
        rows_per_band,
    )
    # Two 64-bit sums over the shingles form a 128-bit digest, which is equal for paragraphs with the same shingles.
    prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    np.cumsum(np.column_stack([shingles, mix64(shingles)]), axis=0, out=prefix_sums[1:])
    digests = prefix_sums[starts + counts] - prefix_sums[starts] + is_line[:, None]
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": np.int32(words.starts[starts] - byte_offsets[doc_indices]),
        "end": np.int32(words.ends[stops - 1] - byte_offsets[doc_indices]),
        "reach": np.int32(words.ends[last_phrase] - byte_offsets[doc_indices]),
        "is_line": is_line,
        "removable": is_line
        | (phrase_stats.seen[starts] & phrase_stats.seen[last_phrase]),
        "digest": to_binary_array(digests.ravel(), 2 * np.arange(len(starts) + 1)),
        "bands": to_list_array(
            (band_keys + is_line[is_fuzzy, None]).ravel().view(np.int64),
            lengths_to_offsets(num_bands * fuzzy_flags),
        ),
    }
    return pa.record_batch(columns)


@stored_step
def _compute_paragraph_signatures(
    texts: DataFrame, settings: ParagraphConfig
) -> DataFrame:
    """Apply `compute_slice_signatures` to all texts and assign each row a unique ``item`` id."""

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, slice_texts, responses in zip(*batch.columns):
                yield compute_slice_signatures(
                    doc_ids.values, slice_texts.values, responses.as_py(), settings
                )

    signatures = lookup_phrase_stats(texts, settings).mapInArrow(
        compute_signatures, _SIGNATURE_SCHEMA
    )
    return signatures.withColumn("item", monotonically_increasing_id())


@stored_step
def _with_shingles(paragraphs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return each ``item`` with its ``bands`` and the hashes of its distinct ``shingles``."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = to_binary_array(
                *build_shingle_sets(split_words(batch["text"]), width)
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    paragraph_texts = with_span_bytes(paragraphs, texts).selectExpr(
        "item", "bands", "bytes as text"
    )
    return paragraph_texts.mapInArrow(
        compute_shingles, "item long, bands array<long>, shingles binary"
    )


def _is_after_canonical(span: Column) -> Column:
    return (span["doc_id"] != col("keeper.doc_id")) | (
        span["start"] >= col("keeper.reach")
    )


def _find_long_line_spans(
    data: np.ndarray, words: WordBatch, min_words: int
) -> np.ndarray:
    """Return the start and exclusive stop word index of each line in the batch with at least ``min_words`` words."""
    line_breaks = np.union1d(
        words.offsets, np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    )
    spans = np.array([line_breaks[:-1], line_breaks[1:]])
    return spans[:, spans[1] - spans[0] >= min_words]


def _compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one row of LSH band keys per shingle set. Multiplying by an odd number permutes the shingle hashes."""
    multipliers = (
        mix64(
            np.arange(1, bands * rows_per_band + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        | 1
    )
    band_keys = np.zeros((len(offsets) - 1, bands), np.uint64)
    for index, multiplier in enumerate(multipliers):
        band_keys[:, index // rows_per_band] += mix64(
            np.minimum.reduceat(shingles * multiplier, offsets[:-1])
        )
    return band_keys


def _link_similar_paragraphs(
    labels: np.ndarray, bands: Sequence[np.ndarray], sets: Sequence[bytes], percent: int
) -> None:
    """Merge the labels of paragraphs in a tile that collide in a band and meet the exact Jaccard threshold.

    Each paragraph is encoded as a bitset over the shingles that occur in at least two paragraphs, so the size of an
    intersection is a popcount.
    """
    band_keys = np.array(bands)
    sizes = np.array([len(packed) // 8 for packed in sets])
    codes, _ = pd.factorize(np.frombuffer(b"".join(sets), np.uint64))
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[codes]]
    columns = np.cumsum(is_shared)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(sets), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        rows * bitsets.shape[1] + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    for probe in range(1, len(sets)):
        candidates = np.flatnonzero(labels[:probe] != labels[probe])
        candidates = candidates[(band_keys[candidates] == band_keys[probe]).any(axis=1)]
        overlaps = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlaps >= percent * (sizes[candidates] + sizes[probe] - overlaps)
        ]
        min_label, *other_labels = sorted(
            {int(labels[probe]), *labels[matches].tolist()}
        )
        for label in other_labels:
            labels[labels == label] = min_label
