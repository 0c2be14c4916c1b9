"""Benchmark decontamination: match passages to test items on rare n-grams, then score each pair by local alignment."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    make_valid_utf8,
    min_by,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stocktally.llm.arrays import (
    rows_to_batches,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_text_batches,
)
from stocktally.llm.corpus import select_texts
from stocktally.llm.steps import broadcast_for_step, stored, stored_step
from stocktally.llm.words import (
    PUNCTUATION_TRANSLATION,
    WordBatch,
    hash_ngrams,
    split_words,
)
from stocktally.operators.joins import union_all
from stocktally.operators.ranking import with_running_totals
from stocktally.sources.tables import create_empty_df

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "end_word": pa.int64(),
        "points": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Seed selection and scoring thresholds for matching passages to test items.

    An item's seeds are its n-grams of ``seed_words`` words that, given the corpus word frequencies, are expected
    less than once per ``2 ** seed_bits`` words. Its ``min_seeds`` rarest n-grams are always included. Since these
    may all share one word, the item is also split into ``min_seeds`` segments (or as many as can fit a seed), and
    each contributes its rarest n-gram. Rarity is estimated from word frequencies because using the n-gram's own
    frequency would disqualify the seeds of heavily leaked items.

    A passage matches if it earns ``min_score`` of the points of a verbatim copy, and at least the points of
    ``min_words`` matching words (or of the whole item, if shorter). The threshold is capped at the points of
    ``enough_words`` matching words.
    """

    seed_words: int = 3
    seed_bits: float = 30
    min_seeds: int = 3
    min_score: float = 0.5
    min_words: int = 7
    enough_words: int = 13

    def points_needed(self, item_length: int) -> float:
        return MATCH * min(
            max(self.min_score * item_length, self.min_words),
            self.enough_words,
            item_length,
        )


@stored_step
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return one row per document passage that matches a benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``end_word`` (the word offset of the passage's end), ``points`` (the raw
    alignment score) and ``score`` (``points`` relative to a verbatim copy). Matching ignores case and ASCII punctuation.
    Items that are null or shorter than a seed never match, duplicate items count once, and item ids may be null.

    The corpus is never shuffled. Items are broadcast in blocks of ``block_bytes`` plus at most one item. Each
    block requires two corpus scans: one to count word frequencies, and one to join on the seeds and align.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    items = with_running_totals(
        items.where("text != ''").distinct(),
        ["item_id", "text"],
        {"end": octet_length("text")},
    )
    items = stored(
        items.select("item_id", "text", expr(f"end div {block_bytes}").alias("block"))
    )
    leak_dfs = [create_empty_df(spark, from_arrow_schema(_LEAK_SCHEMA))]
    for (block_id,) in items.select("block").distinct().collect():
        block_items = items.where(col("block") == block_id).toArrow()
        words = _split_normalized_words(block_items["text"].combine_chunks())
        seeds = _select_seeds(words, _compute_surprisals(texts, words.hashes), matching)
        with broadcast_for_step(
            spark,
            (block_items["item_id"].to_pylist(), words.hashes, words.offsets, seeds),
        ) as broadcast:
            align = partial(_align_batches, block=broadcast, matching=matching)
            leak_dfs.append(
                stored(texts.mapInArrow(align, from_arrow_schema(_LEAK_SCHEMA)))
            )
    return union_all(leak_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated``, ``n_leaks``, and the ``item_id`` and ``score`` of its top leak.

    Ties are broken by the lowest ``item_id``. Clean documents have a null ``item_id`` and a score of 0.
    """
    leak_stats = (
        find_leaks(docs, benchmark, matching)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_leaks"),
            min_by("item_id", struct(-col("score"), "item_id")).alias("item_id"),
            F.max("score").alias("score"),
        )
    )
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    flagged = doc_ids.join(leak_stats, "doc_id", "left").fillna(0, ["n_leaks", "score"])
    return flagged.select(
        "doc_id",
        (col("n_leaks") > 0).alias("contaminated"),
        "n_leaks",
        "item_id",
        "score",
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment score of two sequences and its earliest end position in the passage.

    Keeps only one row of the DP matrix. With a linear gap penalty, gaps within a row reduce to a running maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word in item:
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _split_normalized_words(texts: pa.Array) -> WordBatch:
    return split_words(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)


def _compute_surprisals(texts: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the surprisal of each word in bits, based on its relative frequency in the corpus."""
    vocab, vocab_indices = np.unique(hashes, return_inverse=True)

    def count_words(
        batches: Iterable[pa.RecordBatch], vocab_broadcast: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        # Slot 0 counts out-of-vocabulary words.
        index = pd.Index(vocab_broadcast.value)
        counts = np.zeros(len(vocab_broadcast.value) + 1, np.int64)
        for batch in split_text_batches(batches):
            counts += np.bincount(
                index.get_indexer(_split_normalized_words(batch["text"]).hashes) + 1,
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    with broadcast_for_step(texts.sparkSession, vocab) as vocab_broadcast:
        partial_counts = texts.mapInArrow(
            partial(count_words, vocab_broadcast=vocab_broadcast),
            "slot long, count long",
        )
        totals = partial_counts.groupBy("slot").sum("count").toArrow()
    counts = np.zeros(len(vocab) + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.log2((counts.sum() + 1) / (counts[vocab_indices + 1] + 0.5))


def _select_seeds(
    words: WordBatch, surprisals: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Return the start positions of the seed n-grams within the items' concatenated words."""
    ngram_counts = np.maximum(np.diff(words.offsets) - matching.seed_words + 1, 0)
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    ngram_surprisals = sum(
        surprisals[starts + shift] for shift in range(matching.seed_words)
    )
    rarest_first = np.lexsort(
        (-ngram_surprisals, np.repeat(np.arange(len(ngram_counts)), ngram_counts))
    )
    is_seed = ngram_surprisals >= matching.seed_bits
    is_seed[
        rarest_first[
            concat_ranges(
                lengths_to_offsets(ngram_counts)[:-1],
                np.minimum(ngram_counts, matching.min_seeds),
            )
        ]
    ] = True

    item_starts = np.repeat(words.offsets[:-1], ngram_counts)
    item_lengths = np.repeat(np.diff(words.offsets), ngram_counts)
    num_segments = np.minimum(item_lengths // matching.seed_words, matching.min_seeds)
    start_segment, end_segment = (
        (starts - item_starts + shift) * num_segments // item_lengths
        for shift in (0, matching.seed_words - 1)
    )
    candidates = np.flatnonzero((start_segment == end_segment) & (num_segments > 0))
    segment_ids = (item_starts + start_segment)[candidates]
    is_seed[
        candidates[
            np.lexsort((-ngram_surprisals[candidates], segment_ids))[
                run_offsets(segment_ids)[:-1]
            ]
        ]
    ] = True
    return starts[is_seed]


def _align_batches(
    batches: Iterable[pa.RecordBatch], block: Broadcast, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    item_ids, item_words, item_offsets, seed_starts = block.value
    item_indices = np.searchsorted(item_offsets, seed_starts, "right") - 1
    seeds = pd.DataFrame(
        {
            "gram": hash_ngrams(item_words, matching.seed_words)[seed_starts],
            "item": item_indices,
        }
    )
    seeds = seeds.drop_duplicates()
    seed_ngrams = pd.Index(seeds["gram"].unique())

    def iter_leaks(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = _split_normalized_words(batch["text"])
        ngrams = hash_ngrams(words.hashes, matching.seed_words)
        starts = np.flatnonzero(seed_ngrams.get_indexer(ngrams) >= 0)
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        hits = pd.DataFrame(
            {"gram": ngrams[starts], "row": rows, "start": starts - words.offsets[rows]}
        )
        hits = hits[starts + matching.seed_words <= words.offsets[rows + 1]].merge(
            seeds
        )
        for row, item, start, end in _iter_candidate_passages(
            hits, np.diff(item_offsets)
        ):
            doc_words = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            query_words = item_words[item_offsets[item] : item_offsets[item + 1]]
            points, alignment_end = smith_waterman(query_words, doc_words[start:end])
            if points >= matching.points_needed(len(query_words)):
                score = points / (MATCH * len(query_words))
                yield batch["doc_id"][row].as_py(), item_ids[
                    item
                ], start + alignment_end, points, score

    for batch in split_text_batches(batches):
        yield from rows_to_batches(iter_leaks(batch), _LEAK_SCHEMA)


def _iter_candidate_passages(
    hits: pd.DataFrame, item_lengths: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Return (row, item, start, end) for the merged windows that extend twice the item length on each side of a seed hit."""
    rows, items, starts = (
        hits.sort_values(["row", "item", "start"])[["row", "item", "start"]]
        .to_numpy()
        .T
    )
    radius = 2 * item_lengths[items]
    deltas = np.diff([rows, items, starts], prepend=-1)
    offsets = run_offsets(
        np.cumsum((deltas[0] != 0) | (deltas[1] != 0) | (deltas[2] > 2 * radius))
    )
    first, last = offsets[:-1], offsets[1:] - 1
    return zip(
        rows[first],
        items[first],
        np.maximum(starts[first] - radius[first], 0),
        starts[last] + radius[last],
    )
