from collections import Counter, defaultdict
from itertools import product
from math import log10
from statistics import mean
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from stocktally.llm import language_model, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split,
    add_dirty_rows,
)
from tests.support import collect_sorted

START, END = object(), object()


def grams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + split(text) + [END]
    return list(zip(*(tokens[offset:] for offset in range(order))))


def reference_scores(
    texts: list[str | None], train_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(ngram for text in train_texts for ngram in grams(text, 1))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_by_text = [[counts[ngram] for ngram in grams(text, 1)] for text in texts]
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(sum(log10((c + 0.5) / smoothed_total) for c in token_counts)),
        )
        for token_counts in counts_by_text
    ]


def test_large_partitioned_bloom_filter_matches_quantized_count_scores(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 3000)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("abcDdef", k=80)) for _ in range(40)),
    ]
    texts = [*train_texts, "a b unseen c", random_text(rng, 30_000)]
    counts = Counter(
        ngram
        for text in train_texts
        for order in (1, 2, 3)
        for ngram in grams(text, order)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    counts_by_level = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_level[len(ngram), (count**2).bit_length()].append(count)
    level_means = {
        level: mean(level_counts) for level, level_counts in counts_by_level.items()
    }

    def quantized_count(ngram: tuple) -> float:
        if ngram[-1] is START:
            return len(train_texts)
        estimate = level_means.get((len(ngram), (counts[ngram] ** 2).bit_length()), 0)
        return (
            min(estimate, quantized_count(ngram[1:]), quantized_count(ngram[:-1]))
            if estimate and len(ngram) > 1
            else estimate
        )

    def log_prob(ngram: tuple) -> float:
        prob = (quantized_count(ngram[2:]) + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )
        for suffix in (ngram[1:], ngram):
            if context_count := quantized_count(suffix[:-1]):
                weight = 0.4 * context_count / (context_count + 200)
                prob = (
                    weight * quantized_count(suffix) / context_count
                    + (1 - weight) * prob
                )
        return log10(prob)

    model = language_model.train_bloom_model(
        add_dirty_rows(documents(spark, train_texts)), bits_per_entry=4000
    )
    assert model.buckets == 3
    assert collect_sorted(
        language_model.score(
            add_dirty_rows(documents(spark, texts)), model, part_bytes=1
        )
    ) == [
        (doc_id, len(grams(text, 3)), pytest.approx(sum(map(log_prob, grams(text, 3)))))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("training_texts", "scored_texts"), [(30, 40), (30, 1), (0, 14), (14, 0)]
)
def test_scores_are_independent_of_bloom_filter_partitioning(
    spark, rng, monkeypatch, training_texts, scored_texts
):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 3000)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 200) for _ in range(28))]
    # Using so few bits per entry causes many false positives, which must also be identical.
    model = language_model.train_bloom_model(
        documents(spark, texts[:training_texts]), min_counts=(1, 1), bits_per_entry=4
    )
    docs = documents(spark, texts[:scored_texts])
    expected = collect_sorted(language_model.score(docs, model))
    assert len(expected) == scored_texts
    assert collect_sorted(language_model.score(docs, model, part_bytes=1)) == expected


def test_probabilities_sum_to_one(spark, rng):
    letters = "abcdef"
    train_texts = [
        " ".join(rng.choices(letters, [32, 17, 9, 5, 2, 1], k=rng.choice([0, 0, 1, 2])))
        for _ in range(3000)
    ]
    model = language_model.train_bloom_model(
        documents(spark, train_texts), bits_per_entry=400
    )
    # Texts longer than these account for about 1% of the probability mass.
    texts = [
        " ".join(words)
        for length in range(6)
        for words in product([*letters, "unseen"], repeat=length)
    ]
    unigram, interpolated = (
        collect_sorted(language_model.score(documents(spark, texts), model, weight))
        for weight in (0, 0.4)
    )
    end_prob = 10 ** unigram[0][2]
    assert end_prob + sum(
        10**score / end_prob for _, n_tokens, score in unigram if n_tokens == 2
    ) == pytest.approx(1)
    assert sum(10**score for _, _, score in interpolated) == pytest.approx(1, abs=0.05)


def test_singleton_trigram_increases_score(spark):
    model = language_model.train_bloom_model(
        documents(spark, ["a b c z", "d b e z"]), bits_per_entry=4000
    )
    # The two texts have identical unigram and bigram frequencies.
    (_, _, seen_score), (_, _, unseen_score) = collect_sorted(
        language_model.score(documents(spark, ["a b c z", "a b e z"]), model)
    )
    assert seen_score > unseen_score


@pytest.mark.parametrize("training_texts", [0, 25])
def test_unigram_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(
    spark, rng, training_texts
):
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 200) for _ in range(20))]
    docs = add_dirty_rows(documents(spark, texts))
    train_df = documents(spark, texts[:training_texts])
    scores_df = language_model.unigram_scores(docs, train_df, broadcast_words=20)
    assert [row[1:] for row in collect_sorted(scores_df)] == reference_scores(
        texts, texts[:training_texts]
    )


def test_model_outperforms_baseline_on_held_out_documents(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    docs = (
        pq.read_table(dataset_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    )
    train_texts = [
        doc["text"] for doc in docs if crc32(str(doc["doc_id"]).encode()) % 5 != 1
    ]
    rows = (
        queries.language_model_scores(spark, str(dataset_dir))
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_scores([doc["text"] for doc in docs], train_texts)
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == expected
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
