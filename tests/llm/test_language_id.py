from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocktally.llm import language_id, queries
from stocktally.llm.language_id import (
    LanguageModels,
    identify_languages,
    log_likelihoods,
    train_language_models,
)
from stocktally.llm.lattice import Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, split, add_dirty_rows
from tests.support import collect_sorted

# The subword vocabulary and both languages are synthetic.
VOCABULARY = Vocabulary(
    [b" a", b"ab", b"ba", b" ab", b"abab", b"bb", "é".encode(), b"a a", b""]
)


def cuts(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in cuts(word[len(piece) :]))


def segmentations_by_word(text: str) -> list[list[list[int]]]:
    return [list(cuts(f" {word}".encode())) for word in split(text.lower())]


def make_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )


def test_likelihoods_sum_over_all_segmentations(monkeypatch):
    monkeypatch.setattr(language_id, "LATTICE_CELLS", 40)
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 3).T
    models = LanguageModels(VOCABULARY, ["x", "y", "z"], np.zeros(3), np.log(probs))
    texts = ["", "ababab", " Abba\n\nÉbab  a a ", "bbbbbbb ababab", "\0😀"]
    expected = [
        sum(
            (
                np.log(
                    sum(probs[piece_ids].prod(axis=0) for piece_ids in segmentations)
                )
                for segmentations in segmentations_by_word(text)
            ),
            np.zeros(3),
        )
        for text in texts
    ]
    assert log_likelihoods(pa.array(texts), models) == pytest.approx(np.array(expected))
    long_word_scores = log_likelihoods(pa.array(["z" * 70_000]), models)[0]
    assert long_word_scores == pytest.approx(
        np.log(probs[ord(" ")]) + 70_000 * np.log(probs[ord("z")])
    )


def test_training_matches_brute_force_expectation_maximization(spark):
    rows = [
        ("abab ab Abab", "x"),
        ("a ababa", "x"),
        ("a ababa", "x"),
        ("bb bébb abab", "y"),
    ]
    probs = np.full((len(VOCABULARY), 2), 1 / len(VOCABULARY))
    for _ in range(2):
        counts = np.full(probs.shape, 0.1)
        for text, lang in rows:
            for segmentations in segmentations_by_word(text):
                weights = np.array(
                    [
                        probs[piece_ids, "xy".index(lang)].prod()
                        for piece_ids in segmentations
                    ]
                )
                for piece_ids, posterior in zip(segmentations, weights / weights.sum()):
                    np.add.at(counts[:, "xy".index(lang)], piece_ids, posterior)
        probs = counts / counts.sum(axis=0)
    invalid_rows = [("bbbb", None), (None, "z"), ("12 34", "z"), ("", "x")]
    models = train_language_models(
        add_dirty_rows(make_labelled_df(spark, rows + invalid_rows)),
        VOCABULARY,
        passes=2,
    )
    assert (models.languages, np.exp(models.log_priors)) == (
        ["x", "y"],
        pytest.approx([0.75, 0.25]),
    )
    assert np.exp(models.log_chances) == pytest.approx(probs, rel=1e-4)


def test_small_sample_retains_rare_language_and_prediction_uses_full_text(spark):
    rows = [("abab aba", "x")] * 300 + [("bbé ébb", "y")] * 20
    models = train_language_models(
        make_labelled_df(spark, rows), VOCABULARY, sample_bytes=200, passes=1
    )
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "abab " * 3000 + "bbé " * 9000, "ABAB"]
    predictions = collect_sorted(
        identify_languages(add_dirty_rows(documents(spark, texts)), models)
    )
    assert [row[1] == "und" for row in predictions] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1
        for _, lang, score in predictions
    )
    assert [lang for _, lang, _ in predictions[-2:]] == ["y", "x"]


def test_ties_resolve_to_first_language(spark):
    models = train_language_models(
        make_labelled_df(spark, [("ab", "y"), ("ab", "x")]), VOCABULARY, passes=1
    )
    assert collect_sorted(identify_languages(documents(spark, ["ba"]), models)) == [
        (0, "x", 0.5)
    ]
    assert identify_languages(documents(spark, []), models).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    models = train_language_models(make_labelled_df(spark, []), VOCABULARY)
    assert collect_sorted(
        identify_languages(documents(spark, ["ab", None]), models)
    ) == [(0, "und", 0), (1, "und", 0)]


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    labels = dict(
        collect_sorted(
            pq.read_table(dataset_dir / "documents.parquet"), "doc_id", "lang"
        )
    )
    rows = queries.document_languages(spark, str(dataset_dir)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: crc32(str(n).encode()) % 3 == 1 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
