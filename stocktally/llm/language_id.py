"""Language identification using unigram models that share a fixed subword vocabulary.

Each language has its own probability for every piece. The probability of a text is summed over all its segmentations
(Kudo, ACL 2018), so no language is scored on a segmentation chosen for another. Texts are lowercased and each word is
prefixed with a space. Pieces never cross word boundaries, so the sum factorises into a product of per-word sums.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from stocktally.llm.arrays import iter_chunk_ranges, to_ragged_bytes, split_text_batches
from stocktally.llm.corpus import select_texts, deduplicate_documents
from stocktally.llm.lattice import Lattice, Vocabulary
from stocktally.llm.steps import broadcast_for_step, stored
from stocktally.sources.scratch import scratch_scope

UNDETERMINED = "und"
# Caps the broadcast model at about 100 MB for a vocabulary of 50,000 pieces.
MAX_LANGUAGES = 512
# Approximate lattice size limit, in word bytes times languages. A single long word may exceed it.
LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models. ``log_chances`` holds log probabilities: a row per piece, a column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray


def train_language_models(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sample_bytes: int | None = 32 * 2**20,
    passes: int = 4,
    smoothing: float = 0.1,
) -> LanguageModels:
    """Train on ``text`` and ``lang`` with ``passes`` iterations of expectation-maximisation from a uniform start.

    Documents with no language or no letters are ignored. A language with more than ``sample_bytes`` of text is
    downsampled to about that size, selecting whole documents by a hash of their ids; None disables sampling.
    ``smoothing`` is added to every piece's count, so that no text has zero probability in any language.
    """
    labelled = deduplicate_documents(
        docs.select("doc_id", "text", col("lang").cast("string"))
    )
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter())
    lang_stats = labelled.groupBy("lang").agg(
        count("*").alias("texts"), F.sum(octet_length("text")).alias("bytes")
    )
    lang_stats = lang_stats.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    doc_counts = np.array([row.texts for row in lang_stats])
    uniform = np.full(
        (len(vocabulary), len(lang_stats)), -np.log(len(vocabulary)), np.float32
    )
    models = LanguageModels(
        vocabulary,
        [row.lang for row in lang_stats],
        np.log(doc_counts / doc_counts.sum()),
        uniform,
    )
    if not lang_stats:
        return models

    lang_index = (array_position(lit(models.languages), col("lang")) - 1).cast("int")
    sample_rates = lit([(sample_bytes or row.bytes) / row.bytes for row in lang_stats])
    sampled = labelled.filter(
        pmod(xxhash64("doc_id"), lit(2**53)) / 2**53 < get(sample_rates, lang_index)
    )
    with scratch_scope():
        word_counts = _count_words_by_language(
            sampled.select(
                lang_index.alias("language"), make_valid_utf8("text").alias("text")
            )
        )
        for _ in range(passes):
            counts = _compute_expected_counts(word_counts, models) + smoothing
            models = replace(
                models,
                log_chances=np.log(counts / counts.sum(axis=0)).astype(np.float32),
            )
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each ``doc_id`` with its most likely language as ``lang_pred`` and the posterior as ``score``.

    The prediction uses the full text and no other column. Ties are broken by language name. A text that is null or
    has no letters gets 'und' with a score of 0, as does every text if no languages were trained.
    """
    texts = select_texts(docs)
    if not models.languages:
        return texts.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    texts = texts.select(
        "doc_id",
        when(_has_letter(), make_valid_utf8("text")).otherwise("").alias("text"),
    )
    with broadcast_for_step(docs.sparkSession, models) as shared:
        return stored(
            texts.mapInArrow(
                partial(_predict_batches, shared=shared),
                "doc_id long, lang_pred string, score double",
            )
        )


def log_likelihoods(texts: pa.Array, models: LanguageModels) -> np.ndarray:
    """Return the natural log probability of each text in each language. Each distinct word is scored only once."""
    text_indices, words = _words(texts)
    word_log_probs = [np.zeros((0, len(models.languages)))]
    for _, lattice in _iter_lattices(
        words.dictionary, models.vocabulary, LATTICE_CELLS // len(models.languages)
    ):
        word_log_probs.append(
            lattice.log_sums(models.log_chances.take(lattice.piece, axis=0))
        )
    word_ids = words.indices.to_numpy()
    return np.column_stack(
        [
            np.bincount(text_indices, log_probs[word_ids], len(texts))
            for log_probs in np.concatenate(word_log_probs).T
        ]
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on whitespace and return each word's text index along with the lowercased, dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
        words.filter(non_empty).dictionary_encode(),
    )


def _iter_lattices(
    words: pa.Array, vocabulary: Vocabulary, chunk_bytes: int
) -> Iterator[tuple[int, Lattice]]:
    """Yield the first word's index and the lattice for each chunk of about ``chunk_bytes`` bytes."""
    data, offsets = to_ragged_bytes(pc.binary_replace_slice(words, 0, 0, " "))
    for start, stop in iter_chunk_ranges(offsets, chunk_bytes):
        chunk_offsets = offsets[start : stop + 1]
        yield start, Lattice(
            vocabulary,
            data[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
        )


def _count_words_by_language(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each word (``text``) per ``language``. The EM iterations read only this table."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            text_indices, words = _words(batch["text"])
            pairs = (
                words.indices.to_numpy().astype(np.int64) * MAX_LANGUAGES
                + batch["language"].to_numpy()[text_indices]
            )
            pairs, counts = np.unique(pairs, return_counts=True)
            word_ids, languages = np.divmod(pairs, MAX_LANGUAGES)
            yield pa.record_batch(
                {
                    "language": languages,
                    "text": words.dictionary.take(word_ids),
                    "count": counts,
                }
            )

    partial_counts = texts.mapInArrow(
        count_words, "language long, text string, count long"
    )
    return stored(
        partial_counts.groupBy("language", "text").agg(F.sum("count").alias("count"))
    )


def _compute_expected_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    """E-step: count each piece per language, weighting every segmentation by its probability under ``models``."""

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch], shared: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.vocabulary
        log_probs = shared.value.log_chances
        totals = np.zeros(log_probs.size)
        for batch in batches:
            languages = batch["language"].to_numpy()
            counts = batch["count"].to_numpy()
            for start, lattice in _iter_lattices(
                batch["text"], vocabulary, LATTICE_CELLS
            ):
                cells = (
                    lattice.piece * log_probs.shape[1] + languages[start + lattice.word]
                )
                np.add.at(
                    totals,
                    cells,
                    counts[start + lattice.word]
                    * lattice.posteriors(log_probs.take(cells)),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals != 0]}
        )

    with broadcast_for_step(word_counts.sparkSession, models) as shared:
        partial_counts = word_counts.mapInArrow(
            partial(accumulate_counts, shared=shared), "cell long, count double"
        )
        totals = partial_counts.groupBy("cell").sum("count").toArrow()
    counts = np.zeros(models.log_chances.shape)
    counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    return counts


def _predict_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    models = shared.value
    labels = pa.array([*models.languages, UNDETERMINED])
    for batch in split_text_batches(batches):
        log_joint = log_likelihoods(batch["text"], models) + models.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_text = pc.binary_length(batch["text"]).to_numpy() > 0
        best = np.where(has_text, log_joint.argmax(axis=1), len(models.languages))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(best),
                "score": posterior * has_text,
            }
        )
