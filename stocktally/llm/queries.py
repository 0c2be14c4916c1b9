"""Queries that run each operator with its default settings, given a session and a directory of Parquet tables.

Where an operator outputs text or token IDs, the query returns their hashes so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    col,
    crc32,
    expr,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from stocktally.llm import bpe, language_model
from stocktally.llm.corpus import (
    read_table,
    text_or_empty,
    select_texts,
    deduplicate_documents,
)
from stocktally.llm.decontamination import flag_contaminated
from stocktally.llm.jaccard_join import near_duplicate_groups
from stocktally.llm.language_id import identify_languages, train_language_models
from stocktally.llm.lattice import Vocabulary
from stocktally.llm.paragraph_dedup import remove_repeated_paragraphs
from stocktally.llm.quality import BASE_THRESHOLDS, evaluate_quality
from stocktally.llm.sharding import assign_shards, link_exact_duplicates
from stocktally.llm.spans import remove_spans, merge_spans
from stocktally.llm.suffix_dedup import find_repeated_spans
from stocktally.llm.token_files import read_token_files, write_token_files
from stocktally.llm.url_filter import UrlRule, classify_urls, build_block_list
from stocktally.llm.whitening import fit_whitening, whiten
from stocktally.llm.word_cache import tokenizer_path
from stocktally.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2
NUM_SHARDS = 16
REMOVED_BYTES, REPORTED_BYTES = 400, 200
# Scale and zero point for quantizing embeddings to unsigned fixed-point numbers.
GRID_STEPS, GRID_ZERO = 64, 1_000_000

URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]
# A host containing any of these keywords is treated as a link farm.
LINK_FARM_KEYWORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents transitively, at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to bit-packed token files, then read them back and summarize each document."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    token_ids = read_token_files(spark, output_dir, as_bytes=True)
    return token_ids.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def paragraph_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate paragraphs, keeping first occurrences, and return each document's text and removal counts."""
    deduplicated = remove_repeated_paragraphs(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        (col("n_removed") > 0).alias("has_repeats"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        col("kept_text").alias("text"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating exact duplicates where capacity allows."""
    texts = select_texts(read_table(spark, sf_dir, "documents"))
    checksums = texts.select(
        "doc_id", crc32(col("text").cast("binary")).alias("text_crc32")
    )
    assignments = assign_shards(texts, link_exact_duplicates(texts), NUM_SHARDS).join(
        checksums, "doc_id"
    )
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 80% of the documents, then score all documents with the model and its unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(5)
    model = language_model.train_bloom_model(docs.filter(~held_out))
    scores = language_model.score(docs, model).select("doc_id", "score")
    joined = language_model.unigram_scores(docs, docs.filter(~held_out)).join(
        scores, "doc_id"
    )
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return joined.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, the thresholds it fails, and whether it passes the filter."""
    evaluated = evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "quality.*"
    )
    base_failed = arrays_overlap(
        "failed", lit([threshold.name for threshold in BASE_THRESHOLDS])
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept", "failed"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    docs = read_table(spark, sf_dir, "documents")
    encoded = bpe.encode(
        docs, tokenizer_path(BYTE_TOKENIZER), as_bytes=True, with_decoded=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a blocklist of what the crawl's link farms promote."""
    pages = read_table(spark, sf_dir, "pages")
    return classify_urls(pages, build_block_list(pages, LINK_FARM_KEYWORDS), URL_RULES)


def exact_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and summarize what remains of each document.

    Fifty words rarely reach 400 bytes, so ``n_repeated`` also counts the bytes that a 200-byte threshold would
    remove, and ``has_repeats`` indicates whether there are any.
    """
    docs = deduplicate_documents(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    spans = find_repeated_spans(docs, [REMOVED_BYTES, REPORTED_BYTES])
    removed, reported = (
        spans.filter(col("min_bytes") == length)
        for length in (REMOVED_BYTES, REPORTED_BYTES)
    )
    reported = (
        merge_spans(reported, ["doc_id"])
        .groupBy("doc_id")
        .agg(expr("sum(end - start) as n_repeated"))
    )
    removal_stats = remove_spans(docs, removed).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    joined = removal_stats.join(reported, "doc_id", "left").fillna(0, "n_repeated")
    return joined.withColumn("has_repeats", col("n_repeated") > 0)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize and whiten the embeddings, returning one row per vector for each of the top 32 components.

    ``deviation`` is the vector's squared distance from the mean, multiplied by ``n`` squared. It is an integer, so
    runs can be compared exactly; it is null on 64-bit overflow.
    """

    def quantize(value: Column) -> Column:
        return when(
            F.abs(value) < float("inf"),
            floor(GRID_STEPS * value.cast("double")) + GRID_ZERO,
        )

    def add_square(acc: Column, x: Column) -> Column:
        return try_add(acc, try_multiply(x, x))

    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    model = fit_whitening(vectors, components=32)
    count = lit(model.count).cast("long")
    sums = [
        model.count * int(origin) + round(model.count * offset)
        for origin, offset in zip(model.origin, model.offset)
    ]
    scaled_diffs = zip_with(
        "embedding",
        lit(sums).cast("array<long>"),
        lambda value, total: count * value - total,
    )
    deviation = aggregate(scaled_diffs, lit(0).cast("long"), add_square)
    variance_ratios = lit(
        [float(variance / model.total_variance) for variance in model.variances]
    ).cast("array<double>")
    whitened = whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        get(variance_ratios, "place").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train language models on two thirds of the documents, then predict the language of every document."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(3)
    models = train_language_models(
        docs.filter(~held_out),
        Vocabulary.from_rank_file(tokenizer_path(LANGUAGE_VOCABULARY_FILE)),
    )
    return identify_languages(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document hashes to the one fold out of ``num_folds`` that is excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 1
