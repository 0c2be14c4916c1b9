"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages but the
last preserve the input columns. Every stage drops rows with a null ``doc_id``, deduplicates on ``doc_id`` by
keeping the row with the greatest text, and treats null text as empty.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, sha2, struct, when

from stocktally.llm import bpe
from stocktally.llm.corpus import read_table, deduplicate_documents
from stocktally.llm.decontamination import find_leaks
from stocktally.llm.jaccard_join import near_duplicate_groups
from stocktally.llm.quality import filter_by_quality
from stocktally.llm.queries import BYTE_TOKENIZER
from stocktally.llm.sparse_join import bloom_filter_join
from stocktally.llm.steps import stored, limit_arrow_batch_size
from stocktally.llm.suffix_dedup import remove_repeated_words
from stocktally.llm.word_cache import tokenizer_path
from stocktally.session import build_session

MIN_PASSAGE_WORDS = 51


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that meet all quality thresholds. Documents with null or empty text are dropped."""
    return filter_by_quality(deduplicate_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    docs = deduplicate_documents(docs)
    return _exclude_documents(
        docs, near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of more than 50 words, and drop documents left with no words as a result.

    If an ``n_chars`` column exists, it is recomputed for the modified documents.
    """
    deduplicated = remove_repeated_words(
        docs.select("doc_id", "text", struct("*").alias("row")), MIN_PASSAGE_WORDS
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_removed") == 0
    remaining = deduplicated.filter(
        is_unchanged | col("kept_text").rlike(r"[^\s\p{Punct}]")
    )
    return remaining.select(
        inline(array(when(is_unchanged, col("row")).otherwise(updated_row)))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the ``benchmark`` table."""
    docs = deduplicate_documents(docs)
    return _exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens``, ``ids`` and ``decoded_sha256`` (hash of the decoded text)."""
    limit_arrow_batch_size(spark)
    encoded = bpe.encode(
        deduplicate_documents(docs), tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    )
    return encoded.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    packed_docs = docs.select("doc_id", struct("*").alias("row"))
    return bloom_filter_join(
        packed_docs, excluded_docs.select("doc_id"), "doc_id", "left_anti"
    ).select("row.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
