"""Helpers for loading document tables and normalizing them to the form the operators expect."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    transform,
)

from stocktally.sources.filesystem import escape_glob


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one full row per non-null ``doc_id``, keeping the one whose text sorts last.

    Checks the ids for duplicates first, to avoid shuffling the text when they are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    row = struct("*")
    ranked = docs.select(
        "doc_id", row.alias("row"), struct("text", to_json(row)).alias("rank")
    )
    return (
        ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` (cast to long and deduplicated) and ``text`` (nulls replaced with empty strings)."""
    return deduplicate_documents(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def estimate_num_buckets(texts: DataFrame, text_bytes_per_bucket: int) -> int:
    """Return a bucket count proportional to the total text size, so bucket size stays bounded as the corpus grows."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    return total_bytes // text_bytes_per_bucket + 1


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row.

    Referenced directly in a higher-order function's lambda, it would be re-evaluated for every array element.
    """
    return transform(array(value), func)[0]
