"""Data profiling of raw count rows before import."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    length,
    lit,
    ltrim,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stocktally.functions.numbers import integer_divide
from stocktally.functions.text import extract_digits
from stocktally.operators.joins import skew_aware_join, first_per_key, union_all
from stocktally.schemas import FIELDS, LOG_WIDTH
from stocktally.sources.scratch import materialize

SKETCHES_PER_MERGE = 64


def profile_fields(rows: DataFrame) -> DataFrame:
    """Count each field's null, blank, distinct and overlong values and find its mode, in a single scan."""
    value_counts = (
        rows.unpivot([], FIELDS, "field", "value").groupBy("field", "value").count()
    )
    all_fields = rows.sparkSession.range(1).select(explode(lit(FIELDS)).alias("field"))
    value = col("value")
    frequency = coalesce("count", lit(0))
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rank"), value))
    )
    return (
        union_all([value_counts, all_fields])
        .groupBy("field")
        .agg(
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_rows"),
            F.sum(when(value.rlike(r"\A[ \t]*+\z"), frequency).otherwise(0)).alias(
                "blank_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.sum(when(length(value) > LOG_WIDTH, frequency).otherwise(0)).alias(
                "long_rows"
            ),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_rows"),
        )
    )


def resent_files(rows: DataFrame) -> DataFrame:
    """Detect duplicate files by mapping each file to the earliest one with the same multiset of rows.

    Files are first grouped by the sum of their row hashes, which avoids shuffling the rows. Only candidate
    duplicates are then compared value by value. If that reveals a hash collision, the process is retried
    with a new seed.
    """
    for seed in count():
        files = materialize(_find_candidate_originals(rows, seed))
        if _all_copies_match(rows, files.filter("is_resent")):
            return files


def _find_candidate_originals(rows: DataFrame, seed: int) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each field.
    row_hash = xxhash64(lit(seed), *(isnull(field) for field in FIELDS), *FIELDS)
    files = rows.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("_content"),
        F.min("received_at").alias("received_at"),
    )
    fingerprint_key = ["row_count", "_content"]
    earliest_files = first_per_key(files, fingerprint_key, ["received_at", "file_name"])
    originals = earliest_files.select(
        *fingerprint_key, col("file_name").alias("original_file")
    )
    is_resent = (col("original_file") != col("file_name")).alias("is_resent")
    return skew_aware_join(files, originals, fingerprint_key).select(
        "file_name", "row_count", "original_file", is_resent
    )


def _all_copies_match(rows: DataFrame, copies: DataFrame) -> bool:
    """Check that each copy has the same row frequencies as its original. Assumes their row counts are equal."""
    files_to_compare = copies.select(
        explode(array("file_name", "original_file")).alias("file_name"), "original_file"
    )
    frequencies = (
        skew_aware_join(rows, files_to_compare.distinct(), ["file_name"], "inner")
        .groupBy("original_file", "file_name", *FIELDS)
        .count()
    )
    is_match = bool_or(col("file_name") == col("original_file")) & (
        F.min("count") == F.max("count")
    )
    return (
        frequencies.groupBy("original_file", *FIELDS)
        .agg(is_match.alias("agreed"))
        .filter(~col("agreed"))
        .isEmpty()
    )


def frequent_barcodes(rows: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all barcodes on at least ``share`` of the barcoded rows, and none below half of that.

    Each task builds a fixed-size frequent-items sketch, so the long tail of rare barcodes is never shuffled.
    The sketches are merged in small groups and the group estimates are summed. The error, as a fraction of the
    rows, is at most ``3.5 / max_items_tracked + 1 / top_k``, which is under a quarter of ``share``.
    """
    barcode = ltrim(extract_digits(col("barcode_text")), lit("0")).alias("barcode")
    barcodes = rows.select(barcode).filter(col("barcode") != "")
    top_k = round(12 / share)
    max_items_tracked = round(24 / share)
    groups = barcodes.withColumn(
        "_group", integer_divide(spark_partition_id(), SKETCHES_PER_MERGE)
    ).groupBy("_group")
    top_items = call_function(
        "approx_top_k", col("barcode"), lit(top_k), lit(max_items_tracked)
    )
    group_estimates = materialize(
        groups.agg(top_items.alias("top"), F.count("*").alias("rows"))
    )
    total_rows = group_estimates.agg(F.sum("rows")).first()[0] or 0
    return (
        group_estimates.select(inline("top").alias("barcode", "rows"))
        .groupBy("barcode")
        .agg(
            F.sum("rows").alias("estimated_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(col("estimated_rows") >= total_rows * 0.75 * share)
    )
