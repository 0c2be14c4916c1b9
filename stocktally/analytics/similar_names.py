"""Detect likely duplicate products by the Jaccard similarity of their name trigrams.

Identical names are deduplicated first. MinHash LSH assigns similar names to a common bucket, and exact similarity
is computed only for names that share one. Large buckets are split further by prefix filtering on the names'
rarest trigrams, which loses no similar pair (Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    trim,
    xxhash64,
)

from stocktally.functions.text import lower
from stocktally.operators.joins import skew_aware_join, semi_join
from stocktally.operators.stages import repartition_for_expected_rows
from stocktally.sources.scratch import materialize

SIMILARITY_THRESHOLD = Fraction(4, 5)

# The false negative rate is 0.3% for pairs exactly at the threshold. Identical trigram sets share every bucket.
NUM_BANDS = 32
HASHES_PER_BAND = 8

LARGE_BUCKET_THRESHOLD = 64
TILE_ROWS = 256


def similar_products(products: DataFrame) -> DataFrame:
    """Return product pairs (``product_id`` < ``other_product_id``) with a name ``similarity`` of at least 0.8."""
    normalized_name = trim(regexp_replace(lower(F.min("product_name")), " +", " "))
    product_names = (
        products.groupBy("product_id")
        .agg(normalized_name.alias("name"))
        .filter(length("name") >= 3)
    )
    trigrams = array_distinct(regexp_extract_all("name", lit("(?s)(?=(...))."), 1))
    names = materialize(
        product_names.groupBy("name")
        .agg(F.min("product_id").alias("name_id"), count("*").alias("size"))
        .withColumn("trigrams", trigrams)
    )
    self_pairs = names.filter(col("size") > 1).select(
        "name_id", col("name_id").alias("other_name_id")
    )
    name_pairs = materialize(
        _verify_candidates(
            _generate_candidate_pairs(names).unionByName(self_pairs), names.drop("name")
        )
    )

    product_name_ids = skew_aware_join(
        product_names, names.drop("trigrams"), ["name"], "inner"
    ).drop("name")
    pairs = materialize(_tiled_join(name_pairs, product_name_ids, "name_id", "size"))
    pairs = _tiled_join(
        pairs, _add_other_prefix(product_name_ids), "other_name_id", "other_size"
    )
    left_id = col("product_id")
    right_id = col("other_product_id")
    return pairs.filter(
        (col("name_id") != col("other_name_id")) | (left_id < right_id)
    ).select(
        least(left_id, right_id).alias("product_id"),
        greatest(left_id, right_id).alias("other_product_id"),
        "similarity",
    )


def _generate_candidate_pairs(names: DataFrame) -> DataFrame:
    """Return the distinct name pairs (``name_id`` < ``other_name_id``) that share a bucket."""
    members = _drop_singleton_buckets(_compute_lsh_buckets(names))
    is_large_bucket = col("size") > LARGE_BUCKET_THRESHOLD
    large_buckets = members.filter(is_large_bucket)
    if not large_buckets.isEmpty():
        sub_buckets = large_buckets.join(
            _select_prefix_trigrams(semi_join(names, large_buckets, ["name_id"])),
            "name_id",
        )
        sub_buckets = sub_buckets.select(
            "name_id", xxhash64("bucket", "trigram").alias("bucket")
        )
        members = members.filter(~is_large_bucket).unionByName(
            _drop_singleton_buckets(sub_buckets)
        )
    pairs = _tiled_join(
        members, members.withColumnRenamed("name_id", "other_name_id"), "bucket", "size"
    )
    return (
        pairs.filter(col("name_id") < col("other_name_id"))
        .select("name_id", "other_name_id")
        .distinct()
    )


def _compute_lsh_buckets(names: DataFrame) -> DataFrame:
    names = repartition_for_expected_rows(
        names, ["name_id"], _total(names, array_size("trigrams")) * NUM_BANDS
    )
    trigrams = names.select("name_id", explode("trigrams").alias("trigram"))
    banded = trigrams.withColumn("band", explode(sequence(lit(1), lit(NUM_BANDS))))
    hashed = banded.withColumn("hash", xxhash64("band", "trigram"))
    min_hashes = [
        F.min(xxhash64("hash", lit(hash_index)))
        for hash_index in range(HASHES_PER_BAND)
    ]
    return (
        hashed.groupBy("name_id", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with at least two names, and add the bucket ``size``."""
    members = materialize(members)
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return materialize(skew_aware_join(members, bucket_sizes, ["bucket"], "inner"))


def _select_prefix_trigrams(names: DataFrame) -> DataFrame:
    """Select enough of each name's rarest trigrams to guarantee that any two similar names share one."""
    trigrams = names.select("name_id", explode("trigrams").alias("trigram"))
    with_frequency = skew_aware_join(
        trigrams, trigrams.groupBy("trigram").count(), ["trigram"]
    )
    sorted_trigrams = with_frequency.groupBy("name_id").agg(
        sort_array(collect_list(struct("count", "trigram")))["trigram"].alias(
            "trigrams"
        )
    )
    max_distance = 1 - SIMILARITY_THRESHOLD
    prefix_length = (
        floor(
            array_size("trigrams") * max_distance.numerator / max_distance.denominator
        ).cast("int")
        + 1
    )
    return sorted_trigrams.select(
        "name_id", explode(F.slice("trigrams", 1, prefix_length)).alias("trigram")
    )


def _verify_candidates(candidates: DataFrame, names: DataFrame) -> DataFrame:
    pairs = skew_aware_join(candidates, names, ["name_id"], "inner")
    pairs = skew_aware_join(pairs, _add_other_prefix(names), ["other_name_id"], "inner")
    intersection_size = array_size(array_intersect("trigrams", "other_trigrams"))
    union_size = (
        array_size("trigrams") + array_size("other_trigrams") - intersection_size
    )
    matches = pairs.filter(
        intersection_size * SIMILARITY_THRESHOLD.denominator
        >= union_size * SIMILARITY_THRESHOLD.numerator
    )
    return matches.withColumn("similarity", intersection_size / union_size).drop(
        "trigrams", "other_trigrams"
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Join on ``key``, salting each key's ``size_col`` right-side rows into tiles of about ``TILE_ROWS``."""
    num_tiles = ceil(col(size_col) / TILE_ROWS)
    salted = right.withColumn("tile", pmod(xxhash64(*right.columns), num_tiles)).drop(
        size_col
    )
    replicated = left.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    join_key = [key, "tile"]
    num_pairs = _total(left, col(size_col))
    return (
        repartition_for_expected_rows(replicated, join_key, num_pairs)
        .join(repartition_for_expected_rows(salted, join_key, num_pairs), join_key)
        .drop("tile")
    )


def _total(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{column}" for column in df.columns))
