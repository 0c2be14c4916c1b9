"""Suggest a product from the description of a count row whose product key cannot be resolved.

Descriptions often omit accents, abbreviate words or are truncated, but preserve word order. The model therefore
maps phrases (word n-grams at any position) to products. A description is assigned the product of the phrase with
the highest confidence times coverage; a phrase shared by many products has low confidence. To handle
abbreviations, each n-gram is also indexed with its words truncated to stems, at a lower weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from stocktally.functions.text import cleaned, words
from stocktally.operators.joins import skew_aware_join, union_all
from stocktally.operators.stages import (
    add_codegen_barrier,
    repartition_for_expected_rows,
    estimate_num_partitions,
)
from stocktally.sources.scratch import materialize

STEM_LENGTH = 5
STEM_WEIGHT = 0.9
# All n-gram sizes up to this are generated. Above it, the size doubles at each step. The full text is always included.
DENSE_SPANS = 6
# Number of phrases in a five-word description, used to size partitions.
USUAL_PHRASES = 30

# A master data name outweighs a single count row, whose description may refer to a different product.
NAME_VOTE_WEIGHT = 2


def fit_phrase_model(
    examples_df: DataFrame, products_df: DataFrame, variants_df: DataFrame
) -> DataFrame:
    """Return the product with the most votes for each ``phrase``, with its smoothed vote share as ``confidence``.

    ``examples_df`` holds a cleaned ``description`` and its ``product_id`` in each row.
    """
    product_names_df = products_df.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    full_names_df = skew_aware_join(
        variants_df, product_names_df, ["product_id"], "inner"
    )
    name_sources = [
        (products_df, col("product_name")),
        (variants_df, col("short_name")),
        (full_names_df, concat("product_name", lit(" "), "variant_name")),
    ]
    names_df = union_all(
        df.select(cleaned(name).alias("description"), "product_id")
        for df, name in name_sources
    )
    votes_df = union_all(
        [
            names_df.dropna().distinct().withColumn("votes", lit(NAME_VOTE_WEIGHT)),
            examples_df.groupBy("description", "product_id").agg(
                count("*").alias("votes")
            ),
        ]
    )
    # A product's descriptions share most phrases, so co-locating them lets partial aggregation shrink the shuffle.
    # Range partitioning can still split a skewed product with very many descriptions.
    votes_df = materialize(votes_df)
    num_partitions = estimate_num_partitions(
        votes_df.sparkSession, votes_df.count() * USUAL_PHRASES
    )
    votes_df = votes_df.repartitionByRange(num_partitions, "product_id", "description")
    totals_df = (
        _extract_phrases(votes_df)
        .groupBy("phrase", "product_id")
        .agg(F.sum("votes").alias("votes"))
    )
    return totals_df.groupBy("phrase").agg(
        min_by("product_id", struct(-col("votes"), "product_id")).alias("product_id"),
        (F.max("votes") / (F.sum("votes") + 0.5)).alias("confidence"),
    )


def suggest_products(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``suggested_product_id`` and a ``score`` from 0 to 1; both are null if no phrase matches the model.

    The score is the phrase's confidence times the fraction of the description's words that it covers.
    """
    # Each description explodes into dozens of phrases, so carry a surrogate key instead of the full text.
    texts_df = materialize(
        df.select("description")
        .distinct()
        .withColumn("_text", monotonically_increasing_id())
    )
    phrases_df = _extract_phrases(
        repartition_for_expected_rows(
            texts_df, ["_text"], texts_df.count() * USUAL_PHRASES
        )
    ).drop("description")
    # Hint a sort-merge join: Spark estimates both sides at their pre-explode size and would broadcast them.
    matched_df = skew_aware_join(
        phrases_df, model_df.hint("merge"), ["phrase"], "inner"
    )
    best_match = F.max(
        struct((col("confidence") * col("coverage")).alias("score"), "product_id")
    )
    suggestions_df = matched_df.groupBy("_text").agg(
        best_match["product_id"].alias("suggested_product_id"),
        best_match["score"].alias("score"),
    )
    return skew_aware_join(
        df,
        materialize(texts_df.join(suggestions_df, "_text").drop("_text")),
        ["description"],
    )


def _extract_phrases(df: DataFrame) -> DataFrame:
    """Explode each description into one row per hashed n-gram, with the weighted fraction of words it covers."""
    description = col("description")
    start = col("_start")
    span = col("_span")
    tokenizations = [
        struct(
            words(description, stem_length).alias("_words"),
            lit(weight).alias("_weight"),
        )
        for stem_length, weight in [(None, 1.0), (STEM_LENGTH, STEM_WEIGHT)]
    ]
    tokenized_df = add_codegen_barrier(
        df.select("*", inline(array(*tokenizations))), "spelled"
    )
    num_words = array_size("_words")
    ngram_sizes = lit(
        [*range(1, DENSE_SPANS), *(DENSE_SPANS << shift for shift in range(28))]
    )
    spans = array_append(F.filter(ngram_sizes, lambda n: n < num_words), num_words)
    spans_df = tokenized_df.filter(num_words > 0).withColumn("_span", explode(spans))
    return spans_df.withColumn(
        "_start", explode(sequence(lit(1), num_words - span + 1))
    ).select(
        *df.columns,
        xxhash64("_weight", F.slice("_words", start, span)).alias("phrase"),
        (col("_weight") * span / num_words).alias("coverage"),
    )
