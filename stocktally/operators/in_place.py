"""Add lookup columns to wide rows without shuffling them."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    sort_array,
    struct,
    when,
)

from stocktally.operators.stages import TARGET_ROWS_PER_TASK, add_codegen_barrier
from stocktally.session import overridden
from stocktally.sources.buckets import materialize_bucketed

# A slice is at most 32,768 consecutive rows within one partition.
SLICE_BITS = 15
# Bucketing column that holds a row's slice id.
HOME_BUCKET_COLUMN = "_home"


def with_lookup_columns(
    rows: DataFrame,
    lookup_fn: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    keep_home: bool = False,
) -> DataFrame:
    """Return ``rows`` with the new ``columns`` added by ``lookup_fn``, which must return each row exactly once.

    A regular join shuffles and sorts every column and separates adjacent rows, which hurts compression. Instead, the
    rows are materialized once in a scratch table bucketed by slice, and only the columns that ``lookup_fn`` reads go
    through its joins. The results are joined back as one array per slice, which each row indexes by its position.
    The bucket count scales with the row count, so a task holds the results of only a few slices.

    With ``keep_home``, the results are materialized too, so the output can be reread without repeating the lookup.
    The output then includes `HOME_BUCKET_COLUMN`, for further joins inside `allow_partial_key_colocation`.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(rows.count() // TARGET_ROWS_PER_TASK, parallelism)
    position = col("_position")
    slice_id = shiftright("_position", SLICE_BITS)
    indexed_df = rows.withColumn("_position", monotonically_increasing_id()).withColumn(
        HOME_BUCKET_COLUMN, slice_id
    )
    bucketed_df = materialize_bucketed(indexed_df, HOME_BUCKET_COLUMN, num_buckets)

    lookup_df = (
        lookup_fn(bucketed_df.drop(HOME_BUCKET_COLUMN))
        .select(position, *columns)
        .repartition(num_buckets, slice_id)
    )
    sorted_results = sort_array(collect_list(struct(position, *columns)))
    results_df = (
        lookup_df.withColumn(HOME_BUCKET_COLUMN, slice_id)
        .groupBy(HOME_BUCKET_COLUMN)
        .agg(sorted_results.alias("_answers"))
    )
    output_cols = rows.columns
    if keep_home:
        results_df = materialize_bucketed(results_df, HOME_BUCKET_COLUMN, num_buckets)
        output_cols = [*output_cols, HOME_BUCKET_COLUMN]

    result = get("_answers", position.bitwiseAND((1 << SLICE_BITS) - 1).cast("int"))
    checked_result = when(result["_position"] == position, result).otherwise(
        raise_error("a lookup lost or repeated a row")
    )
    joined_df = bucketed_df.join(
        results_df.hint("shuffle_hash"), HOME_BUCKET_COLUMN, "left"
    )
    # When codegen fuses the projection with only the join, it reads each array in place instead of copying it.
    return add_codegen_barrier(
        joined_df.select(
            *output_cols, *(checked_result[name].alias(name) for name in columns)
        ),
        "looked_up",
    )


def allow_partial_key_colocation(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins on `HOME_BUCKET_COLUMN` plus other keys reuse the existing buckets, for actions run in this context.

    By default Spark shuffles on all join keys to guard against skew. That is unnecessary as slice size is bounded.
    """
    return overridden(spark, "spark.sql.requireAllClusterKeysForCoPartition", False)
