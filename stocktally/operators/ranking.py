"""Exact ranks and running totals over a whole table, or over groups too large for one task.

A window function sends each group to a single task. Here the rows are range-partitioned instead, each partition
is processed independently, and only the partition subtotals are combined. Spark samples the data to choose the
range boundaries, so the partitioned rows are materialized once and every later step sees the same partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from stocktally.sources.scratch import materialize


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add gap-free row numbers starting at 1 as ``output_col``. Return the result and its row count.

    Rows that tie on ``order_by`` land in the same partition, so it should be unique or nearly so.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_position
        total_rows += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_slice")
    ]
    return (
        partitioned_df.withColumn(output_col, col("_place") + offset).drop(
            "_slice", "_place"
        ),
        total_rows,
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    amounts: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative sums ordered by ``order_by``, which must be unique per group. Group keys must not be null.

    For each entry of ``amounts`` this adds the column ``<name>``, the sum up to and including the row, and
    ``<name>_total``, the sum over the row's group. Summing a constant 1 gives the row's rank.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_table": lit(0)}
        )
    )
    subtotal_keys = [*group, "_slice"]
    subtotals = partitioned_df.groupBy(*subtotal_keys).agg(
        F.min("_table").alias("_table"),
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
    )
    # A group has at most one subtotal per range partition, so these windows stay small however large the group is.
    # Without group keys, the constant column puts the whole table in a single group.
    group_window = Window.partitionBy("_table", *group)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *subtotal_keys,
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    local_window = (
        Window.partitionBy(*subtotal_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {}
    for name, amount in amounts.items():
        sum_type = _precision_safe_type(dict(subtotals.dtypes)[name])
        running_totals[name] = coalesce(col(name), lit(0)).cast(sum_type) + F.sum(
            amount
        ).over(local_window).cast(sum_type)
    return (
        partitioned_df.join(offsets, subtotal_keys, "left")
        .withColumns(running_totals)
        .drop("_slice", "_table")
    )


def _precision_safe_type(sum_type: str) -> str:
    """Cap decimal precision at 37, because Spark loses one digit of scale when adding two precision-38 decimals."""
    return sum_type.replace("decimal(38,", "decimal(37,")
