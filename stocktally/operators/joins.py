"""Joins and aggregations that stay balanced under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from stocktally.sources.scratch import materialize

# Hot key detection in `bucketed_lookup`: max keys to broadcast, max key length, and sampling rate (1 in N rows).
HOT_KEYS = 2000
HOT_KEY_WIDTH = 256
SAMPLE_EVERY = 50
# Broadcast threshold in rows. Each row is only a few ids, so this is a few megabytes at most.
BROADCAST_IDS = 100_000


def skew_aware_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark broadcasts ``other`` if it is small enough and shuffles otherwise. AQE splits a skewed shuffle
    partition only if both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning. Neither holds for a plain join adjacent to a ``groupBy`` or another join on the same keys,
    which describes nearly every lookup here. Both sides therefore get a dummy join key that is always 0 but
    cannot be constant-folded. No other operator is partitioned by it, so the join gets dedicated shuffles.
    """
    dummy_key = (F.hash(keys[0]) % 1).alias("_route")
    return (
        rows.select("*", dummy_key)
        .join(other.select("*", dummy_key), [*keys, "_route"], how)
        .drop("_route")
    )


def bucketed_lookup(
    rows: DataFrame, lookup_table: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join to ``lookup_table`` without shuffling it. The table must be bucketed by its unique string ``key``.

    AQE cannot split hot keys in a bucketed join, so skew is handled here. Rows with a hot or null key are salted
    with ``row_id`` for the bucketed join. Hot keys then get their values from a broadcast join, so no lookup entry
    is shuffled. The choice of hot keys does not affect the result.
    """
    value_cols = lookup_table.drop(key).columns
    entries = lookup_table.select(key, struct(*value_cols).alias("_entry"))
    sample_df = rows.filter(
        (pmod(xxhash64(row_id), lit(SAMPLE_EVERY)) == 0)
        & (length(key) <= HOT_KEY_WIDTH)
    )
    hot_keys = (
        sample_df.groupBy(key)
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), key)
        .limit(HOT_KEYS)
    )
    hot_keys = materialize(
        hot_keys.select(key, monotonically_increasing_id().alias("_hot"))
    )
    hot_entries = materialize(
        entries.join(broadcast(hot_keys), key).select(
            "_hot", col("_entry").alias("_hot_entry")
        )
    )

    is_hot = col("_hot").isNotNull()
    probe_key = when(is_hot, col(row_id).cast("string")).otherwise(col(key))
    # Treat null as an additional hot key with no matching entry.
    hot_key_id = when(col(key).isNull(), -1).otherwise(col("_hot"))
    salted_df = (
        rows.join(broadcast(hot_keys), key, "left")
        .withColumn("_hot", hot_key_id)
        .withColumn("_probe", probe_key)
    )
    joined_df = salted_df.join(
        entries.withColumnRenamed(key, "_probe"), "_probe", "left"
    )
    joined_df = joined_df.join(broadcast(hot_entries), "_hot", "left")
    entry = when(is_hot, col("_hot_entry")).otherwise(col("_entry"))
    return joined_df.select(
        *rows.columns, *(entry[name].alias(name) for name in value_cols)
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow id table based on its row count. Spark would use the source file size."""
    return broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, true where ``other`` has a row with the same keys."""
    distinct_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return skew_aware_join(rows, distinct_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys have a match in ``other``."""
    return skew_aware_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys have no match in ``other``. Null keys never match."""
    return skew_aware_join(rows, other.select(*keys).distinct(), keys, "left_anti")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with the lowest ``order_by`` values, compared column by column, plus ``extra_aggs``.

    Unlike a window function, this allows partial aggregation before the shuffle.
    """
    aggregated_df = rows.groupBy(*keys).agg(
        F.min(struct(*order_by)).alias("_first"), *extra_aggs
    )
    return aggregated_df.select(
        *(
            "_first.*" if column == "_first" else column
            for column in aggregated_df.columns
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
