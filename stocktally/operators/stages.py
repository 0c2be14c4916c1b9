"""Codegen barriers and partition sizing for stages that Spark would misestimate, and observed metrics."""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

TARGET_ROWS_PER_TASK = 200_000

_stage_counter = count(1)


def add_codegen_barrier(df: DataFrame, name: str) -> DataFrame:
    """Break whole-stage codegen at this point in the plan, without shuffling or materializing.

    Spark fuses consecutive projections and broadcast joins into one Java method. The JVM does not JIT-compile
    methods above 8,000 bytes and interprets them instead, which is several times slower. Predicate pushdown also
    duplicates the expressions that a later filter depends on. An observation ends the fused method and blocks
    that pushdown, while still allowing column pruning. Its row count is reported to listeners under ``name``.
    """
    return df.observe(f"{name}_{next(_stage_counter)}", F.count(lit(1)).alias("rows"))


def observe_metrics(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an observation that collects ``aggregates`` when it is written, without an extra scan.

    Write the result without further transformations: Spark counts a retried task once only in a job's final stage.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        ),
        observation,
    )


def repartition_for_expected_rows(
    df: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Repartition ahead of a fan-out to ``expected_rows``; Spark would size partitions by the current data."""
    return df.repartition(
        estimate_num_partitions(df.sparkSession, expected_rows), *keys
    )


def estimate_num_partitions(spark: SparkSession, expected_rows: int) -> int:
    """Return the partition count for ``expected_rows``, capped at the session's shuffle partitions."""
    num_partitions = max(
        expected_rows // TARGET_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
