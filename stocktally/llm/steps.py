"""Checkpointed pipeline steps that survive executor loss and leave only their result on disk."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from stocktally.sources.filesystem import escape_glob
from stocktally.sources.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless already configured, so the JVM and Python do not each hold 64 MB of text."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "7800k")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared checkpoint directory and clean up its shuffle files."""
    return _store(df, create_scratch_folder(df.sparkSession, "table"))


def stored_step(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate tables."""

    @wraps(function)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = create_scratch_folder(df.sparkSession, "table")
        with scratch_scope():
            return _store(function(df, *args, **kwargs), output_dir)

    return wrapper


@contextmanager
def broadcast_for_step(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy it on exit. Results that use it must be materialized or collected by then."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def _store(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{output_dir}/rows"
    limit_arrow_batch_size(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
