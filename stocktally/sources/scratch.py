"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stocktally.sources.filesystem import ManagedFolder, escape_glob

# Parquet codec for stored and bucketed tables. Count rows are mostly short strings, which Snappy compresses less well.
COMPRESSION = "zstd"

_scope_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='stocktally-')}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark), prefix)
    folder.remove_at_exit()
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return str(folder)


def materialize(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating lineage and giving the planner an accurate size."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. They must not be read afterwards."""
    tracked_folders: list[ManagedFolder] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
