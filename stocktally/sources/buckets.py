"""Bucketed, sorted Parquet folders that Spark can join on the bucket key without a shuffle."""

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stocktally.session import overridden
from stocktally.sources.catalog import to_sql_literal
from stocktally.sources.scratch import COMPRESSION, create_scratch_folder


class BucketedFolder(NamedTuple):
    """Metadata needed to read a folder as a bucketed table in any session, without a persistent metastore."""

    path: str
    columns: str
    key: str
    buckets: int

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, key: str, buckets: int
    ) -> "BucketedFolder":
        """Write ``rows`` to a new folder with one sorted file per bucket."""
        folder = cls(
            path,
            ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes),
            key,
            buckets,
        )
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(
            folder._table_name(), format="parquet", path=path, compression=COMPRESSION
        )
        return folder

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the folder as an external table, since Spark only gets bucketing metadata from the catalog."""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table_name()} ({self.columns}) USING parquet"
            f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
            f" LOCATION {to_sql_literal(self.path)}"
        )
        return spark.table(self._table_name())

    def _table_name(self) -> str:
        return _table_name(self.path)


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize ``rows`` as a bucketed scratch table without shuffling or leaving a catalog entry behind.

    Each task writes one file per bucket it has rows for, so rows with the same key should be in the same partition.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'buckets')}/rows"
    table_name = _table_name(path)
    # Only Spark reads these files, so they can use Parquet v2 delta encodings.
    writer = rows.write.option("parquet.writer.version", "v2").bucketBy(buckets, key)
    # Each task sorts its rows by bucket. Limiting its input to about one bucket's size avoids spilling.
    with overridden(spark, "spark.sql.files.minPartitionNum", buckets):
        writer.saveAsTable(
            table_name, format="parquet", path=path, compression=COMPRESSION
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _table_name(path: str) -> str:
    return f"bucketed_{sha256(path.encode()).hexdigest()[:32]}"
