"""Read the declared tables from a folder of Parquet tables or from the session's catalog."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import StructType

from stocktally import schemas
from stocktally.sources.filesystem import SharedPath, escape_glob


class TableSource(Protocol):
    """Interface for reading tables by name, implemented by `TableFolder`, `Catalog`, `Store` and `Database`."""

    def read(self, name: str) -> DataFrame: ...

    def stored_columns(self, name: str) -> list[str]:
        """Return the column names of the stored data, regardless of the declared schema."""


class UnreadableTableError(Exception):
    """A required table is missing, is corrupt or lacks a declared column."""


def require_tables(source: TableSource, names: Iterable[str]) -> None:
    """Check that each table is readable and has its declared columns, so a job fails before writing anything."""
    for name in names:
        try:
            actual_columns = {column.lower() for column in source.stored_columns(name)}
        except (PySparkException, Py4JJavaError) as error:
            raise UnreadableTableError(f"table {name} cannot be read") from error
        if missing := [
            column
            for column in schemas.TABLE_SCHEMAS[name]
            if column not in actual_columns
        ]:
            raise UnreadableTableError(f"table {name} lacks {', '.join(missing)}")


class TableFolder:
    """A folder in which each table is a file, or a folder of files, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return SharedPath(self.spark, self.path(name)).exists()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.get_ddl(name)).parquet(
            escape_glob(self.path(name))
        )

    def stored_columns(self, name: str) -> list[str]:
        return self.spark.read.parquet(escape_glob(self.path(name))).columns


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def create_inline_df(
    spark: SparkSession, table: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, using the declared schema of ``table``."""
    structs = [
        struct(
            *(
                lit(row.get(name)).cast(dtype).alias(name)
                for name, dtype in schemas.TABLE_SCHEMAS[table].items()
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from rows of strings and numbers, such as a file listing, sent to the JVM in one call."""
    rows_json = json.dumps([dict(zip(column_types, row)) for row in rows])
    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in column_types.items())
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{fields_ddl}>>"))
    )
