"""Tables in the session catalog, which any SQL tool sharing the catalog can query by name.

Spark stores column lengths and defaults for Parquet tables, but not NOT NULL or CHECK constraints. These are
stored as table properties instead, so the table owner can change them:

    ALTER TABLE counts SET TBLPROPERTIES ('required.lot_id' = 'true', 'check.quantity' = 'quantity >= 0')
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktally import schemas
from stocktally.session import overridden
from stocktally.sources.definitions import (
    RUN_ID,
    ColumnDefinition,
    Definition,
    run_literal,
)
from stocktally.sources.scratch import COMPRESSION, create_scratch_folder

_OVERWRITE_MODE_OPTION = "partitionOverwriteMode"

# Once a task reaches this many concurrent file writers, Spark falls back to sorting the remaining rows.
MAX_OPEN_FILES = 4


class Catalog:
    """A single catalog namespace. See `SqlTables` for the guarantees of the write methods."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    @classmethod
    def trial(cls, spark: SparkSession) -> Catalog:
        """Create a namespace whose tables are stored in a scratch folder."""
        namespace = f"trial_{uuid4().hex}"
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION {to_sql_literal(create_scratch_folder(spark, 'catalog'))}"
        )
        return cls(spark, namespace)

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified table name for use in SQL."""
        return f"{self.namespace}.{_quote_identifier(name)}"

    def table(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def between(
        self, name: str, column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        return self.table(name).filter(col(column).between(lower_bound, upper_bound))

    def read(self, name: str) -> DataFrame:
        return schemas.conform_to_schema(self.table(name), name)

    def stored_columns(self, name: str) -> list[str]:
        return self.table(name).columns

    def ensure(self, name: str, definition: Definition) -> None:
        """Create the table if it does not exist, partitioned by ``run_id`` if it has that column."""
        columns = ", ".join(
            f"{_quote_identifier(column.name)} {column.kind}{column.clauses()}"
            for column in definition
        )
        statement = f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}) USING parquet"
        if any(column.name == RUN_ID for column in definition):
            statement += f" OPTIONS ({_OVERWRITE_MODE_OPTION} 'dynamic', compression '{COMPRESSION}') PARTITIONED BY ({RUN_ID})"
        else:
            statement += f" OPTIONS (compression '{COMPRESSION}')"
        constraints = {
            f"required.{column.name}": "true"
            for column in definition
            if column.required
        }
        constraints |= {
            f"check.{column.name}": column.check
            for column in definition
            if column.check
        }
        if constraints:
            properties = (
                f"{to_sql_literal(key)} = {to_sql_literal(value)}"
                for key, value in constraints.items()
            )
            statement += f" TBLPROPERTIES ({', '.join(properties)})"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        self.spark.sql(statement)

    def definition(self, name: str) -> Definition:
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(name)}"
        ).collect()
        constraints = {key.lower(): value for key, value in properties}
        return [
            ColumnDefinition(
                field.name.lower(),
                field.metadata.get(
                    "__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString()
                ),
                required=not field.nullable
                or constraints.get(f"required.{field.name.lower()}") == "true",
                default=field.metadata.get("CURRENT_DEFAULT"),
                check=constraints.get(f"check.{field.name.lower()}"),
            )
            for field in self.table(name).schema
        ]

    def append(self, name: str, df: DataFrame) -> None:
        self._insert(f"INTO {self.qualified(name)}", df)

    def refresh(self, name: str, df: DataFrame) -> None:
        if self._dynamic_partitions(name):
            # Dynamic partition overwrite would retain partitions that receive no new rows.
            self.spark.sql(f"TRUNCATE TABLE {self.qualified(name)}")
        self._insert(f"OVERWRITE {self.qualified(name)}", df)

    def replace_runs(self, name: str, df: DataFrame, run_ids: Sequence[str]) -> None:
        """Overwrite the partitions for ``run_ids`` in one pass, replacing them only if the write succeeds.

        Runs with no rows, and all runs of a table in static overwrite mode, need an explicit partition spec instead.
        """
        df, dynamic_run_ids = df.filter(col(RUN_ID).isin(list(run_ids))), set()
        if self._dynamic_partitions(name) == [RUN_ID]:
            dynamic_run_ids = {
                row[RUN_ID] for row in df.select(RUN_ID).distinct().collect()
            }
        if dynamic_run_ids:
            # Without concurrent file writers, each task sorts and spills all its rows, even for a single run.
            with overridden(
                self.spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
            ):
                self._insert(f"OVERWRITE {self.qualified(name)}", df)
        for run_id in sorted(set(run_ids) - dynamic_run_ids):
            run_df = df.filter(col(RUN_ID) == run_id).drop(RUN_ID)
            self._insert(
                f"OVERWRITE {self.qualified(name)} PARTITION ({RUN_ID} = {run_literal(run_id)})",
                run_df,
            )

    def _insert(self, destination: str, df: DataFrame) -> None:
        insert_clause = f"INSERT {destination} ({', '.join(map(_quote_identifier, df.columns))})".replace(
            "{", "{{"
        ).replace(
            "}", "}}"
        )
        self.spark.sql(insert_clause + " SELECT * FROM {rows}", rows=df)

    def _dynamic_partitions(self, name: str) -> list[str]:
        """Return the partition columns if the table uses dynamic partition overwrite, otherwise an empty list."""
        table_info = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        labels = [row["col_name"] for row in table_info]
        options = "".join(
            row["data_type"]
            for row in table_info
            if row["col_name"] == "Storage Properties"
        ).lower()
        _, is_set, mode = options.partition(f"{_OVERWRITE_MODE_OPTION.lower()}=")
        mode = (
            mode
            if is_set
            else self.spark.conf.get(
                f"spark.sql.sources.{_OVERWRITE_MODE_OPTION}"
            ).lower()
        )
        if "# col_name" not in labels or not mode.startswith("dynamic"):
            return []
        start = labels.index("# col_name") + 1
        return [label.lower() for label in labels[start : labels.index("", start)]]


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
