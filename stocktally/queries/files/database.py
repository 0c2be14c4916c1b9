"""Write the count table to a relational database over JDBC and read it back."""

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from stocktally.schemas import SITE_KEY, VARIANT_KEY, conform_to_schema
from stocktally.sources.database import Database
from stocktally.sources.scratch import create_scratch_folder
from stocktally.sources.tables import TableFolder

JDBC_URL_CONFIG_KEY = "spark.stocktally.trial.jdbcUrl"
JDBC_TABLE_CONFIG_KEY = "spark.stocktally.trial.jdbcTable"

EXTRACT_COLUMNS = [
    *SITE_KEY,
    "sheet_id",
    "line_no",
    *VARIANT_KEY,
    "lot_id",
    "processed_flag",
    "count_date",
    "quantity",
    "unit_cost",
    "count_description",
    "user_id",
]


def database_refresh_and_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a database table with the counts twice, to show that the refresh is idempotent, and read it back.

    The JDBC URL and table name come from the session config. If no URL is set, a local session falls back to
    Spark's bundled embedded Derby database, which is not accessible to other processes.
    """
    database = Database(
        spark,
        spark.conf.get(JDBC_URL_CONFIG_KEY, None)
        or create_embedded_database_url(spark),
    )
    table_name = spark.conf.get(JDBC_TABLE_CONFIG_KEY, "trial_stock_counts")
    counts_df = TableFolder(spark, folder).read("stock_counts")
    database.refresh(table_name, counts_df)
    database.refresh(table_name, counts_df)
    extracted_df = database.query(
        f"SELECT * FROM {table_name}", split_by=["sheet_id", "line_no"]
    )
    return conform_to_schema(extracted_df, "stock_counts").select(*EXTRACT_COLUMNS)


def create_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-process Derby database."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
        )
    database_dir = urlparse(create_scratch_folder(spark, "database")).path
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{database_dir}/derby.log"
    )
    return f"jdbc:derby:{database_dir}/stock;create=true"
