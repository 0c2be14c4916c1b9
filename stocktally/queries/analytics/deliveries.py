"""Analyses of the delivered raw count rows."""

from pyspark.sql import DataFrame, SparkSession

from stocktally.analytics import deliveries
from stocktally.sources.tables import TableFolder


def profile_count_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing, distinct, overlong and most frequent values, returning one row per raw field."""
    return deliveries.profile_fields(TableFolder(spark, folder).read("raw_counts"))


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each count file with the earlier file that it duplicates under a different name, if any."""
    return deliveries.resent_files(TableFolder(spark, folder).read("raw_counts"))


def approx_frequent_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find barcodes on at least 0.2% of the rows that have one, which suggests catch-all codes or stuck scanners."""
    return deliveries.frequent_barcodes(TableFolder(spark, folder).read("raw_counts"))
