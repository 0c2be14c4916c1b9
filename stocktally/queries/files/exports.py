"""Load the legacy system's exports from the lines archived in the ``file_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktally.plans import crosswalks
from stocktally.queries import TRIAL_RUN
from stocktally.schemas import TABLE_SCHEMAS
from stocktally.sources import legacy_exports
from stocktally.sources.store import Store
from stocktally.sources.tables import TableFolder


def load_product_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Load converted legacy products into the product crosswalk. Returns one row per exported line."""
    store = Store.trial(spark, folder, ["product_crosswalk"])
    return _load_export(
        store,
        _read_archived_lines(spark, folder, "legacy_products"),
        legacy_exports.PRODUCTS,
    )


def load_party_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Load legacy customers and suppliers into the party crosswalk. Returns one row per exported line."""
    return _load_export(
        Store.trial(spark, folder),
        _read_archived_lines(spark, folder, "legacy_parties"),
        legacy_exports.PARTIES,
    )


def upsert_product_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export into the product crosswalk and return the crosswalk, with one current target per code pair."""
    store = Store.trial(spark, folder, ["product_crosswalk"])
    return crosswalks.upsert_products(
        store, _read_archived_lines(spark, folder, "legacy_products"), TRIAL_RUN
    )


def _read_archived_lines(
    spark: SparkSession, folder: str, delivery_folder: str
) -> DataFrame:
    return (
        TableFolder(spark, folder)
        .read("file_lines")
        .filter(col("folder") == delivery_folder)
        .drop("folder")
    )


def _load_export(
    store: Store, lines_df: DataFrame, export: legacy_exports.Export
) -> DataFrame:
    loaded_df = crosswalks.load_export(store, lines_df, export, TRIAL_RUN)
    return loaded_df.select("line_id", "outcome", *TABLE_SCHEMAS[export.crosswalk])
