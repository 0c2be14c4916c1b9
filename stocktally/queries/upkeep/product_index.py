"""Queries that refresh and use the persisted product key index."""

from pyspark.sql import DataFrame, SparkSession

from stocktally.plans import follow_up, gated, stored_index
from stocktally.queries import TRIAL_RUN
from stocktally.queries.imports.follow_up import product_export
from stocktally.queries.imports.gated import read_raw_counts
from stocktally.sources.store import Store


def refresh_product_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index, backfill master data and refresh the index. Return each entry with its refresh action."""
    store = Store.trial(spark, folder, [*stored_index.KEY_SOURCE_TABLES, "products"])
    stored_index.refresh(store)
    follow_up.complete_master_data(store, product_export(spark, folder), TRIAL_RUN)
    return stored_index.refresh(store).filter("action != 'removed'").drop("before")


def import_from_stored_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gated import with products and costs from the persisted index. The output matches a regular import."""
    store = Store.trial(spark, folder, gated.MASTER_TABLES)
    stored_index.refresh(store)
    return gated.run_import(store, read_raw_counts(spark, folder), TRIAL_RUN).outcomes
