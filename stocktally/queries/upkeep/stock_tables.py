"""Jobs that modify the stock tables. Each job runs against copies of the tables."""

from pyspark.sql import DataFrame, SparkSession

from stocktally.operators import numbering
from stocktally.plans import backfills, closing, crosswalks, environment, lots, merges
from stocktally.queries import TRIAL_RUN
from stocktally.schemas import SITE_DAY_KEY, VARIANT_KEY
from stocktally.sources.store import Store
from stocktally.sources.tables import TableFolder

_BALANCE_TABLES = ["product_variants", "stock_locations", "companies", "stock_balances"]


def prepare_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing crosswalks and counters and truncate the count table. Return one row per table and counter."""
    return environment.prepare(
        Store.trial(spark, folder, ["stock_counts", "product_crosswalk"])
    )


def seed_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the generic products, base sites, default variants and policies. Return one row per inserted record."""
    return backfills.seed(Store.trial(spark, folder, backfills.SEED_TABLES))


def backfill_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill balances so that every variant has one at every valid site. Return the inserted rows."""
    return backfills.backfill_balances(
        Store.trial(spark, folder, _BALANCE_TABLES), TRIAL_RUN.time.date()
    )


def backfill_balances_in_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing balances in batches of 50,000 rows. Return one row per batch."""
    return backfills.backfill_balances_in_batches(
        Store.trial(spark, folder, _BALANCE_TABLES), TRIAL_RUN.time.date()
    )


def backfill_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a default variant for each product without variants. Return the inserted rows."""
    return backfills.backfill_variants(
        Store.trial(spark, folder, ["products", "product_variants"])
    )


def backfill_price_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill price policies so that every variant has one at every company. Return the inserted rows."""
    return backfills.backfill_policies(
        Store.trial(spark, folder, ["product_variants", "companies", "price_policies"])
    )


def has_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each variant has at least one registered lot."""
    tables = TableFolder(spark, folder)
    return lots.has_lot(tables.read("product_variants"), tables.read("product_lots"))


def ensure_default_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing default lots for lot-controlled variants. Return the inserted rows."""
    return lots.ensure_default_lots(
        Store.trial(spark, folder, ["product_variants", "product_lots"])
    )


def repair_count_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the lots in the count table. Return one row per repaired count."""
    return lots.repair_counts(
        Store.trial(spark, folder, ["stock_counts", "product_variants", "product_lots"])
    )


def allocate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate new and provisional IDs for unmapped legacy codes."""
    store = Store.trial(spark, folder, ["product_crosswalk", "product_variants"])
    return crosswalks.allocate_ids(store, TableFolder(spark, folder).read("raw_counts"))


def upsert_balance_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the counts into the balance table and return the updated table."""
    return merges.post_counts_to_balances(
        Store.trial(spark, folder, ["stock_balances", "stock_counts"])
    )


def renumber_count_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Renumber the counts with one new sheet per site and day and consecutive line numbers."""
    original_columns = [*SITE_DAY_KEY, "sheet_id", "line_no", *VARIANT_KEY]
    renumbered_df = numbering.renumber_sheets(
        TableFolder(spark, folder).read("stock_counts").select(*original_columns)
    )
    return renumbered_df.select(
        "new_line_no", "new_sheet_id", "sheet_rows", *original_columns
    )


def close_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Close the open counts. Return the stock before and after for each variant and site with an open count."""
    return closing.close_counts(
        Store.trial(spark, folder, closing.INPUT_TABLES), TRIAL_RUN
    )
