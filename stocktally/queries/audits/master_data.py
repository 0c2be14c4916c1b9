"""Audits of the master data."""

from pyspark.sql import DataFrame, SparkSession

from stocktally.analytics import master_data, similar_names
from stocktally.plans import catalog_audits
from stocktally.queries import TRIAL_RUN
from stocktally.sources.scratch import create_scratch_folder
from stocktally.sources.tables import TableFolder


def audit_prices_and_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, invalid and implausible costs and prices per company, and write a report per finding type."""
    return _run_audit_group(spark, folder, catalog_audits.PRICE_AUDIT_GROUP)


def audit_product_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid and missing links between products and suppliers, and write a report per finding type."""
    return _run_audit_group(spark, folder, catalog_audits.SUPPLIER_AUDIT_GROUP)


def ambiguous_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find lookup keys that map to multiple variants. An import silently picks one of the matches."""
    tables = TableFolder(spark, folder)
    return master_data.ambiguous_keys(
        *map(tables.read, ["product_variants", "box_barcodes", "product_crosswalk"])
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that have no match in the master data."""
    return master_data.find_orphan_keys(TableFolder(spark, folder))


def duplicate_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each variant to a duplicate group based on shared barcodes and external ids."""
    tables = TableFolder(spark, folder)
    return master_data.duplicate_variants(
        tables.read("product_variants"), tables.read("box_barcodes")
    )


def similar_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of products with near-duplicate names."""
    return similar_names.similar_products(TableFolder(spark, folder).read("products"))


def _run_audit_group(
    spark: SparkSession, folder: str, group: catalog_audits.AuditGroup
) -> DataFrame:
    return catalog_audits.run_audits(
        TableFolder(spark, folder),
        group,
        create_scratch_folder(spark, "reports"),
        TRIAL_RUN,
    ).findings
