"""Audits of the count table. Each of the five consistency audits writes a report if it has findings."""

from pyspark.sql import DataFrame, SparkSession

from stocktally.analytics import sheets
from stocktally.plans import audits, general_audit
from stocktally.queries import TRIAL_RUN
from stocktally.sources.scratch import create_scratch_folder
from stocktally.sources.tables import TableFolder


def audit_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five audits and return their findings."""
    return audits.run_audits(
        TableFolder(spark, folder), create_scratch_folder(spark, "reports"), TRIAL_RUN
    ).findings


def run_general_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stock, price and supplier audits, write up to 4,000 findings per report file, and return the manifest."""
    return general_audit.run_general_audit(
        TableFolder(spark, folder),
        create_scratch_folder(spark, "reports"),
        TRIAL_RUN,
        4000,
    )


def audit_inactive_product(spark: SparkSession, folder: str) -> DataFrame:
    """Find counted variants that are inactive and would be ignored when the count is closed."""
    return _run_single_audit(spark, folder, "inactive_product")


def audit_missing_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Find active variants counted without a positive unit cost."""
    return _run_single_audit(spark, folder, "missing_cost")


def audit_unknown_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Find active variants counted with a lot that is not registered for them."""
    return _run_single_audit(spark, folder, "unknown_lot")


def audit_missing_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Find active, lot-controlled variants counted without a lot."""
    return _run_single_audit(spark, folder, "missing_lot")


def audit_unexpected_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Find active variants counted with a lot although they are not lot-controlled."""
    return _run_single_audit(spark, folder, "unexpected_lot")


def sheet_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check each sheet for missing or duplicate line numbers and for mixed sites or days."""
    return sheets.sheet_integrity(TableFolder(spark, folder).read("stock_counts"))


def _run_single_audit(spark: SparkSession, folder: str, audit_name: str) -> DataFrame:
    result = audits.run_audits(
        TableFolder(spark, folder),
        create_scratch_folder(spark, "reports"),
        TRIAL_RUN,
        [audit_name],
    )
    return result.findings.drop("audit")
