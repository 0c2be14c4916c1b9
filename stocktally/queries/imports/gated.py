"""Queries that run the gated import end to end or one stage at a time."""

from pyspark.sql import DataFrame, SparkSession

from stocktally.operators import costs, fields, products, sites
from stocktally.operators.gates import passed_gate
from stocktally.plans import gated, run_log
from stocktally.queries import TRIAL_RUN
from stocktally.schemas import FIELDS, SERIES_KEY, SITE_KEY, VARIANT_KEY
from stocktally.sources.scratch import create_scratch_folder, scratch_scope
from stocktally.sources.store import Store
from stocktally.sources.tables import TableFolder


def read_raw_counts(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("raw_counts")


def validate_raw_counts(spark: SparkSession, folder: str) -> DataFrame:
    return gated.assess(
        read_raw_counts(spark, folder), gated.Lookups.read(TableFolder(spark, folder))
    )


def import_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full import. Returns one row per input row, with its failed gate or its loaded values."""
    store = Store.trial(spark, folder, gated.MASTER_TABLES)
    return gated.run_import(store, read_raw_counts(spark, folder), TRIAL_RUN).outcomes


def import_with_decimal_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full import on input with decimal commas (1.234,5), which the default rules would parse incorrectly."""
    store = Store.trial(spark, folder, gated.MASTER_TABLES)
    return gated.run_import(
        store, read_raw_counts(spark, folder), TRIAL_RUN, decimal_comma=True
    ).outcomes


def clean_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and uppercase the twelve fields, converting empty strings and the literal NULL to null."""
    return fields.clean_fields(TableFolder(spark, folder).read("raw_counts")).select(
        "row_id", *FIELDS
    )


def parse_values_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's quantity, cost and date, adding a warning where a comma may have changed a number."""
    parsed_df = fields.with_lenient_values(
        TableFolder(spark, folder).read("raw_counts")
    )
    return parsed_df.select(
        "row_id", "quantity", "input_cost", "comma_warning", "count_date"
    )


def expand_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid pairs of stock location and company."""
    tables = TableFolder(spark, folder)
    return sites.build_valid_sites(
        tables.read("stock_locations"), tables.read("companies")
    )


def resolve_sites_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each row's company, if it exists, and its location, if it is valid for that company."""
    tables = TableFolder(spark, folder)
    cleaned_df = fields.clean_fields(tables.read("raw_counts"))
    return sites.with_strict_site(
        cleaned_df, *map(tables.read, ["companies", "stock_locations"])
    ).select("row_id", *SITE_KEY)


def validate_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's first failed validation gate, if any, with all error messages from that gate."""
    store = Store.trial(spark, folder, ["companies", "stock_locations"])
    valid_df, rejected_df = gated.dry_run(store, read_raw_counts(spark, folder))
    return valid_df.unionByName(rejected_df).select(
        "row_id", "failed_gate", "error_description"
    )


def barcode_index(spark: SparkSession, folder: str) -> DataFrame:
    """Map each unit or box barcode to a single variant."""
    tables = TableFolder(spark, folder)
    return products.build_barcode_index(
        tables.read("product_variants"), tables.read("box_barcodes")
    )


def resolve_products_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each row's variant and its ``lot_controlled`` flag, regardless of other validation errors."""
    tables = TableFolder(spark, folder)
    keyed_df = products.with_product_key(fields.clean_fields(tables.read("raw_counts")))
    return products.with_variant(keyed_df, gated.product_index(tables)).select(
        "row_id", *VARIANT_KEY, "lot_controlled"
    )


def catalog_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog cost of each variant and company under both priority orders."""
    return costs.resolve_catalog_costs(
        TableFolder(spark, folder).read("price_policies")
    )


def impute_costs_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final cost and its source for each row whose product was resolved."""
    return (
        validate_raw_counts(spark, folder)
        .filter(passed_gate(4))
        .select("row_id", "unit_cost", "cost_source", "note")
    )


def write_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the import's run log and read it back."""
    outcome_columns = ["row_id", "run_id", "step_name", "status", "error_description"]
    return _write_and_read_log(spark, folder).select(
        *outcome_columns, *FIELDS, *SERIES_KEY, "note", "sheet_id", "line_no"
    )


def run_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per status in the persisted run log."""
    return run_log.status_summary(_write_and_read_log(spark, folder))


def sheet_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count, total quantity and total value of each sheet that the import creates."""
    return run_log.sheet_totals(run_log.loaded_rows(_write_and_read_log(spark, folder)))


def report_rejected_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report of rejected rows and read it back."""
    log_df = run_log.log_entries(validate_raw_counts(spark, folder), TRIAL_RUN)
    return run_log.draft_rejected(
        log_df, create_scratch_folder(spark, "reports"), TRIAL_RUN
    )().rows


def report_cost_changed_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report of loaded rows whose cost was imputed, and read it back."""
    log_df = run_log.log_entries(validate_raw_counts(spark, folder), TRIAL_RUN)
    return run_log.draft_cost_changed(
        log_df, create_scratch_folder(spark, "reports"), TRIAL_RUN
    )().rows


def _write_and_read_log(spark: SparkSession, folder: str) -> DataFrame:
    store = Store.trial(spark, folder)
    with store.commit() as commit, scratch_scope():
        gated.write_log(commit, validate_raw_counts(spark, folder), TRIAL_RUN)
    return run_log.read_log(store, TRIAL_RUN)
