"""Queries that run the accumulating import end to end or one stage at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stocktally.operators import costs, fields, sites
from stocktally.plans import accumulating
from stocktally.plans.gated import MASTER_TABLES
from stocktally.queries import TRIAL_RUN
from stocktally.queries.imports.gated import read_raw_counts
from stocktally.schemas import FIELDS, SITE_KEY, VARIANT_KEY
from stocktally.sources.scratch import materialize, create_scratch_folder, scratch_scope
from stocktally.sources.store import Store
from stocktally.sources.tables import TableFolder


def import_accumulating(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full import. Returns one row per input row, with its failed checks or its loaded values."""
    store = Store.trial(spark, folder, MASTER_TABLES)
    return accumulating.run_import(
        store, TableFolder(spark, folder).read("raw_counts"), TRIAL_RUN
    ).outcomes


def stage_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the run's staging table, with missing values as empty strings, and read it back."""
    store = Store.trial(spark, folder)
    table_name = accumulating.staging_table_name(TRIAL_RUN)
    with store.commit() as commit:
        commit.replace(
            table_name, _stage_raw_counts(spark, folder).withColumns(TRIAL_RUN.stamp())
        )
    return store.read(table_name).select("row_id", "run_id", *FIELDS)


def parse_values_accumulating(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's quantity, cost and date, recording the reason for each number that fails to parse."""
    parsed_df = fields.with_strict_values(_stage_raw_counts(spark, folder))
    return parsed_df.select(
        "row_id", "quantity", "quantity_state", "input_cost", "cost_state", "count_date"
    )


def resolve_sites_accumulating(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each row's company and location from the digits in its codes."""
    tables = TableFolder(spark, folder)
    resolved_df = sites.with_lenient_site(
        _stage_raw_counts(spark, folder),
        *map(tables.read, ["companies", "stock_locations"])
    )
    return resolved_df.select("row_id", *SITE_KEY)


def resolve_products_accumulating(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each row's variant with lenient matching, and add a note on how it was mapped."""
    mapped_df = accumulating.with_variant(
        _stage_raw_counts(spark, folder), TableFolder(spark, folder)
    )
    return mapped_df.select("row_id", *VARIANT_KEY, col("mapping_note").alias("note"))


def impute_costs_accumulating(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final cost and its source for each row whose input cost is numeric or blank."""
    tables = TableFolder(spark, folder)
    valid_cost_df = accumulating.resolve_rows(
        _stage_raw_counts(spark, folder), tables
    ).filter(col("cost_state") != "invalid")
    imputed_df = costs.with_invoice_cost(
        valid_cost_df, costs.resolve_catalog_costs(tables.read("price_policies"))
    )
    return imputed_df.select("row_id", "unit_cost", "cost_source", "note")


def accumulate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's error messages, error count and first failed step."""
    validated_df = accumulating.with_errors(
        accumulating.resolve_rows(
            _stage_raw_counts(spark, folder), TableFolder(spark, folder)
        )
    )
    return validated_df.select(
        "row_id", "step_name", "error_description", "error_count"
    )


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows mapped in each mode and the rows with an invalid date."""
    mapped_df = accumulating.with_variant(
        _stage_raw_counts(spark, folder), TableFolder(spark, folder)
    )
    return accumulating.compute_row_metrics(fields.with_strict_values(mapped_df))


def reports_accumulating(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reports of rejected rows and of changed costs, and read both back."""
    report_folder = create_scratch_folder(spark, "reports")
    with scratch_scope():
        validated_df = accumulating.validate_rows(
            read_raw_counts(spark, folder), TableFolder(spark, folder)
        )
        message_columns = ["errors", "error_description", "cost_note"]
        report_df = validated_df.select(
            *accumulating.REPORT_FIELDS, *message_columns
        ).dropna(how="all", subset=message_columns)
        drafts = accumulating.draft_reports(
            materialize(report_df), report_folder, TRIAL_RUN
        )
    first_report_df, second_report_df = (
        publish().rows.select(lit(name).alias("report"), "*")
        for name, publish in drafts.items()
    )
    return first_report_df.unionByName(second_report_df)


def append_with_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Try to append every row to the count table, and report which columns violate its constraints."""
    store = Store.trial(spark, folder, [*MASTER_TABLES, "stock_counts"])
    return accumulating.append_unchecked(
        store, read_raw_counts(spark, folder), TRIAL_RUN
    )


def _stage_raw_counts(spark: SparkSession, folder: str) -> DataFrame:
    return accumulating.stage_rows(TableFolder(spark, folder).read("raw_counts"))
