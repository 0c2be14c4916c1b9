"""Streaming queries that process a table's files as newly arrived input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from stocktally.plans import audits, gated, run_log
from stocktally.queries import TRIAL_RUN
from stocktally.sources.store import Store
from stocktally.sources.tables import TableFolder
from stocktally.streaming import counts, deliveries, imports
from stocktally.streaming.batches import arriving, catch_up, with_state_on_disk


def stream_import_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gated import as a stream and return the outcome of each input row."""
    store = Store.trial(spark, folder, gated.MASTER_TABLES)
    catch_up(
        imports.import_counts(
            _read_table_stream(spark, folder, "raw_counts"), store, TRIAL_RUN
        )
    )
    return run_log.outcomes(run_log.read_log(store, TRIAL_RUN))


def stream_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming rows per day and key mode, with totals for decimal commas, invalid dates and late arrivals."""
    store = Store.trial(spark, folder)
    catch_up(
        deliveries.daily_intake(_read_table_stream(spark, folder, "raw_counts"), store)
    )
    return store.read("daily_intake")


def stream_drop_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate count rows, dropping double scans and resent content."""
    store = Store.trial(spark, folder)
    catch_up(
        deliveries.first_sightings(
            _read_table_stream(with_state_on_disk(spark), folder, "raw_counts"), store
        )
    )
    return store.read("first_sightings")


def stream_delivery_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each company's incoming files to detect when a stocktake has been submitted."""
    store = Store.trial(spark, folder)
    catch_up(
        deliveries.delivery_spans(
            _read_table_stream(spark, folder, "raw_counts"), store
        )
    )
    return deliveries.sessionize_deliveries(store.read("delivery_spans"))


def stream_latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest counted quantity for each variant and site."""
    store = Store.trial(spark, folder)
    catch_up(
        counts.latest_counts(_read_table_stream(spark, folder, "stock_counts"), store)
    )
    return counts.latest_day(store.read(counts.LATEST_COUNTS_TABLE))


def stream_audit_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running totals of audit findings per sheet."""
    store = Store.trial(spark, folder, audits.INPUT_TABLES)
    catch_up(
        counts.audit_lines(_read_table_stream(spark, folder, "stock_counts"), store)
    )
    return counts.per_sheet(store.read(counts.SHEET_FINDINGS_TABLE))


def _read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return arriving(spark, table, TableFolder(spark, folder).path(table))
