"""Streaming jobs over the count table: the latest count per variant and site, and running audit totals.

Both upsert by appending partial aggregates for each micro-batch, which are merged on read and during compaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from stocktally.functions.rules import ValidationRule, explode_error_messages
from stocktally.plans import audits
from stocktally.schemas import SERIES_KEY, conform_to_schema
from stocktally.session import run_concurrently
from stocktally.sources.scratch import materialize
from stocktally.sources.store import Commit, Store
from stocktally.streaming.batches import append_compacting, into_store

LATEST_COUNTS_TABLE = "latest_counts"
SHEET_FINDINGS_TABLE = "sheet_findings"


def latest_counts(lines_df: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the ``latest_counts`` table. Readers must apply `latest_day` to merge its partial aggregates."""
    store.create(LATEST_COUNTS_TABLE)

    def write_batch(commit: Commit, batch_df: DataFrame, _: int) -> None:
        append_compacting(
            store,
            commit,
            LATEST_COUNTS_TABLE,
            latest_day(batch_df.withColumn("row_count", lit(1))),
            latest_day,
        )

    return into_store(
        lines_df.select(*SERIES_KEY, "count_date", "quantity"),
        store,
        "latest_counts",
        write_batch,
    )


def latest_day(totals: DataFrame) -> DataFrame:
    """Return the row count and total quantity on the latest count date for each variant and site."""
    daily_df = totals.groupBy(*SERIES_KEY, "count_date").agg(
        *(F.sum(name).alias(name) for name in ("row_count", "quantity"))
    )
    latest_df = daily_df.groupBy(*SERIES_KEY).agg(
        F.max(struct("count_date", "row_count", "quantity")).alias("latest")
    )
    return conform_to_schema(
        latest_df.select(*SERIES_KEY, "latest.*"), LATEST_COUNTS_TABLE
    )


def audit_lines(lines_df: DataFrame, store: Store) -> DataStreamWriter:
    """Append findings to ``line_findings`` and maintain ``sheet_findings``, which readers merge with `per_sheet`.

    Unlike in the batch audits, a line is counted once per rule even if the master data has duplicate rows.
    """
    store.create("line_findings", SHEET_FINDINGS_TABLE)

    def write_batch(commit: Commit, batch_df: DataFrame, _: int) -> None:
        flagged_df = materialize(audits.with_audit_flags(batch_df, store))
        findings_df = flagged_df.withColumn(
            "audit",
            explode_error_messages(
                ValidationRule(col(name), name) for name in audits.AUDITS
            ),
        )
        totals_df = per_sheet(flagged_df.withColumn("row_count", lit(1)))
        run_concurrently(
            store.spark,
            lambda: append_compacting(store, commit, "line_findings", findings_df),
            lambda: append_compacting(
                store, commit, SHEET_FINDINGS_TABLE, totals_df, per_sheet
            ),
        )

    audit_input_df = lines_df.select(
        "sheet_id", "line_no", *SERIES_KEY, "lot_id", "unit_cost"
    )
    return into_store(audit_input_df, store, "audit_lines", write_batch)


def per_sheet(totals: DataFrame) -> DataFrame:
    """Sum the row count and the findings of each audit by sheet."""
    sum_exprs = (
        F.sum(col(name).cast("bigint")).alias(name)
        for name in ("row_count", *audits.AUDITS)
    )
    return totals.groupBy("sheet_id").agg(*sum_exprs)
