"""Streaming version of the gated import, with sheet ids and line numbers stable across batches and restarts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from stocktally.operators.gates import passed_gate
from stocktally.operators.joins import skew_aware_join, anti_join
from stocktally.operators.numbering import greatest, number_lines
from stocktally.operators.ranking import assign_row_numbers
from stocktally.plans import environment, gated, run_log
from stocktally.plans.runs import Run
from stocktally.schemas import FIELDS, SITE_DAY_KEY
from stocktally.session import run_concurrently
from stocktally.sources.scratch import materialize
from stocktally.sources.store import Commit, Store
from stocktally.streaming.batches import append_compacting, into_store

SHEETS_TABLE = "stream_sheets"
QUARANTINE = "rejected_counts"
STREAM_PART_PREFIX = "stream-batch-"
LINE_COUNTER = "lines numbered by the import stream"


def import_counts(rows: DataFrame, store: Store, run: Run) -> DataStreamWriter:
    """Append incoming rows to the run log, and route them to the count table or to ``rejected_counts``.

    Each site and day keeps the sheet id first assigned to it in ``stream_sheets``, and line numbers
    continue across micro-batches. The master data is read once, when the stream starts.
    """
    store.create(SHEETS_TABLE, run_log.TABLE, "stock_counts")
    lookups = gated.Lookups.read(store).materialized()

    def write_batch(commit: Commit, batch_df: DataFrame, _: int) -> None:
        entries_df = materialize(
            run_log.log_entries(gated.assess(batch_df, lookups), run)
        )
        sheets_df, lines_df, line_count = run_concurrently(
            store.spark,
            lambda: _assign_sheet_ids(store, commit, entries_df.filter(passed_gate(5))),
            lambda: number_lines(entries_df, only=passed_gate(5)).drop("sheet_id"),
            entries_df.filter(passed_gate(5)).count,
        )
        line_offset = store.mark(LINE_COUNTER, 0)
        numbered_df = skew_aware_join(lines_df, sheets_df, SITE_DAY_KEY).withColumns(
            {
                "sheet_id": when(passed_gate(5), col("sheet_id")),
                "line_no": col("line_no") + line_offset,
            }
        )
        log_df = append_compacting(
            store, commit, run_log.TABLE, numbered_df, prefix=f"{run.id}-batch-"
        )
        rejected_df = log_df.filter(~passed_gate(6)).select(
            "row_id", "file_name", *FIELDS, "failed_gate", "error_description"
        )
        run_concurrently(
            store.spark,
            lambda: append_compacting(
                store,
                commit,
                "stock_counts",
                run_log.loaded_rows(log_df),
                prefix=STREAM_PART_PREFIX,
            ),
            lambda: append_compacting(store, commit, QUARANTINE, rejected_df),
            lambda: environment.advance_sheet_counter(
                store, commit, greatest(sheets_df, "sheet_id")
            ),
        )
        commit.mark(LINE_COUNTER, line_offset + line_count)

    return into_store(rows, store, "import_counts", write_batch)


def _assign_sheet_ids(store: Store, commit: Commit, entries_df: DataFrame) -> DataFrame:
    """Assign the next available sheet ids to new site and day keys, and return all sheets."""
    existing_df = store.read(SHEETS_TABLE)
    stream_parts = [
        part
        for part in store.parts("stock_counts")
        if part.startswith(STREAM_PART_PREFIX)
    ]
    new_df, _ = assign_row_numbers(
        anti_join(
            entries_df.select(*SITE_DAY_KEY).distinct(), existing_df, SITE_DAY_KEY
        ),
        SITE_DAY_KEY,
        "sheet_id",
    )
    new_df = new_df.withColumn(
        "sheet_id", col("sheet_id") + environment.last_sheet_id(store, stream_parts)
    )
    return existing_df.unionByName(
        append_compacting(store, commit, SHEETS_TABLE, new_df)
    )
