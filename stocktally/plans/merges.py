"""Merge new counts into the count and balance tables without truncating them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from stocktally.functions.rules import any_null
from stocktally.operators.joins import anti_join, union_all
from stocktally.plans import environment, gated, run_log
from stocktally.plans.runs import Run
from stocktally.schemas import BALANCE_KEY, SITE_DAY_KEY
from stocktally.session import run_concurrently
from stocktally.sources.scratch import materialize, scratch_scope
from stocktally.sources.store import Store


def merge_recounts(store: Store, raw_df: DataFrame, run: Run) -> DataFrame:
    """Merge a gated import into the count table, replacing unprocessed counts for the same site and day.

    New sheet ids continue from the existing ones. The merge is idempotent: an already merged run is skipped.
    Returns the table with an ``origin`` column that marks each row as 'new' or 'kept'.
    """
    marker_key = f"last sheet id before merge {run.id}"
    with store.commit() as commit, scratch_scope():
        last_sheet_id = store.mark(marker_key)
        if last_sheet_id is None:
            existing_df = store.read("stock_counts")
            last_sheet_id = environment.last_sheet_id(store)
            log = gated.write_log(
                commit,
                gated.assess(raw_df, gated.Lookups.read(store)),
                run,
                last_sheet_id + 1,
            )
            new_df = run_log.loaded_rows(log.rows).withColumn(
                "processed_flag", lit("F")
            )
            # Materialize the keys so Spark knows their size and, if they are small, avoids shuffling the existing counts.
            recount_keys_df = materialize(
                new_df.select(*SITE_DAY_KEY, "processed_flag").distinct()
            )
            merged_df = union_all(
                [
                    anti_join(existing_df, recount_keys_df, recount_keys_df.columns),
                    new_df,
                ]
            )
            gated.finalize_import(
                store,
                commit,
                log,
                run,
                lambda: commit.replace("stock_counts", merged_df),
            )
            commit.mark(marker_key, last_sheet_id)
    origin = when(col("sheet_id") > last_sheet_id, "new").otherwise("kept")
    return store.read("stock_counts").select(origin.alias("origin"), "*")


def post_counts_to_balances(store: Store) -> DataFrame:
    """Upsert balances from the counts: advance each date to the latest count and insert missing balances.

    Balances are deduplicated by key, and those with a null key column are quarantined in ``stock_balances_set_aside``.
    Returns the new balance table with the ``action`` applied to each row.
    """
    with store.commit() as commit:
        balances_df = store.read("stock_balances")
        counts_df = store.read("stock_counts").select(*BALANCE_KEY, "count_date")
        latest_dates_df = (
            union_all([balances_df.dropna(subset=BALANCE_KEY), counts_df])
            .groupBy(*BALANCE_KEY)
            .agg(
                F.max("movement_date").alias("_old"),
                F.max("count_date").alias("_counted"),
                bool_or(col("count_date").isNull()).alias("_has_balance"),
            )
        )
        latest_date = greatest("_old", "_counted")
        action = (
            when(~col("_has_balance"), "inserted")
            .when(latest_date.eqNullSafe(col("_old")), "unchanged")
            .otherwise("updated")
        )
        upserted_df = latest_dates_df.withColumns(
            {"movement_date": latest_date, "action": action}
        )
        merged_df, _ = run_concurrently(
            store.spark,
            lambda: commit.replace("stock_balances", upserted_df, keep=["action"]),
            lambda: commit.append(
                "stock_balances_set_aside", balances_df.filter(any_null(BALANCE_KEY))
            ),
        )
    return merged_df
