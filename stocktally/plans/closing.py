"""Close open counts and post the resulting stock adjustments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from stocktally.operators.joins import flag_matches
from stocktally.plans.runs import Run
from stocktally.schemas import SERIES_KEY
from stocktally.session import run_concurrently
from stocktally.sources.scratch import materialize
from stocktally.sources.store import Store

ADJUSTMENTS_TABLE = "stock_adjustments"
INPUT_TABLES = ["stock_counts", "product_variants"]
_MEASURE_TYPES = {"quantity": "decimal(22,3)", "value": "decimal(38,9)"}


def close_counts(store: Store, run: Run) -> DataFrame:
    """Mark open counts as processed and append the 'posted' rows of `compute_stock_changes` to ``stock_adjustments``.

    Both tables are committed atomically, so an interrupted run changes neither and reruns are idempotent. Returns all
    changes, regardless of outcome.
    """
    store.create(ADJUSTMENTS_TABLE)
    with store.commit() as commit:
        counts_df = store.read("stock_counts")
        changes_df = materialize(
            compute_stock_changes(counts_df, store.read("product_variants"))
        )
        if not changes_df.isEmpty():
            posted_df = changes_df.filter(col("outcome") == "posted").withColumns(
                run.stamp()
            )
            run_concurrently(
                store.spark,
                lambda: commit.replace(
                    "stock_counts", counts_df.replace("F", "T", "processed_flag")
                ),
                lambda: commit.append(ADJUSTMENTS_TABLE, posted_df),
            )
    return changes_df


def compute_stock_changes(counts_df: DataFrame, variants_df: DataFrame) -> DataFrame:
    """Return the stock quantity and value before and after closing for each variant and site with an open count.

    Stock is the sum of the closed counts with a non-null quantity on their latest count date. ``outcome`` is 'posted'
    if open counts contribute to the new stock, 'no_effect' if they are older or have no quantity, and 'inactive',
    with null measures, if any variant with that id is inactive.
    """
    processed_flag = col("processed_flag")
    has_quantity = col("quantity").isNotNull()

    def aggregate_stock(condition: Column) -> Column:
        measures = {
            "quantity": col("quantity"),
            "value": col("quantity") * col("unit_cost"),
        }
        sums = (
            F.sum(when(condition, measure)).alias(name)
            for name, measure in measures.items()
        )
        return when(
            bool_or(condition),
            struct(
                "count_date",
                *sums,
                bool_or(condition & (processed_flag == "F")).alias("is_new"),
            ),
        )

    daily_df = (
        counts_df.filter(processed_flag.isin("F", "T"))
        .groupBy(*SERIES_KEY, "count_date")
        .agg(
            bool_or(processed_flag == "F").alias("is_open"),
            aggregate_stock(has_quantity & (processed_flag == "T")).alias("before"),
            aggregate_stock(has_quantity).alias("after"),
        )
    )
    latest_df = daily_df.groupBy(*SERIES_KEY).agg(
        *(F.max(name).alias(name) for name in ("is_open", "before", "after"))
    )
    inactive_variants_df = variants_df.filter(col("inactive_flag") == "T")
    is_active = ~col("inactive")
    measure_cols = (
        when(is_active, coalesce(col(f"{snapshot}.{name}"), lit(0)))
        .cast(data_type)
        .alias(f"{name}_{snapshot}")
        for name, data_type in _MEASURE_TYPES.items()
        for snapshot in ("before", "after")
    )
    return flag_matches(
        latest_df.filter("is_open"), inactive_variants_df, ["variant_id"], "inactive"
    ).select(
        *SERIES_KEY,
        when(~is_active, "inactive")
        .when(col("after.is_new"), "posted")
        .otherwise("no_effect")
        .alias("outcome"),
        when(is_active, col("after.count_date")).alias("stock_date"),
        *measure_cols,
    )
