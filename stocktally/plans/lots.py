"""Lot handling: flag variants with lots, register default lots, repair counted lots and import counts with lots."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    length,
    lit,
    min_by,
    struct,
    when,
)

from stocktally import wording
from stocktally.functions.rules import ValidationRule
from stocktally.functions.text import cleaned
from stocktally.operators.joins import (
    skew_aware_join,
    flag_matches,
    anti_join,
    union_all,
)
from stocktally.plans import gated, run_log
from stocktally.plans.runs import ImportResult, Run
from stocktally.schemas import LOT_WIDTH, VARIANT_KEY
from stocktally.sources.scratch import scratch_scope
from stocktally.sources.store import Commit, Store

LOT_KEY = [*VARIANT_KEY, "lot_id"]


def has_lot(variants_df: DataFrame, lots_df: DataFrame) -> DataFrame:
    """Return each distinct variant with ``has_lot``: 'S' if any lot is registered for it, else 'N'."""
    flagged_df = flag_matches(
        variants_df.select(*VARIANT_KEY).distinct(), lots_df, VARIANT_KEY, "has_lot"
    )
    return flagged_df.withColumn("has_lot", when(col("has_lot"), "S").otherwise("N"))


def ensure_default_lots(store: Store) -> DataFrame:
    """Register the default lot for each lot-controlled variant that lacks it, and return the new lots."""
    with store.commit() as commit:
        lot_controlled_df = store.read("product_variants").filter(
            col("lot_flag") == "T"
        )
        return _register_missing_lots(
            store,
            commit,
            lot_controlled_df.withColumn("lot_id", lit(wording.DEFAULT_LOT)),
        )


def repair_counts(store: Store) -> DataFrame:
    """Rewrite the count table so that its lots match each variant's lot-control flag, and return the repairs.

    For lot-controlled variants, a missing lot is set to the default ('set_default') and an unknown lot is
    registered ('register'). For variants that are not lot-controlled, the lot is set to null ('drop').
    """
    with store.commit() as commit:
        counts_df = skew_aware_join(
            store.read("stock_counts"), _read_lot_control_flags(store), VARIANT_KEY
        )
        repaired_df = _with_lot_action(
            flag_matches(counts_df, store.read("product_lots"), LOT_KEY, "_registered")
        )
        written_df = commit.replace(
            "stock_counts", repaired_df, keep=["action", "old_lot_id"]
        )
        repairs_df = written_df.filter(col("action").isNotNull())
        _register_missing_lots(store, commit, repairs_df)
    new_lot_id = col("lot_id").alias("new_lot_id")
    return repairs_df.select(
        "sheet_id", "line_no", *VARIANT_KEY, "action", "old_lot_id", new_lot_id
    )


def run_import(
    store: Store, rows: DataFrame, run: Run, first_sheet_id: int = 1
) -> ImportResult:
    """Run the gated import, repairing lots as in `repair_counts` instead of rejecting them.

    Gate 2 allows lots, and gate 5 rejects only those that would be retained but are too long for the count table.
    A lot that differs from a registered one only in case or padding is normalized to the registered id. The
    outcomes also include ``lot_id`` and ``lot_action``; the latter is null if the lot needed no repair or the
    variant's lot-control flag is unknown.
    """
    gates = gated.build_import_gates()
    gates[2] = [rule for rule in gates[2] if rule.message != wording.LOT_NOT_SUPPORTED]
    is_lot_retained = ~col("lot_controlled").eqNullSafe(False)
    gates[5] = [
        ValidationRule(
            is_lot_retained & (length("lot_text") > LOT_WIDTH),
            wording.INVALID_FIELD_MESSAGES["lot_text"],
        )
    ]
    with store.commit() as commit, scratch_scope():
        lookups = gated.Lookups.read(store)
        lots_df = store.read("product_lots")
        index_df = skew_aware_join(
            lookups.products.drop("lot_controlled"),
            _read_lot_control_flags(store),
            VARIANT_KEY,
        )
        validated_df = gated.assess(rows, replace(lookups, products=index_df), gates)
        log = gated.write_log(commit, validated_df, run, first_sheet_id)
        outcomes_df = run_log.outcomes(log.rows, "lot_text", "lot_controlled")
        is_rejected = col("failed_gate").isNotNull()
        counts_df = _with_lot_action(
            _with_registered_lot(outcomes_df.filter(~is_rejected), lots_df)
        )
        written_df = commit.replace(
            "stock_counts", counts_df, keep=["row_id", "failed_gate", "action"]
        )
        result = gated.finalize_import(
            store,
            commit,
            log,
            run,
            lambda: _register_missing_lots(store, commit, written_df),
        )
    columns = ["row_id", "failed_gate", *run_log.LOADED_COLUMNS]
    loaded_df = written_df.select(*columns, "lot_id", col("action").alias("lot_action"))
    all_outcomes_df = loaded_df.unionByName(
        outcomes_df.filter(is_rejected).select(*columns), allowMissingColumns=True
    )
    return replace(result, outcomes=all_outcomes_df)


def _read_lot_control_flags(store: Store) -> DataFrame:
    """Return ``lot_controlled`` for variants with a valid flag. All others are omitted, as their status is unknown."""
    flagged_df = store.read("product_variants").filter(col("lot_flag").isin("T", "F"))
    return flagged_df.groupBy(*VARIANT_KEY).agg(
        bool_or(col("lot_flag") == "T").alias("lot_controlled")
    )


def _with_registered_lot(df: DataFrame, lots_df: DataFrame) -> DataFrame:
    """Add ``lot_id`` and the ``_registered`` flag. Rows with a null ``lot_text`` bypass the joins."""
    has_lot_text = col("lot_text").isNotNull()
    flagged_df = flag_matches(
        _with_canonical_lot_id(df.filter(has_lot_text), lots_df),
        lots_df,
        LOT_KEY,
        "_registered",
    )
    return union_all(
        [flagged_df, df.filter(~has_lot_text).withColumn("_registered", lit(False))]
    )


def _with_canonical_lot_id(df: DataFrame, lots_df: DataFrame) -> DataFrame:
    """Add ``lot_id``: the variant's registered lot matching the cleaned ``lot_text``, falling back to that text."""
    lot_id = col("lot_id")
    canonical_lots_df = (
        lots_df.filter(length(lot_id) <= LOT_WIDTH)
        .groupBy(*VARIANT_KEY, cleaned(lot_id).alias("lot_text"))
        .agg(min_by(lot_id, struct(lot_id != cleaned(lot_id), lot_id)).alias("lot_id"))
    )
    return skew_aware_join(
        df, canonical_lots_df, [*VARIANT_KEY, "lot_text"]
    ).withColumn("lot_id", coalesce(lot_id, "lot_text"))


def _with_lot_action(counts_df: DataFrame) -> DataFrame:
    """Repair ``lot_id`` based on ``lot_controlled`` and ``_registered``, and add ``action`` and ``old_lot_id``."""
    is_controlled = col("lot_controlled")
    lot_id = col("lot_id")
    action = (
        when(is_controlled & lot_id.isNull(), "set_default")
        .when(is_controlled & ~col("_registered"), "register")
        .when(~is_controlled & lot_id.isNotNull(), "drop")
    )
    repaired_lot_id = when(
        is_controlled, coalesce(lot_id, lit(wording.DEFAULT_LOT))
    ).when(is_controlled.isNull(), lot_id)
    return counts_df.withColumns(
        {"action": action, "old_lot_id": lot_id, "lot_id": repaired_lot_id}
    )


def _register_missing_lots(store: Store, commit: Commit, df: DataFrame) -> DataFrame:
    """Append the distinct lots in ``df`` that are not registered yet."""
    new_lots_df = anti_join(
        df.select(*LOT_KEY).dropna().distinct(), store.read("product_lots"), LOT_KEY
    )
    return commit.append("product_lots", new_lots_df).select(*LOT_KEY)
