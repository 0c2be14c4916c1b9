"""Gated import: reject each row at the first validation gate it fails, with all error messages from that gate.

====  =====================================================================================
gate  a row passes if
====  =====================================================================================
1     its company and location are numeric
2     its mode, company, cost, quantity, location and date are valid, and it has no lot
3     the key fields for its mode are well formed
4     its key resolves to a variant
5     that variant is not lot-controlled
6     its resolved cost is within the count table's limit
====  =====================================================================================
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, substring, when

from stocktally import wording
from stocktally.functions.rules import ValidationRule
from stocktally.operators import costs, fields, products, sites
from stocktally.operators.gates import (
    ValidationGates,
    apply_validation_gates,
    passed_gate,
)
from stocktally.operators.in_place import (
    HOME_BUCKET_COLUMN,
    allow_partial_key_colocation,
    with_lookup_columns,
)
from stocktally.operators.joins import broadcast_if_small
from stocktally.operators.numbering import number_lines
from stocktally.operators.stages import add_codegen_barrier
from stocktally.plans import environment, run_log, stored_index
from stocktally.plans.run_log import WrittenLog
from stocktally.plans.runs import ImportResult, Run
from stocktally.schemas import (
    AMOUNT_LIMIT,
    CODE_WIDTH,
    FIELDS,
    LOG_WIDTH,
    MODE_KEYS,
    MODES,
    SITE_DAY_KEY,
)
from stocktally.session import run_concurrently
from stocktally.sources.reports import publish_after_commit
from stocktally.sources.scratch import materialize, scratch_scope
from stocktally.sources.store import Commit, Store
from stocktally.sources.tables import TableSource
from stocktally.wording import INVALID_FIELD_MESSAGES

MASTER_TABLES = [
    "companies",
    "stock_locations",
    "product_variants",
    "box_barcodes",
    "product_crosswalk",
    "price_policies",
]
_KEY_FIELDS = {"key_mode"}.union(*MODE_KEYS.values())


@dataclass(frozen=True)
class Lookups:
    """Master data prepared for the import's joins. If ``catalog`` is None, ``products`` includes the costs."""

    companies: DataFrame
    locations: DataFrame
    products: DataFrame
    catalog: DataFrame | None = None

    @classmethod
    def read(cls, tables: TableSource) -> Lookups:
        """Load the lookups, reusing the store's product index if it is up to date and building one otherwise."""
        index_df = (
            stored_index.read_index_if_fresh(tables)
            if isinstance(tables, Store)
            else None
        )
        catalog_df = None
        if index_df is None:
            index_df = product_index(tables)
            catalog_df = costs.resolve_catalog_costs(tables.read("price_policies"))
        # Full rows join these two tables in three joins. Any non-broadcast join shuffles the rows out of their buckets.
        companies_df = broadcast_if_small(tables.read("companies").select("company_id"))
        locations_df = broadcast_if_small(
            tables.read("stock_locations").select("location_id", "owner_company_id")
        )
        return cls(companies_df, locations_df, index_df, catalog_df)

    def materialized(self) -> Lookups:
        """Materialize the lookups once, so that a job can reuse them across batches."""
        if products.LOOKUP_KEY in self.products.columns:
            return self
        catalog_df = None if self.catalog is None else materialize(self.catalog)
        return Lookups(
            self.companies, self.locations, materialize(self.products), catalog_df
        )


def product_index(tables: TableSource) -> DataFrame:
    return products.build_verified_index(
        *map(tables.read, stored_index.KEY_SOURCE_TABLES)
    )


def build_validation_gates() -> ValidationGates:
    """Build gates 1 to 3, which need no product data."""
    mode = col("key_mode")
    return {
        1: [
            ValidationRule(
                col("company_number").isNull(), INVALID_FIELD_MESSAGES["company_text"]
            ),
            ValidationRule(
                col("location_number").isNull(), INVALID_FIELD_MESSAGES["location_text"]
            ),
        ],
        2: [
            ValidationRule(
                mode.isNull() | ~mode.isin(MODES), INVALID_FIELD_MESSAGES["key_mode"]
            ),
            ValidationRule(
                col("company_id").isNull(), INVALID_FIELD_MESSAGES["company_text"]
            ),
            ValidationRule(
                col("input_cost").isNull(), INVALID_FIELD_MESSAGES["cost_text"]
            ),
            ValidationRule(
                col("quantity").isNull() | (col("quantity") <= 0),
                INVALID_FIELD_MESSAGES["quantity_text"],
            ),
            ValidationRule(
                col("location_id").isNull(), INVALID_FIELD_MESSAGES["location_text"]
            ),
            ValidationRule(
                col("count_date").isNull(), INVALID_FIELD_MESSAGES["date_text"]
            ),
            ValidationRule(col("lot_text").isNotNull(), wording.LOT_NOT_SUPPORTED),
        ],
        3: [
            ValidationRule(
                (mode == mode_name) & _is_invalid_key(mode_name, col(key_col)),
                INVALID_FIELD_MESSAGES[field],
            )
            for mode_name, key_fields in MODE_KEYS.items()
            for key_col, field in zip(("key1", "key2"), key_fields)
        ],
    }


def build_import_gates() -> ValidationGates:
    """Build all six gates. Callers may add, change or remove rules and pass the result to `assess`."""
    return build_validation_gates() | {
        4: [ValidationRule(col("product_id").isNull(), wording.PRODUCT_UNKNOWN)],
        5: [ValidationRule(col("lot_controlled"), wording.LOT_CONTROLLED)],
        6: [ValidationRule(col("unit_cost") >= AMOUNT_LIMIT, wording.CONSTRAINT)],
    }


def validate(rows: DataFrame, tables: TableSource) -> DataFrame:
    """Clean every input row and add its parsed values, its site and the result of gates 1 to 3."""
    parsed_df = _with_parsed_values(
        _with_product_key(rows),
        tables.read("companies"),
        tables.read("stock_locations"),
    )
    return apply_validation_gates(parsed_df, build_validation_gates())


def dry_run(store: Store, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the rows without importing them, and return the passing and failing rows.

    Both are written in a single pass, as the 'passing' and 'failing' parts of the ``validated_counts`` table.
    """
    result_col = when(passed_gate(3), "passing").otherwise("failing").alias("result")
    results_df = validate(rows, store).select(
        "row_id", "file_name", *FIELDS, "failed_gate", "error_description", result_col
    )
    with store.commit() as commit:
        commit.replace_parts(
            "validated_counts", results_df, "result", ["passing", "failing"]
        )
    return store.read("validated_counts", ["passing"]), store.read(
        "validated_counts", ["failing"]
    )


def find_unresolved_rows(rows: DataFrame, tables: TableSource) -> DataFrame:
    """Return the rows that fail gate 4: they are valid, but their key matches no variant."""
    valid_df = validate(rows, tables).filter(passed_gate(3))
    return products.with_variant(valid_df, product_index(tables)).filter(
        col("product_id").isNull()
    )


def assess(
    rows: DataFrame,
    lookups: Lookups,
    gates: ValidationGates | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Clean every input row and add its parsed values, ids, cost and ``failed_gate`` (null if it passes all gates).

    Only the key and company are shuffled for the product and cost lookups. Full rows stay in a scratch table, with
    descriptions truncated to the log width. Bucketing that table parallelizes parsing regardless of how the input
    is partitioned.
    """

    def lookup_variant_and_cost(scratch_df: DataFrame) -> DataFrame:
        parsed_df = _with_parsed_values(
            products.with_product_key(scratch_df),
            lookups.companies,
            lookups.locations,
            decimal_comma,
        )
        flagged_df = parsed_df.withColumn(
            "lacks_cost", ~(col("input_cost") > 0).eqNullSafe(True)
        )
        mapped_df = products.with_variant(flagged_df, lookups.products.hint("merge"))
        if lookups.catalog is None:
            return costs.with_company_cost(mapped_df)
        return costs.with_catalog_cost(mapped_df, lookups.catalog)

    truncated_df = _with_clean_key_fields(rows).withColumn(
        "description", substring("description", 1, LOG_WIDTH)
    )
    product_cols = lookups.products.drop(
        *products.KEY_COLUMNS, products.LOOKUP_KEY, "offers"
    ).columns
    enriched_df = products.with_product_key(
        with_lookup_columns(
            truncated_df,
            lookup_variant_and_cost,
            [*product_cols, "offer"],
            keep_home=True,
        )
    )
    parsed_df = _with_parsed_values(
        enriched_df, lookups.companies, lookups.locations, decimal_comma
    )
    return apply_validation_gates(
        costs.with_managerial_cost(parsed_df), gates or build_import_gates()
    )


def write_log(
    commit: Commit, validated_df: DataFrame, run: Run, first_sheet_id: int = 1
) -> WrittenLog:
    """Assign a sheet id per site and date and a line number to rows that pass gate 5, then write the run log.

    ``validated_df`` must come from `assess`; its rows are numbered within their existing buckets.
    """
    with scratch_scope():
        numbered_df = number_lines(
            run_log.log_entries(validated_df, run, HOME_BUCKET_COLUMN),
            SITE_DAY_KEY,
            passed_gate(5),
            home=HOME_BUCKET_COLUMN,
        )
        numbered_df = numbered_df.withColumn(
            "sheet_id", col("sheet_id") + (first_sheet_id - 1)
        )
        with allow_partial_key_colocation(validated_df.sparkSession):
            return run_log.append(commit, numbered_df, run.id)


def validate_and_log(store: Store, rows: DataFrame, run: Run) -> DataFrame:
    """Validate, number and log the rows without loading them, for use with an external target. Returns the log."""
    with store.commit() as commit, scratch_scope():
        return write_log(commit, assess(rows, Lookups.read(store)), run).rows


def finalize_import(
    store: Store,
    commit: Commit,
    log: WrittenLog,
    run: Run,
    load_fn: Callable[[], object],
) -> ImportResult:
    """Write the run summary and both reports concurrently with ``load_fn``, which updates the stock tables."""
    environment.advance_sheet_counter(store, commit, log.last_sheet_id)
    _, summary_df, rejected_draft, cost_changed_draft = run_concurrently(
        store.spark,
        load_fn,
        lambda: commit.append(
            "run_summaries", log.summary().withColumns(run.stamp()), run.id
        ),
        lambda: run_log.draft_rejected(log.rows, store.reports, run),
        lambda: run_log.draft_cost_changed(log.rows, store.reports, run),
    )
    reports = publish_after_commit(
        commit, {"rejected": rejected_draft, "cost_changed": cost_changed_draft}
    )
    return ImportResult(run_log.outcomes(log.rows), summary_df, reports)


def run_import(
    store: Store,
    rows: DataFrame,
    run: Run,
    first_sheet_id: int = 1,
    decimal_comma: bool = False,
) -> ImportResult:
    """Overwrite the store's count table with the valid input rows, and log and report on all input rows.

    The log and the new table are committed atomically, so an interrupted run leaves the existing table intact.
    """
    store.create(*environment.CROSSWALK_TABLES)
    with store.commit() as commit, scratch_scope():
        log = write_log(
            commit,
            assess(rows, Lookups.read(store), decimal_comma=decimal_comma),
            run,
            first_sheet_id,
        )
        return finalize_import(
            store,
            commit,
            log,
            run,
            lambda: commit.replace("stock_counts", run_log.loaded_rows(log.rows)),
        )


def _with_clean_key_fields(rows: DataFrame) -> DataFrame:
    return fields.clean_fields(
        fields.select_standard_fields(rows), [*_KEY_FIELDS, "description"]
    )


def _with_product_key(rows: DataFrame) -> DataFrame:
    return add_codegen_barrier(
        products.with_product_key(_with_clean_key_fields(rows)), "keyed"
    )


def _with_parsed_values(
    rows: DataFrame,
    companies_df: DataFrame,
    locations_df: DataFrame,
    decimal_comma: bool = False,
) -> DataFrame:
    # Cleaning does not affect parsed values, so parse first and let column pruning skip cleaning of unused fields.
    parsed_df = add_codegen_barrier(
        fields.with_lenient_values(add_codegen_barrier(rows, "read"), decimal_comma),
        "parsed",
    )
    cleaned_df = add_codegen_barrier(
        fields.clean_fields(parsed_df, set(FIELDS) - {*_KEY_FIELDS, "description"}),
        "cleaned",
    )
    return add_codegen_barrier(
        sites.with_strict_site(cleaned_df, companies_df, locations_df), "placed"
    )


def _is_invalid_key(mode: str, key: Column) -> Column:
    return key.isNull() | (length(key) > CODE_WIDTH) if mode == "CCO" else key.isNull()
