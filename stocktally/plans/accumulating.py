"""Accumulating import: run every check on every row, so a single pass reports all validation errors.

It is more lenient than the gated import about ids, decimal commas and slashes in dates, and stricter about
case, padding and unexpected characters in numbers. It ignores lots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from stocktally import wording
from stocktally.functions.rules import ValidationRule, concat_error_messages
from stocktally.operators import costs, fields, products, sites
from stocktally.operators.gates import with_constraint_violations
from stocktally.operators.in_place import (
    HOME_BUCKET_COLUMN,
    allow_partial_key_colocation,
    with_lookup_columns,
)
from stocktally.operators.joins import union_all
from stocktally.operators.numbering import greatest, number_lines
from stocktally.operators.stages import add_codegen_barrier, observe_metrics
from stocktally.plans import environment
from stocktally.plans.runs import ImportResult, Run
from stocktally.schemas import COST_TYPE, FIELDS, MODES, SITE_KEY, VARIANT_KEY
from stocktally.session import run_concurrently
from stocktally.sources.reports import DraftReport, draft_report, publish_after_commit
from stocktally.sources.scratch import materialize, scratch_scope
from stocktally.sources.store import Store
from stocktally.sources.tables import TableSource, create_df_from_rows

IMPORT_USER_ID = 2
REPORT_FIELDS = [field for field in FIELDS if field not in ("key_mode", "barcode_text")]
_VALUE_COLUMNS = [*SITE_KEY, *VARIANT_KEY, "count_date", "quantity", "unit_cost"]
_REPORT_HEADERS = {
    column: name.upper()
    for column, name in (wording.HEADERS | wording.REPORT_HEADERS).items()
}


def staging_table_name(run: Run) -> str:
    return f"staging_{run.id}"


def stage_rows(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the standard fields by name and fill missing values with empty strings, without any other cleaning."""
    return fields.blank_missing_fields(
        fields.select_standard_fields(rows, *passthrough_cols)
    )


def with_variant(staged_df: DataFrame, tables: TableSource) -> DataFrame:
    """Add each row's variant ids and a ``mapping_note`` describing how they were matched."""
    index_df = products.build_unverified_index(
        *map(tables.read, ["product_variants", "box_barcodes", "product_crosswalk"])
    )
    # This join's shuffle distributes parsing across all cores, regardless of how the input is partitioned.
    mapped_df = products.with_variant(
        products.with_product_key(staged_df, lenient=True), index_df.hint("merge")
    )
    return mapped_df.withColumn("mapping_note", products.mapping_note())


def resolve_rows(staged_df: DataFrame, tables: TableSource) -> DataFrame:
    """Add each row's variant, site and parsed values."""
    mapped_df = add_codegen_barrier(with_variant(staged_df, tables), "mapped")
    with_site_df = sites.with_lenient_site(
        mapped_df, tables.read("companies"), tables.read("stock_locations")
    )
    return add_codegen_barrier(fields.with_strict_values(with_site_df), "parsed")


def with_errors(resolved_df: DataFrame) -> DataFrame:
    """Add the names (``errors``), messages and count of the failed checks, and the step of the first failure."""
    is_valid_mode = col("key_mode").isin(MODES)
    checks = {
        "mode": ValidationRule(
            ~is_valid_mode, wording.INVALID_FIELD_MESSAGES["key_mode"]
        ),
        "product": ValidationRule(
            is_valid_mode & col("product_id").isNull(), wording.PRODUCT_UNKNOWN
        ),
        "company": ValidationRule(col("company_id").isNull(), wording.COMPANY_UNKNOWN),
        "location": ValidationRule(
            col("location_id").isNull(), wording.LOCATION_UNKNOWN
        ),
        "quantity": ValidationRule(~col("quantity_positive"), wording.QUANTITY_INVALID),
        "cost": ValidationRule(
            col("cost_state") == "invalid", wording.INVALID_FIELD_MESSAGES["cost_text"]
        ),
        "date": ValidationRule(col("count_date").isNull(), wording.DATE_INVALID),
    }
    failed_steps = [
        when(rule.broken, wording.CHECK_STEPS[name]) for name, rule in checks.items()
    ]
    return resolved_df.withColumns(
        {
            "errors": concat_error_messages(
                (ValidationRule(rule.broken, name) for name, rule in checks.items()),
                "|",
            ),
            "error_description": concat_error_messages(checks.values(), "|"),
            "error_count": sum(rule.broken.cast("int") for rule in checks.values()),
            "step_name": coalesce(*failed_steps),
        }
    )


def validate_rows(
    rows: DataFrame, tables: TableSource, *passthrough_cols: str, numbered: bool = False
) -> DataFrame:
    """Return every input row with its parsed values, notes and error messages. ``errors`` is null for valid rows.

    Full rows stay in a scratch table and only their keys are shuffled. Only rows without a cost join the catalog.
    ``numbered`` adds ``line_no``; write the result inside `allow_partial_key_colocation` so that numbering does not
    shuffle the rows either.
    """
    catalog_df = costs.resolve_catalog_costs(tables.read("price_policies"))
    site_tables = tables.read("companies"), tables.read("stock_locations")
    line_no_cols = ["line_no"] if numbered else []

    def lookup_variant_and_cost(scratch_df: DataFrame) -> DataFrame:
        with_site_df = add_codegen_barrier(
            sites.with_lenient_site(scratch_df, *site_tables), "placed"
        )
        mapped_df = with_variant(
            add_codegen_barrier(fields.with_strict_values(with_site_df), "parsed"),
            tables,
        )
        has_cost = col("cost_positive").eqNullSafe(True)
        return union_all(
            [
                costs.with_invoice_catalog_cost(
                    mapped_df.filter(~has_cost), catalog_df
                ),
                mapped_df.filter(has_cost),
            ]
        )

    enriched_df = with_lookup_columns(
        stage_rows(rows, *passthrough_cols),
        lookup_variant_and_cost,
        [*VARIANT_KEY, "invoice_first"],
        keep_home=numbered,
    )
    if numbered:
        enriched_df = add_codegen_barrier(
            number_lines(enriched_df, home=HOME_BUCKET_COLUMN), "numbered"
        )
    with_site_df = sites.with_lenient_site(
        enriched_df.withColumn("mapping_note", products.mapping_note()), *site_tables
    )
    with_cost_df = costs.resolve_invoice_cost(
        add_codegen_barrier(
            fields.with_strict_values(add_codegen_barrier(with_site_df, "placed")),
            "parsed",
        )
    )
    validated_df = add_codegen_barrier(with_errors(with_cost_df), "assessed")
    overflow_error = when(
        (col("quantity_state") == "too_large") | col("cost_too_large"),
        wording.CONSTRAINT,
    )
    error_cols = {
        name: coalesce(name, overflow_error) for name in ("errors", "error_description")
    }
    return validated_df.withColumns(
        {**error_cols, "unit_cost": col("unit_cost").cast(COST_TYPE)}
    ).select(
        "row_id",
        *passthrough_cols,
        *line_no_cols,
        "file_name",
        *FIELDS,
        *_VALUE_COLUMNS,
        when(col("errors").isNull(), wording.SUCCESS)
        .otherwise(wording.ERROR)
        .alias("status"),
        "step_name",
        "errors",
        "error_description",
        "mapping_note",
        col("note").alias("cost_note"),
    )


def compute_row_metrics(rows: DataFrame) -> DataFrame:
    """Return a single row with the counts of all rows, mapped rows per key mode, and rows with an invalid date."""
    return rows.agg(*(expr.alias(name) for name, expr in _row_metric_exprs().items()))


def _row_metric_exprs() -> dict[str, Column]:
    is_mapped = col("product_id").isNotNull()
    return {
        "total_rows": count(lit(1)),
        **{
            f"mapped_{mode.lower()}": count_if(is_mapped & (col("key_mode") == mode))
            for mode in MODES
        },
        "invalid_dates": count_if(col("count_date").isNull()),
    }


def draft_reports(
    validated_df: DataFrame, folder: str, run: Run
) -> dict[str, DraftReport]:
    """Write draft reports of the rejected rows and the loaded rows whose cost was changed. Either may be empty."""
    has_errors = col("errors").isNotNull()

    def write_draft(
        name: str, rows: DataFrame, note_col: str
    ) -> tuple[str, DraftReport]:
        report_df = rows.select(*REPORT_FIELDS, col(note_col).alias("note"))
        return name, draft_report(
            report_df, folder, f"{name}_{run.id}", _REPORT_HEADERS, keep_empty=True
        )

    return dict(
        run_concurrently(
            validated_df.sparkSession,
            lambda: write_draft(
                "not_imported", validated_df.filter(has_errors), "error_description"
            ),
            lambda: write_draft(
                "cost_changed",
                validated_df.filter(~has_errors & col("cost_note").isNotNull()),
                "cost_note",
            ),
        )
    )


def run_import(
    store: Store, rows: DataFrame, run: Run, sheet_id: int = 1
) -> ImportResult:
    """Overwrite the store's count table with the valid input rows, all assigned to one sheet.

    The run's staging table keeps every row with its status, notes and error messages. Rejected rows are numbered
    too, so the loaded line numbers have gaps. Both tables are committed atomically, so an interrupted run leaves
    the existing count table intact.
    """
    with store.commit() as commit:
        with scratch_scope():
            validated_df = validate_rows(rows, store, numbered=True)
            output_df = validated_df.withColumns(
                {"sheet_id": lit(sheet_id).cast("bigint"), **run.stamp()}
            )
            output_df, observation = observe_metrics(output_df, _row_metric_exprs())
            with allow_partial_key_colocation(store.spark):
                staging_df = commit.replace(staging_table_name(run), output_df)
                metrics = observation.get
        environment.advance_sheet_counter(
            store, commit, sheet_id if metrics["total_rows"] else None
        )
        metric_names = list(_row_metric_exprs())
        metrics_df = create_df_from_rows(
            store.spark,
            [[metrics[name] for name in metric_names]],
            dict.fromkeys(metric_names, "bigint"),
        )
        is_valid = col("errors").isNull()
        constant_cols = {
            "user_id": lit(IMPORT_USER_ID),
            "count_description": lit(wording.CONVERTED_COUNT),
        }
        _, summary_df, drafts = run_concurrently(
            store.spark,
            lambda: commit.replace(
                "stock_counts", staging_df.filter(is_valid).withColumns(constant_cols)
            ),
            lambda: commit.append(
                "run_counters", metrics_df.withColumns(run.stamp()), run.id
            ),
            lambda: draft_reports(staging_df, store.reports, run),
        )
        reports = publish_after_commit(commit, drafts)
    loaded_cols = (
        when(is_valid, col(name)).alias(name) for name in ["sheet_id", *_VALUE_COLUMNS]
    )
    return ImportResult(
        staging_df.select("row_id", "errors", "line_no", *loaded_cols),
        summary_df,
        reports,
    )


def append_unchecked(store: Store, rows: DataFrame, run: Run) -> DataFrame:
    """Append rows to the count table on one new sheet, enforcing only the table's constraints.

    Rejected rows are written to ``refused_counts``. Returns ``appended`` and ``violations`` for each
    ``row_id``. Rerunning the same run overwrites the rows it previously appended.
    """
    input_df = fields.select_standard_fields(rows)
    mapped_df = input_df.withColumns(
        {"lot_id": col("lot_text"), "count_description": col("description")}
    )
    resolved_df = resolve_rows(
        fields.blank_missing_fields(mapped_df), store
    ).withColumnRenamed("input_cost", "unit_cost")
    overflow_conditions = {
        "quantity": col("quantity_state") == "too_large",
        "unit_cost": col("cost_state") == "too_large",
    }
    validated_df = with_constraint_violations(resolved_df, overflow_conditions)
    target_cols = [*_VALUE_COLUMNS, "lot_id", "count_description"]
    is_rejected = col("violations").isNotNull()
    rejected_input_cols = (
        when(is_rejected, col(field)).alias(field) for field in FIELDS
    )
    validated_df = materialize(
        validated_df.select("row_id", "violations", *target_cols, *rejected_input_cols)
    )
    with store.commit() as commit, scratch_scope():
        existing_df = store.read(
            "stock_counts", set(store.parts("stock_counts")) - {run.id}
        )
        accepted_df = number_lines(
            validated_df.filter(~is_rejected).select("row_id", *target_cols)
        )
        accepted_df = accepted_df.withColumn(
            "sheet_id", lit(greatest(existing_df, "sheet_id") + 1)
        )
        commit.append("stock_counts", accepted_df, run.id)
        commit.append(
            "refused_counts",
            validated_df.filter(is_rejected)
            .drop(*target_cols)
            .withColumns(run.stamp()),
            run.id,
        )
    return validated_df.select("row_id", (~is_rejected).alias("appended"), "violations")
