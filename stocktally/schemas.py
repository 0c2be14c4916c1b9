"""Table schemas, column defaults and key columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stocktally.wording import HEADERS

FIELDS = list(HEADERS)
VARIANT_KEY = ["product_id", "variant_id"]
SITE_KEY = ["company_id", "location_id"]
SITE_DAY_KEY = [*SITE_KEY, "count_date"]
SERIES_KEY = [*SITE_KEY, *VARIANT_KEY]
POLICY_KEY = [*VARIANT_KEY, "company_id"]
BALANCE_KEY = [*VARIANT_KEY, "location_id", "company_id"]
LEGACY_CODE_KEY = ["product_code", "variant_code"]

# Lookup key columns for each of the four modes a count row can use to identify its product.
MODE_KEYS = {
    "CPD": ["product_code", "variant_code"],
    "CPE": ["external_code"],
    "CBA": ["barcode_text"],
    "CCO": ["product_code", "variant_code"],
}
MODES = list(MODE_KEYS)

CODE_WIDTH = 100
LOG_WIDTH = 100
LOT_WIDTH = 30
MAX_ID_DIGITS = len(str(2**63 - 1))

# Quantities and costs in the count table have at most nine digits before the decimal point.
MAX_INTEGER_DIGITS = 9
AMOUNT_LIMIT = 10**MAX_INTEGER_DIGITS
QUANTITY_TYPE = "decimal(12,3)"
COST_TYPE = "decimal(15,6)"

TABLE_SCHEMAS = {
    "raw_counts": {
        "row_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ltz",
        **dict.fromkeys(FIELDS, "string"),
    },
    "file_lines": {
        "line_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "line_text": "string",
    },
    "stock_counts": {
        "location_id": "bigint",
        "company_id": "bigint",
        "sheet_id": "bigint",
        "line_no": "bigint",
        "product_id": "bigint",
        "variant_id": "bigint",
        "lot_id": "string",
        "processed_flag": "string",
        "count_date": "date",
        "quantity": QUANTITY_TYPE,
        "unit_cost": COST_TYPE,
        "area_code": "string",
        "bay_no": "decimal(2,0)",
        "count_description": "string",
        "count_ref_id": "bigint",
        "user_id": "bigint",
        "count_type": "string",
        "remark": "string",
        "reason_id": "bigint",
    },
    "products": {"product_id": "bigint", "product_name": "string"},
    "product_variants": {
        "product_id": "bigint",
        "variant_id": "bigint",
        "variant_name": "string",
        "external_id": "bigint",
        "barcode": "bigint",
        "short_name": "string",
        "lot_flag": "string",
        "inactive_flag": "string",
    },
    "box_barcodes": {
        "product_id": "bigint",
        "variant_id": "bigint",
        "barcode": "bigint",
    },
    "product_lots": {
        "lot_id": "string",
        "product_id": "bigint",
        "variant_id": "bigint",
    },
    "price_policies": {
        "product_id": "bigint",
        "variant_id": "bigint",
        "company_id": "bigint",
        "replacement_cost": COST_TYPE,
        "managerial_cost": "decimal(15,7)",
        "invoice_cost": "decimal(18,7)",
        "last_purchase_cost": "decimal(31,7)",
    },
    "product_crosswalk": {
        "product_code": "string",
        "variant_code": "string",
        "product_id": "bigint",
        "variant_id": "bigint",
    },
    "party_crosswalk": {"party_code": "string", "party_id": "bigint"},
    "stock_balances": {
        "product_id": "bigint",
        "variant_id": "bigint",
        "location_id": "bigint",
        "company_id": "bigint",
        "movement_date": "date",
    },
    "companies": {"company_id": "bigint", "company_name": "string"},
    "stock_locations": {
        "location_id": "bigint",
        "owner_company_id": "bigint",
        "location_name": "string",
    },
    "selling_prices": {
        **dict.fromkeys(POLICY_KEY, "bigint"),
        "selling_price": "decimal(15,2)",
    },
    "supplier_register": {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "inactive_flag": "string",
    },
    "product_suppliers": {"product_id": "bigint", "supplier_id": "bigint"},
    "stock_adjustments": {
        "run_id": "string",
        "run_time": "timestamp_ntz",
        **dict.fromkeys(SERIES_KEY, "bigint"),
        "stock_date": "date",
        **dict.fromkeys(["quantity_before", "quantity_after"], "decimal(22,3)"),
        **dict.fromkeys(["value_before", "value_after"], "decimal(38,9)"),
    },
    "landed_files": {
        "file_name": "string",
        "received_at": "timestamp_ltz",
        "accepted_lines": "bigint",
        "refused_lines": "bigint",
    },
    "run_log": {
        "row_id": "bigint",
        "file_name": "string",
        "run_id": "string",
        "run_time": "timestamp_ntz",
        "failed_gate": "int",
        **dict.fromkeys(
            ["step_name", "status", "error_description", *FIELDS], "string"
        ),
        **dict.fromkeys(
            [*SERIES_KEY, "count_date", "quantity", "input_cost", "unit_cost", "note"],
            "string",
        ),
        "lot_controlled": "boolean",
        "comma_warning": "boolean",
        "uncut_fields": "array<string>",
        "sheet_id": "string",
        "line_no": "string",
    },
    "imported_files": {
        "file_name": "string",
        "data_lines": "bigint",
        "malformed_lines": "bigint",
        "rejected_rows": "bigint",
        "loaded_rows": "bigint",
        "loaded_quantity": "decimal(22,3)",
        "sheets": "bigint",
        "first_sheet_id": "bigint",
    },
    "balance_batches": {
        "batch_no": "bigint",
        "rows_added": "bigint",
        "rows_left": "bigint",
        **dict.fromkeys(BALANCE_KEY, "bigint"),
    },
    "allocated_ids": {
        "product_code": "string",
        "variant_code": "string",
        "new_variant_id": "bigint",
        "provisional_id": "bigint",
    },
    "stream_sheets": {
        "company_id": "bigint",
        "location_id": "bigint",
        "count_date": "date",
        "sheet_id": "bigint",
    },
    "daily_intake": {
        "received_day": "date",
        "key_mode": "string",
        **dict.fromkeys(
            ["row_count", "comma_rows", "invalid_date_rows", "late_rows"], "bigint"
        ),
    },
    "first_sightings": {**dict.fromkeys(FIELDS, "string"), "row_id": "bigint"},
    "delivery_spans": {
        "company_id": "bigint",
        "received_day": "date",
        "file_name": "string",
        "first_at": "timestamp_ltz",
        "last_at": "timestamp_ltz",
        "row_count": "bigint",
    },
    "latest_counts": {
        **dict.fromkeys(SERIES_KEY, "bigint"),
        "count_date": "date",
        "row_count": "bigint",
        "quantity": "decimal(22,3)",
    },
    "line_findings": {
        "audit": "string",
        **dict.fromkeys(["sheet_id", "line_no", *SERIES_KEY], "bigint"),
        "lot_id": "string",
        "unit_cost": COST_TYPE,
    },
    "sheet_findings": {
        "sheet_id": "bigint",
        "row_count": "bigint",
        "inactive_product": "bigint",
        "missing_cost": "bigint",
        "unknown_lot": "bigint",
        "missing_lot": "bigint",
        "unexpected_lot": "bigint",
    },
    "id_counters": {"counter": "string", "next_value": "bigint", "increment": "int"},
}

COLUMN_DEFAULTS = {
    "stock_counts": {"processed_flag": "F", "quantity": 0, "unit_cost": 0},
    "price_policies": {
        "replacement_cost": 0,
        "managerial_cost": 0,
        "invoice_cost": 0,
        "last_purchase_cost": 0,
    },
}

# NOT NULL and length constraints of the count table. Numeric values must also fit their column types.
COUNT_REQUIRED_COLUMNS = [
    "location_id",
    "company_id",
    "sheet_id",
    "line_no",
    "product_id",
    "variant_id",
    "processed_flag",
    "count_date",
]
COUNT_COLUMN_WIDTHS = {
    "lot_id": LOT_WIDTH,
    "processed_flag": 1,
    "area_code": 1,
    "count_description": 300,
    "count_type": 1,
    "remark": 200,
}


def get_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )


def conform_to_schema(
    df: DataFrame, table: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast a table's columns, followed by ``extra_columns``. Missing columns get their default or null."""
    input_columns = set(df.columns)
    defaults = COLUMN_DEFAULTS.get(table, {})
    return df.select(
        *(
            (col(column) if column in input_columns else lit(defaults.get(column)))
            .cast(data_type)
            .alias(column)
            for column, data_type in TABLE_SCHEMAS[table].items()
        ),
        *extra_columns,
    )
