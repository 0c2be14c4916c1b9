"""Test helpers for building small tables and comparing results with reference SQL."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stocktally import schemas
from stocktally.plans.runs import Run
from stocktally.sources.store import Commit, Store
from stocktally.wording import HEADERS

RUN = Run(datetime(2025, 5, 1))
LATER_RUN = Run(datetime(2025, 6, 2, 3, 4, 5))
HEADER_LINE = ";".join(HEADERS.values())
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

INPUT_TABLES = [
    "raw_counts",
    "file_lines",
    "stock_counts",
    "products",
    "product_variants",
    "box_barcodes",
    "product_lots",
    "price_policies",
    "product_crosswalk",
    "stock_balances",
    "companies",
    "stock_locations",
    "selling_prices",
    "supplier_register",
    "product_suppliers",
]

# Rows are tuples in column order. Variant 20 is lot-controlled, 30 is inactive, and product 4 has no variant.
SMALL_MASTER_TABLES = {
    "companies": [(1, "North"), (2, "South")],
    "stock_locations": [(1, 1, "Store room"), (2, None, "Shared yard")],
    "products": [(1, "Rice 1kg"), (2, "Cheese 200g"), (3, "Old soap"), (4, "New tea")],
    "product_variants": [
        (1, 10, None, 501, 7001, "RICE", "F", "F"),
        (2, 20, None, 502, 7002, "CHEESE", "T", "F"),
        (3, 30, None, 503, 7003, "SOAP", "F", "T"),
    ],
    "box_barcodes": [(1, 10, 8001), (1, 10, 7003)],
    "product_crosswalk": [("OLD-1", "A", 1, 10), ("OLD-9", "A", 9, 90)],
    "product_lots": [("L1", 2, 20)],
    "price_policies": [(1, 10, 1, 0, 4, 7, 0), (3, 30, 1, 0, 0, 0, 0)],
}


def make_raw_count(row_id: int, **changes) -> dict:
    """Build a raw count row with defaults that are valid for both imports, overridden by ``changes``."""
    return {
        "row_id": row_id,
        "file_name": "a.csv",
        "received_at": datetime(2024, 3, 1, tzinfo=timezone.utc),
        "key_mode": "CPD",
        "product_code": "1",
        "variant_code": "10",
        "date_text": "2024-02-29",
        "company_text": "1",
        "location_text": "1",
        "quantity_text": "5",
        "cost_text": "2.5",
    } | changes


def stock_count(line_no: int = 1, **changes) -> dict:
    return {
        "location_id": 1,
        "company_id": 1,
        "sheet_id": 7,
        "line_no": line_no,
        "product_id": 1,
        "variant_id": 10,
        "processed_flag": "F",
        "count_date": date(2024, 2, 29),
        "quantity": 3,
        "unit_cost": 2,
    } | changes


def make_count_line(**changes) -> str:
    row = make_raw_count(0, **changes)
    return ";".join(row.get(field) or "" for field in schemas.FIELDS)


def write_table(path: Path, table: str, rows: list) -> None:
    """Write rows (dictionaries or tuples) to a single Parquet file using the table's declared schema."""
    schema = schemas.TABLE_SCHEMAS[table]
    rows = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    columns = {}
    for name, data_type in schema.items():
        values = [row.get(name) for row in rows]
        if data_type in ARROW_TYPES:
            columns[name] = pa.array(values, ARROW_TYPES[data_type])
        else:
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                decimals,
                pa.decimal128(*map(int, data_type[len("decimal(") : -1].split(","))),
            )
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def collect_sorted(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns and rows, counting duplicates and ignoring row order. Floats are compared approximately."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_values, expected_values = (
        Counter(collect_sorted(table, *exact_columns)) for table in (actual, expected)
    )
    assert (
        list(actual_values - expected_values)[:3]
        == list(expected_values - actual_values)[:3]
        == []
    )
    for name in float_columns:
        actual_values, expected_values = (
            [row[-1] for row in collect_sorted(table, *exact_columns, name)]
            for table in (actual, expected)
        )
        assert actual_values == [
            value and pytest.approx(value, rel=1e-9) for value in expected_values
        ]


def read_report_text(path: str) -> str:
    """Concatenate a report's CSV files in file name order, preserving line endings."""
    return "".join(
        file.read_bytes().decode()
        for file in sorted(Path(urlparse(path).path).glob("*.csv"))
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_while_writing(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure on a write to ``table`` once ``after`` writes to it have succeeded, and expect the block to raise."""
    original_write = Commit._write
    write_counter = count()

    def write_then_maybe_fail(commit, name, *args, **kwargs):
        result = original_write(commit, name, *args, **kwargs)
        if name == table and next(write_counter) >= after:
            raise InterruptedError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Commit, "_write", write_then_maybe_fail)
        yield


@contextmanager
def stopped_while_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Let ``table`` be published ``after`` times, inject a failure just before the next, and expect the block to raise."""
    original_publish = Store._publish
    publish_counter = count()

    def publish_or_fail(store, commit):
        if (
            commit.changes["tables"].get(table, {}).get("parts")
            and next(publish_counter) >= after
        ):
            raise InterruptedError("stopped by the test")
        return original_publish(store, commit)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "_publish", publish_or_fail)
        yield
