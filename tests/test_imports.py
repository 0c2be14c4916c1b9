"""Tests for the validation rules and end-to-end outputs of the gated and accumulating imports."""

from datetime import date

import pytest

from stocktally import wording
from stocktally.plans import accumulating, audits, gated, lots, merges
from stocktally.sources.filesystem import SharedPath
from stocktally.sources.store import Store
from stocktally.sources.tables import TableFolder
from tests.support import (
    RUN,
    assert_same_rows,
    make_raw_count,
    read_report_text,
    stock_count,
    stopped_while_writing,
    collect_sorted,
)

# Each case is (overrides for a valid row, column to check, expected gated result, expected accumulating result).
# A result is the column's value as a string or, for a rejected row, the failed gate number or check names.
EXAMPLE_CASES = [
    ({"quantity_text": "12.34567"}, "quantity", "12.345", "12.345"),
    ({"quantity_text": "1,5"}, "quantity", "15.000", "1.500"),
    ({"quantity_text": "1.234,56"}, "quantity", "1.234", "quantity"),
    ({"quantity_text": "10 UN"}, "quantity", "10.000", "quantity"),
    ({"quantity_text": ".5"}, "quantity", "0.500", "0.500"),
    ({"quantity_text": "1E3"}, "quantity", "13.000", "1000.000"),
    ({"quantity_text": "-5"}, "quantity", 2, "quantity"),
    ({"quantity_text": "0.0009"}, "quantity", 2, "quantity"),
    ({"quantity_text": None}, "quantity", 2, "quantity"),
    ({"quantity_text": "1000000000"}, "quantity", 2, "constraint"),
    ({"cost_text": "R$ 12.50"}, "unit_cost", "12.500000", "cost"),
    ({"cost_text": "1.2345678"}, "unit_cost", "1.234567", "1.230000"),
    ({"cost_text": "-3"}, "unit_cost", "4.000000", "7.000000"),
    (
        {"cost_text": None, "product_code": "3", "variant_code": "30"},
        "unit_cost",
        "1.000000",
        "1.000000",
    ),
    (
        {"cost_text": None, "company_text": "2", "location_text": "2"},
        "unit_cost",
        "1.000000",
        "None",
    ),
    ({"date_text": "2023-02-29"}, "count_date", 2, "date"),
    ({"date_text": "2024-1-5"}, "count_date", 2, "date"),
    ({"date_text": "2024/01/31"}, "count_date", 2, "2024-01-31"),
    ({"date_text": "2024-01-31 10:30:00"}, "count_date", "2024-01-31", "date"),
    ({"company_text": "EMP-01"}, "company_id", 1, "1"),
    ({"company_text": "99", "location_text": "2"}, "company_id", 2, "company"),
    ({"company_text": "2"}, "location_id", 2, "location"),
    (
        {"company_text": "X", "location_text": "2", "quantity_text": "0"},
        "company_id",
        1,
        "company|quantity",
    ),
    ({"key_mode": "cpd"}, "variant_id", "10", "mode"),
    ({"product_code": "A-1"}, "variant_id", 3, "10"),
    ({"key_mode": "CPE", "external_code": "503"}, "variant_id", "30", "30"),
    ({"key_mode": "CBA", "barcode_text": "008001"}, "variant_id", "10", "10"),
    ({"key_mode": "CBA", "barcode_text": "7003"}, "variant_id", "30", "30"),
    (
        {"key_mode": "CCO", "product_code": "old-1", "variant_code": "a"},
        "variant_id",
        "10",
        "product",
    ),
    (
        {"key_mode": "CCO", "product_code": "OLD-9", "variant_code": "A"},
        "variant_id",
        4,
        "90",
    ),
    ({"lot_text": "L1"}, "variant_id", 2, "10"),
    ({"lot_text": "null"}, "variant_id", "10", "10"),
    ({"product_code": "2", "variant_code": "20"}, "variant_id", 5, "20"),
]

MIXED_VALIDITY_ROWS = [
    make_raw_count(1),
    make_raw_count(2, quantity_text="0", description='a;"b"'),
    make_raw_count(9, cost_text=""),
]


def test_validation_rules_match_example_cases(spark, make_folder):
    tables = TableFolder(
        spark,
        make_folder(
            raw_counts=[
                make_raw_count(n, **case[0]) for n, case in enumerate(EXAMPLE_CASES)
            ]
        ),
    )
    raw_df = tables.read("raw_counts")
    gated_rows = (
        gated.assess(raw_df, gated.Lookups.read(tables)).orderBy("row_id").collect()
    )
    accumulating_rows = (
        accumulating.validate_rows(raw_df, tables).orderBy("row_id").collect()
    )
    assert EXAMPLE_CASES == [
        (
            overrides,
            column,
            gated_row["failed_gate"] or str(gated_row[column]),
            accumulating_row["errors"] or str(accumulating_row[column]),
        )
        for (overrides, column, *_), gated_row, accumulating_row in zip(
            EXAMPLE_CASES, gated_rows, accumulating_rows, strict=True
        )
    ]


def test_gated_import_creates_missing_crosswalks_and_skips_empty_reports(
    spark, make_folder
):
    tables_dir = make_folder(raw_counts=[make_raw_count(1)])
    store = Store.trial(
        spark, tables_dir, set(gated.MASTER_TABLES) - {"product_crosswalk"}
    )
    result = gated.run_import(
        store, TableFolder(spark, tables_dir).read("raw_counts"), RUN
    )
    assert (
        store.read("product_crosswalk").count()
        == store.read("party_crosswalk").count()
        == 0
    )
    assert [report.path for report in result.reports.values()] == [None, None]


def test_accumulating_import_maps_columns_by_header_and_writes_staging_table_and_reports(
    make_store,
):
    store = make_store(
        raw_counts=MIXED_VALIDITY_ROWS[:2] + [make_raw_count(9)],
        stock_counts=[stock_count()],
    )
    renamed_df = (
        store.read("raw_counts").drop("lot_text").withColumnsRenamed(wording.HEADERS)
    )
    result = accumulating.run_import(
        store, renamed_df.select(renamed_df.columns[::-1]), RUN
    )

    assert collect_sorted(
        store.read("stock_counts"),
        "sheet_id",
        "line_no",
        "user_id",
        "count_description",
    ) == [
        (1, 1, 2, "ORIGINÁRIO DE CONVERSAO PY"),
        (1, 3, 2, "ORIGINÁRIO DE CONVERSAO PY"),
    ]
    staged_rows = collect_sorted(
        store.read(f"staging_{RUN.id}"),
        "row_id",
        "status",
        "error_description",
        "mapping_note",
    )
    assert staged_rows[1] == (
        2,
        "Error",
        "Quantidade Inválida!",
        "Mapeado via CPD - IDs diretos - Validação OK",
    )
    assert result.reports["not_imported"].rows.count() == 1
    assert read_report_text(result.reports["cost_changed"].path) == (
        "CODIGO_PRODUTO;CODIGO_PRODUTO_DERIVADO;CODIGO_PRODUTO_EXTERNO;DESCRICAO;DATA_BALANCO;EMPRESA;LOCAL_ESTOQUE;"
        "LOTE;QUANTIDADE;CUSTO_UNITARIO;OBSERVACAO\r\n"
    )
    assert (
        collect_sorted(result.summary)
        == collect_sorted(store.read("run_counters"))
        == [(3, 3, 0, 0, 0, 0, RUN.id, RUN.time)]
    )


@pytest.mark.parametrize(
    "run_import",
    [gated.run_import, accumulating.run_import],
    ids=["gated", "accumulating"],
)
def test_interrupted_import_leaves_table_unchanged_and_reruns_are_idempotent(
    make_store, run_import
):
    store = make_store(raw_counts=MIXED_VALIDITY_ROWS, stock_counts=[stock_count()])
    original_df = store.read("stock_counts")
    with stopped_while_writing("stock_counts"):
        run_import(store, store.read("raw_counts"), RUN)
    assert_same_rows(store.read("stock_counts"), original_df)
    assert all(
        entry.name.startswith("draft-")
        for entry in SharedPath(store.spark, store.reports).entries()
    )

    reports = run_import(store, store.read("raw_counts"), RUN).reports
    assert len(reports) == 2 and all(
        report.path.endswith(RUN.id) for report in reports.values()
    )
    first_run_df = store.read("stock_counts")
    run_import(store, store.read("raw_counts"), RUN)
    assert first_run_df.count() == 2
    assert_same_rows(store.read("stock_counts"), first_run_df)


def test_append_creates_one_sheet_applies_defaults_and_quarantines_rejected_rows(
    make_store,
):
    rows = [
        make_raw_count(1, quantity_text="", lot_text="N/A"),
        make_raw_count(2, company_text="9", lot_text="L" * 31),
    ]
    store = make_store(
        raw_counts=[*rows, make_raw_count(3)], stock_counts=[stock_count()]
    )
    for _ in range(2):
        accumulating.append_unchecked(store, store.read("raw_counts"), RUN)
    assert collect_sorted(
        store.read("stock_counts"),
        "sheet_id",
        "line_no",
        "processed_flag",
        "quantity",
        "lot_id",
    ) == [
        (7, 1, "F", 3, None),
        (8, 1, "F", None, "N/A"),
        (8, 2, "F", 5, None),
    ]
    rejected_df = store.read("refused_counts")
    assert collect_sorted(rejected_df, "company_text", "violations") == [
        ("9", "location_id,company_id,lot_id")
    ]


def test_merge_recovers_from_interruption_and_is_idempotent(make_store):
    existing_rows = [
        stock_count(1),
        stock_count(2, processed_flag="T"),
        stock_count(3, count_date=date(2024, 1, 1)),
    ]
    store = make_store(raw_counts=MIXED_VALIDITY_ROWS, stock_counts=existing_rows)
    with stopped_while_writing("stock_counts"):
        merges.merge_recounts(store, store.read("raw_counts"), RUN)
    assert store.read("stock_counts").count() == 3
    for _ in range(2):
        merged_rows = collect_sorted(
            merges.merge_recounts(store, store.read("raw_counts"), RUN),
            "origin",
            "sheet_id",
            "line_no",
        )
        assert merged_rows == [
            ("kept", 7, 2),
            ("kept", 7, 3),
            ("new", 8, 1),
            ("new", 8, 2),
        ]


def test_import_with_lots_produces_no_audit_findings(make_store):
    lot_controlled_product = {"product_code": "2", "variant_code": "20"}
    rows = [
        make_raw_count(n, lot_text=lot, **lot_controlled_product)
        for n, lot in enumerate([None, "l1", "L2", "L2", "L" * 31])
    ]
    store = make_store(raw_counts=[*rows, make_raw_count(9, lot_text="L3")])
    result = lots.run_import(store, store.read("raw_counts"), RUN)
    assert collect_sorted(store.read("stock_counts"), "lot_id") == [
        ("GERAL",),
        ("L1",),
        ("L2",),
        ("L2",),
        (None,),
    ]
    assert collect_sorted(store.read("product_lots"), "lot_id") == [
        ("GERAL",),
        ("L1",),
        ("L2",),
    ]
    assert collect_sorted(result.reports["rejected"].rows, "error_description") == [
        ("Dado em Lote invalido",)
    ]
    assert audits.find(store).isEmpty()
