"""Test the output, failure recovery and idempotency of audit and maintenance jobs."""

from datetime import date
from pathlib import Path

import pytest

from stocktally.plans import audits, closing, catalog_audits, environment, lots, merges
from stocktally.schemas import TABLE_SCHEMAS
from stocktally.sources.store import Store
from stocktally.sources.tables import TableFolder, UnreadableTableError
from tests.support import (
    RUN,
    assert_same_rows,
    read_report_text,
    stock_count,
    stopped_while_writing,
    collect_sorted,
)

DAY = date(2025, 5, 1)


def export(*lines: str) -> list[tuple]:
    return [
        (line_id, "export", "export.txt", text) for line_id, text in enumerate(lines)
    ]


def test_sorted_reports_are_written_only_for_audits_with_findings(make_store):
    soap = {"product_id": 3, "variant_id": 30}
    cheese = {"product_id": 2, "variant_id": 20}
    counts = [
        stock_count(unit_cost=0, **cheese),
        stock_count(**soap),
        stock_count(unit_cost=None),
    ]
    store = make_store(stock_counts=counts)
    reports = audits.run_audits(store, store.reports, RUN).reports
    assert [audit for audit, report in reports.items() if not report.path] == [
        "unknown_lot",
        "unexpected_lot",
    ]
    assert reports["missing_lot"].path.endswith("/missing_lot_20250501000000")
    assert read_report_text(reports["missing_lot"].path) == (
        "IDPRODUTO;IDSUBPRODUTO;DESCRRESPRODUTO;FLAGLOTE;IDEMPRESA (BALANCO);IDLOCALESTOQUE (BALANCO);"
        "IDPLANILHA (BALANCO);IDLOTE (BALANCO)\r\n2;20;CHEESE;T;1;1;7;\r\n"
    )
    assert read_report_text(reports["missing_cost"].path).splitlines()[1:] == [
        "1;10;RICE;3.000;;1;North;1;Store room;7",
        "2;20;CHEESE;3.000;0.000000;1;North;1;Store room;7",
    ]


def test_audit_reports_round_trip_findings(spark, folders, tmp_path):
    result = audits.run_audits(
        TableFolder(spark, folders["awkward"]), str(tmp_path), RUN
    )
    for audit, report in result.reports.items():
        assert report.path
        assert_same_rows(
            report.rows,
            result.findings.filter(f"audit = '{audit}'").select(
                audits.get_audit_columns(audit)
            ),
        )


def test_audits_write_nothing_when_table_is_corrupt(spark, make_folder, tmp_path):
    folder = make_folder()
    Path(folder, "product_lots.parquet").write_text("not a table")
    with pytest.raises(UnreadableTableError, match="product_lots"):
        audits.run_audits(TableFolder(spark, folder), str(tmp_path), RUN)
    assert not list(tmp_path.iterdir())


def test_supplier_audit_detects_each_violation_type(spark, make_store):
    store = make_store()
    links_df = spark.sql(
        "FROM VALUES (1, 5), (1, 5), (2, 6), (3, 5), (4, 5), (9, 5) links(product_id, supplier_id)"
    )
    suppliers_df = spark.sql(
        "SELECT 5 AS supplier_id, 'Mill' AS supplier_name, 'F' AS inactive_flag"
    )
    products_df = store.read("products")
    variants_df = store.read("product_variants")
    findings_df = catalog_audits.supplier_findings(
        links_df, products_df, variants_df, suppliers_df
    )
    assert collect_sorted(findings_df, "audit", "product_id") == [
        ("inactive_product", 3),
        ("no_active_supplier", 2),
        ("repeated_link", 1),
        ("unknown_product", 9),
        ("unknown_supplier", 2),
    ]


def test_rerunning_prepare_preserves_counters_and_crosswalks(make_store):
    store = make_store(stock_counts=[stock_count()])
    environment.prepare(store)
    with store.commit() as commit:
        counters = environment.read_counters(store)
        environment.write_counters(
            store,
            commit,
            {name: counter.after(5) for name, counter in counters.items()},
        )
    assert collect_sorted(
        environment.prepare(store), "object_name", "action", "rows_after", "next_value"
    ) == [
        ("advance_id", "kept", None, 6),
        ("conversion_sheet_id", "kept", None, -6),
        ("party_crosswalk", "kept", 0, None),
        ("payable_id", "kept", None, 6),
        ("product_crosswalk", "kept", 2, None),
        ("receivable_id", "kept", None, 6),
        ("stock_counts", "emptied", 0, None),
    ]
    assert dict(store.read("stock_counts").dtypes) == TABLE_SCHEMAS["stock_counts"]


@pytest.mark.parametrize(
    ("table", "job", "added"),
    [
        ("product_lots", lots.ensure_default_lots, 1),
    ],
)
def test_backfills_are_append_only_and_idempotent(make_store, table, job, added):
    store = make_store(stock_balances=[(1, 10, 1, 1, None), (None, 10, 2, 1, DAY)])
    before_df = store.read(table)
    with stopped_while_writing(table):
        job(store)
    assert job(store).count() == added
    assert job(store).isEmpty()
    assert store.read(table).count() == before_df.count() + added
    assert before_df.exceptAll(store.read(table)).isEmpty()


def test_lot_repair_is_idempotent(make_store):
    cheese_counts = [
        stock_count(product_id=2, variant_id=20, lot_id=lot)
        for lot in (None, "L1", "", "")
    ]
    store = make_store(
        stock_counts=[
            *cheese_counts,
            stock_count(lot_id="X"),
            stock_count(variant_id=99, lot_id="Y"),
        ]
    )
    assert lots.repair_counts(store).count() == 4
    assert collect_sorted(store.read("stock_counts"), "lot_id") == [
        ("",),
        ("",),
        ("GERAL",),
        ("L1",),
        ("Y",),
        (None,),
    ]
    assert collect_sorted(store.read("product_lots"), "lot_id") == [
        ("",),
        ("GERAL",),
        ("L1",),
    ]
    assert lots.repair_counts(store).isEmpty()


def test_posting_counts_quarantines_incomplete_balances_and_is_idempotent(make_store):
    balances = [(1, 10, 1, 1, None), (None, 10, 1, 1, DAY)]
    store = make_store(
        stock_counts=[stock_count(), stock_count(location_id=2)],
        stock_balances=balances,
    )
    with stopped_while_writing("stock_balances"):
        merges.post_counts_to_balances(store)
    assert collect_sorted(merges.post_counts_to_balances(store), "action") == [
        ("inserted",),
        ("updated",),
    ]
    assert collect_sorted(merges.post_counts_to_balances(store), "action") == [
        ("unchanged",),
        ("unchanged",),
    ]
    assert collect_sorted(store.read("stock_balances_set_aside")) == [
        (None, 10, 1, 1, DAY)
    ]


def test_closing_posts_adjustments_exactly_once_after_interrupted_write(make_store):
    processed = {"processed_flag": "T"}
    earlier_date = {"count_date": date(2024, 1, 1)}
    rows = [
        *[
            stock_count(**processed, **earlier_date),
            stock_count(quantity=5),
            stock_count(quantity=1, unit_cost=None),
        ],
        *[
            stock_count(variant_id=11, **processed),
            stock_count(variant_id=11, **earlier_date),
        ],
        stock_count(variant_id=12, quantity=None),
        stock_count(variant_id=13, processed_flag="f"),
        stock_count(variant_id=30),
    ]
    store = make_store(stock_counts=rows)
    with stopped_while_writing("stock_adjustments"):
        closing.close_counts(store, RUN)
    assert [row[3:] for row in collect_sorted(closing.close_counts(store, RUN))] == [
        (10, "posted", date(2024, 2, 29), 3, 6, 6, 10),
        (11, "no_effect", date(2024, 2, 29), 3, 3, 6, 6),
        (12, "no_effect", None, 0, 0, 0, 0),
        (30, "inactive", None, None, None, None, None),
    ]
    assert closing.close_counts(store, RUN).isEmpty()
    assert collect_sorted(
        store.read("stock_adjustments"), "variant_id", "value_after"
    ) == [(10, 10)]
    assert collect_sorted(
        store.read("stock_counts").groupBy("processed_flag").count()
    ) == [("T", 7), ("f", 1)]
