"""End-to-end CLI tests, from file ingestion to database export."""

from pathlib import Path

import pytest

from stocktally.cli import main
from stocktally.plans import audits, gated
from stocktally.queries.files.database import create_embedded_database_url
from stocktally.sources.store import Store
from stocktally.sources.tables import require_tables
from tests.support import (
    HEADER_LINE,
    assert_same_rows,
    make_count_line,
    make_raw_count,
    read_report_text,
    stock_count,
    collect_sorted,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stocktally(store):
    return lambda *args: main(
        [*map(str, args), "--store", store.root, "--run-time", "2025-05-01T08:30:00"]
    )


@pytest.fixture
def count_file(tmp_path):
    (tmp_path / "in").mkdir()
    file = tmp_path / "in" / "count.csv"
    file.write_text(
        "\n".join(
            [
                HEADER_LINE,
                make_count_line(),
                make_count_line(product_code="3", variant_code="30"),
                "short",
            ]
        )
    )
    return file


def test_missing_master_table_fails_import_before_any_write(
    stocktally, count_file, tmp_path, capsys
):
    assert stocktally("import-folder", count_file.parent, "--tables", tmp_path) == 1
    assert "cannot be read" in capsys.readouterr().err
    assert not (tmp_path / "store").exists()


def test_invalid_or_missing_file_leaves_stock_counts_unchanged(
    stocktally, store, make_folder, count_file
):
    count_file.write_text("Name;Price\nRice;2\n")
    tables_dir = make_folder(stock_counts=[stock_count()])
    assert (
        stocktally(
            "import", count_file, "--rules", "accumulating", "--tables", tables_dir
        )
        == 1
    )
    assert stocktally("import", count_file.with_name("absent.csv")) == 1
    assert store.read("stock_counts").count() == 1


def test_import_folder_then_merge_and_audit(
    stocktally, store, make_folder, count_file, capsys
):
    assert (
        stocktally("import-folder", count_file.parent, "--tables", make_folder()) == 0
    )
    assert stocktally("merge", count_file) == 0
    assert stocktally("audit") == 0
    assert collect_sorted(store.read("stock_counts"), "sheet_id", "variant_id") == [
        (2, 10),
        (2, 30),
    ]
    assert "reports/inactive_product_20250501083000" in capsys.readouterr().out


@pytest.mark.parametrize("rules", ["gated", "accumulating", "lots"])
def test_import_single_file(stocktally, store, make_folder, count_file, capsys, rules):
    assert (
        stocktally("import", count_file, "--rules", rules, "--tables", make_folder())
        == 0
    )
    assert collect_sorted(store.read("stock_counts"), "line_no", "variant_id") == [
        (1, 10),
        (2, 30),
    ]
    assert "quarantined lines: 1" in capsys.readouterr().out


def test_store_setup_and_database_round_trip(stocktally, store, tmp_path):
    (tmp_path / "export.txt").write_bytes(b"'A',1,1,'T'\r\n'A',2,2,'T'\r\n")
    url = create_embedded_database_url(store.spark)
    assert stocktally("prepare") == stocktally("upkeep", "seed") == 0
    require_tables(
        store, [*gated.MASTER_TABLES, *audits.INPUT_TABLES, "stock_balances"]
    )
    assert stocktally("load-crosswalk", "products", tmp_path / "export.txt") == 0
    loaded_df = store.read("product_crosswalk")
    assert (
        stocktally("push", url, "product_crosswalk")
        == stocktally("merge-crosswalk", tmp_path / "export.txt")
        == 0
    )
    assert collect_sorted(store.read("product_crosswalk")) == [("A", "A", 2, 2)]
    assert stocktally("pull", url, "product_crosswalk") == 0
    assert_same_rows(store.read("product_crosswalk"), loaded_df)


def test_analyse_writes_report(stocktally, store, make_folder):
    assert (
        stocktally(
            "analyse",
            "valuation",
            "--tables",
            make_folder(stock_counts=[stock_count()]),
        )
        == 0
    )
    assert "total;;;1;0;6.000000000\r\n" in read_report_text(
        f"{store.reports}/valuation_20250501083000"
    )


def test_stream_processes_available_data(stocktally, store, make_folder):
    landing_path = f"{make_folder(raw_counts=[make_raw_count(1), make_raw_count(2)])}/raw_counts.parquet"
    assert stocktally("stream", "first-sightings", landing_path) == 0
    assert collect_sorted(store.read("first_sightings"), "row_id") == [(1,)]


def test_workflow_from_landing_files_to_closing_counts(
    stocktally, store, make_folder, count_file
):
    def run_at_hour(hour: int, *args: str) -> int:
        return main(
            [*args, "--store", store.root, "--run-time", f"2025-05-01T{hour}:00:00"]
        )

    count_file.write_text(
        "\n".join(
            [
                HEADER_LINE,
                make_count_line(),
                make_count_line(product_code="4", variant_code="4"),
            ]
        )
    )
    assert (
        stocktally(
            "land",
            count_file.parent,
            "--tables",
            make_folder(stock_counts=[stock_count()]),
        )
        == 0
    )
    assert (
        stocktally("validate") == stocktally("preview") == stocktally("worklist") == 0
    )
    assert "3.000;5.000;changed" in read_report_text(
        f"{store.reports}/preview_20250501083000"
    )
    assert "CPD;4;4;1;1;5.000;1" in read_report_text(
        f"{store.reports}/unresolved_keys_20250501083000"
    )
    assert (
        stocktally("analyse", "resent-files")
        == stocktally("stream", "delivery-spans")
        == 0
    )
    assert collect_sorted(store.read("delivery_spans"), "file_name", "row_count") == [
        ("count.csv", 2)
    ]

    assert (
        stocktally("import", "--continue-sheets")
        == run_at_hour(10, "retry", "2025-05-01T08:30:00")
        == 0
    )
    assert run_at_hour(11, "retry", "2020-01-01T00:00:00") == 1
    assert run_at_hour(12, "close") == 0
    assert collect_sorted(
        store.read("stock_counts"), "sheet_id", "variant_id", "processed_flag"
    ) == [(8, 10, "T"), (9, 4, "T")]


def test_build_index_then_publish_to_catalog_table(
    stocktally, store, make_folder, count_file, capsys
):
    assert (
        stocktally(
            "index",
            "--buckets",
            2,
            "--tables",
            make_folder(stock_counts=[stock_count()]),
        )
        == 0
    )
    assert stocktally("publish", "shop.counts", "append", "--stored-counts") == 1
    assert (
        main(
            [
                "publish",
                "shop.counts",
                "replace",
                "--stored-counts",
                "--store",
                store.root,
            ]
        )
        == 0
    )
    assert stocktally("publish", "shop.counts", "append", count_file) == 0
    assert "counts: 2 rows" in capsys.readouterr().out
    assert collect_sorted(
        store.spark.sql("SELECT sheet_id, variant_id FROM shop.counts")
    ) == [(7, 10), (8, 10), (8, 30)]


def test_general_audit_of_unreadable_tables_fails_and_writes_nothing(
    stocktally, make_folder, tmp_path, capsys
):
    tables_dir = make_folder(stock_counts=[stock_count(variant_id=30)])
    Path(tables_dir, "supplier_register.parquet").write_text(
        "made up for this test: not a table"
    )
    assert stocktally("general-audit", tables_dir, "--rows-per-file", 10) == 1
    assert (
        "supplier_register" in capsys.readouterr().err
        and not (tmp_path / "store").exists()
    )
