"""Tests for multi-part reports and the general audit job that writes them."""

import pytest

from stocktally.plans import general_audit
from stocktally.sources.report_parts import read_report_parts, write_parts
from stocktally.sources.tables import TableFolder
from tests.support import RUN, assert_same_rows, settings, stock_count


def test_part_files_are_full_and_sorted_with_skewed_sort_key(spark, tmp_path):
    df = spark.range(1010, numPartitions=4).selectExpr(
        "if(id < 1000, 'large', 'large_1x') as report",
        "case when id % 100 = 0 then null when id % 3 = 0 then id * 37 % 1000 else 500 end as product_id",
        "'a;\"b\"\\nç ' || id as note",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_parts(df, str(tmp_path), ["product_id"], 150, {"note": "Nota"})
    files = sorted(tmp_path.glob("*.csv"))
    assert [file.name for file in files] == [
        *(f"large_0000{part}.csv" for part in range(1, 8)),
        "large_1x_00001.csv",
    ]
    assert all(file.read_bytes().startswith(b"product_id;Nota\r\n") for file in files)
    assert not [entry for entry in tmp_path.iterdir() if entry.is_dir()]

    reloaded_df = read_report_parts(
        spark,
        str(tmp_path),
        ["large", "large_1x"],
        df.drop("report").schema,
        {"note": "Nota"},
    )
    assert_same_rows(reloaded_df.select(*df.columns), df)
    large_report_rows = sorted(
        (row.part_no, row.place, row.product_id)
        for row in reloaded_df.collect()
        if row.report == "large"
    )
    assert [part for part, *_ in large_report_rows] == [
        line // 150 + 1 for line in range(1000)
    ]
    ids = [product_id for *_, product_id in large_report_rows]
    assert ids == [None] * 10 + sorted(ids[10:])


def test_audit_area_failure_aborts_job_and_keeps_completed_reports(
    spark, make_folder, tmp_path, monkeypatch
):
    def fail(tables):
        raise OSError("made up for this test")

    monkeypatch.setitem(
        general_audit.AUDIT_AREAS,
        "prices",
        general_audit.AUDIT_AREAS["prices"]._replace(find=fail),
    )
    counts = [stock_count(variant_id=30)] * 3 + [
        stock_count(product_id=2, variant_id=20)
    ]
    with pytest.raises(general_audit.AuditAreaError, match="prices"):
        general_audit.run_general_audit(
            TableFolder(spark, make_folder(stock_counts=counts)), str(tmp_path), RUN, 2
        )
    (report_dir,) = tmp_path.iterdir()
    reports = {
        file.name: file.read_text().splitlines() for file in report_dir.glob("*.csv")
    }
    assert {
        name: (len(lines) - 1, lines[0].count(";") + 1)
        for name, lines in reports.items()
    } == {
        f"stock_inactive_product_{RUN.id}_00001.csv": (2, 10),
        f"stock_inactive_product_{RUN.id}_00002.csv": (1, 10),
        f"stock_missing_lot_{RUN.id}_00001.csv": (1, 8),
    }
