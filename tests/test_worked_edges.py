"""Test edge cases against hand-computed results: boundaries, ties, duplicates, and null versus empty values."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from stocktally.analytics.deliveries import frequent_barcodes
from stocktally.functions.numbers import decimal_comma_amount
from stocktally.queries.analytics import counts, deliveries
from stocktally.queries.audits import counts as count_audits
from stocktally.queries.audits import master_data
from stocktally.queries.imports import gated
from stocktally.queries.learning import held_out
from stocktally.queries.upkeep import stock_tables
from tests.support import make_raw_count, stock_count, collect_sorted

DAY = date(2024, 2, 29)


@pytest.fixture
def run(spark, make_folder):
    """Return a function that runs a query on the small master dataset and the given tables."""
    return lambda query, **tables: query(spark, make_folder(**tables)).toArrow()


def variant(
    number: int, barcode: int | None = None, lot_flag: str | None = "F"
) -> tuple:
    return number, number, None, None, barcode, None, lot_flag, "F"


def numbered(*row_overrides: dict) -> list[dict]:
    return [
        make_raw_count(row_id, **overrides)
        for row_id, overrides in enumerate(row_overrides)
    ]


def test_decimal_comma_parsing_returns_null_for_ambiguous_or_invalid_numbers(spark):
    cases = {
        "1.234,5": "1234.5",
        "1234,5678": "1234.567",
        "1.234.567": "1234567",
        ",5": "0.5",
        "R$ 1.000,00 un.": "1000",
        "12.50": "12.5",
        "0.125": "0.125",
        "1234.567": "1234.567",
        "-1,5": "0",
        None: "0",
        **dict.fromkeys(
            ["1.234", "1,234.50", "1,2,3", "12.34,5", "1e3", "1.000.000.000"]
        ),
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    actual = dict(df.select("text", decimal_comma_amount(col("text"), 3)).collect())
    assert actual == {text: value and Decimal(value) for text, value in cases.items()}


def test_ambiguous_number_fails_second_gate(run):
    rows = numbered(
        {"quantity_text": "1.234.567"},
        {"quantity_text": "1.234"},
        {"cost_text": "1,234.50"},
    )
    actual = run(gated.import_with_decimal_commas, raw_counts=rows)
    assert collect_sorted(actual, "row_id", "failed_gate", "quantity") == [
        (0, None, 1234567),
        (1, 2, None),
        (2, 2, None),
    ]


def test_suggestions_distinguish_products_differing_only_in_token_suffix(run):
    names = {number: f"Parafuso ref{1000000 + number}" for number in range(1, 601)}
    after_training_cutoff = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [
        make_raw_count(
            n, product_code=str(n), variant_code=str(n), description=f"{name} cx"
        )
        | ({"received_at": after_training_cutoff} if n > 20 else {})
        for n, name in names.items()
    ]
    tables = {
        "raw_counts": rows,
        "products": list(names.items()),
        "product_variants": list(map(variant, names)),
    }
    actual = run(held_out.learn_product_from_description, **tables)
    assert collect_sorted(actual, "row_id", "suggested_product_id") == [
        (number, number) for number in range(21, 601)
    ]


def test_sites_are_resolved_strictly(run):
    raw_sites = [("01", "1"), ("2", "1"), ("2", "2"), ("9", "2"), ("E1", "1")]
    rows = numbered(
        *(
            {"company_text": company, "location_text": location}
            for company, location in raw_sites
        )
    )
    actual = collect_sorted(run(gated.resolve_sites_gated, raw_counts=rows))
    assert actual == [
        (0, 1, 1),
        (1, 2, None),
        (2, 2, 2),
        (3, None, None),
        (4, None, None),
    ]


def test_control_totals_include_only_loaded_rows(run):
    rows = numbered(
        {"location_text": "2"}, {}, {"quantity_text": "0"}, {"cost_text": None}
    )
    actual = collect_sorted(run(gated.sheet_control_totals, raw_counts=rows))
    assert actual == [
        (1, 1, 1, DAY, 2, 1, 2, 10, 32.5),
        (2, 1, 2, DAY, 1, 3, 3, 5, 12.5),
    ]


def test_price_and_cost_audits_trigger_at_their_thresholds(run):
    costs = {
        1: (2, 0),
        2: (2, 0),
        3: (2, 0),
        4: (2, 10),
        5: (2, -1),
        6: (0, 0),
        7: (0, 10**9),
        9: (2, 0),
    }
    policies = [
        (n, n, 1, 0, managerial, invoice, None)
        for n, (managerial, invoice) in costs.items()
    ]
    policies += [
        policies[0],
        (9, 9, 1, 0, 2, 0, 0),
        (99, 99, 7, 0, 0, "999999999.9999999", 0),
    ]
    prices = [
        (1, "9.99"),
        (1, "9.99"),
        (2, 2),
        (3, 10),
        (4, "1.99"),
        (5, -1),
        (6, 3),
        (7, None),
        (8, 3),
        (9, 3),
    ]
    actual = run(
        master_data.audit_prices_and_costs,
        companies=[(1, "North")],
        product_variants=list(map(variant, range(1, 11))),
        price_policies=policies,
        selling_prices=[(n, n, 1, price) for n, price in [*prices, (9, None)]],
    )
    assert collect_sorted(actual, "variant_id", "audit") == [
        (3, "far_above_cost"),
        (4, "below_cost"),
        (5, "negative_cost"),
        (5, "negative_price"),
        (5, "unset_price"),
        (6, "unset_cost"),
        (7, "oversized_cost"),
        (7, "unset_price"),
        (8, "missing_policy"),
        (9, "conflicting_costs"),
        (9, "conflicting_prices"),
        (10, "missing_policy"),
        (99, "missing_price"),
        (99, "unknown_company"),
        (99, "unknown_variant"),
    ]


def test_each_supplier_audit_triggers(run):
    links = [(1, 1), (1, 1), (1, 9), (1, None), (2, 2), (3, 1), (4, 1), (5, 1)]
    suppliers = [
        (1, "In use", "F"),
        (1, "In use", "t"),
        (2, "Gone", "T"),
        (2, "Gone", "F"),
    ]
    actual = run(
        master_data.audit_product_suppliers,
        product_suppliers=links,
        supplier_register=suppliers,
    )
    assert collect_sorted(actual, "product_id", "supplier_id", "audit") == [
        (1, 1, "repeated_link"),
        (1, 9, "unknown_supplier"),
        (1, None, "incomplete_link"),
        (2, 2, "inactive_supplier"),
        (2, None, "no_active_supplier"),
        (3, 1, "inactive_product"),
        (5, 1, "unknown_product"),
    ]


def test_abc_classes_change_at_exactly_80_and_95_percent(run):
    rows = [
        stock_count(variant_id=n, quantity=value, unit_cost=1)
        for n, value in enumerate([5, 40, 40, 15, 0])
    ]
    actual = collect_sorted(
        run(counts.abc_classes, stock_counts=rows),
        "value_rank",
        "variant_id",
        "abc_class",
    )
    assert actual == [(1, 1, "A"), (2, 2, "A"), (3, 3, "B"), (4, 0, "C")]


def test_coverage_recency_window_includes_ninetieth_day(run):
    ages = {1: 0, 2: 89, 3: 90, 5: 89, 6: 90}
    rows = [
        stock_count(variant_id=n, count_date=DAY - timedelta(age), quantity=None)
        for n, age in ages.items()
    ]
    balances = [(1, n, 1, 1, None) for n in (1, 1, 2, 3, 4, None)]
    assert collect_sorted(
        run(counts.count_coverage, stock_counts=rows, stock_balances=balances)
    ) == [(1, 1, 4, 2, 1, 1, 1)]


def test_variance_skips_days_with_null_quantity(run):
    observations = [(0, 4), (0, -1), (1, None), (3, 0)]
    rows = [
        stock_count(count_date=DAY + timedelta(days), quantity=quantity)
        for days, quantity in observations
    ]
    assert [
        row[4:] for row in collect_sorted(run(counts.count_variance, stock_counts=rows))
    ] == [
        (DAY, 3, None, None, None, None),
        (DAY + timedelta(3), 0, DAY, 3, -3, 3),
    ]


def test_sheet_integrity_reports_gaps_and_duplicates(run):
    rows = [
        *map(stock_count, [3, 3, 5]),
        stock_count(9, location_id=2),
        stock_count(4, sheet_id=8),
    ]
    actual = collect_sorted(run(count_audits.sheet_integrity, stock_counts=rows))
    assert actual == [(7, 4, 3, 9, 4, 3, 1, 2), (8, 1, 4, 4, 0, 0, 0, 1)]


def test_cost_off_by_factor_of_exactly_five_is_outlier(run):
    costs = [20, "19.999999", "0.8", "0.800001", 0, None]
    rows = [stock_count(line, unit_cost=cost) for line, cost in enumerate(costs)]
    actual = collect_sorted(
        run(counts.counted_cost_outliers, stock_counts=rows),
        "line_no",
        "direction",
        "ratio",
    )
    assert actual == [(0, "high", 5), (2, "low", 0.2)]


def test_repeated_counts_distinguish_null_and_empty_lots(run):
    rows = [
        stock_count(),
        stock_count(sheet_id=8, quantity=-1),
        stock_count(lot_id="A"),
    ]
    rows += [stock_count(lot_id="", quantity=None)] * 2
    actual = [
        row[5:]
        for row in collect_sorted(run(counts.repeated_counts, stock_counts=rows))
    ]
    assert actual == [("", 2, 1, None, None, None), (None, 2, 2, 2, -1, 3)]


def test_file_is_flagged_as_resent_only_if_row_multisets_match(run):
    files = {
        "b": ["1", "1", ""],
        "a": ["", "1", "1"],
        "c": ["1", "", ""],
        "d": ["1", "1", None],
    }
    rows = numbered(
        *(
            {"file_name": name, "lot_text": lot}
            for name, lots in files.items()
            for lot in lots
        )
    )
    actual = collect_sorted(run(deliveries.resent_files, raw_counts=rows))
    assert actual == [
        ("a", 3, "a", False),
        ("b", 3, "a", True),
        ("c", 3, "c", False),
        ("d", 3, "d", False),
    ]


def test_profile_handles_mixed_and_all_null_columns(run):
    lots = [None, "", " \t", " ", "b", "b", "a", "a", "é" * 100, "x" * 101]
    profile = run(
        deliveries.profile_count_columns,
        raw_counts=numbered(*({"lot_text": lot} for lot in lots)),
    )
    stats_by_column = {row[0]: row[1:] for row in collect_sorted(profile)}
    assert stats_by_column["lot_text"] == (1, 2, 7, 101, 1, "a", 2)
    assert stats_by_column["description"] == (10, 0, 0, None, 0, None, 0)


def test_frequent_barcode_counts_accumulate_across_sketch_merges(spark):
    barcode = (
        "case when id % 500 = 0 then 1 when id between 1 and 260 then 2 else id + 9 end"
    )
    df = spark.range(130_000, numPartitions=130).selectExpr(
        f"string({barcode}) as barcode_text"
    )
    actual = collect_sorted(frequent_barcodes(df))
    assert [(barcode, total) for barcode, _, total in actual] == [
        ("1", 130_000),
        ("2", 130_000),
    ]
    assert all(abs(estimate - 260) <= 130 for _, estimate, _ in actual)


def test_orphan_references_count_duplicates_and_skip_null_ids(run):
    tables = {
        "stock_counts": [stock_count(company_id=5)] * 2,
        "stock_balances": [(None, 99, 8, 1, None)],
    }
    assert collect_sorted(run(master_data.orphan_references, **tables)) == [
        ("product_crosswalk", "variant", "9/90", 1),
        ("stock_balances", "location", "8", 1),
        ("stock_counts", "company", "5", 2),
    ]


def test_lookup_keys_are_ambiguous_only_with_distinct_non_null_targets(run):
    crosswalk = [
        ("A", "", 2, 1),
        ("A", "", 1, 5),
        ("a", "", 3, 3),
        ("a", "", 3, 3),
        ("a", "", 4, None),
    ]
    actual = collect_sorted(
        run(master_data.ambiguous_lookup_keys, product_crosswalk=crosswalk)
    )
    assert actual == [
        ("barcode", "7003", "", 2, 1, 10),
        ("legacy_code", "A", "", 2, 1, 5),
    ]


def test_null_lot_counts_as_registered(run):
    lots = [(None, 1, 10), (None, 1, 10), ("L", None, 20), ("L", 9, 30)]
    assert collect_sorted(run(stock_tables.has_lot, product_lots=lots)) == [
        (1, 10, "S"),
        (2, 20, "N"),
        (3, 30, "N"),
    ]
