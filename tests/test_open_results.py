"""Test approximations, sampling, similarity search and models against exact results and held-out data."""

import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from math import ceil, isfinite, log, sqrt
from random import Random
from statistics import mean, median

import pytest

from stocktally.queries import load_equivalent_sql
from stocktally.queries.analytics import counts, deliveries
from stocktally.queries.audits.master_data import similar_product_names
from stocktally.queries.learning import held_out
from tests.support import make_raw_count, sql, stock_count, collect_sorted


def query_grouped_values(folder: str, query: str) -> dict[tuple, list]:
    """Run a query and return the last column's values in ascending order, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in collect_sorted(sql(folder, query)):
        groups[tuple(key)].append(value)
    return groups


def test_approx_distinct_variants_are_within_five_percent(spark, folder):
    exact = sql(
        folder,
        """SELECT company_id, date_trunc('month', count_date)::DATE AS month, count(*) AS n,
            count(DISTINCT (product_id, variant_id)) FROM stock_counts GROUP BY ROLLUP (1, 2) HAVING n > 0""",
    )
    for actual, expected in zip(
        collect_sorted(counts.approx_distinct_variants(spark, folder)),
        collect_sorted(exact),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    values = query_grouped_values(
        folder,
        """SELECT company_id, measure, amount FROM (
            UNPIVOT (SELECT company_id, quantity::DECIMAL(15, 6) AS quantity, unit_cost FROM stock_counts)
            ON quantity, unit_cost INTO NAME measure VALUE amount)""",
    )
    estimates = collect_sorted(counts.approx_count_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == [
        (*key, percentile) for key in values for percentile in (50, 90, 99)
    ]
    for company, measure, percentile, size, estimate in estimates:
        assert size == len(values[company, measure])
        ranks = [
            rank
            for rank, value in enumerate(values[company, measure], 1)
            if value == estimate
        ]
        assert (
            min(abs(rank - size * percentile / 100) for rank in ranks)
            <= 0.005 * size + 1
        )


def assert_frequent_barcodes(spark, folder):
    texts = collect_sorted(sql(folder, "SELECT barcode_text FROM raw_counts"))
    exact_counts = Counter(
        filter(
            None, (re.sub("[^0-9]", "", text or "").lstrip("0") for (text,) in texts)
        )
    )
    total = exact_counts.total()
    actual = collect_sorted(deliveries.approx_frequent_barcodes(spark, folder))
    assert {row[0] for row in actual} >= {
        barcode for barcode, count in exact_counts.items() if count >= 0.002 * total
    }
    for barcode, estimate, total_rows in actual:
        assert total_rows == total
        assert (
            abs(estimate - exact_counts[barcode])
            <= 0.001 * total
            <= exact_counts[barcode]
        )


def test_frequent_barcodes(spark, folder):
    assert_frequent_barcodes(spark, folder)


def test_frequent_barcodes_when_cardinality_exceeds_sketch_capacity(spark, make_folder):
    barcodes = [*range(1000, 41000), *[1] * 9800, *[2] * 100, *[3] * 49]
    Random(1).shuffle(barcodes)
    rows = [
        make_raw_count(row_id, barcode_text=str(barcode))
        for row_id, barcode in enumerate(barcodes)
    ]
    assert_frequent_barcodes(spark, make_folder(raw_counts=rows))


def test_recount_sample_selects_five_percent_of_each_sheet(spark, folder):
    sheets = query_grouped_values(
        folder, "SELECT DISTINCT sheet_id, line_no FROM stock_counts"
    )
    sample = collect_sorted(counts.recount_sample(spark, folder))
    assert len(set(sample)) == len(sample)
    assert Counter(row[:1] for row in sample) == {
        sheet: ceil(len(lines) / 20) for sheet, lines in sheets.items()
    }
    assert all(
        line in sheets[sheet,] and size == len(sheets[sheet,])
        for sheet, line, size in sample
    )


def test_recount_sample_is_uniform_and_ignores_row_order_and_duplicates(
    spark, make_folder
):
    lines = [stock_count(line) for line in range(1, 20001)]
    sample = collect_sorted(
        counts.recount_sample(spark, make_folder(stock_counts=lines))
    )
    assert abs(
        mean((line - 0.5) / size for _, line, size in sample) - 0.5
    ) < 1.5 / sqrt(len(sample))
    assert sample == collect_sorted(
        counts.recount_sample(
            spark, make_folder(stock_counts=lines[::-1] + lines[:500])
        )
    )


def reference_trimmed_mean(costs: list[Decimal]) -> tuple:
    retained, num_trims = [Fraction(cost) for cost in costs], 0
    while num_trims < 10:
        mean_cost = mean(retained)
        variance = mean((cost - mean_cost) ** 2 for cost in retained)
        inliers = [
            cost
            for cost in retained
            if (cost - mean_cost) ** 2 <= Fraction(25, 4) * variance
        ]
        if inliers == retained:
            break
        retained, num_trims = inliers, num_trims + 1
    return (
        len(costs),
        len(retained),
        num_trims,
        pytest.approx(float(mean(retained)), rel=1e-12),
    )


def assert_trimmed_costs(spark, folder):
    costs = query_grouped_values(
        folder,
        "SELECT product_id, variant_id, unit_cost FROM stock_counts WHERE unit_cost > 0",
    )
    assert collect_sorted(counts.trimmed_reference_costs(spark, folder)) == [
        (*key, *reference_trimmed_mean(c)) for key, c in costs.items()
    ]


def test_trimmed_costs(spark, folder):
    assert_trimmed_costs(spark, folder)


def test_trimmed_costs_handle_threshold_overflow_and_max_iterations(spark, make_folder):
    max_cost = Decimal("999999999.999999")
    cost_series = [
        ["0.1"] * 25 + ["0.7"] * 4,
        ["0.1"] * 26 + ["0.7"] * 4,
        ["0.000001"] * 25000 + [max_cost] * 4000,
        [max_cost] * 20000 + [max_cost - Decimal("0.000001")],
        [1] * 8 + [5**power for power in range(1, 13)],
    ]
    rows = [
        stock_count(variant_id=variant, unit_cost=cost)
        for variant, costs in enumerate(cost_series)
        for cost in costs
    ]
    assert_trimmed_costs(spark, make_folder(stock_counts=rows))


def assert_similar_names(spark, folder):
    names = collect_sorted(
        sql(folder, "SELECT product_id, min(product_name) FROM products GROUP BY ALL")
    )
    normalized = {
        product: re.sub(" +", " ", name.lower()).strip(" ") for product, name in names
    }
    trigrams = {
        p: {name[i : i + 3] for i in range(len(name) - 2)}
        for p, name in normalized.items()
        if len(name) >= 3
    }
    scored_pairs = {
        (p, q, len(trigrams[p] & trigrams[q]) / len(trigrams[p] | trigrams[q]))
        for p, q in combinations(trigrams, 2)
    }
    expected = {pair for pair in scored_pairs if pair[2] >= 0.8}
    actual = collect_sorted(similar_product_names(spark, folder))
    missed = expected - set(actual)
    assert len(actual) == len(expected) - len(missed)
    assert len(missed) <= ceil(0.05 * len(expected)) and all(
        pair[2] < 1 for pair in missed
    )


def test_similar_names(spark, folder):
    assert_similar_names(spark, folder)


def test_similar_names_with_skewed_buckets_and_many_duplicates(spark, make_folder):
    rng = Random(2)
    prefix = "Stainless steel countersunk wood screw, zinc plated, box of 100, ref "
    names = [
        prefix + "".join(rng.choices("abcdefghjk", k=rng.randint(5, 14)))
        for _ in range(400)
    ]
    names += ["Generic item"] * 300 + ["generic items"]
    assert_similar_names(spark, make_folder(products=list(enumerate(names))))


def test_unit_cost_model_returns_observed_median_and_positive_estimates(spark, folder):
    expected_medians = sql(
        folder,
        """SELECT product_id, quantile_disc(unit_cost, 0.5) FILTER (unit_cost > 0)
           FROM (SELECT DISTINCT product_id FROM products) LEFT JOIN stock_counts USING (product_id) GROUP BY ALL""",
    )
    estimates = collect_sorted(held_out.learn_unit_costs(spark, folder))
    assert [row[:2] for row in estimates] == collect_sorted(expected_medians)
    assert all(isfinite(row[2]) and row[2] > 0 for row in estimates)


def test_unit_cost_model_outperforms_median_baseline(spark, data_dir):
    rows = collect_sorted(held_out.learn_unit_costs(spark, str(data_dir / "sf0.01")))
    log_pairs = [(log(label), log(estimate)) for _, label, estimate in rows if label]
    baseline = median(label for label, _ in log_pairs)
    assert len(log_pairs) >= 500
    assert mean(abs(label - estimate) for label, estimate in log_pairs) < 0.4 * mean(
        abs(y - baseline) for y, _ in log_pairs
    )


def test_unit_cost_model_has_no_target_leakage(spark, make_folder):
    products = [
        (product, f"kind{product % 5} size{product % 3} own{product}")
        for product in range(60)
    ]

    def predict_first_product_cost(observed_cost: int) -> float:
        rows = [
            stock_count(product_id=product, unit_cost=2 + product % 5)
            for product in range(1, 60)
        ]
        input_dir = make_folder(
            products=products,
            stock_counts=[*rows, stock_count(product_id=0, unit_cost=observed_cost)],
        )
        return collect_sorted(held_out.learn_unit_costs(spark, input_dir))[0][2]

    assert predict_first_product_cost(2) == pytest.approx(
        predict_first_product_cost(90000), rel=1e-6
    )


def query_rows_with_descriptions(folder: str) -> list[tuple]:
    query = f"""
        SELECT row_id, product_id, c.description,
            product_id IS NOT NULL AND received_at < TIMESTAMPTZ '2025-02-01 00:00:00+00' AS is_training
        FROM raw_counts
        JOIN ({load_equivalent_sql("clean_count_rows")}) c USING (row_id)
        JOIN ({load_equivalent_sql("resolve_products_gated")}) USING (row_id)
        WHERE c.description IS NOT NULL"""
    return collect_sorted(sql(folder, query))


def test_suggestions_cover_non_training_rows_and_depend_only_on_description(
    spark, folder
):
    test_rows = [row for row in query_rows_with_descriptions(folder) if not row[3]]
    predictions = collect_sorted(held_out.learn_product_from_description(spark, folder))
    assert [row[:2] for row in predictions] == [row[:2] for row in test_rows]
    assert len(
        {(row[2], prediction[2:]) for row, prediction in zip(test_rows, predictions)}
    ) == len({row[2] for row in test_rows})
    assert all(
        score is None if product is None else 0 <= score <= 1
        for *_, product, score in predictions
    )


def test_suggestions_meet_accuracy_thresholds_overall_and_on_unseen_descriptions(
    spark, data_dir
):
    rows = query_rows_with_descriptions(str(data_dir / "sf0.01"))
    train_descriptions = {
        description for _, _, description, is_training in rows if is_training
    }
    is_unseen = {
        row_id: description not in train_descriptions
        for row_id, _, description, _ in rows
    }
    predictions = collect_sorted(
        held_out.learn_product_from_description(spark, str(data_dir / "sf0.01"))
    )
    evaluated = [
        (label == suggested, is_unseen[row_id], score or 0)
        for row_id, label, suggested, score in predictions
        if label
    ]
    assert mean(correct for correct, _, _ in evaluated) >= 0.9
    assert mean(correct for correct, unseen, _ in evaluated if unseen) >= 0.7
    assert mean(score for correct, _, score in evaluated if correct) > mean(
        score for correct, _, score in evaluated if not correct
    )


OBSERVATIONS_SQL = """
    SELECT company_id, location_id, product_id, variant_id, count_date, sum(quantity)
    FROM stock_counts WHERE quantity > 0 AND count_date {} '2024-10-01' GROUP BY ALL"""


def test_forecast_covers_every_held_out_observation(spark, folder):
    forecast = collect_sorted(held_out.forecast_counts(spark, folder))
    assert [row[:-1] for row in forecast] == collect_sorted(
        sql(folder, OBSERVATIONS_SQL.format(">="))
    )
    assert all(isfinite(row[-1]) and row[-1] > 0 for row in forecast)


def test_forecast_outperforms_last_value_baseline(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    train_rows = collect_sorted(sql(input_dir, OBSERVATIONS_SQL.format("<")))
    latest_by_key = {row[:4]: row[5] for row in train_rows}
    median_quantity = median(row[5] for row in train_rows)
    forecast = collect_sorted(held_out.forecast_counts(spark, input_dir))
    baseline_error = mean(
        abs(log(latest_by_key.get(row[:4], median_quantity) / row[5]))
        for row in forecast
    )
    assert (
        mean(abs(log(row[6]) - log(row[5])) for row in forecast) < 0.85 * baseline_error
    )
