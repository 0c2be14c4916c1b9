"""Outlier detection for counted unit costs, against the catalog and within each variant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when

from stocktally.functions.numbers import integer_divide
from stocktally.operators.costs import OUTLIER_FACTOR, resolve_catalog_costs
from stocktally.operators.joins import skew_aware_join, union_all
from stocktally.schemas import POLICY_KEY, VARIANT_KEY
from stocktally.sources.scratch import materialize

MICROS_PER_UNIT = 10**6
# A squared cost has up to 30 digits. Sum its high and low parts separately to stay within 38-digit decimal precision.
SQUARE_SPLIT_BASE = 10**15


def cost_outliers(counts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the counts whose unit cost is at least five times, or at most a fifth of, the catalog cost."""
    unit_cost = col("unit_cost")
    catalog_cost = col("catalog_cost")
    catalog = resolve_catalog_costs(policies).select(
        *POLICY_KEY, col("managerial_first").alias("catalog_cost")
    )
    joined = skew_aware_join(
        counts.filter(unit_cost > 0),
        catalog.filter(catalog_cost > 0),
        POLICY_KEY,
        "inner",
    )
    return joined.filter(
        (unit_cost >= catalog_cost * OUTLIER_FACTOR)
        | (catalog_cost >= unit_cost * OUTLIER_FACTOR)
    ).select(
        "sheet_id",
        "line_no",
        "company_id",
        *VARIANT_KEY,
        unit_cost,
        catalog_cost,
        when(unit_cost > catalog_cost, "high").otherwise("low").alias("direction"),
        (unit_cost.cast("double") / catalog_cost.cast("double")).alias("ratio"),
    )


def trimmed_costs(counts: DataFrame, max_trims: int = 10) -> DataFrame:
    """Compute each variant's mean cost after iterative sigma clipping at 2.5 standard deviations.

    The counts are scanned once and aggregated into cost frequencies per variant. Only variants that still
    have outliers are processed in the next iteration.
    """
    cost_micros = (col("unit_cost") * MICROS_PER_UNIT).cast("bigint").alias("cost")
    frequencies = (
        counts.filter(col("unit_cost") > 0)
        .groupBy(*VARIANT_KEY, cost_micros)
        .agg(count("*").alias("rows"))
    )
    remaining = frequencies.withColumn("cost_rows", lit(None).cast("bigint"))
    final_stats = []
    for iteration in range(max_trims + 1):
        remaining = materialize(remaining)
        stats = materialize(
            _compute_cost_statistics(remaining).withColumn("rounds", lit(iteration))
        )
        needs_trim = col("has_outliers") & lit(iteration < max_trims)
        final_stats.append(stats.filter(~needs_trim))
        if stats.filter(needs_trim).isEmpty():
            break
        unconverged = skew_aware_join(
            remaining.drop("cost_rows"), stats.filter(needs_trim), VARIANT_KEY, "inner"
        )
        remaining = unconverged.filter(~_is_outlier(col("cost"))).select(
            remaining.columns
        )
    mean = (
        col("centre") + col("excess").cast("double") / col("kept_rows")
    ) / MICROS_PER_UNIT
    return union_all(final_stats).select(
        *VARIANT_KEY, "cost_rows", "kept_rows", "rounds", mean.alias("reference_cost")
    )


def _compute_cost_statistics(frequencies: DataFrame) -> DataFrame:
    """Compute integer sums of deviations (``excess``) and squared deviations from the floored mean (``centre``)."""
    total_cost = F.sum(_to_decimal(col("cost")) * col("rows"))
    row_count = F.sum("rows")
    centres = frequencies.groupBy(*VARIANT_KEY).agg(
        integer_divide(total_cost, row_count).alias("centre")
    )
    deviation, square_high, square_low = _deviation_terms(col("cost"))
    sum_terms = {
        "excess": deviation,
        "squares_high": square_high,
        "squares_low": square_low,
    }
    moments = (
        skew_aware_join(frequencies, centres, VARIANT_KEY)
        .groupBy(*VARIANT_KEY, "centre")
        .agg(
            coalesce(F.max("cost_rows"), row_count).alias("cost_rows"),
            row_count.alias("kept_rows"),
            F.min("cost").alias("least"),
            F.max("cost").alias("greatest"),
            *(
                F.sum(term * col("rows")).alias(name)
                for name, term in sum_terms.items()
            ),
        )
    )
    return moments.withColumn(
        "has_outliers", _is_outlier(col("least")) | _is_outlier(col("greatest"))
    )


def _is_outlier(cost: Column) -> Column:
    """Check whether a cost is more than 2.5 standard deviations from the mean.

    Integer arithmetic ensures that a cost exactly on the threshold is always kept. With n rows, deviation d,
    sum of deviations e and sum of squared deviations q, the condition is 4(nd - e)^2 > 25(nq - e^2), or
    25q - 4nd^2 + 8de < 29e^2/n.
    """
    row_count = col("kept_rows")
    deviation_sum = col("excess")
    deviation, square_high, square_low = _deviation_terms(cost)
    bound = integer_divide(
        deviation_sum * deviation_sum * 29 + row_count - 1, row_count
    )
    high_part = col("squares_high") * 25 - square_high * row_count * 4
    low_part = (
        col("squares_low") * 25
        - square_low * row_count * 4
        + deviation * deviation_sum * 8
        - bound
    )
    return (
        high_part
        + integer_divide(
            low_part - pmod(low_part, lit(SQUARE_SPLIT_BASE)), SQUARE_SPLIT_BASE
        )
        < 0
    )


def _deviation_terms(cost: Column) -> tuple[Column, Column, Column]:
    """Return a cost's deviation from ``centre``, and the high and low parts of the squared deviation."""
    deviation = _to_decimal(cost - col("centre"))
    return (
        deviation,
        _to_decimal(integer_divide(deviation * deviation, SQUARE_SPLIT_BASE)),
        deviation * deviation % SQUARE_SPLIT_BASE,
    )


def _to_decimal(column: Column) -> Column:
    return column.cast("decimal(18,0)")
