"""Stock analytics derived from counts: valuation, variance and count coverage.

A series is one variant at one site. Window partitions over a series have one row per day, so their size is bounded.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    make_date,
    map_from_arrays,
    percentile_approx,
    row_number,
    when,
    xxhash64,
    year,
)

from stocktally.functions.rules import case_when
from stocktally.operators.joins import union_all
from stocktally.operators.ranking import with_running_totals
from stocktally.schemas import COST_TYPE, SERIES_KEY, SITE_KEY, VARIANT_KEY

# Upper bound of each class, as a cumulative share of the company's stock value.
ABC_CLASS_THRESHOLDS = {"A": Fraction(80, 100), "B": Fraction(95, 100)}


def latest_counts(counts: DataFrame) -> DataFrame:
    """Return the row count, unvalued row count and exact stock value on each series' latest count date."""
    line_value = col("quantity") * col("unit_cost")
    daily_totals = counts.groupBy(*SERIES_KEY, "count_date").agg(
        count("*").alias("row_count"),
        count_if(line_value.isNull()).alias("unvalued_rows"),
        F.sum(line_value).alias("stock_value"),
    )
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("count_date"))
    )
    return (
        daily_totals.withColumn("_recency", recency_rank)
        .filter(col("_recency") == 1)
        .drop("_recency")
    )


def valuation(counts: DataFrame) -> DataFrame:
    """Roll up the stock value of the latest counts by location, by company and in total."""
    rollup_totals = (
        latest_counts(counts)
        .rollup(*SITE_KEY)
        .agg(
            grouping_id().alias("_rolled_up"),
            F.sum("row_count").alias("row_count"),
            F.sum("unvalued_rows").alias("unvalued_rows"),
            coalesce(F.sum("stock_value"), lit(0)).alias("stock_value"),
        )
    )
    level = case_when(
        col("_rolled_up"), {0b00: "location", 0b01: "company", 0b11: "total"}
    )
    return rollup_totals.select(
        level.alias("level"), *SITE_KEY, "row_count", "unvalued_rows", "stock_value"
    )


def abc_classes(counts: DataFrame) -> DataFrame:
    """Classify each company's variants by cumulative stock value: A for the first 80%, B up to 95%, otherwise C."""
    value = col("stock_value")
    variant_values = (
        latest_counts(counts)
        .groupBy("company_id", *VARIANT_KEY)
        .agg(F.sum(value).alias("stock_value"))
    )
    measures = {"value_rank": lit(1), "held": value}
    ranked = with_running_totals(
        variant_values.filter(value > 0),
        [value.desc(), *VARIANT_KEY],
        measures,
        group=["company_id"],
    )
    # Leave three digits of precision headroom so Spark computes the difference and products below without rounding.
    decimal_type = "decimal(35,9)"
    cumulative_value = col("held").cast(decimal_type)
    total_value = col("held_total").cast(decimal_type)
    preceding_value = (cumulative_value - value.cast(decimal_type)).cast(decimal_type)
    class_cases = [
        when(
            preceding_value * threshold.denominator < total_value * threshold.numerator,
            name,
        )
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked.select(
        *variant_values.columns,
        "value_rank",
        coalesce(*class_cases, lit("C")).alias("abc_class"),
        (cumulative_value.cast("double") / total_value.cast("double")).alias(
            "cumulative_share"
        ),
    )


def count_variance(counts: DataFrame) -> DataFrame:
    """Compare each day's counted quantity with the previous count of the same variant and site."""
    quantity = col("quantity")
    daily_totals = (
        counts.filter(quantity.isNotNull())
        .groupBy(*SERIES_KEY, "count_date")
        .agg(F.sum(quantity).alias("quantity"))
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("count_date")
    with_previous = daily_totals.withColumns(
        {
            "previous_date": lag("count_date").over(window),
            "previous_quantity": lag(quantity).over(window),
        }
    )
    return with_previous.withColumns(
        {
            "change": quantity - col("previous_quantity"),
            "days_between": datediff("count_date", "previous_date"),
        }
    )


def coverage(
    balances: DataFrame, counts: DataFrame, recent_days: int = 90
) -> DataFrame:
    """Count each site's stocked variants (recently counted, overdue, never counted) and recent unstocked ones.

    A count is recent if it falls within the ``recent_days`` ending on the table's latest count date.
    """
    is_stocked = col("_stocked")
    last_count_date = col("count_date")
    stocked_variants = (
        balances.select(*SERIES_KEY).dropna().withColumn("_stocked", lit(True))
    )
    variants = (
        union_all([stocked_variants, counts.select(*SERIES_KEY, last_count_date)])
        .groupBy(*SERIES_KEY)
        .agg(
            (count(is_stocked) > 0).alias("_stocked"),
            F.max(last_count_date).alias("count_date"),
        )
        .withColumn(
            "_recent",
            datediff(counts.agg(F.max(last_count_date)).scalar(), last_count_date)
            < recent_days,
        )
    )
    is_recent = col("_recent")
    return variants.groupBy(*SITE_KEY).agg(
        count_if(is_stocked).alias("stocked"),
        count_if(is_stocked & is_recent).alias("counted"),
        count_if(is_stocked & ~is_recent).alias("overdue"),
        count_if(is_stocked & last_count_date.isNull()).alias("never_counted"),
        count_if(~is_stocked & is_recent).alias("unstocked"),
    )


def distinct_variants(counts: DataFrame) -> DataFrame:
    """Estimate the number of distinct variants counted per company and month, per company and overall.

    HyperLogLog sketches are built once per company and month, then merged in a rollup. The standard error is 0.8%.
    """
    month = make_date(year("count_date"), F.month("count_date"), lit(1)).alias(
        "count_month"
    )
    monthly_sketches = counts.groupBy("company_id", month).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*VARIANT_KEY), 14).alias("sketch"),
    )
    return monthly_sketches.rollup("company_id", "count_month").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("variants"),
    )


def quantiles(counts: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Estimate quantiles of each company's quantities and costs, with a rank error of at most 0.1%."""
    # percentile_approx uses doubles, which represent these values exactly once scaled to integer micros.
    measures = ["quantity", "unit_cost"]
    scaled_counts = counts.withColumns(
        {name: (col(name) * 10**6).cast("bigint") for name in measures}
    )
    estimates = (
        scaled_counts.unpivot("company_id", measures, "measure", "value")
        .dropna()
        .groupBy("company_id", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                "value", [percent / 100 for percent in percents], 1000
            ).alias("estimates"),
        )
    )
    estimates_by_percent = map_from_arrays(lit(list(percents)), "estimates")
    return estimates.select(
        "*", explode(estimates_by_percent).alias("percent", "value")
    ).select(
        "company_id",
        "measure",
        "percent",
        "value_count",
        (col("value").cast("decimal(15,0)") / 10**6).cast(COST_TYPE).alias("estimate"),
    )
