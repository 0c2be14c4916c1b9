"""Analyses of the count table."""

from pyspark.sql import DataFrame, SparkSession

from stocktally.analytics import counted_costs, sheets, stock
from stocktally.sources.tables import TableFolder


def repeated_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Find items counted on multiple lines for the same site and day."""
    return sheets.repeated_counts(_counts(spark, folder))


def recount_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 5% random sample of each sheet's lines."""
    return sheets.recount_sample(_counts(spark, folder))


def counted_cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find counted costs that are above or below the catalog cost by a factor of five."""
    return counted_costs.cost_outliers(
        _counts(spark, folder), TableFolder(spark, folder).read("price_policies")
    )


def trimmed_reference_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each variant's mean counted cost, excluding outliers."""
    return counted_costs.trimmed_costs(_counts(spark, folder))


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stock value by location, by company and in total."""
    return stock.valuation(_counts(spark, folder))


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each company's variants as A, B or C by their share of its stock value."""
    return stock.abc_classes(_counts(spark, folder))


def count_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each count of a variant at a site with the previous count."""
    return stock.count_variance(_counts(spark, folder))


def count_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each site's stocked items that was counted in the last 90 days."""
    return stock.coverage(
        TableFolder(spark, folder).read("stock_balances"), _counts(spark, folder)
    )


def approx_distinct_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct variants counted per company and month, per company and overall."""
    return stock.distinct_variants(_counts(spark, folder))


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of each company's quantities and costs."""
    return stock.quantiles(_counts(spark, folder))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("stock_counts")
