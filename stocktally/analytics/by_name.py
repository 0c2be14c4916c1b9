"""Registry of the analyses and models that require only tables as input."""

from pyspark.sql import DataFrame

from stocktally.analytics import (
    counted_costs,
    deliveries,
    master_data,
    sheets,
    similar_names,
    stock,
)
from stocktally.learning import unit_costs
from stocktally.sources.tables import TableSource, require_tables
from stocktally.streaming import counts

# Analysis name -> (function, input tables in argument order).
ANALYSES = {
    "field-profile": (deliveries.profile_fields, ["raw_counts"]),
    "resent-files": (deliveries.resent_files, ["raw_counts"]),
    "frequent-barcodes": (deliveries.frequent_barcodes, ["raw_counts"]),
    "sheet-integrity": (sheets.sheet_integrity, ["stock_counts"]),
    "repeated-counts": (sheets.repeated_counts, ["stock_counts"]),
    "recount-sample": (sheets.recount_sample, ["stock_counts"]),
    "valuation": (stock.valuation, ["stock_counts"]),
    "abc-classes": (stock.abc_classes, ["stock_counts"]),
    "variance": (stock.count_variance, ["stock_counts"]),
    "coverage": (stock.coverage, ["stock_balances", "stock_counts"]),
    "distinct-variants": (stock.distinct_variants, ["stock_counts"]),
    "quantiles": (stock.quantiles, ["stock_counts"]),
    "cost-outliers": (counted_costs.cost_outliers, ["stock_counts", "price_policies"]),
    "trimmed-costs": (counted_costs.trimmed_costs, ["stock_counts"]),
    "estimated-costs": (unit_costs.estimate_costs, ["products", "stock_counts"]),
    "ambiguous-keys": (
        master_data.ambiguous_keys,
        ["product_variants", "box_barcodes", "product_crosswalk"],
    ),
    "duplicate-variants": (
        master_data.duplicate_variants,
        ["product_variants", "box_barcodes"],
    ),
    "similar-names": (similar_names.similar_products, ["products"]),
    "latest-counts": (counts.latest_day, [counts.LATEST_COUNTS_TABLE]),
    "sheet-findings": (counts.per_sheet, [counts.SHEET_FINDINGS_TABLE]),
}


def analyse(tables: TableSource, name: str) -> DataFrame:
    analysis_fn, input_tables = ANALYSES[name]
    require_tables(tables, input_tables)
    return analysis_fn(*map(tables.read, input_tables))
