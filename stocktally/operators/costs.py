"""Resolve catalog costs and fill in missing unit costs on count rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from stocktally import wording
from stocktally.functions.numbers import amount_type, first_positive
from stocktally.functions.rules import case_when
from stocktally.operators.joins import skew_aware_join, union_all
from stocktally.schemas import AMOUNT_LIMIT, POLICY_KEY, VARIANT_KEY

# The two fallback orders for the cost columns of a price policy.
COST_PRIORITIES = {
    "managerial_first": [
        "managerial_cost",
        "last_purchase_cost",
        "invoice_cost",
        "replacement_cost",
    ],
    "invoice_first": [
        "invoice_cost",
        "last_purchase_cost",
        "replacement_cost",
        "managerial_cost",
    ],
}
DEFAULT_COST = 1

# Two costs for the same item that differ by this factor are treated as a data error.
OUTLIER_FACTOR = 5


def resolve_catalog_costs(policies: DataFrame) -> DataFrame:
    """Return the first positive cost (or 0) in each priority order per variant and company; duplicates use the max."""
    return policies.groupBy(*POLICY_KEY).agg(
        *(
            coalesce(F.max(first_positive(cost_cols)), lit(0)).alias(name)
            for name, cost_cols in COST_PRIORITIES.items()
        )
    )


def with_company_cost_map(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``offers``, a map of company to the variant's managerial-first cost, to avoid a cost join on count rows."""
    map_entries = collect_list(struct("company_id", "managerial_first"))
    valid_costs = catalog.filter(
        col("company_id").isNotNull() & (col("managerial_first") > 0)
    )
    return skew_aware_join(
        index,
        valid_costs.groupBy(*VARIANT_KEY).agg(
            map_from_entries(map_entries).alias("offers")
        ),
        VARIANT_KEY,
    )


def with_company_cost(df: DataFrame) -> DataFrame:
    """Replace the ``offers`` map with ``offer``, the cost for the row's company, set where ``lacks_cost`` is true."""
    company_cost = when(col("lacks_cost"), try_element_at("offers", "company_id"))
    return df.withColumn("offer", company_cost).drop("offers")


def with_catalog_cost(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``offer``, the managerial-first cost, where ``lacks_cost`` is true. Other rows bypass the join."""
    catalog_costs = catalog.select(
        *POLICY_KEY, col("managerial_first").alias("offer")
    ).filter(col("offer") > 0)
    return union_all(
        [
            skew_aware_join(df.filter("lacks_cost"), catalog_costs, POLICY_KEY),
            df.filter(~col("lacks_cost")),
        ]
    )


def with_managerial_cost(df: DataFrame) -> DataFrame:
    """Add ``unit_cost``, ``cost_source`` and ``note``, using the input cost and falling back to ``offer``, then 1."""
    input_cost = col("input_cost")
    catalog_cost = col("offer")
    cost_source = col("cost_source")
    source_df = df.withColumn(
        "cost_source",
        when(input_cost > 0, "input")
        .when(catalog_cost > 0, "catalog")
        .otherwise("default"),
    )
    cost_by_source = {
        "input": input_cost,
        "catalog": floor(catalog_cost, 6),
        "default": DEFAULT_COST,
    }
    note_by_source = {
        "catalog": wording.COST_FROM_CATALOG,
        "default": wording.COST_BY_DEFAULT,
    }
    return source_df.withColumns(
        {
            "unit_cost": case_when(cost_source, cost_by_source).cast("decimal(30,6)"),
            "note": case_when(cost_source, note_by_source),
        }
    ).drop("offer")


def with_invoice_cost(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``unit_cost`` (two decimal places), ``cost_source`` and ``note``, using the invoice-first priority.

    A row without a price policy keeps its blank, zero or negative cost. ``cost_too_large`` flags a cost that
    would overflow the count table's column; ``unit_cost`` is then null.
    """
    return resolve_invoice_cost(with_invoice_catalog_cost(df, catalog))


def with_invoice_catalog_cost(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``invoice_first``, the catalog cost for the row's variant and company."""
    return skew_aware_join(df, catalog.select(*POLICY_KEY, "invoice_first"), POLICY_KEY)


def resolve_invoice_cost(df: DataFrame) -> DataFrame:
    """Add the columns described in `with_invoice_cost` to the output of `with_invoice_catalog_cost`."""
    input_cost = col("input_cost")
    catalog_cost = col("invoice_first")
    cost_source = col("cost_source")
    source_df = df.withColumn(
        "cost_source",
        when(col("cost_positive"), "input")
        .when(catalog_cost > 0, "catalog")
        .when(catalog_cost == 0, "default")
        .otherwise("unchanged"),
    )
    uses_fallback = cost_source.isin("catalog", "default")
    fallback_cost = when(catalog_cost == 0, DEFAULT_COST).when(
        catalog_cost < AMOUNT_LIMIT, floor(catalog_cost, 2)
    )
    return source_df.withColumns(
        {
            "unit_cost": when(
                uses_fallback, fallback_cost.cast(amount_type(2))
            ).otherwise(input_cost),
            "cost_too_large": when(
                uses_fallback, catalog_cost >= AMOUNT_LIMIT
            ).otherwise(col("cost_state") == "too_large"),
            "note": when(uses_fallback, wording.COST_CHANGED),
        }
    ).drop("invoice_first")
