"""Catalog audits: prices and costs per company, and product-supplier links."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from stocktally.functions.numbers import first_positive
from stocktally.functions.rules import ValidationRule, explode_error_messages
from stocktally.operators.combinations import find_missing_combinations
from stocktally.operators.costs import OUTLIER_FACTOR, COST_PRIORITIES
from stocktally.operators.joins import skew_aware_join, flag_matches, union_all
from stocktally.plans.audits import AuditResult
from stocktally.plans.runs import Run
from stocktally.schemas import AMOUNT_LIMIT, POLICY_KEY, VARIANT_KEY
from stocktally.session import run_concurrently
from stocktally.sources.reports import write_report
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import TableSource, require_tables

# Maps each audit to its SQL predicate, evaluated per variant and company.
PRICE_AUDITS = {
    "unknown_variant": "not variant_known",
    "unknown_company": "not company_known",
    "missing_policy": "not has_policy",
    "missing_price": "has_policy and not has_price",
    "unset_cost": "catalog_cost = 0",
    "unset_price": "has_price and coalesce(selling_price, 0) <= 0",
    "negative_cost": "least_cost < 0",
    "negative_price": "least_price < 0",
    "conflicting_costs": "costs_differ",
    "conflicting_prices": "prices_differ",
    "oversized_cost": f"catalog_cost >= {AMOUNT_LIMIT}",
    "below_cost": "selling_price > 0 and selling_price < catalog_cost",
    "far_above_cost": f"catalog_cost > 0 and selling_price >= {OUTLIER_FACTOR} * catalog_cost",
}
# SQL predicates evaluated per product-supplier link (LINK_AUDITS) and per active product (SUPPLY_AUDITS).
LINK_AUDITS = {
    "incomplete_link": "product_id is null or supplier_id is null",
    "repeated_link": "link_rows > 1",
    "unknown_product": "product_id is not null and product_state is null",
    "unknown_supplier": "supplier_id is not null and supplier_state is null",
    "inactive_product": "product_state = 'inactive'",
    "inactive_supplier": "supplier_state = 'inactive'",
}
SUPPLY_AUDITS = {
    "no_supplier": "suppliers = 0",
    "no_active_supplier": "suppliers > 0 and active_suppliers = 0",
}
PRICE_COLUMNS = [*POLICY_KEY, "catalog_cost", "selling_price"]
SUPPLIER_COLUMNS = [
    "product_id",
    "supplier_id",
    "product_name",
    "supplier_name",
    "link_rows",
]


def cost_findings(
    policies: DataFrame, prices: DataFrame, variants: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return one row per variant, company and failed audit in `PRICE_AUDITS`.

    Covers every pair that has a policy or a price, and every active variant at every company. ``catalog_cost``
    is the cost the gated import would use, and ``selling_price`` is the maximum price. Exact duplicates do not
    conflict, and null is treated as different from any number.
    """
    cost_priority = COST_PRIORITIES["managerial_first"]
    has_policy = count("_costs") > 0
    source_dfs = [
        policies.withColumn("_costs", struct(*cost_priority)),
        prices.withColumn("_price", struct("selling_price")),
    ]
    pricing_df = (
        union_all(source_dfs)
        .groupBy(*POLICY_KEY)
        .agg(
            has_policy.alias("has_policy"),
            (count("_price") > 0).alias("has_price"),
            coalesce(F.max(first_positive(cost_priority)), when(has_policy, 0)).alias(
                "catalog_cost"
            ),
            F.max("selling_price").alias("selling_price"),
            F.min(least(*cost_priority)).alias("least_cost"),
            F.min("selling_price").alias("least_price"),
            (F.min("_costs") != F.max("_costs")).alias("costs_differ"),
            (F.min("_price") != F.max("_price")).alias("prices_differ"),
        )
    )
    pricing_df = flag_matches(pricing_df, variants, VARIANT_KEY, "variant_known")
    pricing_df = flag_matches(pricing_df, companies, ["company_id"], "company_known")
    active_variants_df = variants.filter(col("inactive_flag") == "F").select(
        *VARIANT_KEY
    )
    missing_pairs_df = find_missing_combinations(
        active_variants_df,
        companies.select("company_id"),
        union_all([policies, prices]),
    )
    findings_df = pricing_df.select(
        _explode_failed_audits(PRICE_AUDITS), *PRICE_COLUMNS
    )
    return union_all(
        [findings_df, missing_pairs_df.withColumn("audit", lit("missing_policy"))]
    )


def supplier_findings(
    links: DataFrame, products: DataFrame, variants: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return one row per failed audit for each link (`LINK_AUDITS`) and each active product (`SUPPLY_AUDITS`).

    When flags conflict, a product is active if any variant is active, and a supplier is inactive if any of its rows
    is inactive. With neither flag, the state is 'unclear'. ``link_rows`` is the row count of the link, or of all the
    product's links for product-level findings.
    """

    def resolve_state(*flag_states: tuple[str, str]) -> Column:
        candidates = (
            when(bool_or(col("inactive_flag") == flag), state)
            for flag, state in flag_states
        )
        return coalesce(*candidates, lit("unclear"))

    active = ("F", "active")
    inactive = ("T", "inactive")
    product_states_df = (
        union_all([products.withColumn("_listed", lit(True)), variants])
        .groupBy("product_id")
        .agg(
            F.min("product_name").alias("product_name"),
            when(bool_or("_listed"), resolve_state(active, inactive)).alias(
                "product_state"
            ),
        )
    )
    supplier_states_df = suppliers.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("supplier_name"),
        resolve_state(inactive, active).alias("supplier_state"),
    )
    link_counts_df = links.groupBy("product_id", "supplier_id").agg(
        count("*").alias("link_rows")
    )
    link_counts_df = skew_aware_join(
        link_counts_df, supplier_states_df, ["supplier_id"]
    )
    supply_aggs = {
        "link_rows": F.sum("link_rows"),
        "suppliers": count("supplier_id"),
        "active_suppliers": count_if(col("supplier_state") == "active"),
    }
    supplier_counts_df = link_counts_df.groupBy("product_id").agg(
        *(expr.alias(name) for name, expr in supply_aggs.items())
    )
    active_products_df = skew_aware_join(
        product_states_df.filter("product_state = 'active'"),
        supplier_counts_df,
        ["product_id"],
    )
    link_findings_df = skew_aware_join(
        link_counts_df, product_states_df, ["product_id"]
    ).select(_explode_failed_audits(LINK_AUDITS), *SUPPLIER_COLUMNS)
    product_supply_df = active_products_df.fillna(0, list(supply_aggs))
    return union_all(
        [
            link_findings_df,
            product_supply_df.select(
                _explode_failed_audits(SUPPLY_AUDITS),
                "product_id",
                "product_name",
                "link_rows",
            ),
        ]
    )


class AuditGroup(NamedTuple):
    """A set of audits computed by one function from the same input tables, with a shared output schema."""

    name: str
    findings: Callable[..., DataFrame]
    inputs: Sequence[str]
    audits: Sequence[str]
    columns: Sequence[str]

    def find(self, tables: TableSource) -> DataFrame:
        return self.findings(*map(tables.read, self.inputs))


PRICE_AUDIT_GROUP = AuditGroup(
    "prices",
    cost_findings,
    ["price_policies", "selling_prices", "product_variants", "companies"],
    list(PRICE_AUDITS),
    PRICE_COLUMNS,
)
SUPPLIER_AUDIT_GROUP = AuditGroup(
    "suppliers",
    supplier_findings,
    ["product_suppliers", "products", "product_variants", "supplier_register"],
    [*LINK_AUDITS, *SUPPLY_AUDITS],
    SUPPLIER_COLUMNS,
)


def run_audits(
    tables: TableSource, group: AuditGroup, folder: str, run: Run
) -> AuditResult:
    """Run a group of audits and write a report to ``folder`` for each one with findings."""
    require_tables(tables, group.inputs)
    findings_df = materialize(group.find(tables), partition_by="audit").select(
        "audit", *group.columns
    )
    failed_audits = sorted(
        row["audit"] for row in findings_df.select("audit").distinct().collect()
    )
    audit_dfs = (
        findings_df.filter(col("audit") == audit).drop("audit")
        for audit in failed_audits
    )
    write_tasks = [
        partial(write_report, audit_df, folder, f"{audit}_{run.id}")
        for audit, audit_df in zip(failed_audits, audit_dfs)
    ]
    return AuditResult(
        findings_df,
        (
            dict(
                zip(
                    failed_audits,
                    run_concurrently(findings_df.sparkSession, *write_tasks),
                )
            )
            if failed_audits
            else {}
        ),
    )


def _explode_failed_audits(conditions: Mapping[str, str]) -> Column:
    return explode_error_messages(
        ValidationRule(F.expr(condition), audit)
        for audit, condition in conditions.items()
    ).alias("audit")
