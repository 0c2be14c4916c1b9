"""The five consistency audits of the count table.

Counts are joined to variants on ``variant_id``, and flags and lots must match exactly. Each finding is a pair of
a count row and a variant row, so duplicate rows produce duplicate findings.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    when,
)

from stocktally.functions.rules import ValidationRule, any_of, explode_error_messages
from stocktally.operators.joins import skew_aware_join, flag_matches
from stocktally.plans.runs import Run
from stocktally.schemas import SITE_KEY, VARIANT_KEY
from stocktally.session import run_concurrently
from stocktally.sources.reports import Report, write_report
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import TableSource, require_tables
from stocktally.wording import AUDIT_HEADERS

VALUE_AUDITS = ("inactive_product", "missing_cost")
LOT_AUDITS = ("unknown_lot", "missing_lot", "unexpected_lot")
AUDITS = VALUE_AUDITS + LOT_AUDITS

# Maps each input table to the audits that require it.
INPUT_TABLES = {
    "stock_counts": AUDITS,
    "product_variants": AUDITS,
    "product_lots": ("unknown_lot",),
    "companies": VALUE_AUDITS,
    "stock_locations": VALUE_AUDITS,
}

FINDING_COLUMNS = [
    *VARIANT_KEY,
    "short_name",
    "lot_flag",
    "quantity",
    "unit_cost",
    "company_id",
    "company_name",
    "location_id",
    "location_name",
    "sheet_id",
    "lot_id",
]
_VALUE_ONLY_COLUMNS = ("quantity", "unit_cost", "company_name", "location_name")
_LOT_ONLY_COLUMNS = ("lot_flag", "lot_id")


@dataclass(frozen=True)
class AuditResult:
    findings: DataFrame
    reports: dict[str, Report]


def get_audit_columns(audit: str) -> list[str]:
    """Return the columns that the audit populates."""
    excluded_cols = _LOT_ONLY_COLUMNS if audit in VALUE_AUDITS else _VALUE_ONLY_COLUMNS
    return [column for column in FINDING_COLUMNS if column not in excluded_cols]


def variant_conditions() -> dict[str, Column]:
    """Return, for each audit, the predicate that selects the variant rows it applies to."""
    is_active = col("inactive_flag") == "F"
    return {
        "inactive_product": col("inactive_flag") == "T",
        "missing_cost": is_active,
        "unknown_lot": is_active,
        "missing_lot": is_active & (col("lot_flag") == "T"),
        "unexpected_lot": is_active & (col("lot_flag") == "F"),
    }


def count_conditions(
    is_same_product: Column, is_lot_registered: Column
) -> dict[str, Column]:
    """Return, for each audit, the predicate that flags a count row whose variant matches `variant_conditions`."""
    return {
        "inactive_product": lit(True),
        "missing_cost": is_same_product
        & (col("unit_cost").isNull() | (col("unit_cost") <= 0)),
        "unknown_lot": col("lot_id").isNotNull() & ~is_lot_registered,
        "missing_lot": col("lot_id").isNull(),
        "unexpected_lot": col("lot_id").isNotNull(),
    }


def find(tables: TableSource, audits: Sequence[str] = AUDITS) -> DataFrame:
    """Return the findings of the given audits, using one scan of the count table and one join to the variants."""
    counts_df = tables.read("stock_counts").withColumnRenamed(
        "product_id", "counted_product_id"
    )
    joined_df = skew_aware_join(
        counts_df, tables.read("product_variants"), ["variant_id"], "inner"
    )
    is_same_product = col("counted_product_id") == col("product_id")

    def build_rules(is_lot_registered: Column) -> list[ValidationRule]:
        variant_predicates = variant_conditions()
        count_predicates = count_conditions(is_same_product, is_lot_registered)
        return [
            ValidationRule(variant_predicates[audit] & count_predicates[audit], audit)
            for audit in audits
        ]

    # Filter before the remaining joins, keeping only rows that would be a finding if their lot were unknown.
    findings_df = joined_df.filter(
        any_of(rule.broken for rule in build_rules(lit(False)))
    )
    if "unknown_lot" in audits:
        findings_df = flag_matches(
            findings_df,
            tables.read("product_lots"),
            ["variant_id", "lot_id"],
            "_registered",
        )
    findings_df = findings_df.withColumn(
        "audit", explode_error_messages(build_rules(col("_registered")))
    )
    if set(audits) & set(VALUE_AUDITS):
        findings_df = _with_dimension_name(
            findings_df, tables.read("companies"), "company"
        )
        findings_df = _with_dimension_name(
            findings_df, tables.read("stock_locations"), "location"
        )
    audits_by_column = {
        column: [audit for audit in audits if column in get_audit_columns(audit)]
        for column in FINDING_COLUMNS
    }
    output_cols = (
        when(col("audit").isin(audit_names), col(column)).alias(column)
        for column, audit_names in audits_by_column.items()
        if audit_names
    )
    return findings_df.select("audit", *output_cols)


def _with_dimension_name(
    findings_df: DataFrame, dimension_df: DataFrame, dimension: str
) -> DataFrame:
    """Inner join value audit findings to the company or location dimension. Other findings pass through."""
    needs_name = col("audit").isin(*VALUE_AUDITS)
    join_key = col(f"{dimension}_id")
    names_df = dimension_df.select(
        join_key.alias("_id"), f"{dimension}_name", lit(True).alias("_named")
    )
    joined_df = skew_aware_join(
        findings_df.withColumn("_id", when(needs_name, join_key)), names_df, ["_id"]
    )
    return joined_df.filter(~needs_name | col("_named")).drop("_id", "_named")


def with_audit_flags(counts_df: DataFrame, tables: TableSource) -> DataFrame:
    """Add one boolean column per audit to ``counts_df``, indicating whether the row has a finding for that audit."""
    variants_df = tables.read("product_variants")
    variant_predicates = variant_conditions()
    variant_flags_df = variants_df.groupBy("variant_id").agg(
        *(bool_or(variant_predicates[name]).alias(name) for name in AUDITS)
    )
    joined_df = skew_aware_join(counts_df, variant_flags_df, ["variant_id"])
    joined_df = flag_matches(
        joined_df,
        variants_df.filter(variant_predicates["missing_cost"]),
        VARIANT_KEY,
        "_same_product",
    )
    joined_df = flag_matches(
        joined_df, tables.read("product_lots"), ["variant_id", "lot_id"], "_registered"
    )
    joined_df = flag_matches(
        joined_df, tables.read("companies"), ["company_id"], "_company"
    )
    joined_df = flag_matches(
        joined_df, tables.read("stock_locations"), ["location_id"], "_location"
    )
    count_predicates = count_conditions(col("_same_product"), col("_registered"))
    for name in VALUE_AUDITS:
        count_predicates[name] &= col("_company") & col("_location")
    flag_cols = (
        coalesce(col(name) & count_predicates[name], lit(False)).alias(name)
        for name in AUDITS
    )
    return joined_df.select(*counts_df.columns, *flag_cols)


def run_audits(
    tables: TableSource, folder: str, run: Run, audits: Sequence[str] = AUDITS
) -> AuditResult:
    """Run the audits and write a report to ``folder`` for each one with findings, using that audit's columns."""
    require_tables(
        tables,
        (
            table
            for table, required_by in INPUT_TABLES.items()
            if set(required_by) & set(audits)
        ),
    )
    lazy_findings_df = find(tables, audits)
    findings_df = materialize(lazy_findings_df, partition_by="audit").select(
        *lazy_findings_df.columns
    )

    def write_audit_report(audit: str) -> Report:
        audit_df = findings_df.filter(col("audit") == audit)
        if audit in VALUE_AUDITS:
            # Add the row's stored position to the sort key so that a heavily skewed variant can span several tasks.
            audit_df = audit_df.withColumn(
                "_place", monotonically_increasing_id()
            ).orderBy(*VARIANT_KEY, "_place")
        return write_report(
            audit_df.select(*get_audit_columns(audit)),
            folder,
            f"{audit}_{run.id}",
            AUDIT_HEADERS,
        )

    reports = run_concurrently(
        findings_df.sparkSession,
        *(partial(write_audit_report, audit) for audit in audits),
    )
    return AuditResult(findings_df, dict(zip(audits, reports)))


def count_findings_per_site(findings_df: DataFrame) -> DataFrame:
    return findings_df.groupBy("audit", *SITE_KEY).agg(
        count("*").alias("findings"), count_distinct("variant_id").alias("variants")
    )
