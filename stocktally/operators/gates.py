"""Validation checks that flag rows instead of splitting them, so valid and invalid rows are processed in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, length, lit, when

from stocktally.functions.rules import (
    ValidationRule,
    concat_error_messages,
    any_of,
    case_when,
)
from stocktally.operators.stages import add_codegen_barrier
from stocktally.schemas import (
    COUNT_REQUIRED_COLUMNS,
    COUNT_COLUMN_WIDTHS,
    TABLE_SCHEMAS,
)

MESSAGE_SEPARATOR = " | "

ValidationGates = dict[int, Sequence[ValidationRule]]


def apply_validation_gates(df: DataFrame, gates: ValidationGates) -> DataFrame:
    """Add ``failed_gate``, the first gate with a violated rule, and ``error_description``, that gate's errors."""
    sorted_gates = sorted(gates.items())
    first_failed_gate = coalesce(
        *(
            when(any_of(rule.broken for rule in rules), gate)
            for gate, rules in sorted_gates
        )
    )
    messages = {
        gate: concat_ws(MESSAGE_SEPARATOR, *(when(*rule) for rule in rules))
        for gate, rules in sorted_gates
    }
    validated_df = df.withColumn("failed_gate", first_failed_gate)
    return add_codegen_barrier(
        validated_df.withColumn(
            "error_description", case_when(col("failed_gate"), messages)
        ),
        "assessed",
    )


def passed_gate(gate: int) -> Column:
    """Return whether a row from `apply_validation_gates` passed all gates up to and including ``gate``."""
    return col("failed_gate").isNull() | (col("failed_gate") > gate)


def with_constraint_violations(
    df: DataFrame, overflow_flags: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``violations``: the columns of ``df`` that violate the count table's constraints, or null if none do.

    One bad row fails an entire Spark write, so rows are checked first: for missing values, then for oversized ones.
    ``overflow_flags`` maps a column to a condition that is true where its null came from an overflow during parsing.
    """
    available_cols = set(df.columns)
    overflow_flags = overflow_flags or {}
    rules = [
        ValidationRule(col(column).isNull(), column)
        for column in COUNT_REQUIRED_COLUMNS
        if column in available_cols
    ]
    for column, data_type in TABLE_SCHEMAS["stock_counts"].items():
        value = col(column)
        if column in available_cols and column in COUNT_COLUMN_WIDTHS:
            rules.append(
                ValidationRule(length(value) > COUNT_COLUMN_WIDTHS[column], column)
            )
        elif column in available_cols:
            cast_failed = value.isNotNull() & value.try_cast(data_type).isNull()
            rules.append(
                ValidationRule(
                    cast_failed | overflow_flags.get(column, lit(False)), column
                )
            )
    return df.withColumn("violations", concat_error_messages(rules, ","))
