"""Normalize the twelve text fields of count rows and parse them into typed values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from stocktally.functions import dates, numbers, text
from stocktally.schemas import FIELDS
from stocktally.wording import HEADERS

FIELD_BY_NAME = {
    name.upper(): field for field, header in HEADERS.items() for name in (field, header)
}


def select_standard_fields(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``row_id`` and ``passthrough_cols``, plus ``file_name`` and the twelve fields cast to string.

    Fields are matched by field or header name, in any order and case. Missing fields and file names are null.
    """
    renamed_df = df.toDF(
        *(FIELD_BY_NAME.get(column.strip().upper(), column) for column in df.columns)
    )
    available_cols = renamed_df.columns
    return renamed_df.select(
        "row_id",
        *passthrough_cols,
        *(
            (col(column) if column in available_cols else lit(None))
            .cast("string")
            .alias(column)
            for column in ["file_name", *FIELDS]
        ),
    )


def clean_fields(df: DataFrame, field_names: Iterable[str] = FIELDS) -> DataFrame:
    """Trim and upper-case the fields, and convert empty strings and the literal NULL to null."""
    return df.withColumns({field: text.cleaned(col(field)) for field in field_names})


def blank_missing_fields(df: DataFrame) -> DataFrame:
    """Replace nulls and placeholders with the empty string, leaving all other values unchanged."""
    return df.withColumns(
        {field: text.empty_if_missing(col(field)) for field in FIELDS}
    )


def with_lenient_values(df: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Add ``quantity``, ``input_cost``, ``comma_warning`` and ``count_date``, ignoring invalid characters.

    Unless ``decimal_comma`` is set, commas are ignored too, so ``1,5`` parses as 15. In both cases
    ``comma_warning`` flags rows whose quantity or cost contains a comma.
    """
    parse_amount = (
        numbers.decimal_comma_amount if decimal_comma else numbers.noisy_amount
    )
    return df.withColumns(
        {
            "quantity": parse_amount(col("quantity_text"), 3),
            "input_cost": parse_amount(col("cost_text"), 6),
            "comma_warning": concat_ws("", "quantity_text", "cost_text").contains(","),
            "count_date": dates.parse_lenient_date(col("date_text")),
        }
    )


def with_strict_values(df: DataFrame) -> DataFrame:
    """Add ``quantity``, ``input_cost`` and ``count_date``, rejecting invalid characters.

    Expects the output of `blank_missing_fields`. Decimal commas and slashes in dates are accepted.
    ``quantity_state`` and ``cost_state`` give the reason a number is null. ``quantity_positive`` and
    ``cost_positive`` are true for every number above zero, even one that overflows.
    """
    amount_specs = {"quantity": ("quantity", 3), "cost": ("input_cost", 2)}
    numeral_cols = {}
    digit_cols = {}
    parsed_cols = {"count_date": dates.parse_date_allow_slashes(col("date_text"))}
    for name, (column, scale) in amount_specs.items():
        numeral = col(f"_{name}_numeral")
        digits = col(f"_{name}_digits")
        numeral_cols[f"_{name}_numeral"] = numbers.normalize_numeral(
            col(f"{name}_text")
        )
        digit_cols[f"_{name}_digits"] = numbers.to_unscaled_digits(numeral, scale)
        parsed_cols[column] = numbers.numeral_to_decimal(numeral, digits, scale)
        parsed_cols[f"{name}_state"] = numbers.classify_numeral(numeral, digits, scale)
        parsed_cols[f"{name}_positive"] = (
            numeral.isNotNull() & ~numeral.startswith("-") & (digits != "")
        )
    return (
        df.withColumns(numeral_cols)
        .withColumns(digit_cols)
        .withColumns(parsed_cols)
        .drop(*numeral_cols, *digit_cols)
    )
