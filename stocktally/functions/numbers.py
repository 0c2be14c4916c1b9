"""Parse quantities and costs as exact decimals. Excess decimal places are always truncated, never rounded."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring_index,
    translate,
    trim,
    when,
)

from stocktally.functions.text import null_if_empty
from stocktally.schemas import MAX_INTEGER_DIGITS


def amount_type(scale: int) -> str:
    return f"decimal({MAX_INTEGER_DIGITS + scale},{scale})"


def noisy_amount(text: Column, scale: int) -> Column:
    """Parse the leading unsigned number in ``text`` after stripping everything but digits, periods and hyphens.

    ``R$ 12.50`` parses as 12.5 and ``1,5`` as 15. Nulls, non-numeric text and negative numbers parse as 0.
    The result is null only if the number would overflow the count table's decimal type.
    """
    sanitized = concat_ws("", lit("0"), regexp_replace(text, "[^0-9.-]+", ""))
    pattern = (
        rf"\A0*([0-9]{{1,{MAX_INTEGER_DIGITS}}}(?![0-9])(?:\.[0-9]{{1,{scale}}})?)"
    )
    return null_if_empty(regexp_extract(sanitized, pattern, 1)).cast(amount_type(scale))


def decimal_comma_amount(text: Column, scale: int) -> Column:
    """Like `noisy_amount`, but for senders who write ``1.234,5``. Null for what cannot be read with certainty.

    A comma is the decimal mark, and points may group the thousands before it. A point that cannot be grouping
    thousands, as in ``12.50``, is a decimal mark too. Words around the number are ignored. So ``1.234``, which
    could be either, is null, and so are ``1,234.50`` and ``1e3``.
    """
    number = regexp_extract(coalesce(text, lit("")), r"(?s)\A[^0-9.,-]*+(.*[0-9])", 1)
    thousands = r"[1-9][0-9]{0,2}(?:\.[0-9]{3})"
    normalized = when(
        number.rlike(rf"\A(?:-|(?!{thousands}\z)[0-9]*+(?:\.[0-9]++)?\z)"), number
    ).when(
        number.rlike(rf"\A(?:(?:{thousands}++|[0-9]*+),[0-9]++|{thousands}{{2,}}+)\z"),
        translate(number, ",.", "."),
    )
    return when(normalized.isNotNull(), noisy_amount(normalized, scale))


def normalize_numeral(text: Column) -> Column:
    """Normalize ``text`` to a numeral like ``-1.5E2``, accepting a decimal comma; empty if blank, null if invalid."""
    normalized = translate(trim(text), ",e", ".E")
    pattern = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:E[+-]?[0-9]{1,2})?"
    return when(normalized.rlike(rf"\A(?:{pattern})?\z"), normalized)


def to_unscaled_digits(numeral: Column, scale: int) -> Column:
    """Return the absolute unscaled value of a `normalize_numeral` result, as digits without leading zeros.

    The decimal point is shifted with string operations, which is exact for any length and exponent; a cast would round.
    """
    mantissa = substring_index(numeral, "E", 1)
    exponent = when(
        numeral.contains("E"), substring_index(numeral, "E", -1).cast("int")
    ).otherwise(0)
    target_length = length(substring_index(mantissa, ".", 1)) + exponent + scale
    return ltrim(rpad(replace(mantissa, lit(".")), target_length, lit("0")), lit("+-0"))


def classify_numeral(numeral: Column, digits: Column, scale: int) -> Column:
    """Classify a normalized numeral and its unscaled digits as 'invalid', 'blank', 'too_large' or 'number'."""
    return (
        when(numeral.isNull(), "invalid")
        .when(numeral == "", "blank")
        .when(length(digits) > MAX_INTEGER_DIGITS + scale, "too_large")
        .otherwise("number")
    )


def numeral_to_decimal(numeral: Column, digits: Column, scale: int) -> Column:
    """Convert a normalized numeral and its unscaled digits to a signed decimal; null unless classified as 'number'."""
    unscaled = concat(when(numeral.startswith("-"), "-0").otherwise("0"), digits).cast(
        "bigint"
    )
    is_valid = (numeral != "") & (length(digits) <= MAX_INTEGER_DIGITS + scale)
    return when(
        is_valid, (unscaled * lit(Decimal(1).scaleb(-scale))).cast(amount_type(scale))
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the floating-point conversion of ``/``."""
    return call_function("div", dividend, lit(divisor))


def first_positive(columns: Iterable[str]) -> Column:
    """Return the first positive value among the columns, or null."""
    return coalesce(*(when(col(column) > 0, col(column)) for column in columns))
