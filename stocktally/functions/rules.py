"""Declarative row validation. Each rule pairs a failure condition with an error message."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, explode, split, when

from stocktally.functions.text import null_if_empty


class ValidationRule(NamedTuple):
    """A rule that a row fails when ``broken`` is true. Null is treated as false."""

    broken: Column
    message: str


def concat_error_messages(rules: Iterable[ValidationRule], separator: str) -> Column:
    """Concatenate the messages of all failed rules in order, or return null if every rule passes."""
    return null_if_empty(concat_ws(separator, *(when(*rule) for rule in rules)))


def explode_error_messages(rules: Iterable[ValidationRule]) -> Column:
    """Emit one row with the message of each failed rule. Use it in ``select`` like ``explode``."""
    return explode(split(concat_error_messages(rules, "\n"), "\n"))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(col(column).isNull() for column in columns)


def case_when(key: Column, cases: Mapping[object, object]) -> Column:
    """Map ``key`` to its value in ``cases``, or null if none matches. Cases may be literals or columns."""
    (first_case, value), *other_cases = cases.items()
    expr = when(key == first_case, value)
    for case, value in other_cases:
        expr = expr.when(key == case, value)
    return expr
