"""Text normalization and id parsing."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    collate,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from stocktally.wording import NULL_PLACEHOLDERS


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks. Other whitespace is preserved."""
    return btrim(text, lit(" \t\r\n"))


def upper(text: Column) -> Column:
    """Convert to uppercase with locale-independent Unicode rules. Without a collation, Spark uses the JVM locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY")


def lower(text: Column) -> Column:
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def cleaned(text: Column) -> Column:
    """Trim and uppercase ``text``. Return null if the result is empty or the string "NULL"."""
    return nullif(null_if_empty(upper(trim_whitespace(text))), lit("NULL"))


def empty_if_missing(text: Column) -> Column:
    """Replace nulls and placeholders such as N/A with an empty string."""
    return when(~text.isin(*NULL_PLACEHOLDERS), text).otherwise("")


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def normalize_integer_string(text: Column) -> Column:
    """Strip leading zeros from a digit string so integers of any length can be compared; null for other input."""
    return null_if_empty(regexp_extract(text, r"\A(?>0*(?=[0-9]))([0-9]++)\z", 1))


def words(upper_text: Column, stem_length: int | None = None) -> Column:
    """Tokenize uppercase text into words, or their stems, removing both precomposed and combining accents."""
    accented = [
        chr(code)
        for code in range(ord("À"), ord("Ý") + 1)
        if unicodedata.decomposition(chr(code))
    ]
    base_letters = [unicodedata.normalize("NFD", letter)[0] for letter in accented]
    unaccented = translate(
        regexp_replace(upper_text, r"\p{M}", ""),
        "".join(accented),
        "".join(base_letters),
    )
    return regexp_extract_all(
        unaccented, lit(rf"(?U)(\S{{1,{stem_length or ''}}})\S*"), 1
    )
