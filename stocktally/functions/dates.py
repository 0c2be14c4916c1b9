"""Date parsing for stock counts. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    unix_micros,
)

from stocktally.functions.numbers import integer_divide

MICROS_PER_DAY = 86_400_000_000


def parse_strict_date(text: Column) -> Column:
    """Parse ``text`` as yyyy-MM-dd. Return null unless it is a valid date in year 1 or later."""
    date_str = regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0)
    return nullif(date_str, lit("")).try_cast("date")


def parse_lenient_date(text: Column) -> Column:
    """Parse a date from the first ten digits and hyphens in ``text``, ignoring any trailing time."""
    return parse_strict_date(
        substring(regexp_replace(text, "[^0-9-]+", ""), 1, len("yyyy-MM-dd"))
    )


def parse_date_allow_slashes(text: Column) -> Column:
    """Like `parse_strict_date`, but also accept slashes as separators."""
    return parse_strict_date(replace(text, lit("/"), lit("-")))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(
        integer_divide(midnight_micros, MICROS_PER_DAY).cast("int")
    )
