"""Build the valid company and stock location pairs, and resolve count rows to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from stocktally.functions.text import (
    null_if_empty,
    extract_digits,
    normalize_integer_string,
)
from stocktally.operators.combinations import find_missing_combinations
from stocktally.operators.joins import flag_matches
from stocktally.schemas import SITE_KEY

_SITE_LEVELS = ("company", "location")


def build_valid_sites(locations: DataFrame, companies: DataFrame) -> DataFrame:
    """Pair each owned location with its owner, even an unknown one, and each unowned location with every company."""
    unowned_locations = locations.filter(col("owner_company_id").isNull()).select(
        "location_id"
    )
    shared_sites = find_missing_combinations(
        unowned_locations, companies.select("company_id")
    )
    return (
        shared_sites.withColumn("is_shared", lit(True))
        .unionByName(_owned(locations).withColumn("is_shared", lit(False)))
        .groupBy("location_id", "company_id")
        .agg(bool_or("is_shared").alias("is_shared"))
    )


def with_strict_site(
    df: DataFrame, companies: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add ``company_id`` and ``location_id``, null where there is no match.

    ``company_number`` and ``location_number`` are null unless the code is all digits. A location matches only
    if the company is known and the location is either owned by that company or has no owner.
    """
    parsed_df = df.withColumns(
        {
            f"{level}_number": normalize_integer_string(col(f"{level}_text"))
            for level in _SITE_LEVELS
        }
    )
    validated_df = _validate_site(
        parsed_df, companies, locations, col("owner_company_id").isNull()
    )
    return validated_df.withColumn(
        "location_id", when(col("company_id").isNotNull(), col("location_id"))
    )


def with_lenient_site(
    df: DataFrame, companies: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add ``company_id`` and ``location_id`` using only the digits of the codes, so ``FIL-01`` parses as 1.

    A location whose owner is null or 0 is shared, and matches even if the company is unknown.
    """
    number_cols = {
        f"{level}_number": null_if_empty(extract_digits(col(f"{level}_text")))
        for level in _SITE_LEVELS
    }
    is_shared = coalesce("owner_company_id", lit(0)) == 0
    return _validate_site(df.withColumns(number_cols), companies, locations, is_shared)


def _validate_site(
    df: DataFrame, companies: DataFrame, locations: DataFrame, is_shared: Column
) -> DataFrame:
    """Null out unknown companies, and locations that are neither shared nor owned by the validated company."""
    df = df.withColumns(
        {
            f"{level}_id": col(f"{level}_number").try_cast("bigint")
            for level in _SITE_LEVELS
        }
    )
    df = flag_matches(df, companies, ["company_id"], "_known")
    df = df.withColumn("company_id", when(col("_known"), col("company_id")))
    df = flag_matches(df, locations.filter(is_shared), ["location_id"], "_shared")
    df = flag_matches(df, _owned(locations), SITE_KEY, "_owned")
    is_valid_location = col("_shared") | col("_owned")
    return df.withColumn(
        "location_id", when(is_valid_location, col("location_id"))
    ).drop("_known", "_shared", "_owned")


def _owned(locations: DataFrame) -> DataFrame:
    return locations.select(
        "location_id", col("owner_company_id").alias("company_id")
    ).dropna()
