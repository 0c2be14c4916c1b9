"""Resolve count rows to product variants.

A row identifies its product by ids, external code, barcode or legacy code. The master tables are combined into
one index covering all four key types, so the count rows are joined once instead of once per key type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    when,
)

from stocktally import wording
from stocktally.functions.rules import case_when
from stocktally.functions.text import extract_digits, normalize_integer_string
from stocktally.operators.joins import (
    skew_aware_join,
    bucketed_lookup,
    first_per_key,
    flag_matches,
    union_all,
)
from stocktally.schemas import MODE_KEYS, VARIANT_KEY

KEY_COLUMNS = ["key_mode", "key1", "key2"]
LOOKUP_KEY = "lookup_key"


def build_barcode_index(variants: DataFrame, box_barcodes: DataFrame) -> DataFrame:
    """Return one variant per barcode with the candidate count, preferring unit over box, then the lowest ids."""
    unit_df = variants.select("barcode", *VARIANT_KEY, lit(False).alias("is_box"))
    box_df = box_barcodes.select("barcode", *VARIANT_KEY, lit(True).alias("is_box"))
    candidates = (
        unit_df.unionByName(box_df)
        .dropna()
        .groupBy("barcode", *VARIANT_KEY)
        .agg(F.min("is_box").alias("is_box"))
    )
    best_matches = first_per_key(
        candidates,
        ["barcode"],
        ["is_box", *VARIANT_KEY],
        count("*").alias("candidates"),
    )
    source = when(col("is_box"), "box").otherwise("unit")
    return best_matches.select(
        "barcode", *VARIANT_KEY, source.alias("source"), "candidates"
    )


def select_index_entries(
    table: DataFrame, key1: str, key2: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Select ``key1``, ``key2``, the variant key and ``carried`` from a master table, dropping rows with nulls."""
    key2_col = col(key2).cast("string") if key2 else lit("")
    return table.select(
        col(key1).cast("string").alias("key1"),
        key2_col.alias("key2"),
        *VARIANT_KEY,
        *carried
    ).dropna()


def build_unverified_index(
    variants: DataFrame, box_barcodes: DataFrame, crosswalk: DataFrame, *carried: str
) -> DataFrame:
    """Map each key to a variant without checking that it exists, preferring unit barcodes, then the lowest ids.

    ``carried`` lists variant attributes to pass through. They must be present in all three tables and never null.
    """
    sources = [
        ("CPD", select_index_entries(variants, "product_id", "variant_id", carried)),
        ("CPE", select_index_entries(variants, "external_id", carried=carried)),
        ("CBA", select_index_entries(variants, "barcode", carried=carried)),
        ("CBA", select_index_entries(box_barcodes, "barcode", carried=carried)),
        (
            "CCO",
            select_index_entries(crosswalk, "product_code", "variant_code", carried),
        ),
    ]
    entries = union_all(
        source.withColumns({"key_mode": lit(mode), "_source": lit(priority)})
        for priority, (mode, source) in enumerate(sources)
    )
    return first_per_key(
        entries, KEY_COLUMNS, ["_source", *VARIANT_KEY, *carried]
    ).drop("_source")


def build_verified_index(
    variants: DataFrame, box_barcodes: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Like `build_unverified_index`, but drop legacy codes of unknown variants and add ``lot_controlled``.

    The flag is joined to the master rows while their keys are still numeric, and to legacy codes in the join that
    validates them, so adding it does not shuffle the index.
    """
    flag_col = "lot_controlled"
    is_lot_controlled = col("lot_flag").eqNullSafe("T")
    known_variants = variants.groupBy(*VARIANT_KEY).agg(
        bool_or(is_lot_controlled).alias(flag_col)
    )
    flagged_tables = (
        flag_matches(table, variants.filter(is_lot_controlled), VARIANT_KEY, flag_col)
        for table in (variants, box_barcodes)
    )
    index = build_unverified_index(
        *flagged_tables,
        skew_aware_join(crosswalk, known_variants, VARIANT_KEY, "inner"),
        flag_col
    )
    return index.select(*VARIANT_KEY, *KEY_COLUMNS, flag_col)


def with_product_key(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Add ``key1`` and ``key2`` from the key fields of the row's mode; an unused key is the empty string.

    Legacy codes are left unchanged. All other keys are normalized to numbers without leading zeros, and are null
    if they contain non-digits; with ``lenient``, non-digits are stripped instead.
    """
    mode = col("key_mode")

    def build_key_part(position: int) -> Column:
        field_by_mode = {
            name: col(keys[position])
            for name, keys in MODE_KEYS.items()
            if position < len(keys)
        }
        legacy_code = field_by_mode.pop("CCO")
        raw_key = case_when(mode, field_by_mode)
        numeric_key = normalize_integer_string(
            extract_digits(raw_key) if lenient else raw_key
        )
        return coalesce(
            numeric_key,
            when(mode == "CCO", legacy_code).when(~mode.isin(*field_by_mode), ""),
        )

    return df.withColumns({"key1": build_key_part(0), "key2": build_key_part(1)})


def lookup_key() -> Column:
    """Concatenate the three key parts into the bucketing key of a stored index. A length prefix prevents collisions."""
    return concat(
        "key_mode", lit(":"), length("key1").cast("string"), lit(":"), "key1", "key2"
    )


def with_variant(keyed_df: DataFrame, index: DataFrame) -> DataFrame:
    """Left join ``index`` to the output of `with_product_key`. A stored, bucketed index is not shuffled."""
    # One string key is smaller to shuffle and sort than three, each with its own length and padding.
    probe_df = keyed_df.withColumn(
        LOOKUP_KEY, when(col("key_mode").isin(*MODE_KEYS), lookup_key())
    )
    if LOOKUP_KEY in index.columns:
        return bucketed_lookup(
            probe_df, index.drop(*KEY_COLUMNS), LOOKUP_KEY, "row_id"
        ).drop(LOOKUP_KEY)
    entries = index.withColumn(LOOKUP_KEY, lookup_key()).drop(*KEY_COLUMNS)
    return skew_aware_join(probe_df, entries, [LOOKUP_KEY]).drop(LOOKUP_KEY)


def mapping_note() -> Column:
    """Return a note stating which keys were used to map a row from `with_variant`."""
    mode = col("key_mode")
    note_by_mode = {
        name: format_string(wording.MAPPING_NOTES[name], *keys)
        for name, keys in MODE_KEYS.items()
    }
    is_matched = col("product_id").isNotNull()
    return when(is_matched, case_when(mode, note_by_mode)).when(
        mode == "CPD", wording.IDS_NOT_FOUND
    )
