"""Find the combinations that are missing from a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
)

from stocktally.operators.joins import skew_aware_join
from stocktally.operators.ranking import assign_row_numbers
from stocktally.operators.stages import repartition_for_expected_rows

# Broadcast threshold in rows. Each option is only a few ids, so this is a few megabytes at most.
BROADCAST_OPTIONS = 100_000


def find_missing_combinations(
    members: DataFrame, options: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (member, option) pairs, such as (variant, site), that are not in ``existing``.

    ``existing`` has the columns of both inputs. The full cross join is never built for the comparison: each
    option maps to one bit of a 64-bit word, ``existing`` is aggregated into bitmasks per member, and only the
    unset bits are expanded into rows, after the last shuffle.
    """
    member_cols = members.columns
    option_cols = options.columns
    numbered_options, option_count = assign_row_numbers(
        options.distinct(), option_cols, "_number"
    )
    option_index = col("_number") - 1
    option_bits = numbered_options.select(
        *option_cols,
        shiftright(option_index, 6).alias("_word"),
        call_function(
            "shiftleft", lit(1).cast("bigint"), option_index.bitwiseAND(63).cast("int")
        ).alias("_bit"),
    )
    if option_count <= BROADCAST_OPTIONS:
        option_bits = broadcast(option_bits)

    word_indexes = sequence(lit(0).cast("bigint"), lit(max(option_count - 1, 0) // 64))
    member_words = members.select(
        *member_cols,
        explode(word_indexes).alias("_word"),
        lit(0).alias("_bit"),
        lit(True).alias("_wanted"),
    )
    if existing is not None:
        existing_bits = skew_aware_join(
            existing.select(*member_cols, *option_cols),
            option_bits,
            option_cols,
            "inner",
        )
        member_words = member_words.unionByName(
            existing_bits.select(
                *member_cols, "_word", "_bit", lit(False).alias("_wanted")
            )
        )
    bitmasks = (
        member_words.groupBy(*member_cols, "_word")
        .agg(bit_or("_bit").alias("_held"), bool_or("_wanted").alias("_wanted"))
        .filter("_wanted")
    )
    is_missing = col("_held").bitwiseAND(col("_bit")) == 0
    bitmasks = repartition_for_expected_rows(
        bitmasks, member_cols, members.count() * option_count
    )
    return (
        skew_aware_join(bitmasks, option_bits, ["_word"], "inner")
        .filter(is_missing)
        .select(*member_cols, *option_cols)
    )
