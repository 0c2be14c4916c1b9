"""Rank documents by ascending id within each group, using compressed bitmaps instead of a sort.

A *container* covers 4,096 ids of one group as 64 words of 64 bits. It stores only the non-zero words, a ``summary``
bitmask marking which those are, and a directory with the number of ids before each word. A rank lookup therefore
takes two popcounts, and a group of any size is split across containers of at most a kilobyte.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from stocktally.llm.steps import stored, stored_step
from stocktally.operators.joins import skew_aware_join
from stocktally.operators.ranking import with_running_totals

# Sentinel container for rows with a null id. Sorts before the container of any real id.
_NO_ID = -(2**62)


@stored_step
def with_ranks(rows: DataFrame, group: str, tie_break: str) -> DataFrame:
    """Add ``position`` (the 0-based row number within the group, by ascending ``doc_id``) and ``width`` (the group size).

    ``group`` must not be null, and ``rows`` is scanned twice. Null ids sort first. A bitmap cannot represent duplicate
    ids, so only the rows in words that contain duplicates fall back to a running count ordered by id and ``tie_break``.
    """
    doc_id = coalesce("doc_id", lit(0))
    indexed_rows = rows.withColumns(
        {
            "container": coalesce(shiftright("doc_id", 12), lit(_NO_ID)),
            "word": shiftright(doc_id, 6).bitwiseAND(63),
            "bit": doc_id.bitwiseAND(63),
        }
    )
    entry = col("directory")[_count_bits_below(col("summary"), col("word"))]
    joined = skew_aware_join(
        indexed_rows,
        _build_containers(indexed_rows, group),
        [group, "container"],
        "inner",
    ).select(
        *rows.columns,
        "width",
        (col("start") + entry["before"]).alias("word_start"),
        when(~entry["crowded"], _count_bits_below(entry["bits"], col("bit"))).alias(
            "in_word"
        ),
    )
    joined = stored(joined.withColumn("copy", monotonically_increasing_id()))
    order_by = ["doc_id", tie_break, "copy"]
    fallback_rows = with_running_totals(
        joined.filter("in_word is null"),
        order_by,
        {"counted": lit(1)},
        [group, "word_start"],
    )
    ranked = joined.filter("in_word is not null").unionByName(
        fallback_rows, allowMissingColumns=True
    )
    position = col("word_start") + coalesce("in_word", col("counted") - 1)
    return ranked.select(*rows.columns, position.alias("position"), "width")


def _build_containers(indexed_rows: DataFrame, group: str) -> DataFrame:
    """Return one row per ``container`` with its ``summary``, ``directory``, first rank (``start``) and group size (``width``).

    Bits are combined by map-side partial aggregation, so only bitmap words are shuffled and merged.
    """
    container_keys = [group, "container"]
    count = col("count")
    bits = bit_or(_bit_mask(col("bit")))
    words = indexed_rows.groupBy(*container_keys, "word").agg(
        bits.alias("bits"), F.count("*").alias("count")
    )
    preceding_count = (
        F.sum(count).over(Window.partitionBy(*container_keys).orderBy("word")) - count
    )
    entry = struct(
        preceding_count.alias("before"),
        "bits",
        (count > bit_count("bits")).alias("crowded"),
    )
    containers = (
        words.withColumn("entry", entry)
        .groupBy(*container_keys)
        .agg(
            bit_or(_bit_mask(col("word"))).alias("summary"),
            sort_array(collect_list("entry")).alias("directory"),
            F.sum(count).alias("count"),
        )
    )
    with_totals = with_running_totals(
        containers, ["container"], {"end": count}, [group]
    )
    return with_totals.selectExpr(
        *container_keys,
        "summary",
        "directory",
        "end - count as start",
        "end_total as width",
    )


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))


def _count_bits_below(bits: Column, bit_index: Column) -> Column:
    high_bits_mask = call_function(
        "shiftleft", lit(-1).cast("long"), bit_index.cast("int")
    )
    return bit_count(bits.bitwiseAND(bitwise_not(high_bits_mask)))
