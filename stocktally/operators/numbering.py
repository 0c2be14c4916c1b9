"""Assign gap-free sheet ids and line numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from stocktally.operators.joins import skew_aware_join
from stocktally.operators.ranking import assign_row_numbers, with_running_totals
from stocktally.schemas import SITE_DAY_KEY, VARIANT_KEY
from stocktally.sources.scratch import materialize

# A block is 64 consecutive row ids, represented by one 64-bit bitmap.
BLOCK_BITS = 6


def number_lines(
    df: DataFrame,
    sheet_keys: Sequence[str] = (),
    only: Column | None = None,
    restart_by: str | None = None,
    home: str | None = None,
) -> DataFrame:
    """Add ``sheet_id`` and ``line_no``, both starting at 1.

    Sheets are the distinct ``sheet_keys`` in ascending order; without keys there is a single sheet. Lines are ordered
    by sheet and ``row_id``, and restart only for each value of ``restart_by``, which must be the first sheet key.
    Row ids only need to be unique within that value. Rows that do not match ``only`` get null in both columns.
    ``df`` is scanned twice, the first time only for its keys, so it should be materialized.

    The rows themselves are never sorted. Their ids are aggregated into a bitmap and a line offset per sheet and
    block, and a row's line number is the offset plus the number of set bits up to its own. If the bitmaps are small
    enough, Spark broadcasts them and the rows are not shuffled; otherwise the shuffle join has at most 64 rows per
    key. If ``df`` is bucketed by the column ``home``, each bucket receives only its own bitmaps instead; see
    `allow_partial_key_colocation`.
    """
    is_numbered = lit(True) if only is None else only
    sheet_cols = {
        "_numbered": is_numbered,
        **{f"_{key}": when(is_numbered, col(key)) for key in sheet_keys},
    }
    if restart_by:
        sheet_cols[f"_{restart_by}"] = col(restart_by)
    keyed_df = df.withColumns(
        {"_block": shiftright("row_id", BLOCK_BITS), **sheet_cols}
    )
    block_keys = ["_block", *sheet_cols]
    row_bit = expr("shiftleft(1L, int(row_id & 63))")
    bitmaps = keyed_df.filter("_numbered").withColumns(
        {"_rows": lit(1), "_bits": row_bit}
    )
    if home:
        bitmaps = materialize(
            bitmaps.groupBy(home, *block_keys).agg(*_block_merge_aggregates())
        )
    offsets = _compute_block_offsets(bitmaps, list(sheet_cols), home)
    if restart_by:
        min_offsets = offsets.groupBy(f"_{restart_by}").agg(
            F.min("line_no").alias("_first")
        )
        offsets_with_min = skew_aware_join(offsets, min_offsets, [f"_{restart_by}"])
        offsets = offsets_with_min.withColumn(
            "line_no", col("line_no") - col("_first")
        ).drop("_first")
    if home:
        bucket_offsets = offsets.withColumn(home, explode(home))
        joined_df = keyed_df.join(
            bucket_offsets.hint("shuffle_hash"), [home, *block_keys], "left"
        )
    else:
        joined_df = keyed_df.join(materialize(offsets), block_keys, "left")
    line_no = expr("line_no + bit_count(shiftleft(_bits, 63 - int(row_id & 63)))")
    return joined_df.withColumn("line_no", line_no).drop(*block_keys, "_bits")


def _block_merge_aggregates() -> list[Column]:
    return [F.sum("_rows").alias("_rows"), bit_or("_bits").alias("_bits")]


def _compute_block_offsets(
    bitmaps: DataFrame, sheet_cols: list[str], home: str | None
) -> DataFrame:
    """Return the row id bitmap ``_bits``, the ``sheet_id`` and the preceding ``line_no`` for each sheet and block.

    The ``home`` column is collected into an array of each block's distinct values, which avoids a join to recover them.
    """
    block_keys = [*sheet_cols, "_block"]
    row_count = col("_rows")
    bucket_cols = [home] if home else []
    # Each sheet also gets a sentinel row with a null block, which sorts first and marks the start of the sheet.
    exploded_df = bitmaps.withColumn("_in_block", explode(lit([True, False])))
    exploded_df = exploded_df.withColumns(
        {name: when(col("_in_block"), col(name)) for name in ["_block", *bucket_cols]}
    )
    block_stats = exploded_df.groupBy(*block_keys).agg(
        *_block_merge_aggregates(),
        *(collect_set(name).alias(name) for name in bucket_cols),
    )
    is_sheet_start = col("_block").isNull()
    increments = {
        "sheet_id": is_sheet_start.cast("int"),
        "_end": when(~is_sheet_start, row_count).otherwise(0),
    }
    blocks = with_running_totals(block_stats, block_keys, increments).filter(
        ~is_sheet_start
    )
    return blocks.select(
        *block_keys,
        *bucket_cols,
        "_bits",
        "sheet_id",
        (col("_end") - row_count).alias("line_no"),
    )


def greatest(df: DataFrame, column: str) -> int:
    """Return the maximum id in ``column``, or 0 if there is none."""
    return df.agg(coalesce(F.max(column), lit(0))).first()[0]


def renumber_sheets(counts: DataFrame) -> DataFrame:
    """Add ``new_sheet_id``, ``sheet_rows`` and ``new_line_no`` to every row of a materialized count table.

    There is one new sheet per company, location and date, with ids starting after the maximum existing sheet id.
    Lines keep their original order within a sheet, and their numbering continues across sheets.
    """
    sheet_stats = counts.groupBy(*SITE_DAY_KEY).agg(
        count("*").alias("sheet_rows"), F.max("sheet_id").alias("_old")
    )
    sheets, _ = assign_row_numbers(sheet_stats, SITE_DAY_KEY, "new_sheet_id")
    sheets = sheets.withColumn(
        "new_sheet_id", col("new_sheet_id") + greatest(sheets, "_old")
    ).drop("_old")
    # Break ties by scan position so that a large group of duplicates can span range partitions.
    indexed_df = counts.withColumn("_copy", monotonically_increasing_id())
    lines, _ = assign_row_numbers(
        indexed_df,
        [*SITE_DAY_KEY, "sheet_id", "line_no", *VARIANT_KEY, "_copy"],
        "new_line_no",
    )
    return skew_aware_join(lines.drop("_copy"), sheets, SITE_DAY_KEY)
