"""Count sheet checks: line number integrity, duplicate counts and recount sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lag,
    lit,
    shiftright,
    xxhash64,
)

from stocktally.operators.ranking import with_running_totals
from stocktally.schemas import SITE_DAY_KEY, VARIANT_KEY


def sheet_integrity(counts: DataFrame) -> DataFrame:
    """Count each sheet's missing and duplicate line numbers and its distinct site-day combinations."""
    first_line = col("first_line")
    last_line = col("last_line")
    distinct_lines = col("_lines")
    site_days = (
        counts.select("sheet_id", *SITE_DAY_KEY).distinct().groupBy("sheet_id").count()
    )
    return (
        _aggregate_line_spans(counts)
        .join(site_days, "sheet_id")
        .select(
            "sheet_id",
            "row_count",
            first_line,
            last_line,
            (last_line - first_line + 1 - distinct_lines).alias("missing_lines"),
            "longest_gap",
            (col("row_count") - distinct_lines).alias("repeated_lines"),
            col("count").alias("site_days"),
        )
    )


def _aggregate_line_spans(counts: DataFrame) -> DataFrame:
    """Merge each sheet's line numbers into spans hierarchically, tracking the longest gap between adjacent lines.

    Each level drops 16 more bits of the line number, so no window partition exceeds 65,536 spans.
    """
    first_line = col("first_line")
    last_line = col("last_line")
    spans = counts.groupBy("sheet_id", col("line_no").alias("first_line")).agg(
        count("*").alias("row_count")
    )
    spans = spans.withColumns(
        {"last_line": first_line, "_lines": lit(1), "longest_gap": lit(0)}
    )
    for block in (
        shiftright(first_line, 16),
        shiftright(first_line, 32),
        shiftright(first_line, 48),
        col("sheet_id"),
    ):
        gap = (
            first_line
            - lag(last_line).over(
                Window.partitionBy("sheet_id", "_block").orderBy(first_line)
            )
            - 1
        )
        spans = (
            spans.withColumn("_block", block)
            .withColumn("longest_gap", greatest("longest_gap", gap))
            .groupBy("sheet_id", "_block")
            .agg(
                F.min(first_line).alias("first_line"),
                F.max(last_line).alias("last_line"),
                F.max("longest_gap").alias("longest_gap"),
                F.sum("_lines").alias("_lines"),
                F.sum("row_count").alias("row_count"),
            )
        )
    return spans


def repeated_counts(counts: DataFrame) -> DataFrame:
    """Return variant lots counted on multiple lines for the same site and day, with their total quantity."""
    group_key = [*SITE_DAY_KEY, *VARIANT_KEY, "lot_id"]
    totals = counts.groupBy(*group_key).agg(
        count("*").alias("row_count"),
        count_distinct("sheet_id").alias("sheets"),
        F.sum("quantity").alias("total_quantity"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
    )
    return totals.filter(col("row_count") > 1)


def recount_sample(counts: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` lines per sheet, rounded up. Lines are selected by hash for reproducibility."""
    lines = counts.select("sheet_id", "line_no").distinct()
    hash_order = [xxhash64(lit(seed), "sheet_id", "line_no"), "line_no"]
    ranked = with_running_totals(
        lines, hash_order, {"draw": lit(1)}, group=["sheet_id"]
    )
    sampled = ranked.filter((col("draw") - 1) * one_in < col("draw_total"))
    return sampled.select("sheet_id", "line_no", col("draw_total").alias("sheet_lines"))
