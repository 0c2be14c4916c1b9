"""Reports split into numbered part files with a fixed row count, each small enough to open in a spreadsheet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    input_file_name,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.types import StructType

from stocktally.operators.ranking import with_running_totals
from stocktally.sources.filesystem import ManagedFolder, SharedPath
from stocktally.sources.reports import CSV_OPTIONS, read_report
from stocktally.sources.scratch import scratch_scope

_PART_FILE_PATTERN = r"(([^/]+)_([0-9]+)\.csv)$"


def write_parts(
    df: DataFrame,
    folder: str,
    order_by: Sequence[str],
    rows_per_file: int,
    headings: Mapping[str, str],
) -> None:
    """Split ``df`` by its low-cardinality ``report`` column and write ``<report>_<part>.csv`` files to ``folder``.

    Each report is sorted ascending by ``order_by``, nulls first, and only its last file can have fewer than
    ``rows_per_file`` rows. Rows are assigned to files by rank, so all files of all reports are written in parallel
    and ties in ``order_by`` can span any number of files. ``df`` is read more than once, so it should be materialized.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    spark = df.sparkSession
    columns = df.drop("report").columns
    row_counts = dict(df.groupBy("report").count().collect())
    if not row_counts:
        return
    with scratch_scope():
        indexed_df = df.withColumn("_copy", monotonically_increasing_id())
        ranked_df = with_running_totals(
            indexed_df, [*order_by, "_copy"], {"_rank": lit(1)}, ["report"]
        )
        partition_cols = {
            "_report": array_position(lit(list(row_counts)), col("report")),
            "_part": expr(f"(_rank - 1) div {rows_per_file} + 1"),
        }
        sorted_df = (
            ranked_df.withColumns(partition_cols)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, "_rank")
        )
        output_df = sorted_df.select(
            *(col(column).alias(headings.get(column, column)) for column in columns),
            *partition_cols,
        )
        staging_folder = ManagedFolder(spark, folder, "parts")
        output_df.write.mode("append").partitionBy(*partition_cols).options(
            **CSV_OPTIONS, maxRecordsPerFile=0
        ).csv(str(staging_folder))
    for report_index, (report, row_count) in enumerate(row_counts.items(), 1):
        for part in range(1, (row_count - 1) // rows_per_file + 2):
            (entry,) = SharedPath(
                spark, f"{staging_folder}/_report={report_index}/_part={part}"
            ).entries()
            if not SharedPath(spark, entry.path).rename(
                SharedPath(spark, f"{folder}/{report}_{part:05d}.csv")
            ):
                raise FileExistsError(f"{folder} already holds part {part} of {report}")
    staging_folder.remove()


def read_report_parts(
    spark: SparkSession,
    folder: str,
    reports: Sequence[str],
    schema: StructType,
    headings: Mapping[str, str],
) -> DataFrame:
    """Read the given reports, adding ``file_name``, ``report``, ``part_no`` and an increasing row ID, ``place``."""
    df = read_report(
        spark, folder, schema, headings, f"{{{','.join(reports)}}}_[0-9]*.csv"
    )
    file_name, report, part = (
        regexp_extract(input_file_name(), _PART_FILE_PATTERN, group)
        for group in (1, 2, 3)
    )
    row_id = monotonically_increasing_id()
    return df.withColumns(
        {
            "file_name": file_name,
            "report": report,
            "part_no": part.cast("bigint"),
            "place": row_id,
        }
    )
