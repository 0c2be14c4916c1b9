"""Human-readable CSV reports: UTF-8, semicolon-delimited, with a header row and CRLF line endings.

A report is a folder of numbered part files, each with its own header, so it never has to be written by a
single task. Reading the files in name order preserves the row order.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace
from pyspark.sql.types import StringType, StructField, StructType

from stocktally.sources.filesystem import ManagedFolder, SharedPath, escape_glob
from stocktally.sources.store import Commit
from stocktally.sources.tables import create_empty_df

CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "lineSep": "\r\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Report:
    """A report's path (None if nothing was written) and the rows read back from that path."""

    path: str | None
    rows: DataFrame


# Callback that publishes a staged report under its final name.
DraftReport = Callable[[], Report]


def write_report(
    rows: DataFrame,
    folder: str,
    name: str,
    headings: Mapping[str, str] | None = None,
    keep_empty: bool = False,
) -> Report:
    """Write ``rows`` as the report ``name``, publishing it to ``folder`` only once it is complete.

    ``headings`` maps column names to header labels; unmapped columns keep their names. If a report with the
    same name already exists, it is preserved and the new one gets a numeric suffix.
    """
    return draft_report(rows, folder, name, headings, keep_empty)()


def draft_report(
    rows: DataFrame,
    folder: str,
    name: str,
    headings: Mapping[str, str] | None = None,
    keep_empty: bool = False,
) -> DraftReport:
    """Like `write_report`, but only stage the report and return a callback that publishes it."""
    spark, headings = rows.sparkSession, headings or {}
    output_df = rows.toDF(*(headings.get(column, column) for column in rows.columns))
    staging_folder = ManagedFolder(spark, folder, "draft")
    output_df.write.mode("append").options(**CSV_OPTIONS).csv(str(staging_folder))
    if (
        not keep_empty
        and _read_csv(spark, str(staging_folder), output_df.schema).isEmpty()
    ):
        staging_folder.remove()
        return lambda: Report(None, create_empty_df(spark, rows.schema))

    def publish() -> Report:
        path = publish_draft(staging_folder, folder, name)
        return Report(path, read_report(spark, path, rows.schema, headings))

    return publish


def publish_draft(staging_folder: ManagedFolder, folder: str, name: str) -> str:
    """Rename a completed staging folder to ``name``, adding a numeric suffix on conflict. Return the new path."""
    for attempt in count(1):
        path = f"{folder}/{name}" if attempt == 1 else f"{folder}/{name}_{attempt}"
        if staging_folder.rename(SharedPath(staging_folder.spark, path)):
            return path


def publish_after_commit(
    commit: Commit, drafts: Mapping[str, DraftReport]
) -> dict[str, Report]:
    """Publish reports after the tables they describe are committed. The returned dict is empty until then."""
    reports: dict[str, Report] = {}
    commit.once_published.append(
        lambda: reports.update({name: publish() for name, publish in drafts.items()})
    )
    return reports


def read_report(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headings: Mapping[str, str],
    file_glob: str = "*",
) -> DataFrame:
    """Read back a report's rows exactly as they were written, limited to files matching ``file_glob``."""
    csv_schema = StructType(
        [StructField(headings.get(f.name, f.name), f.dataType) for f in schema]
    )
    rows = _read_csv(spark, path, csv_schema, file_glob).toDF(*schema.names)
    # The CSV writer also converts LF to CRLF inside values, so convert it back.
    crlf, lf = lit("\r\n"), lit("\n")
    return rows.withColumns(
        {
            f.name: replace(f.name, crlf, lf)
            for f in schema
            if f.dataType == StringType()
        }
    )


def _read_csv(
    spark: SparkSession, path: str, schema: StructType, file_glob: str = "*"
) -> DataFrame:
    # Use a nullValue that matches no data, so quoted empty fields stay empty strings and only unquoted ones are null.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex, pathGlobFilter=file_glob
    )
    return reader.csv(escape_glob(path))
