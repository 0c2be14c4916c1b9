"""General audit: run the stock, price and supplier audits in sequence, splitting each report into files small enough to open."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from stocktally.functions.rules import case_when
from stocktally.operators.joins import union_all
from stocktally.plans import audits, catalog_audits
from stocktally.plans.runs import Run
from stocktally.schemas import VARIANT_KEY
from stocktally.sources.filesystem import ManagedFolder
from stocktally.sources.report_parts import read_report_parts, write_parts
from stocktally.sources.reports import publish_draft
from stocktally.sources.scratch import materialize, scratch_scope
from stocktally.sources.tables import TableSource, create_df_from_rows, require_tables
from stocktally.wording import AUDIT_HEADERS


class AuditArea(NamedTuple):
    """A group of audits: its input tables, findings function, columns per audit, and report sort order and headers."""

    inputs: Sequence[str]
    find: Callable[[TableSource], DataFrame]
    columns: Mapping[str, Sequence[str]]
    order: Sequence[str]
    headings: Mapping[str, str]


class AuditAreaError(Exception):
    """Raised when auditing an area fails. Reports from earlier areas are complete and are retained."""


def _build_catalog_area(group: catalog_audits.AuditGroup) -> AuditArea:
    return AuditArea(
        group.inputs,
        group.find,
        dict.fromkeys(group.audits, group.columns),
        group.columns[:2],
        {},
    )


AUDIT_AREAS = {
    "stock": AuditArea(
        list(audits.INPUT_TABLES),
        audits.find,
        {audit: audits.get_audit_columns(audit) for audit in audits.AUDITS},
        VARIANT_KEY,
        AUDIT_HEADERS,
    ),
    "prices": _build_catalog_area(catalog_audits.PRICE_AUDIT_GROUP),
    "suppliers": _build_catalog_area(catalog_audits.SUPPLIER_AUDIT_GROUP),
}


def run_general_audit(
    tables: TableSource, folder: str, run: Run, rows_per_file: int
) -> DataFrame:
    """Audit each of `AUDIT_AREAS` in order and return a manifest of the written files. All inputs must be readable.

    An area's files, ``<area>_<audit>_<run>_<part>.csv``, are published together in its own folder once all are
    complete. The manifest is built by reading them back, and lists each file's ``row_count``, its first and last
    product and its audit's total ``findings``. An audit without findings has no file and is listed as part 0.
    """
    require_tables(
        tables,
        dict.fromkeys(table for area in AUDIT_AREAS.values() for table in area.inputs),
    )
    manifests = []
    for area_name, area in AUDIT_AREAS.items():
        try:
            manifests.append(
                _run_area_audits(tables, area_name, area, folder, run, rows_per_file)
            )
        except Exception as error:
            raise AuditAreaError(f"the audit of {area_name} failed: {error}") from error
    return union_all(manifests)


def _run_area_audits(
    tables: TableSource,
    area_name: str,
    area: AuditArea,
    folder: str,
    run: Run,
    rows_per_file: int,
) -> DataFrame:
    report_names = {audit: f"{area_name}_{audit}_{run.id}" for audit in area.columns}
    audits_by_columns = defaultdict(list)
    for audit, columns in area.columns.items():
        audits_by_columns[tuple(columns)].append(audit)
    with scratch_scope():
        findings_df = materialize(area.find(tables), partition_by="audit")
        spark = findings_df.sparkSession
        report_col = case_when(col("audit"), report_names).alias("report")
        draft_folder = ManagedFolder(spark, folder, "draft")
        for columns, audit_names in audits_by_columns.items():
            report_df = findings_df.filter(col("audit").isin(audit_names)).select(
                report_col, *columns
            )
            write_parts(
                report_df, str(draft_folder), area.order, rows_per_file, area.headings
            )
    path = publish_draft(draft_folder, folder, f"{area_name}_{run.id}")
    written_df = union_all(
        read_report_parts(
            spark,
            path,
            [report_names[audit] for audit in audit_names],
            findings_df.select(*columns).schema,
            area.headings,
        )
        for columns, audit_names in audits_by_columns.items()
    )
    expected_df = create_df_from_rows(
        spark, report_names.items(), {"audit": "string", "report": "string"}
    )
    return _list_report_files(written_df, expected_df).select(
        lit(area_name).alias("area"), "*"
    )


def _list_report_files(written_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    sort_key = struct("place", "product_id")
    files_df = written_df.groupBy("report", "part_no", "file_name").agg(
        count("*").alias("row_count"),
        F.min(sort_key)["product_id"].alias("first_product_id"),
        F.max(sort_key)["product_id"].alias("last_product_id"),
    )
    files_df = materialize(files_df)
    totals_df = expected_df.join(
        files_df.groupBy("report").agg(F.sum("row_count").alias("findings")),
        "report",
        "left",
    )
    numeric_columns = ["part_no", "row_count", "findings"]
    manifest_df = totals_df.join(files_df, "report", "left").fillna(0, numeric_columns)
    return manifest_df.select(
        "audit", *numeric_columns, "first_product_id", "last_product_id", "file_name"
    )
