"""Import, audit and maintain stock counts. Every command works on the tables of one store."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import DataStreamWriter

from stocktally import schemas
from stocktally.analytics import by_name
from stocktally.functions.delimited import without_carriage_return
from stocktally.operators import products
from stocktally.plans import (
    accumulating,
    audits,
    backfills,
    catalog_audits,
    closing,
    crosswalks,
    environment,
    folder_import,
    follow_up,
    gated,
    general_audit,
    lots,
    merges,
    publishing,
    run_log,
    stored_index,
)
from stocktally.plans.runs import Run
from stocktally.plans.sheet_counter import CounterConflict
from stocktally.session import build_session
from stocktally.sources import count_files, legacy_exports
from stocktally.sources.catalog import Catalog
from stocktally.sources.database import Database
from stocktally.sources.filesystem import SharedPath
from stocktally.sources.lines import read_lines
from stocktally.sources.reports import Report, write_report
from stocktally.sources.scratch import materialize
from stocktally.sources.store import CommitConflictError, Store
from stocktally.sources.tables import TableFolder, UnreadableTableError, require_tables
from stocktally.streaming import counts, deliveries, imports, landing
from stocktally.streaming.batches import arriving, catch_up, with_state_on_disk

Arguments = argparse.Namespace

# Rule set name -> (file reader, import job).
IMPORTS = {
    "gated": (count_files.by_position, gated.run_import),
    "decimal-commas": (
        count_files.by_position,
        partial(gated.run_import, decimal_comma=True),
    ),
    "lots": (count_files.by_position, lots.run_import),
    "accumulating": (count_files.by_header, accumulating.run_import),
}

# Maintenance jobs by name. Each returns the rows it inserted or updated.
MAINTENANCE_JOBS: dict[str, Callable[[Store, Run], DataFrame]] = {
    "seed": lambda store, run: backfills.seed(store),
    "balances": lambda store, run: backfills.backfill_balances(store, run.time.date()),
    "balances-in-batches": lambda store, run: backfills.backfill_balances_in_batches(
        store, run.time.date()
    ),
    "balance-dates": lambda store, run: merges.post_counts_to_balances(store),
    "variants": lambda store, run: backfills.backfill_variants(store),
    "price-policies": lambda store, run: backfills.backfill_policies(store),
    "default-lots": lambda store, run: lots.ensure_default_lots(store),
    "count-lots": lambda store, run: lots.repair_counts(store),
}

# Stream name -> (table whose schema the input has, streaming job).
STREAMS = {
    "import": ("raw_counts", imports.import_counts),
    "daily-intake": (
        "raw_counts",
        lambda df, store, run: deliveries.daily_intake(df, store),
    ),
    "first-sightings": (
        "raw_counts",
        lambda df, store, run: deliveries.first_sightings(df, store),
    ),
    "delivery-spans": (
        "raw_counts",
        lambda df, store, run: deliveries.delivery_spans(df, store),
    ),
    "latest-counts": (
        "stock_counts",
        lambda df, store, run: counts.latest_counts(df, store),
    ),
    "audit": ("stock_counts", lambda df, store, run: counts.audit_lines(df, store)),
}

EXPORTS = {"products": legacy_exports.PRODUCTS, "parties": legacy_exports.PARTIES}


class InvalidInputError(Exception):
    """Raised when the input is missing or has no usable data."""


# Errors that are reported with a message instead of a traceback.
HANDLED_ERRORS = (
    InvalidInputError,
    UnreadableTableError,
    follow_up.UnusableRun,
    CommitConflictError,
    CounterConflict,
    general_audit.AuditAreaError,
    ConnectionError,
)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    # Spark's default in-memory catalog does not persist tables after the process exits.
    needs_metastore = arguments.command is publish and not arguments.database
    spark_conf = {"spark.sql.catalogImplementation": "hive"} if needs_metastore else {}
    store = Store(build_session(arguments.master, spark_conf), arguments.store)
    try:
        if (
            getattr(arguments, "input", None)
            and not SharedPath(store.spark, arguments.input).exists()
        ):
            raise InvalidInputError(f"{arguments.input} does not exist")
        if arguments.tables:
            _attach_missing_tables(
                store, TableFolder(store.spark, arguments.tables), arguments.needs
            )
        arguments.command(store, Run(arguments.run_time), arguments)
    except HANDLED_ERRORS as error:
        print(f"stocktally: {error}", file=sys.stderr)
        return 1
    return 0


def prepare(store: Store, run: Run, arguments: Arguments) -> None:
    """Create missing crosswalks and id counters, and truncate the count table."""
    environment.prepare(store).show(truncate=False)


def import_file(store: Store, run: Run, arguments: Arguments) -> None:
    """Import a count file, a folder of count files or the landed rows in one run that overwrites the count table."""
    require_tables(store, arguments.needs)
    store.create(*environment.CROSSWALK_TABLES)
    reader, job = IMPORTS[arguments.rules]
    first_sheet_id = (
        environment.last_sheet_id(store) + 1 if arguments.continue_sheets else 1
    )
    result = job(
        store,
        _read_count_rows(store, run, arguments.input, reader),
        run,
        first_sheet_id,
    )
    result.summary.show(truncate=False)
    _print_reports(result.reports)


def land(store: Store, run: Run, arguments: Arguments) -> None:
    """Append new count files from a landing folder to the raw_counts table, and record each file in the ledger."""
    _run_stream(landing.land_files(store, arguments.input), arguments)
    store.read(landing.LEDGER).orderBy(desc("received_at"), "file_name").show(
        truncate=False
    )


def validate(store: Store, run: Run, arguments: Arguments) -> None:
    """Report the count rows that an import would reject before the product lookup."""
    require_tables(store, arguments.needs)
    _, invalid_df = gated.dry_run(
        store, _read_count_rows(store, run, arguments.input, count_files.by_position)
    )
    _report(store, run, invalid_rows=invalid_df)


def preview(store: Store, run: Run, arguments: Arguments) -> None:
    """Report what an import would change in the count table, and what it would reject from each file."""
    require_tables(store, arguments.needs)
    raw_df = _read_count_rows(store, run, arguments.input, count_files.by_position)
    assessed_df = gated.assess(raw_df, gated.Lookups.read(store))
    changes_df = follow_up.preview_refresh(store.read("stock_counts"), assessed_df)
    _report(
        store,
        run,
        preview=changes_df,
        reject_reasons=follow_up.reject_reasons_by_file(assessed_df),
    )


def worklist(store: Store, run: Run, arguments: Arguments) -> None:
    """Report the product keys that an import cannot resolve, and suggest barcode corrections."""
    require_tables(store, arguments.needs)
    raw_df = _read_count_rows(store, run, arguments.input, count_files.by_position)
    unresolved_df = materialize(gated.find_unresolved_rows(raw_df, store))
    barcodes_df = products.build_barcode_index(
        store.read("product_variants"), store.read("box_barcodes")
    )
    corrections_df = follow_up.barcode_corrections(unresolved_df, barcodes_df)
    _report(
        store,
        run,
        unresolved_keys=follow_up.unresolved_keys(unresolved_df),
        barcode_corrections=corrections_df,
    )


def retry(store: Store, run: Run, arguments: Arguments) -> None:
    """Backfill the master data, and load the rows of an earlier run whose product can now be resolved."""
    require_tables(store, arguments.needs)
    follow_up.complete_master_data(
        store, _read_export_lines(store, arguments) if arguments.input else None, run
    )
    run_log.status_summary(
        follow_up.load_recovered(store, Run(arguments.earlier), run)
    ).show(truncate=False)


def close(store: Store, run: Run, arguments: Arguments) -> None:
    """Close the open counts, and post the changes in stock quantity and value."""
    require_tables(store, arguments.needs)
    closing.close_counts(store, run).groupBy("outcome").count().show()


def import_folder(store: Store, run: Run, arguments: Arguments) -> None:
    """Append each pending file in a folder to the count table, as a separate gated run."""
    folder_import.import_folder(store, arguments.input, run).orderBy(
        desc("file_name")
    ).show(truncate=False)


def merge(store: Store, run: Run, arguments: Arguments) -> None:
    """Import recounts, replacing the unprocessed counts for the same site and day."""
    require_tables(store, arguments.needs)
    merges.merge_recounts(
        store,
        _read_count_rows(store, run, arguments.input, count_files.by_position),
        run,
    )
    run_log.status_summary(run_log.read_log(store, run)).show(truncate=False)


def audit(store: Store, run: Run, arguments: Arguments) -> None:
    """Audit counts, prices, costs and suppliers, and write a report for each audit with findings."""
    _print_reports(audits.run_audits(store, store.reports, run).reports)
    for group in (
        catalog_audits.PRICE_AUDIT_GROUP,
        catalog_audits.SUPPLIER_AUDIT_GROUP,
    ):
        if missing_tables := [table for table in group.inputs if not store.has(table)]:
            print(f"{group.name}: skipped for lack of {', '.join(missing_tables)}")
        else:
            _print_reports(
                catalog_audits.run_audits(
                    store, group, f"{store.reports}/{group.name}", run
                ).reports
            )


def audit_in_parts(store: Store, run: Run, arguments: Arguments) -> None:
    """Run the stock, price and supplier audits sequentially, and write each report as sorted, fixed-size part files."""
    tables = TableFolder(store.spark, arguments.input) if arguments.input else store
    files_df = general_audit.run_general_audit(
        tables, store.reports, run, arguments.rows_per_file
    )
    totals_df = files_df.groupBy("area", "audit", "findings").agg(
        F.max("part_no").alias("files")
    )
    totals_df.orderBy("area", "audit").show(100, truncate=False)


def index(store: Store, run: Run, arguments: Arguments) -> None:
    """Create or refresh the product index shared by imports, and report the keys that were updated or removed."""
    keys_df = stored_index.refresh(store, arguments.buckets)
    keys_df.groupBy("action").count().show()
    old_cols = {
        f"{name}_before": col("before")[name] for name in stored_index.VARIANT_COLUMNS
    }
    _report(
        store,
        run,
        changed_keys=keys_df.filter("action in ('updated', 'removed')")
        .withColumns(old_cols)
        .drop("before"),
    )


def publish(store: Store, run: Run, arguments: Arguments) -> None:
    """Load a run and its log into a named SQL table, applying that table's constraints, defaults and sheet counter."""
    if arguments.stored_counts and arguments.mode != "replace":
        raise InvalidInputError(
            "the stored counts keep their sheet ids, so they can only replace the target's content"
        )
    if arguments.stored_counts:
        require_tables(store, ["stock_counts"])
    elif not run_log.has_run(store, run):
        store.create(*environment.CROSSWALK_TABLES)
        require_tables(store, gated.MASTER_TABLES)
        gated.validate_and_log(
            store,
            _read_count_rows(store, run, arguments.input, count_files.by_position),
            run,
        )
    if arguments.database:
        target = publishing.Target(
            _create_database(store, arguments.database, arguments), arguments.target
        )
    else:
        namespace, _, table_name = arguments.target.rpartition(".")
        target = publishing.Target(
            Catalog(store.spark, namespace or store.spark.catalog.currentDatabase()),
            table_name,
        )
    if arguments.stored_counts:
        num_accepted, num_rejected = publishing.replace_counts(
            target, store.read("stock_counts"), run
        )
    else:
        log_df = run_log.read_log(store, run)
        num_accepted, num_rejected = publishing.publish_run(
            target, log_df, run, replace=arguments.mode == "replace"
        )
    print(f"{target.name}: {num_accepted} rows\n{target.rejects}: {num_rejected} rows")


def analyse(store: Store, run: Run, arguments: Arguments) -> None:
    """Write a report for each of the named analyses."""
    for name in arguments.names:
        _report(store, run, **{name: by_name.analyse(store, name)})


def upkeep(store: Store, run: Run, arguments: Arguments) -> None:
    """Backfill or repair the stock tables."""
    MAINTENANCE_JOBS[arguments.job](store, run).show(truncate=False)


def load_crosswalk(store: Store, run: Run, arguments: Arguments) -> None:
    """Append a legacy system export to its crosswalk."""
    loaded_df = crosswalks.load_export(
        store, _read_export_lines(store, arguments), EXPORTS[arguments.export], run
    )
    loaded_df.groupBy("outcome").count().show()


def merge_crosswalk(store: Store, run: Run, arguments: Arguments) -> None:
    """Upsert a product export into the crosswalk, keeping one current target per code."""
    crosswalks.upsert_products(
        store, _read_export_lines(store, arguments), run
    ).groupBy("action").count().show()


def stream(store: Store, run: Run, arguments: Arguments) -> None:
    """Incrementally process a folder of Parquet files, or the landed rows, resuming from the stream's last run."""
    table, job = STREAMS[arguments.job]
    if arguments.input is None and not (
        table == "raw_counts" and store.has(landing.LEDGER)
    ):
        raise InvalidInputError(f"name a folder of Parquet files with rows of {table}")
    stream_df = arriving(
        with_state_on_disk(store.spark),
        table,
        arguments.input or landing.feed_folder(store),
    )
    _run_stream(job(stream_df, store, run), arguments)


def pull(store: Store, run: Run, arguments: Arguments) -> None:
    """Copy tables into the store from a database or a Spark catalog namespace."""
    is_database = arguments.source.startswith("jdbc:")
    source = (
        _create_database(store, arguments.source, arguments)
        if is_database
        else Catalog(store.spark, arguments.source)
    )
    require_tables(source, arguments.names)
    with store.commit() as commit:
        for name in arguments.names:
            commit.replace(name, source.read(name))


def push(store: Store, run: Run, arguments: Arguments) -> None:
    """Overwrite database tables with the contents of the store's tables of the same names."""
    require_tables(store, arguments.names)
    database = _create_database(store, arguments.url, arguments)
    for name in arguments.names:
        database.refresh(name, store.read(name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stocktally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, required_tables: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command, needs=required_tables)
        sub.add_argument(
            "--store",
            required=True,
            help="the output folder, which holds the tables and reports",
        )
        sub.add_argument(
            "--tables",
            help="a folder of Parquet tables to stand in for those that the store lacks",
        )
        sub.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now().replace(microsecond=0),
            help="the time that names the run, such as 2025-05-01T08:00:00 (default: now); repeat it to rerun",
        )
        sub.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        return sub

    add_command("prepare", prepare)
    sub = add_command(
        "import",
        import_file,
        [
            name
            for name in gated.MASTER_TABLES
            if name not in environment.CROSSWALK_TABLES
        ],
    )
    input_kwargs = {
        "nargs": "?",
        "help": "a count file or a folder of them (default: the table raw_counts)",
    }
    sub.add_argument("input", **input_kwargs)
    sub.add_argument("--rules", choices=IMPORTS, default="gated")
    sub.add_argument(
        "--continue-sheets",
        action="store_true",
        help="number sheets on from earlier runs, not from 1",
    )
    add_command("validate", validate, ["companies", "stock_locations"]).add_argument(
        "input", **input_kwargs
    )
    add_command(
        "preview", preview, [*gated.MASTER_TABLES, "stock_counts"]
    ).add_argument("input", **input_kwargs)
    add_command("worklist", worklist, gated.MASTER_TABLES).add_argument(
        "input", **input_kwargs
    )
    sub = add_command("retry", retry, [*gated.MASTER_TABLES, "products"])
    sub.add_argument(
        "earlier",
        type=datetime.fromisoformat,
        help="the run time of the import to retry",
    )
    sub.add_argument(
        "--export",
        dest="input",
        help="a product export to load into the crosswalk first",
    )
    add_command("close", close, closing.INPUT_TABLES)
    add_command("import-folder", import_folder, gated.MASTER_TABLES).add_argument(
        "input"
    )
    add_command("merge", merge, [*gated.MASTER_TABLES, "stock_counts"]).add_argument(
        "input", **input_kwargs
    )
    add_command("audit", audit, list(audits.INPUT_TABLES))
    sub = add_command("general-audit", audit_in_parts)
    sub.add_argument(
        "input",
        nargs="?",
        help="a folder of Parquet tables (default: the tables of the store)",
    )
    sub.add_argument("--rows-per-file", type=int, default=100_000)
    add_command("index", index).add_argument(
        "--buckets", type=int, help="the tasks in which an import looks its products up"
    )
    properties_kwargs = {
        "type": Path,
        "help": "a JSON file of connection properties, such as the user",
    }
    sub = add_command("publish", publish)
    sub.add_argument(
        "target", help="the table, such as stock.counts; it is created if it is absent"
    )
    sub.add_argument("mode", choices=["append", "replace"])
    sub.add_argument(
        "input",
        nargs="?",
        help=f"{input_kwargs['help']}; not read if the run is in the store's log",
    )
    sub.add_argument(
        "--stored-counts",
        action="store_true",
        help="offer the store's count table instead of a run",
    )
    sub.add_argument(
        "--database",
        metavar="URL",
        help="the JDBC address of the target (default: Spark's catalog)",
    )
    sub.add_argument("--properties", **properties_kwargs)
    add_command("analyse", analyse).add_argument(
        "names", nargs="+", choices=by_name.ANALYSES
    )
    add_command("upkeep", upkeep).add_argument("job", choices=MAINTENANCE_JOBS)
    sub = add_command("load-crosswalk", load_crosswalk)
    sub.add_argument("export", choices=EXPORTS)
    sub.add_argument("input")
    add_command("merge-crosswalk", merge_crosswalk, ["product_crosswalk"]).add_argument(
        "input"
    )
    sub = add_command("stream", stream)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument("input", nargs="?")
    follow_kwargs = {"action": "store_true", "help": "keep waiting for further files"}
    sub.add_argument("--follow", **follow_kwargs)
    sub = add_command("land", land)
    sub.add_argument("input")
    sub.add_argument("--follow", **follow_kwargs)
    for name, command, location_arg in (
        ("pull", pull, "source"),
        ("push", push, "url"),
    ):
        sub = add_command(name, command)
        sub.add_argument(location_arg)
        sub.add_argument(
            "names", nargs="+", choices=schemas.TABLE_SCHEMAS, metavar="table"
        )
        sub.add_argument("--properties", **properties_kwargs)
    return parser


def _attach_missing_tables(
    store: Store, folder: TableFolder, required: Sequence[str]
) -> None:
    missing = [
        name
        for name in schemas.TABLE_SCHEMAS
        if not store.has(name) and (name in required or folder.has(name))
    ]
    require_tables(folder, missing)
    store.attach(folder, missing)


def _read_count_rows(
    store: Store, run: Run, path: str | None, reader: count_files.Reader
) -> DataFrame:
    """Return the parseable input rows. Raise if there are none, so that a wrong file cannot empty the count table."""
    if path is None:
        df = store.read("raw_counts")
    else:
        df = folder_import.receive(store, path, reader, run).filter(
            col("outcome") == "ok"
        )
        print(
            f"quarantined lines: {store.read(folder_import.QUARANTINE, [run.id]).count()}"
        )
    if df.isEmpty():
        raise InvalidInputError(f"{path or 'raw_counts'} holds no readable count line")
    return df


def _read_export_lines(store: Store, arguments: Arguments) -> DataFrame:
    line_text = without_carriage_return(col("line_text")).alias("line_text")
    return read_lines(store.spark, arguments.input).select(
        col("row_id").alias("line_id"), "file_name", line_text
    )


def _create_database(store: Store, url: str, arguments: Arguments) -> Database:
    return Database(
        store.spark,
        url,
        json.loads(arguments.properties.read_text()) if arguments.properties else {},
    )


def _run_stream(writer: DataStreamWriter, arguments: Arguments) -> None:
    if arguments.follow:
        writer.start().awaitTermination()
    else:
        catch_up(writer)


def _report(store: Store, run: Run, **findings: DataFrame) -> None:
    _print_reports(
        {
            name: write_report(df, store.reports, f"{name}_{run.id}")
            for name, df in findings.items()
        }
    )


def _print_reports(reports: dict[str, Report]) -> None:
    for name, report in reports.items():
        print(f"{name}: {report.path or 'nothing to report'}")
