"""Test publishing counts to Spark catalog tables and database tables."""

import pytest
from stocktally.schemas import conform_to_schema
from stocktally.sources.catalog import Catalog
from stocktally.sources.tables import create_df_from_rows
from tests.support import collect_sorted


@pytest.fixture
def catalog(spark):
    return Catalog.trial(spark)


def make_run_log(spark, run, *lines: tuple):
    """Build a run log from (sheet, quantity) tuples. Rows with a null sheet are marked as failing gate 2."""
    schema = {"n": "int", "sheet": "int", "text": "string"}
    df = create_df_from_rows(
        spark, [(n, *line) for n, line in enumerate(lines)], schema
    )
    id_exprs = (
        f"1 as {name}_id" for name in ("company", "location", "product", "variant")
    )
    value_exprs = (
        "n as row_id",
        "n + 1 as line_no",
        "sheet as sheet_id",
        "text as quantity",
        "'2024-02-29' as count_date",
    )
    outcome_exprs = "if(sheet is null, 2, null) as failed_gate", f"'{run.id}' as run_id"
    return conform_to_schema(
        df.selectExpr(*id_exprs, *value_exprs, *outcome_exprs), "run_log"
    )


def test_replace_runs_preserves_other_partitions_of_externally_created_table(
    spark, catalog
):
    spark.sql(
        f"CREATE TABLE {catalog.qualified('log')} (n INT, run_id STRING) USING parquet PARTITIONED BY (run_id)"
    )
    catalog.append("log", spark.sql("FROM VALUES (1, 'a'), (2, 'b') t(n, run_id)"))
    catalog.replace_runs(
        "log", spark.sql("FROM VALUES (3, 'a'), (4, 'b') t(n, run_id)"), ["a"]
    )
    assert collect_sorted(catalog.table("log")) == [(2, "b"), (3, "a")]
