"""Test the store, scratch directories, reports, catalog and database."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from stocktally.functions.text import cleaned
from stocktally.sources import scratch
from stocktally.sources.catalog import Catalog
from stocktally.sources.reports import write_report
from stocktally.sources.store import CommitConflictError, Store
from stocktally.sources.tables import UnreadableTableError, require_tables
from tests.support import collect_sorted


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a [new] store"))


def test_commits_are_atomic_and_reads_are_snapshot_isolated(spark, store):
    with store.commit() as commit:
        commit.append("numbers", spark.range(2))
    snapshot_df = store.read("numbers")
    with store.commit() as commit:
        commit.replace("numbers", spark.range(5))
        commit.mark("progress", 1)
        assert (store.read("numbers").count(), store.mark("progress")) == (2, None)
    reopened_store = Store(spark, store.root)
    assert (
        snapshot_df.count(),
        reopened_store.read("numbers").count(),
        reopened_store.mark("progress"),
    ) == (2, 5, 1)


def test_concurrent_commits_conflict_only_on_same_table(spark, store):
    with store.commit() as outer_commit:
        outer_commit.append("one", spark.range(1))
        with store.commit() as inner_commit:
            inner_commit.append("other", spark.range(2))
    with pytest.raises(CommitConflictError), store.commit() as outer_commit:
        outer_commit.append("one", spark.range(10))
        with store.commit() as inner_commit:
            inner_commit.append("one", spark.range(3))
    assert (store.read("one").count(), store.read("other").count()) == (4, 2)


def test_append_fills_defaults_and_rejects_schema_mismatch(spark, store):
    with store.commit() as commit:
        commit.append("stock_counts", spark.range(1).toDF("sheet_id"))
        commit.append("numbers", spark.range(1))
        with pytest.raises(ValueError, match="do not fit"):
            commit.append("numbers", spark.range(1).toDF("other"))
    counts_df = store.read("stock_counts")
    assert collect_sorted(
        counts_df, "processed_flag", "quantity", "unit_cost", "lot_id"
    ) == [("F", 0, 0, None)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        file = Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists() and unscoped_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_write_report_does_not_overwrite_existing_report(spark, store):
    first, second = (
        write_report(spark.range(size), store.reports, "numbers") for size in (1, 2)
    )
    assert (first.rows.count(), second.rows.count()) == (1, 2)
    assert second.path == f"{first.path}_2"


def test_cleaning_uses_full_unicode_case_mapping_regardless_of_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class("tr"))
    try:
        df = spark.range(1).select(cleaned(lit(" straße ﬁ feijão\t")).alias("text"))
        assert (df.dtypes, df.first()[0]) == ([("text", "string")], "STRASSE FI FEIJÃO")
    finally:
        locale_class.setDefault(original_locale)


def test_catalog_tables_are_conformed_to_schema_and_validated(spark):
    spark.sql(
        "SELECT 'North' AS company_name, 1 AS company_id"
    ).createOrReplaceGlobalTempView("companies")
    spark.sql("SELECT 1 AS product_id").createOrReplaceGlobalTempView("products")
    catalog = Catalog(spark, "global_temp")
    assert collect_sorted(catalog.read("companies")) == [(1, "North")]
    with pytest.raises(UnreadableTableError, match="lacks product_name"):
        require_tables(catalog, ["companies", "products"])
