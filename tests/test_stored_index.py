"""Test the product index that is persisted between imports."""

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from stocktally.operators import products
from stocktally.plans import gated, stored_index
from stocktally.sources.store import Store
from tests.support import assert_same_rows, settings, collect_sorted


def test_refresh_matches_full_rebuild_and_failed_refresh_preserves_old_index(
    spark, make_store, monkeypatch
):
    store = make_store()
    assert stored_index.read_index_if_fresh(store) is None
    assert set(collect_sorted(stored_index.refresh(store, 3), "action")) == {
        ("inserted",)
    }
    with store.commit() as commit:
        variants_df = (
            store.read("product_variants")
            .filter("variant_id != 30")
            .withColumn("lot_flag", lit("F"))
        )
        commit.replace(
            "product_variants",
            variants_df.union(variants_df).replace(502, 602, "external_id"),
        )
    assert stored_index.read_index_if_fresh(store) is None
    assert products.LOOKUP_KEY not in gated.Lookups.read(store).products.columns

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Store, "_publish")
        stored_index.refresh(store)
    changes_df = stored_index.refresh(store).filter("action != 'unchanged'")
    assert collect_sorted(
        changes_df.select(
            "key_mode", "key1", "action", "variant_id", expr("before.variant_id as was")
        )
    ) == [
        ("CBA", "7002", "updated", 20, 20),
        ("CBA", "7003", "updated", 10, 30),
        ("CPD", "2", "updated", 20, 20),
        ("CPD", "3", "removed", None, 30),
        ("CPE", "502", "removed", None, 20),
        ("CPE", "503", "removed", None, 30),
        ("CPE", "602", "inserted", 20, None),
    ]
    # Simulate a new process, which sees the existing store but starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="bucketed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    index_df = stored_index.read_index_if_fresh(Store(spark, store.root))
    assert_same_rows(
        index_df.drop("offers", products.LOOKUP_KEY), gated.product_index(store)
    )
    assert len(index_df.inputFiles()) <= 3


def test_bucketed_join_shuffles_only_input_and_distributes_skewed_barcode(
    spark, make_store, capsys
):
    store = make_store()
    stored_index.refresh(store, 8)
    barcode_expr = "case id % 3 when 0 then '7001' when 1 then 'unreadable' else string(id) end as barcode_text"
    code_exprs = (f"'' as {name}_code" for name in ("product", "variant", "external"))
    df = products.with_product_key(
        spark.range(30_000).selectExpr(
            "id as row_id", "'CBA' as key_mode", barcode_expr, *code_exprs
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = products.with_variant(df, gated.Lookups.read(store).products)
        actual.explain()
        actual = actual.select(
            "row_id", "variant_id", spark_partition_id().alias("task")
        ).toArrow()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert (
        max(size["counts"].as_py() for size in actual["task"].value_counts())
        < 30_000 / 6
    )
    expected_df = products.with_variant(df, gated.product_index(store)).select(
        "row_id", "variant_id"
    )
    assert_same_rows(actual.drop_columns("task"), expected_df)
