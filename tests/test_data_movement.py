"""Check what the jobs shuffle, sort and broadcast by inspecting their physical plans. All test data is synthetic."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, dense_rank, row_number, when

from stocktally.operators import in_place, joins, products
from stocktally.operators.joins import bucketed_lookup
from stocktally.operators.numbering import number_lines
from stocktally.queries.imports import accumulating, gated
from stocktally.queries.learning import held_out
from stocktally.queries.upkeep import product_index
from stocktally.schemas import conform_to_schema
from tests.support import (
    assert_same_rows,
    make_raw_count,
    settings,
    stock_count,
    collect_sorted,
)

RAW_TEXT_COLUMNS = {"description", "date_text", "quantity_text", "cost_text"}


def get_node_input_columns(node_type: str, plans: str) -> list[set[str]]:
    """Return the input columns of each ``node_type`` node in formatted ``explain`` output."""
    matches = re.findall(
        rf"^\(\d+\) {node_type}(?: \[.*)?\nInput \[\d+\]: \[(.*)\]", plans, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in matches]


@pytest.fixture
def shuffles(spark, make_folder, monkeypatch, capsys):
    """Provide a function that runs a query and returns the columns of each shuffle planned for its writes and result.

    Only the company and location tables are treated as small enough to broadcast.
    """
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_join = dataframe_cls.join

    def explain_and_write(df):
        df.explain("formatted")
        return original_write(df)

    def join_with_broadcast_hint(df, other, *args):
        is_small_lookup = {"_known", "_shared", "_owned"} & set(other.columns)
        return original_join(
            df, other.hint("broadcast") if is_small_lookup else other, *args
        )

    def get_shuffle_columns(query) -> list[set[str]]:
        counts = [
            make_raw_count(1, description="Rice"),
            make_raw_count(2, cost_text="0"),
            make_raw_count(3, product_code="4"),
        ]
        folder = make_folder(raw_counts=counts, stock_counts=[stock_count()])
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, folder).explain("formatted")
        shuffle_columns = get_node_input_columns("Exchange", capsys.readouterr().out)
        assert shuffle_columns
        return shuffle_columns

    monkeypatch.setattr(dataframe_cls, "write", property(explain_and_write))
    monkeypatch.setattr(dataframe_cls, "join", join_with_broadcast_hint)
    return get_shuffle_columns


def test_lookup_columns_match_plain_join_across_many_slices(spark, monkeypatch):
    monkeypatch.setattr(in_place, "SLICE_BITS", 4)
    df = spark.range(1000, numPartitions=3).selectExpr(
        "nullif(id % 70, 3) as key", "string(id % 140) as text"
    )
    names_df = spark.range(50).selectExpr(
        "id as key", "nullif(string(id), '7') as name"
    )

    def join_names(stored_df):
        return stored_df.join(names_df.hint("merge"), "key", "left")

    table_count = spark.sql("SHOW TABLES").count()
    assert_same_rows(
        in_place.with_lookup_columns(df, join_names, ["name"]), join_names(df)
    )
    assert spark.sql("SHOW TABLES").count() == table_count
    with pytest.raises(Exception, match="lost or repeated a row"):
        in_place.with_lookup_columns(
            df, lambda stored_df: stored_df.join(names_df, "key"), ["name"]
        ).collect()


def test_line_numbering_avoids_row_shuffle_when_blocks_span_slices(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(in_place, "SLICE_BITS", 4)
    df = spark.range(300, numPartitions=3).selectExpr(
        "id * 7 % 300 - 90 as row_id", "id % 3 as site"
    )
    is_valid = col("row_id") % 5 != 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bucketed_df = in_place.with_lookup_columns(
            df,
            lambda stored_df: stored_df.withColumn("good", is_valid),
            ["good"],
            keep_home=True,
        )
        numbered_df = number_lines(
            bucketed_df, ["site"], col("good"), home=in_place.HOME_BUCKET_COLUMN
        ).drop(in_place.HOME_BUCKET_COLUMN, "good")
        with in_place.allow_partial_key_colocation(spark):
            numbered_df.explain("formatted")
            actual = numbered_df.toArrow()
    shuffle_columns = get_node_input_columns("Exchange", capsys.readouterr().out)
    assert shuffle_columns and not [
        columns for columns in shuffle_columns if "row_id" in columns
    ]
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    expected_columns = {
        "sheet_id": when(
            is_valid, dense_rank().over(Window.partitionBy(is_valid).orderBy("site"))
        ),
        "line_no": when(
            is_valid,
            row_number().over(Window.partitionBy(is_valid).orderBy("site", "row_id")),
        ),
    }
    assert_same_rows(actual, df.withColumns(expected_columns))


def test_hot_key_rows_are_shuffled_without_lookup_values(spark, capsys):
    key_expr = "case id % 4 when 0 then '7' when 1 then 'unknown' when 2 then null else string(id) end as key"
    df = spark.range(4000).selectExpr("id as row_id", key_expr)
    lookup_df = spark.range(2000).selectExpr("string(id) as key", "id * 3 as value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = bucketed_lookup(df, lookup_df, "key", "row_id")
        result_df.drop("key").explain("formatted")
        assert_same_rows(
            result_df,
            df.join(lookup_df, "key", "left").select("row_id", "key", "value"),
        )
    row_shuffles = [
        columns
        for columns in get_node_input_columns("Exchange", capsys.readouterr().out)
        if "row_id" in columns
    ]
    assert row_shuffles == [{"row_id", "_hot", "_probe"}]


def test_accumulating_import_assigns_line_numbers_without_shuffling_rows(shuffles):
    row_shuffles = [
        columns
        for columns in shuffles(accumulating.import_accumulating)
        if columns & {"_position", "row_id"}
    ]
    assert row_shuffles and not [
        columns for columns in row_shuffles if columns & {"row_id", "line_no"}
    ]


def test_phrases_are_shuffled_without_descriptions(shuffles):
    phrase_shuffles = [
        columns
        for columns in shuffles(held_out.learn_product_from_description)
        if "phrase" in columns
    ]
    assert phrase_shuffles and not [
        columns for columns in phrase_shuffles if "description" in columns
    ]


def test_lookup_shuffles_exclude_composite_key_and_home_bucket_columns(shuffles):
    shuffle_columns = shuffles(gated.import_with_decimal_commas)
    row_shuffles = [columns for columns in shuffle_columns if "_position" in columns]
    assert row_shuffles and not [
        columns
        for columns in row_shuffles
        if columns & {*products.KEY_COLUMNS, in_place.HOME_BUCKET_COLUMN}
    ]
    assert not [
        columns
        for columns in shuffle_columns
        if in_place.HOME_BUCKET_COLUMN in columns and "_block" not in columns
    ]


def test_composite_keys_with_same_concatenation_do_not_collide(spark):
    key_schema = "key_mode string, key1 string, key2 string"
    index_rows = [("CCO", "A", "BC", 1), ("CCO", "AB", "C", 2), ("CCO", "1", ":XY", 3)]
    index_df = spark.createDataFrame(index_rows, f"{key_schema}, id int")
    lookup_keys = [
        ("CCO", "A", "BC"),
        ("CCO", "AB", "C"),
        ("CCO", "ABC", ""),
        ("CCO", "ABC", None),
        ("CCO:1", "X", "Y"),
    ]
    result_df = products.with_variant(
        spark.createDataFrame(lookup_keys, key_schema), index_df
    )
    assert collect_sorted(result_df, *products.KEY_COLUMNS, "id") == [
        (*row, id_) for row, id_ in zip(lookup_keys, [1, 2, None, None, None])
    ]


def test_site_lookup_avoids_row_shuffle_regardless_of_size_estimate(
    spark, make_folder, capsys
):
    folder = make_folder(
        raw_counts=[
            make_raw_count(1),
            make_raw_count(2, company_text="2"),
            make_raw_count(3, company_text="9"),
        ]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        validated_df = gated.validate_raw_counts(spark, folder)
        validated_df.explain("formatted")
        assert collect_sorted(validated_df, "row_id", "company_id", "location_id") == [
            (1, 1, 1),
            (2, 2, None),
            (3, None, None),
        ]
    assert [
        columns
        for columns in get_node_input_columns("Exchange", capsys.readouterr().out)
        if "row_id" in columns
    ] == []


def test_ids_above_threshold_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_IDS", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for id_count, is_broadcast in ((5, True), (6, False)):
            result_df = joins.semi_join(
                spark.range(10), joins.broadcast_if_small(spark.range(id_count)), ["id"]
            )
            result_df.explain()
            assert (
                "BroadcastExchange" in capsys.readouterr().out,
                result_df.count(),
            ) == (is_broadcast, id_count)


def test_product_index_is_not_shuffled_for_lot_flags(shuffles):
    master_shuffles = [
        columns
        for columns in shuffles(gated.run_status_summary)
        if "_position" not in columns
    ]
    assert [columns for columns in master_shuffles if "key1" in columns]
    assert not [columns for columns in master_shuffles if {"key1", "_route"} <= columns]


def test_bitmaps_are_routed_to_home_buckets_without_join(shuffles):
    block_shuffles = [
        columns
        for columns in shuffles(gated.sheet_control_totals)
        if {in_place.HOME_BUCKET_COLUMN, "_block"} <= columns
    ]
    assert block_shuffles and not [
        columns for columns in block_shuffles if "_bits" not in columns
    ]
