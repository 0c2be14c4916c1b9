"""Test the operators with many partitions, skewed keys and automatic broadcast joins disabled."""

from decimal import Decimal
from itertools import accumulate, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from stocktally.operators import combinations
from stocktally.operators.components import connected_components
from stocktally.operators.joins import skew_aware_join
from stocktally.operators.numbering import number_lines, renumber_sheets
from stocktally.operators.ranking import assign_row_numbers, with_running_totals
from stocktally.plans import audits
from stocktally.queries import load_equivalent_sql
from stocktally.queries.imports.gated import import_gated
from tests.support import assert_same_rows, settings, sql, stock_count, collect_sorted


@pytest.fixture(autouse=True)
def as_if_large(spark):
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, large_data_conf):
        yield


def largest_partition_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_skew_aware_join_splits_skewed_partition_unlike_plain_join(spark, capsys):
    id_col = col("id")
    df = spark.range(90_000, numPartitions=8).select(
        when(id_col % 3 == 0, 0).otherwise(id_col).alias("key"),
        xxhash64(id_col).alias("value"),
    )
    lookup_df = spark.range(90_000).groupBy((id_col % 50_000).alias("key")).count()
    for joined_df, is_split in (
        (df.join(lookup_df, "key", "left"), False),
        (skew_aware_join(df, lookup_df, ["key"]), True),
    ):
        aggregated_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        assert aggregated_df.toArrow().num_rows == 60_001
        aggregated_df.explain()
        assert ("skew=true" in capsys.readouterr().out) == is_split


def test_import_matches_sql_without_broadcast_joins(spark, folders):
    assert_same_rows(
        import_gated(spark, folders["awkward"]),
        sql(folders["awkward"], load_equivalent_sql("import_gated")),
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df, total = assign_row_numbers(spark.range(5000), [desc("id")], "number")
    assert total == 5000 and largest_partition_share(numbered_df) < 0.6
    assert collect_sorted(numbered_df) == [
        (value, 5000 - value) for value in range(5000)
    ]


def test_running_totals_are_exact_when_group_spans_partitions(spark):
    amounts = [Decimal(10**18 + i).scaleb(-9) for i in range(900)]
    groups = ["hot" if i % 3 else f"group {i % 7}" for i in range(900)]
    df = spark.createDataFrame(
        pa.table({"group": groups, "amount": pa.array(amounts, pa.decimal128(38, 9))})
    )
    expected = []
    for group in sorted(set(groups)):
        group_amounts = [
            amount for amount, name in zip(amounts, groups) if name == group
        ]
        expected += [
            (group, amount, cumsum, sum(group_amounts))
            for amount, cumsum in zip(group_amounts, accumulate(group_amounts))
        ]
    assert (
        collect_sorted(
            with_running_totals(df, ["amount"], {"held": col("amount")}, ["group"])
        )
        == expected
    )


def test_line_numbers_match_global_window_when_sheet_spans_many_blocks(spark):
    id_col = col("id")
    df = spark.range(6000).select(
        ((id_col - 3000) * 997).alias("row_id"),
        when(id_col % 3 == 0, 20).otherwise(id_col % 50).alias("site"),
    )
    is_valid = col("row_id") % 5 != 0
    expected_df = df.withColumns(
        {
            "sheet_id": when(
                is_valid,
                dense_rank().over(Window.partitionBy(is_valid).orderBy("site")),
            ),
            "line_no": when(
                is_valid,
                row_number().over(
                    Window.partitionBy(is_valid).orderBy("site", "row_id")
                ),
            ),
        }
    )
    assert_same_rows(number_lines(df, ["site"], is_valid), expected_df)


def test_number_lines_does_not_shuffle_input(spark, capsys):
    ids = [-(2**63), *range(-130, 130), *range(200, 90_000, 7), 2**63 - 1]
    df = spark.createDataFrame(pa.table({"row_id": Random(3).sample(ids, len(ids))}))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        numbered_df = number_lines(df)
        numbered_df.explain()
        assert collect_sorted(numbered_df, "row_id", "line_no") == [
            (row_id, line) for line, row_id in enumerate(ids, 1)
        ]
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not [
        node for node in ("partitioning", "Sort", "Window") if node in plan
    ]


def test_renumbering_distributes_duplicate_rows_across_partitions(make_store):
    renumbered_df = renumber_sheets(
        make_store(stock_counts=[stock_count()] * 4000).read("stock_counts")
    )
    assert len(renumbered_df.inputFiles()) > 4
    assert collect_sorted(renumbered_df, "new_line_no", "new_sheet_id") == [
        (line, 8) for line in range(1, 4001)
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_missing_combinations_across_multiple_bitmask_words(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(combinations, "BROADCAST_OPTIONS", broadcast_limit)
    existing_pairs = Random(4).choices(list(product(range(12), range(140))), k=1500)
    missing_df = combinations.find_missing_combinations(
        spark.range(10).toDF("member"),
        spark.range(129).toDF("option"),
        spark.createDataFrame(
            pa.table(list(map(list, zip(*existing_pairs))), ["member", "option"])
        ),
    )
    assert collect_sorted(missing_df) == sorted(
        set(product(range(10), range(129))) - set(existing_pairs)
    )


def test_connected_components_of_long_path_and_star_graph(spark):
    path_nodes = Random(6).sample(range(400), 400)
    src_nodes = [*path_nodes[1:], *range(1000, 1500)]
    dst_nodes = [*path_nodes[:-1], *[1250] * 500]
    roots_df = connected_components(
        spark.createDataFrame(pa.table({"node": src_nodes, "other": dst_nodes}))
    )
    assert collect_sorted(roots_df) == [(node, 0) for node in range(1, 400)] + [
        (node, 1000) for node in range(1001, 1500)
    ]
