"""Test the streaming import and deduplication queries against batch SQL results."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest

from stocktally.plans import audits
from stocktally.queries import load_equivalent_sql
from stocktally.queries.streams.catch_up import (
    stream_drop_repeats,
    stream_import_counts,
)
from stocktally.schemas import FIELDS, SITE_DAY_KEY
from stocktally.streaming import counts
from tests.support import (
    assert_same_rows,
    settings,
    sql,
    collect_sorted,
    write_table,
)


def assert_stream_import(outcomes, folder: str) -> None:
    outcomes = outcomes.toArrow()
    numbering_cols = ["sheet_id", "line_no"]
    assert_same_rows(
        outcomes.drop(numbering_cols),
        sql(folder, load_equivalent_sql("import_gated")).drop(numbering_cols),
    )
    rows = collect_sorted(outcomes, "failed_gate", "line_no", "sheet_id", *SITE_DAY_KEY)
    loaded = [row[1:] for row in rows if row[0] is None]
    assert all(
        min(row[1:3]) > 0 if row[0] is None else row[1:3] == (None, None)
        for row in rows
    )
    assert len({row[0] for row in loaded}) == len(loaded)
    assert (
        len({row[1] for row in loaded})
        == len({row[2:] for row in loaded})
        == len({row[1:] for row in loaded})
    )


def assert_stream_deduplicated(deduplicated_df, folder: str) -> None:
    actual = collect_sorted(deduplicated_df)
    input_rows = set(collect_sorted(sql(folder, "FROM raw_counts"), *FIELDS, "row_id"))
    assert set(actual) <= input_rows
    assert (
        len(actual)
        == len({row[:-1] for row in actual})
        == len({row[:-1] for row in input_rows})
    )


def test_stream_import_in_single_batch(spark, folder):
    assert_stream_import(stream_import_counts(spark, folder), folder)


def test_stream_deduplication_in_single_batch(spark, folder):
    assert_stream_deduplicated(stream_drop_repeats(spark, folder), folder)
