import random

import pyarrow.parquet as pq
import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def given_texts(tables) -> dict[int, str]:
    docs = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
