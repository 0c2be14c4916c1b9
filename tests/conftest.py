import os
from pathlib import Path

import pytest

from stocktally.session import build_session
from stocktally.sources.store import Store
from stocktally.sources.tables import TableFolder
from tests.awkward import build_edge_case_tables
from tests.support import INPUT_TABLES, SMALL_MASTER_TABLES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a non-UTC time zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return the paths of the generated, edge-case and empty datasets."""
    return {
        "generated": str(data_dir / "sf0.001"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), build_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def make_folder(tmp_path_factory):
    """Return a factory that writes the small master tables, with keyword overrides, and returns their folder."""
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("tables"), SMALL_MASTER_TABLES | tables
    )


@pytest.fixture
def make_store(spark, make_folder, tmp_path_factory):
    """Return a factory that creates a store containing the tables written by `make_folder`."""

    def create_store(**tables) -> Store:
        store = Store(spark, str(tmp_path_factory.mktemp("store")))
        store.attach(TableFolder(spark, make_folder(**tables)), INPUT_TABLES)
        return store

    return create_store
