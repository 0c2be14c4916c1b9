"""Test that every query with a companion SQL file returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path
from pkgutil import walk_packages

import pytest

from stocktally import queries
from tests.support import assert_same_rows, sql

MODULES = [
    import_module(module_info.name)
    for module_info in walk_packages(queries.__path__, f"{queries.__name__}.")
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in getmembers(module, isfunction)
    if Path(module.__file__).with_name(f"{name}.sql").exists()
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently because tables this small leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_sql(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        sql(folders[tables], queries.load_equivalent_sql(name)),
    )
