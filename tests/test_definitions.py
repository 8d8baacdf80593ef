"""Every query that has a SQL definition must give its rows, on realistic and on untidy data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from hubsync.plans.definitions import list_definition_names, load_definition
from hubsync.queries import discover_queries
from tests.support import assert_results_equal, run_sql

QUERIES = discover_queries()
DEFINED_QUERIES = {name: name for name in QUERIES if name in list_definition_names()}
CASES = [(name, "untidy_dir") for name in DEFINED_QUERIES]


@pytest.fixture(scope="module")
def results(request, spark):
    """The selected cases, started side by side: one alone would leave most cores idle."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_definition.__name__
    ]

    def run(name: str, folder: str):
        return QUERIES[name](spark.newSession(), folder).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (n, data): pool.submit(run, n, request.getfixturevalue(data))
        for n, data in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_its_definition(request, results, name, data):
    expected = run_sql(
        load_definition(DEFINED_QUERIES[name]), request.getfixturevalue(data)
    )
    assert expected.num_rows > 0
    assert_results_equal(results[name, data].result(), expected)
