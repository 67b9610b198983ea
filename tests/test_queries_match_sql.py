"""Test every named query against its reference SQL and on empty tables."""

from __future__ import annotations

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from orbitscreen.plans.registry import named_queries
from tests.compare import assert_same_rows, collect_rows, run_sql

QUERIES = named_queries()


def get_reference_sql(name: str) -> str | None:
    sql_module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(sql_module), name.upper(), None)
        if importlib.util.find_spec(sql_module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries. They run concurrently because each leaves most cores idle on tiny tables."""

    def run_query(name: str, input_dir: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, input_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_query_matches_reference_sql(results, request, name, tables):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(tables))
    assert expected, "the tables must give the query something to do"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_tables(results, empty_dir, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_sql(get_reference_sql(name), empty_dir) if get_reference_sql(name) else [],
    )


@pytest.mark.parametrize(
    "other",
    [[], [{"a": 1.0}] * 2, [{"a": 1.00001}], [{"a": 1}], [{"b": 1.0}], [{"a": None}]],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1.0}], other)
