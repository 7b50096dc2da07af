"""Tests that queries with a SQL equivalent match it on typical, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from letwatch.queries import sql
from letwatch.queries.catalog import all_queries
from tests.support import collect_sorted_rows

QUERIES_WITH_SQL = sorted(set(all_queries()) & set(sql.names()))
# Together, these queries read every stored table used by an analysis.
STORED_TABLE_QUERIES = [
    "market_report",
    "quality_report",
    "listing_map_detail",
    "top_seasonal_areas",
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a (columns, rows) future for each selected test case.

    Small queries leave cores idle, so six run concurrently.
    """

    def run_query(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
        df = all_queries()[name](spark, data_dir)
        return df.columns, collect_sorted_rows(df)

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(set(all_queries()) - set(QUERIES_WITH_SQL)))
def test_queries_without_sql_return_no_rows_for_empty_tables(results, name, tables):
    columns, rows = results[name, tables].result()
    assert columns
    assert rows == []
