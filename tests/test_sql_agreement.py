"""Test that every query with a SQL equivalent returns the same columns and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_archive
from tests.compare import assert_matches_sql, get_queries_with_sql

QUERIES_WITH_SQL = get_queries_with_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""
    edge_case_archive = write_edge_case_archive(
        tmp_path_factory.mktemp("awkward") / "100% odd", seed=1
    )
    archive_paths = {"sample": data_dir, "awkward": edge_case_archive}

    def compare(name, archive):
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(
            query(spark, archive_paths[archive]), sql, archive_paths[archive]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["archive"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("archive", ["awkward", "sample"])
def test_query_matches_reference_sql(comparisons, name, archive):
    comparisons[name, archive].result()
