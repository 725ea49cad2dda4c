"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

import importlib
import importlib.util
import math

import duckdb
import pyarrow as pa

from flightlens.queries import named_queries
from flightlens.sources.archive import ARCHIVE_TABLES, table_path


def get_queries_with_sql():
    """Return a mapping of name to (query, SQL) for each query that has reference SQL."""
    queries_with_sql = {}
    for name, query in named_queries().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module):
            if sql := getattr(
                importlib.import_module(module), f"{name.upper()}_SQL", None
            ):
                queries_with_sql[name] = (query, sql)
    return queries_with_sql


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ARCHIVE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(str(data_dir), name)}'"
            )
        return pa.table(connection.sql(sql).arrow())


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert all(
                _is_close(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir, tolerance=1e-9):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected), tolerance)


def _is_close(a, b, tolerance):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_rows(unsorted_rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(unsorted_rows, key=sort_key)
