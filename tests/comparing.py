"""Helpers for comparing results as multisets of rows."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from termwise import plain_sql
from termwise.sources.schemas import TABLES

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir):
    """Return an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(source_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def sort_rows(rows):
    def sort_key(row):
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual = rows_of(df)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert all(map(_same, row, expected_row)) and len(row) == len(
            expected_row
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query_name, source_dir):
    """Assert that the DataFrame's columns, types and rows match the named reference SQL query."""
    expected = connect_duckdb(source_dir).sql(plain_sql.load_statement(query_name))
    types = [str(data_type).lower() for data_type in expected.types]
    assert df.dtypes == [
        (column, SPARK_TYPES.get(data_type, data_type))
        for column, data_type in zip(expected.columns, types, strict=True)
    ]
    assert_rows(df, expected.fetchall())


def _same(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def explain_plan(df):
    """Return the formatted query plan without capturing stdout, which is shared across threads."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def reference_components(edges):
    """Return the connected components of an edge list using a naive reference algorithm."""
    component_by_node = {}
    for a, b in edges:
        merged = frozenset(
            {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@contextmanager
def settings_of(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
