"""Helpers for comparing Spark results with reference SQL and expected rows."""

import math
from collections.abc import Callable, Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.rows import INPUTS
from tillbook.plain_sql import get_plain_sql, with_shared_relations


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for source in INPUTS:
            connection.read_parquet(source.location(data_dir)).create_view(source.name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, select_sql: str) -> list[tuple]:
    """Run a SELECT and return its rows. It may use the reference SQL's shared relations."""
    return rows_of(run_sql(data_dir, with_shared_relations(select_sql)))


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to a list of tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_strip_timezone, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing floating-point error."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that a result's columns and rows match the query's reference SQL on ``data_dir``."""
    expected = run_sql(data_dir, get_plain_sql(query))
    assert (
        result_df.columns == expected.column_names
    ), f"{result_df.columns} != {expected.column_names}"
    assert_same_rows(result_df, expected)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    """Run the query on ``data_dir`` and assert that the result matches its reference SQL."""
    assert_matches_sql(query(spark, data_dir), query, data_dir)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    return tuple(repr(round(v, 6) + 0.0 if isinstance(v, float) else v) for v in row)
