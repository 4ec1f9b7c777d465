"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from starloom.catalog import Job, get_sql_definition
from starloom.sources.feeds import SCHEMAS
from tests import datasets


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def run_sql(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the raw tables, and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet({datasets.list_parquet_files(source_dir, name)})"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and small floating-point differences."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row == expected_row or _close(
            row, expected_row
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_definition(df: DataFrame, job: Job, source_dir: str) -> None:
    """Assert that a result matches the job's SQL definition. Columns absent from the SQL must be sequential keys."""
    columns, expected = run_sql(get_sql_definition(job), source_dir)
    assert_same_rows(df.select(*columns), expected)
    for key_column in set(df.columns) - set(columns):
        assert sorted(
            value for (value,) in collect_rows(df.select(key_column))
        ) == list(range(1, len(expected) + 1))


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _close(actual: tuple, expected: tuple) -> bool:
    return all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        )
        for a, b in zip(actual, expected, strict=True)
    )
