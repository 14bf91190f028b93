"""Helpers for comparing query results against reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(to_tuples(actual), to_tuples(expected))
