"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from emotally.plans.registry import expected_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_expected_sql(
    name: str, data_dir: str, outer_query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run the named reference SQL file in DuckDB, optionally wrapped in an outer query."""
    return run_sql(f"WITH result AS ({expected_sql(name)}) {outer_query}", data_dir)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def as_table(result) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps in UTC and nulls first."""
    records = zip(
        *(column.to_pylist() for column in as_table(result).columns), strict=True
    )
    return sorted(records, key=_sort_key)


def assert_same(actual, expected) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = as_table(actual)
    expected = as_table(expected)
    assert _columns(actual) == _columns(expected)
    for got, want in zip(rows(actual), rows(expected), strict=False):
        assert got == want or all(
            map(_is_close, got, want)
        ), f"got {got}, wanted {want}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, wanted {expected.num_rows}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(column.name, column.type) for column in table.schema]


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
