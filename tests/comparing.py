"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from planlens.sql_definitions import with_shared_terms


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def query_arrow_table(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference ``shared_terms.sql`` and return its rows as tuples."""
    return _to_tuples(query_arrow_table(data_dir, with_shared_terms(query)))


def _normalise_type(dtype: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(dtype)
        else str(dtype).removeprefix("large_")
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by all columns, with floating-point columns as the last sort keys."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return _to_tuples(table.sort_by([(field.name, "ascending") for field in fields]))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    schemas = [
        [(f.name, _normalise_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
