"""Helpers for comparing a Spark result with a DuckDB query over the same data folder."""

from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir: str, query: str) -> pa.Table:
    return _database(data_dir).cursor().sql(query).to_arrow_table()


@cache
def _database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared to 12 significant digits."""
    assert _columns(actual) == _columns(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {sorted(extra, key=str)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _rows(table: pa.Table) -> Counter:
    return Counter(_hashable(row) for row in table.to_pylist())


def _hashable(value):
    match value:
        case dict():
            return tuple(map(_hashable, value.values()))
        case list():
            return tuple(map(_hashable, value))
        case float():
            return float(f"{value:.12g}")
    return value
