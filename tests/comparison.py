"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import json
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# JSON string columns, which the two engines may format and escape differently.
JSON_COLUMNS = {"document", "tickets_json"}


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignoring: Sequence[str] = (),
) -> None:
    """Assert that columns, types and rows match in any order, within floating-point tolerance."""
    actual, expected = (_normalize_table(data, ignoring) for data in (actual, expected))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def _normalize_table(data: DataFrame | pa.Table, ignoring: Sequence[str]) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.select(sorted(set(table.column_names) - set(ignoring)))


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "instant" if pa.types.is_timestamp(data_type) else str(data_type)

    return {column.name: normalize_type(column.type) for column in table.schema}


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float columns first, so floating-point error does not reorder them."""
    float_columns = [
        column.name for column in table.schema if pa.types.is_floating(column.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]

    def sort_key(row: dict) -> tuple:
        float_keys = [
            (row[name] is None, round(row[name] or 0, 6)) for name in float_columns
        ]
        return [
            (row[name] is None, str(row[name])) for name in exact_columns
        ], float_keys

    rows = table.to_pylist()
    for name in JSON_COLUMNS.intersection(table.column_names):
        for row in rows:
            row[name] = _normalize_json(row[name])
    return sorted(rows, key=sort_key)


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text))
    except (TypeError, ValueError):
        return text


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
