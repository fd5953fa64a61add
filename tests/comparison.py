"""Helpers for comparing Spark results against reference queries run in DuckDB."""

import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_data_dir(name: str) -> Path:
    """Return the directory of a sample dataset, such as sf0.001."""
    return Path(os.environ["TEST_DATA_DIR"]) / name


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that `result` has the same column names, types and rows as the SQL result, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (field.name, field.type if pa.types.is_decimal(field.type) else field.type.id)
        for field in table.schema
    ]


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(_normalize_value(row) for row in table.to_pylist())


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(_normalize_value(element) for element in value.values())
    if isinstance(value, list):
        return tuple(_normalize_value(element) for element in value)
    if isinstance(value, float):
        return f"{value:.10g}"
    return value.astimezone(UTC) if isinstance(value, datetime) else value
