"""Helpers for comparing results as multisets of rows, ignoring row order."""

import csv
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sort_rows(zip(*values))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so small floating-point differences do not reorder them."""

    def sort_key(row):
        return sorted(
            ((isinstance(v, float), i, v is not None, v) for i, v in enumerate(row)),
            key=lambda c: c[:2],
        )

    return sorted(map(tuple, rows), key=sort_key)


def read_report_rows(report_dir: Path) -> list[dict[str, str]]:
    """Read the rows of a saved CSV report in file order, as an external consumer would."""
    rows = []
    for part_file in sorted(report_dir.glob("part-*.csv")):
        with open(part_file, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def query_duckdb(source: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(result_df: DataFrame, source: Path | str, sql: str) -> None:
    expected = query_duckdb(source, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(rows_of(result_df), rows_of(expected))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
