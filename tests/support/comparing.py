"""Helpers for building small DataFrames and comparing results regardless of row order."""

import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from versegate.sources.tables import create_summary_table


def table(spark, schema: str, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    names = StructType.fromDDL(schema).names
    return create_summary_table(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return [tuple(row.values()) for row in sorted(records(df), key=_row_sort_key)]


def evaluate_expression(spark, expression, values, data_type: str = "string") -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = table(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result for _, result in collect_sorted_rows(df.select("position", expression))
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(row) == list(expected_row)
        assert row == {
            name: _approx(value, tolerance) for name, value in expected_row.items()
        }


def read_json_document(folder) -> dict | list:
    """Read the JSON document from a folder's single part file."""
    (part_file,) = Path(folder).glob("part-*")
    return json.loads(part_file.read_text())


def _approx(value, tolerance: float):
    if isinstance(value, list) and None in value:
        return [_approx(element, tolerance) for element in value]
    first = value[0] if isinstance(value, list) and value else value
    if isinstance(first, float):
        return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
    return value


def _row_sort_key(row: dict) -> list:
    return [(value is not None, _value_sort_key(value)) for value in row.values()]


def _value_sort_key(value):
    if isinstance(value, float):
        return round(value, 6)
    return len(value) if isinstance(value, list) else value
