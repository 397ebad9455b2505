"""Helpers for comparing a job's output with the result of its reference SQL definition."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from frontage.definitions import build_definition_sql


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    return _get_connection(data_dir).cursor().sql(sql).to_arrow_table()


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[dict]:
    """Sort rows by non-float columns first, so that floating-point error does not affect the order."""
    float_columns = [name for name in columns if pa.types.is_floating(table[name].type)]
    sort_columns = [
        name for name in columns if name not in float_columns
    ] + float_columns
    rows = table.select(columns).to_pylist()
    return sorted(
        rows,
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_columns],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    extra_columns: tuple = (),
) -> None:
    """Assert that columns and rows match, ignoring row order. ``actual`` may also contain ``extra_columns``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    columns = expected.column_names
    assert [
        name for name in actual.column_names if name not in extra_columns
    ] == columns
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_indexed_pandas(data: DataFrame | pa.Table, key: str | list[str]) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``key``, which must be unique."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().set_index(key, verify_integrity=True).sort_index()


def run_reference_query(name: str, data_dir: str, key: str | list[str]) -> pd.DataFrame:
    """Run the named SQL definition and return its result indexed by ``key``."""
    return to_indexed_pandas(run_sql(build_definition_sql(name), data_dir), key)
