"""Helpers for comparing Spark results with independently computed reference tables."""

import contextlib
import io

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tensortables.sources import tables

ALL_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.Table)
]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples."""
    return sorted(map(tuple, df.collect()))


def to_cell_rows(name: str, matrix) -> list[tuple]:
    """Return the non-zero cells of a matrix as sorted rows of a cell table."""
    return [(name, i, j, float(v)) for (i, j), v in np.ndenumerate(matrix) if v]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    non_key_types = ("float", "double", "list")
    sort_keys = [
        (name, "ascending")
        for name, dtype in _column_types(actual)
        if not dtype.startswith(non_key_types)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list<{dtype.value_type}>"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        lengths = pc.list_value_length(actual), pc.list_value_length(expected)
        assert lengths[0].equals(lengths[1]), f"list lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    left, right = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if pa.types.is_float64(actual.type):
        np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)
