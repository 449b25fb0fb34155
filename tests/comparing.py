"""Helpers for comparing Spark results with reference SQL results and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from swapbars.queries import sql
from swapbars.schemas import INPUT_TABLE_SCHEMAS

RELATIVE_TOLERANCE = 1e-9
# These columns subtract nearly equal numbers, so their error is relative to the operands rather than the result.
CANCELLING_COLUMNS = {"intercept", "r_squared"}


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def load_reference_rows(folder: str, name: str) -> list[dict]:
    """Load the exact reference rows used to validate an estimate, a model or a brute-force computation."""
    return run_sql(folder, sql.load_statement(f"facts/{name}")).to_pylist()


def to_table(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table with naive UTC timestamps."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return to_table(df).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_rows(
        tuple(row.values()) for row in to_dicts(df.select(*columns or df.columns))
    )


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual_table, expected_table = (
        to_table(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert list(zip(actual_table.column_names, actual_table.schema.types)) == list(
        zip(expected_table.column_names, expected_table.schema.types)
    )
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values()))
        for table in (actual_table, expected_table)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            for column, a, b in zip(
                actual_table.column_names, actual_row, expected_row
            ):
                assert _values_match(
                    column, a, b
                ), f"{column} is {a!r} instead of {b!r} in {actual_row}"


def _values_match(column: str, a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        abs_tol = RELATIVE_TOLERANCE if column in CANCELLING_COLUMNS else 0.0
        return math.isclose(a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=abs_tol)
    return a == b


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> list:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(rows, key=sort_key)
