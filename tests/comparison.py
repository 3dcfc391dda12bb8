"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from civicline.queries.dataset import SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each table of the dataset in `folder`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same columns, types and rows as the result of `sql`.

    Doubles are compared with a tolerance, since summation order affects rounding.
    """
    actual = df.toArrow()
    with connect(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not ordered:
        sort_columns = sorted(
            actual.schema, key=lambda column: pa.types.is_floating(column.type)
        )
        sort_keys = [(column.name, "ascending") for column in sort_columns]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.schema:
        actual_col = actual[column.name]
        expected_col = expected[column.name].cast(column.type)
        if actual_col.equals(expected_col):
            continue
        for i, (left, right) in enumerate(
            zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
        ):
            if not _values_match(left, right):
                rows = [table.slice(i, 1).to_pylist() for table in (actual, expected)]
                pytest.fail(
                    f"{column.name} differs:\nSpark  {rows[0]}\nDuckDB {rows[1]}"
                )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition("[")[0]) for column in table.schema
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
