"""Conversion helpers for Python values, SQL expression strings and DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicline.functions.times import as_utc

# The brace is escaped because Spark would otherwise substitute `${name}` inside the literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})


def literal(value: str | float | date | None) -> str:
    """Format `value` as a typed SQL literal. Naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime():
            return f"TIMESTAMP '{as_utc(value).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"{value}D"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(expression: str, values: Iterable[str | float | date]) -> str:
    """Build an IN predicate for `expression`. `values` must not be empty."""
    return f"{expression} IN ({', '.join(map(literal, values))})"


def exprs(*expressions: str) -> list[Column]:
    """Convert `selectExpr`-style strings to Columns for use in `agg`."""
    return [F.expr(expression) for expression in expressions]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_aggregates(df: DataFrame, *aggregates: str) -> dict[str, Any]:
    """Collect named aggregates over `df`. Timestamps are returned as timezone-aware UTC."""
    values = df.selectExpr(*aggregates).collect()[0].asDict()
    # Spark returns naive datetimes in the local time zone of this process.
    return {
        name: as_utc(value.astimezone()) if isinstance(value, datetime) else value
        for name, value in values.items()
    }
