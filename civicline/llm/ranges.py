"""Range partitioning on an integer column, to distribute global window functions across tasks.

Unlike `repartitionByRange`, this exposes the range as a column that multiple steps can reuse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civicline.session import get_shuffle_partitions

# Ranges are hash-partitioned, so each partition needs several to keep the load balanced.
_RANGES_PER_PARTITION = 4
# Keys with fewer rows than this are not worth splitting, regardless of table size.
_MIN_HOT_KEY_ROWS = 1000


def compute_range_bounds(df: DataFrame, column: str) -> list[int]:
    """Return ascending upper bounds that split `column` into ranges of roughly equal row count."""
    num_ranges = _range_count(df)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    quantiles = df.approxQuantile(column, probabilities, 0.25 / num_ranges)
    return sorted({min(int(quantile), 2**63 - 1) for quantile in quantiles})


def find_hot_keys(df: DataFrame, column: str) -> list[int]:
    """Return values of `column` frequent enough to skew a range (always fewer than the ranges)."""
    threshold = max(df.count() // _range_count(df), _MIN_HOT_KEY_ROWS)
    return [
        value
        for value, _ in df.groupBy(column)
        .count()
        .filter(f"count > {threshold}")
        .collect()
    ]


def range_index(column: str, bounds: Sequence[int]) -> str:
    """Return SQL that counts the bounds below `column` by binary search. Nulls map to range 0."""
    steps = ", ".join(
        str(1 << power) for power in range(len(bounds).bit_length(), -1, -1)
    )
    is_bound_below = f"get({long_array_literal(bounds)}, found + step - 1) < {column}"
    return f"aggregate(array({steps}), 0, (found, step) -> IF({is_bound_below}, found + step, found))"


def long_array_literal(values: Sequence[int]) -> str:
    """Format `values` as a SQL `ARRAY<BIGINT>` literal."""
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"


def _range_count(df: DataFrame) -> int:
    return _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
