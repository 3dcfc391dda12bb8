"""Exact quantiles from histograms.

Hours to close has fewer than 9,000 distinct values, so a group of any size reduces to a small
histogram before the shuffle, and its quantiles can be computed from the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def add_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `running_count` and `group_count` to rows of `group_cols`, `value_col` and `frequency`."""
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING"
    return histogram.selectExpr(
        "*",
        f"sum(frequency) OVER ({window_prefix} AND CURRENT ROW) AS running_count",
        f"sum(frequency) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS group_count",
    )


def nearest_rank_sql(value_col: str, percentile: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile of a cumulative histogram.

    It selects the ceil(percentile / 100 x n)-th smallest of n values.
    """
    return f"double(min({value_col}) FILTER (WHERE 100 * running_count >= {percentile} * group_count))"
