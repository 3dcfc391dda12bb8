"""Deduplication to the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the top row for each non-null key, ranked by `order_cols` descending with nulls last.

    Spark applies the rank limit before the shuffle as well as after it, so each input task emits
    at most one row per key, however many versions a hot key has.
    """
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_cols)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return (
        df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
        .selectExpr("*", f"{rank_expr} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )
