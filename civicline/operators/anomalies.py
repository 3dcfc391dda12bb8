"""Anomaly detection on recent daily volume using expanding-window z-scores."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.functions.sql import literal
from civicline.functions.times import days_before
from civicline.operators.calendar import fill_missing_days


def score_daily_volume(
    df: DataFrame,
    time_column: str,
    as_of: datetime,
    dimensions: Sequence[str] = (),
    days_back: int = 14,
    sensitivity: float = 3,
    weight: str = "1L",
) -> DataFrame:
    """Compute row count z-scores for the last `days_back` complete days, including empty days.

    There is one series per combination of `dimensions` that occurs in the period. A day is scored
    against the mean and sample standard deviation of its series up to and including that day. The
    score cannot exceed (n - 1) / sqrt(n), so at a sensitivity of 3 the first ten days are a warm-up
    and are never flagged. For pre-aggregated input, pass the count column as `weight`.
    """
    start_date = days_before(as_of, days_back)
    end_date = days_before(as_of, 1)
    counts = (
        df.selectExpr(
            *dimensions, f"to_date({time_column}) AS bucket_date", f"{weight} AS _rows"
        )
        .filter(
            f"bucket_date >= {literal(start_date)} AND bucket_date <= {literal(end_date)}"
        )
        .groupBy(*dimensions, "bucket_date")
        .agg(F.expr("sum(_rows) AS row_count"))
    )
    partition_by = f"PARTITION BY {', '.join(dimensions)}" if dimensions else ""
    expanding_window = (
        f"OVER ({partition_by} ORDER BY bucket_date ROWS UNBOUNDED PRECEDING)"
    )
    decimal_count = "CAST(row_count AS decimal(15, 0))"
    # `excess` is n times the deviation from the mean and `spread` is n (n - 1) times the variance.
    # Both are exact integers, so rounding error never flags a score that equals the sensitivity.
    moments = (
        fill_missing_days(counts, dimensions, "bucket_date", start_date, end_date)
        .selectExpr(
            "*",
            f"count(*) {expanding_window} AS n",
            f"sum({decimal_count}) {expanding_window} AS total",
            f"sum({decimal_count} * {decimal_count}) {expanding_window} AS squares",
        )
        .selectExpr(
            "*",
            "n * row_count - total AS excess",
            "n * squares - total * total AS spread",
        )
    )
    return moments.selectExpr(
        *dimensions,
        "bucket_date",
        "row_count",
        "double(total) / n AS mean_count",
        "sqrt(try_divide(double(spread), n * (n - 1))) AS stddev_count",
        "coalesce(try_divide(double(excess) / n, stddev_count), 0) AS z_score",
        f"excess * excess * (n - 1) > {sensitivity}BD * {sensitivity}BD * n * spread AS is_anomaly",
    )
