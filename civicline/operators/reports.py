"""Dashboard datasets, built from the marts and the check history, never from raw rows.

A `days` lookback starts that many days before the date of `as_of` and has no upper bound; on a
stored mart it is a partition filter. Ranking ties are broken by name, nulls last, so that reports
are deterministic.

By default, means are unweighted averages of mart rows. With `weighted`, each row is weighted by
its request count.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.functions.rounding import (
    rounded_mean,
    rounded_percent,
    rounded_weighted_mean,
)
from civicline.functions.sql import exprs, literal
from civicline.functions.text import HAS_BOROUGH
from civicline.functions.times import days_before, week_start
from civicline.operators.marts import AGE_BUCKETS

_TOTAL_REQUESTS = "sum(total_requests) AS total_requests"
_TOTAL_RESOLVED = "sum(resolved_requests) AS total_resolved"


def daily_totals(daily_df: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Return total, closed and open request counts per day, oldest first."""
    return (
        _filter_recent_days(daily_df, as_of, days)
        .groupBy("complaint_date")
        .agg(
            *exprs(
                _TOTAL_REQUESTS,
                "sum(closed_requests) AS closed_requests",
                "sum(open_requests) AS open_requests",
            )
        )
        .orderBy("complaint_date")
    )


def top_complaints(
    daily_df: DataFrame, as_of: datetime, days: int = 30, k: int = 10
) -> DataFrame:
    """Return the `k` most common complaint types."""
    return (
        _filter_recent_days(daily_df, as_of, days)
        .groupBy("complaint_type")
        .agg(F.expr(_TOTAL_REQUESTS))
        .orderBy(F.desc("total_requests"), F.asc_nulls_last("complaint_type"))
        .limit(k)
    )


def borough_totals(
    daily_df: DataFrame, as_of: datetime, days: int = 30, weighted: bool = False
) -> DataFrame:
    """Return the request count and average close rate per known borough, highest volume first."""
    return (
        _filter_recent_days(daily_df, as_of, days)
        .filter(HAS_BOROUGH)
        .groupBy("borough")
        .agg(*exprs(_TOTAL_REQUESTS, _avg_close_rate(weighted)))
        .orderBy(F.desc("total_requests"), "borough")
    )


def kpis(
    daily_df: DataFrame, as_of: datetime, days: int = 30, weighted: bool = False
) -> DataFrame:
    """Return a single row of KPIs, all null if the period has no requests."""
    return _filter_recent_days(daily_df, as_of, days).selectExpr(
        f"sum(total_requests) AS total_{days}d",
        f"sum(open_requests) AS open_{days}d",
        _avg_close_rate(weighted),
        "max(complaint_date) AS last_updated",
    )


def resolution_by_type(
    resolution_df: DataFrame,
    as_of: datetime,
    days: int = 90,
    min_resolved: int = 50,
    k: int = 20,
    weighted: bool = False,
) -> DataFrame:
    """Return the `k` slowest complaint types with at least `min_resolved` resolved requests.

    The median and 90th percentile are averages of the mart's values, not request-level percentiles.
    """
    return (
        _filter_recent_days(resolution_df, as_of, days)
        .groupBy("complaint_type")
        .agg(
            *exprs(
                _avg_hours(weighted),
                f"{rounded_mean('median_hours_to_close', 1)} AS median_hours",
                f"{rounded_mean('p90_hours_to_close', 1)} AS p90_hours",
                _TOTAL_RESOLVED,
            )
        )
        .filter(f"total_resolved >= {min_resolved}")
        .orderBy(F.desc("avg_hours"), F.asc_nulls_last("complaint_type"))
        .limit(k)
    )


def resolution_by_borough(
    resolution_df: DataFrame, as_of: datetime, days: int = 90, weighted: bool = False
) -> DataFrame:
    """Return the average hours to close per known borough, fastest first."""
    return (
        _filter_recent_days(resolution_df, as_of, days)
        .filter(HAS_BOROUGH)
        .groupBy("borough")
        .agg(*exprs(_avg_hours(weighted), _TOTAL_RESOLVED))
        .orderBy("avg_hours", "borough")
    )


def weekly_trend(daily_df: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Count requests per type and week. Weeks start on Sunday, and the first may be incomplete."""
    return (
        _filter_recent_days(daily_df, as_of, days)
        .groupBy(*exprs(f"{week_start('complaint_date')} AS week", "complaint_type"))
        .agg(F.expr("sum(total_requests) AS requests"))
    )


def open_by_age(backlog_df: DataFrame) -> DataFrame:
    """Count open and overdue requests per age bucket and borough, in ascending age order."""
    bucket_order = (
        f"array_position(array({', '.join(map(literal, AGE_BUCKETS))}), age_bucket)"
    )
    return (
        backlog_df.groupBy("age_bucket", "borough")
        .agg(*exprs("count(*) AS open_count", "count_if(is_overdue) AS overdue_count"))
        .selectExpr("age_bucket", "open_count", "overdue_count", "borough")
        .orderBy(F.expr(bucket_order), F.asc_nulls_last("borough"))
    )


def channel_mix(daily_df: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Return each channel's request count and share of the total, highest volume first."""
    share_expr = rounded_percent("total_requests", "all_requests", 1)
    return (
        _filter_recent_days(daily_df, as_of, days)
        .groupBy("channel_type")
        .agg(F.expr(_TOTAL_REQUESTS))
        .selectExpr("*", "sum(total_requests) OVER () AS all_requests")
        .selectExpr("channel_type", "total_requests", f"{share_expr} AS share_pct")
        .orderBy(F.desc("total_requests"), F.asc_nulls_last("channel_type"))
    )


def health_30d(health_df: DataFrame, days: int = 30) -> DataFrame:
    """Return volume, deviation and completeness for the latest days with data, newest first."""
    return _get_latest_days(health_df, days).selectExpr(
        "complaint_date",
        "row_count",
        "row_count_7d_avg",
        "deviation_from_avg_pct",
        "missing_lat_pct",
        "distinct_complaint_types",
        "unspecified_borough_count",
    )


def health_latest(health_df: DataFrame) -> DataFrame:
    """Return the key health metrics for the latest day with data, even if that day is incomplete."""
    return _get_latest_days(health_df, 1).selectExpr(
        "complaint_date AS last_load_date",
        "row_count AS todays_rows",
        "row_count_7d_avg AS avg_rows_7d",
        "deviation_from_avg_pct AS deviation_pct",
        "missing_lat_pct",
        "distinct_complaint_types",
    )


def anomaly_days(
    health_df: DataFrame, threshold_pct: float = 30, k: int = 10
) -> DataFrame:
    """Return the latest `k` days in all history whose deviation from the mean exceeds `threshold_pct`."""
    anomalies_df = health_df.filter(
        f"deviation_from_avg_pct > {literal(threshold_pct)}"
    )
    return _get_latest_days(anomalies_df, k).selectExpr(
        "complaint_date", "row_count", "row_count_7d_avg", "deviation_from_avg_pct"
    )


def recent_check_results(history_df: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` latest check results, newest first."""
    return (
        history_df.orderBy(
            F.desc("detected_at"),
            F.asc_nulls_last("model_unique_id"),
            "test_name",
            "result_id",
        )
        .limit(k)
        .selectExpr(
            "test_name", "status", "failures", "model_unique_id AS model", "detected_at"
        )
    )


def _filter_recent_days(mart_df: DataFrame, as_of: datetime, days: int) -> DataFrame:
    return mart_df.filter(f"complaint_date >= {literal(days_before(as_of, days))}")


def _get_latest_days(health_df: DataFrame, days: int) -> DataFrame:
    return health_df.orderBy(F.desc("complaint_date")).limit(days)


def _avg_close_rate(weighted: bool) -> str:
    weight = "total_requests" if weighted else "1L"
    return f"{rounded_weighted_mean('close_rate_pct', weight, 1)} AS avg_close_rate"


def _avg_hours(weighted: bool) -> str:
    weight = "resolved_requests" if weighted else "1L"
    return f"{rounded_weighted_mean('avg_hours_to_close', weight, 1)} AS avg_hours"
