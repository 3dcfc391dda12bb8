"""The four marts. Each reads the staging view and pre-aggregates before any shuffle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from civicline.city import HISTORY_START, MAX_RESOLUTION_HOURS
from civicline.functions.rounding import rounded_percent, rounded_ratio
from civicline.functions.sql import exprs, literal
from civicline.functions.times import hours_between
from civicline.operators.quantiles import nearest_rank_sql, add_cumulative_counts

COMPLAINT_DATE = "to_date(created_at) AS complaint_date"
HOURS_TO_CLOSE = hours_between("created_at", "closed_at")

DAILY_GROUP_KEYS = (
    "complaint_date",
    "complaint_type",
    "borough",
    "agency",
    "channel_type",
    "status",
)
RESOLUTION_GROUP_KEYS = ("complaint_type", "borough", "agency", "complaint_date")

# Backlog age buckets in ascending order, each with its exclusive upper bound in hours.
AGE_BUCKETS = {
    "< 1 day": 24,
    "1–3 days": 72,
    "3–7 days": 168,
    "1–4 weeks": 720,
    "1–3 months": 2160,
    "3+ months": None,
}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def build_all_marts(
    staged: DataFrame, as_of: datetime, start: datetime = HISTORY_START
) -> dict[str, DataFrame]:
    """Build all four marts from the same staging view and return them by name."""
    return {
        "complaints_daily": complaints_daily(staged, start),
        "resolution_time": resolution_time(staged),
        "open_requests": open_requests(staged, as_of, start),
        "daily_health": daily_health(staged, start),
    }


def filter_created_since(
    staged: DataFrame, start: datetime = HISTORY_START
) -> DataFrame:
    """Return the requests created at or after `start`."""
    return staged.filter(f"created_at >= {literal(start)}")


def is_resolved(max_hours: int = MAX_RESOLUTION_HOURS) -> str:
    """Return a SQL predicate for closed requests with a positive time to close below `max_hours`."""
    return f"(status = 'CLOSED' AND closed_at > created_at AND {HOURS_TO_CLOSE} < {max_hours})"


def resolved_requests(
    staged: DataFrame, max_hours: int = MAX_RESOLUTION_HOURS
) -> DataFrame:
    """Return the requests matching `is_resolved`, adding the whole hours to close as `hours`."""
    return staged.filter(is_resolved(max_hours)).selectExpr(
        "*", f"{HOURS_TO_CLOSE} AS hours"
    )


def complaints_daily(staged: DataFrame, start: datetime = HISTORY_START) -> DataFrame:
    """Compute request counts and close rate by date, type, borough, agency, channel and status."""
    return aggregate_daily_deltas(build_daily_deltas(staged, start))


def build_daily_deltas(
    staged: DataFrame, start: datetime = HISTORY_START, sign: int = 1
) -> DataFrame:
    """Return one daily mart delta per request. A `sign` of 1 adds the request and -1 retracts it."""
    return filter_created_since(staged, start).selectExpr(
        COMPLAINT_DATE, *DAILY_GROUP_KEYS[1:], f"{sign}L AS total_requests"
    )


def aggregate_daily_deltas(deltas: DataFrame) -> DataFrame:
    """Aggregate any mix of deltas and mart rows into the daily mart, dropping empty groups."""
    return (
        deltas.groupBy(*DAILY_GROUP_KEYS)
        .agg(*exprs("sum(total_requests) AS total_requests"))
        .filter("total_requests > 0")
        .selectExpr(
            "*",
            "IF(status = 'CLOSED', total_requests, 0) AS closed_requests",
            "IF(status = 'OPEN', total_requests, 0) AS open_requests",
            f"{rounded_percent('closed_requests', 'total_requests', 2)} AS close_rate_pct",
        )
    )


def resolution_time(
    staged: DataFrame, max_hours: int = MAX_RESOLUTION_HOURS, exact: bool = False
) -> DataFrame:
    """Aggregate hours to close by type, borough, agency and creation date, over all history.

    The median and 90th percentile are observed values. They come from a mergeable sketch, or with
    `exact` from a histogram, which costs a second shuffle but is deterministic.
    """
    hours_df = resolved_requests(staged, max_hours).selectExpr(
        *RESOLUTION_GROUP_KEYS[:-1], COMPLAINT_DATE, "hours"
    )
    if exact:
        histogram = hours_df.groupBy(*RESOLUTION_GROUP_KEYS, "hours").agg(
            *exprs("count(*) AS frequency")
        )
        hours_df = add_cumulative_counts(histogram, RESOLUTION_GROUP_KEYS, "hours")
        count = "sum(frequency)"
        total = "sum(hours * frequency)"
        median = nearest_rank_sql("hours", 50)
        p90 = nearest_rank_sql("hours", 90)
    else:
        percentiles = (
            f"percentile_approx(hours, array(0.5, 0.9), {PERCENTILE_ACCURACY})"
        )
        count, total = "count(*)", "sum(hours)"
        median = f"double({percentiles}[0])"
        p90 = f"double({percentiles}[1])"
    return hours_df.groupBy(*RESOLUTION_GROUP_KEYS).agg(
        *exprs(
            f"{count} AS resolved_requests",
            f"{rounded_ratio(total, count, 1)} AS avg_hours_to_close",
            f"{median} AS median_hours_to_close",
            f"{p90} AS p90_hours_to_close",
            "min(hours) AS min_hours_to_close",
            "max(hours) AS max_hours_to_close",
        )
    )


def open_requests(
    staged: DataFrame,
    as_of: datetime,
    start: datetime = HISTORY_START,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the OPEN requests with their age, age bucket and overdue flag at `as_of`.

    Pending and assigned requests are excluded. `keep` lists extra columns to pass through.
    """
    bucket_cases = " ".join(
        (
            f"ELSE {literal(label)}"
            if upper_bound is None
            else f"WHEN age_hours < {upper_bound} THEN {literal(label)}"
        )
        for label, upper_bound in AGE_BUCKETS.items()
    )
    return (
        filter_created_since(staged, start)
        .filter("status = 'OPEN'")
        .selectExpr(
            "unique_key",
            "complaint_type",
            "borough",
            "agency",
            "zip_code",
            "address",
            "latitude",
            "longitude",
            "created_at",
            "due_at",
            "updated_at",
            "channel_type",
            "resolution_description",
            f"{hours_between('created_at', literal(as_of))} AS age_hours",
            f"CASE {bucket_cases} END AS age_bucket",
            f"coalesce(due_at < {literal(as_of)}, false) AS is_overdue",
            *keep,
        )
    )


def daily_health(staged: DataFrame, start: datetime = HISTORY_START) -> DataFrame:
    """Compute volume, completeness and deviation from the rolling mean for each day with requests.

    The mean spans seven rows, not seven calendar days, so missing days are not flagged here;
    the volume anomaly check covers those. The unpartitioned window holds only one row per day.
    """
    daily_df = (
        filter_created_since(staged, start)
        .groupBy(*exprs(COMPLAINT_DATE))
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count(DISTINCT complaint_type) AS distinct_complaint_types",
                "count_if(latitude IS NULL) AS missing_lat_count",
                "count_if(borough IS NULL OR borough = 'UNSPECIFIED') AS unspecified_borough_count",
            )
        )
    )
    rolling_window = "OVER (ORDER BY complaint_date ROWS 6 PRECEDING)"
    scaled_deviation = "abs(row_count * week_days - week_rows)"
    return daily_df.selectExpr(
        "*",
        "lag(row_count) OVER (ORDER BY complaint_date) AS prev_day_row_count",
        f"sum(row_count) {rolling_window} AS week_rows",
        f"count(*) {rolling_window} AS week_days",
    ).selectExpr(
        "complaint_date",
        "row_count",
        "prev_day_row_count",
        f"{rounded_ratio('week_rows', 'week_days', 0)} AS row_count_7d_avg",
        "distinct_complaint_types",
        "missing_lat_count",
        "unspecified_borough_count",
        f"{rounded_percent('missing_lat_count', 'row_count', 2)} AS missing_lat_pct",
        f"{rounded_percent(scaled_deviation, 'week_rows', 2)} AS deviation_from_avg_pct",
    )
