"""Resolution time, backlog and repeat request metrics. All functions read the staging view."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicline.city import HISTORY_START
from civicline.functions.sql import exprs, literal
from civicline.functions.text import HAS_BOROUGH
from civicline.functions.times import (
    days_before,
    hours_between,
    to_micros,
    micros_between,
    month_start,
    whole_units_between,
)
from civicline.operators.calendar import fill_missing_days
from civicline.operators.marts import (
    HOURS_TO_CLOSE,
    filter_created_since,
    is_resolved,
    resolved_requests,
)
from civicline.operators.quantiles import nearest_rank_sql, add_cumulative_counts
from civicline.operators.sequences import detect_skewed_keys, asof_join

CLOSED_ON_TIME = "coalesce(status = 'CLOSED' AND closed_at <= due_at, false)"


def backlog_by_day(staged: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute daily opened and closed counts and the end-of-day backlog for each agency.

    Closed requests with a null `closed_at` are excluded because their closing date is unknown.
    """
    baseline_day = first_day - timedelta(days=1)
    ended_at = "IF(status = 'CLOSED', greatest(closed_at, created_at), NULL)"
    # Roll all earlier events into the day before the period to form the opening balance.
    daily_counts = (
        staged.filter(
            "created_at IS NOT NULL AND NOT (status <=> 'CLOSED' AND closed_at IS NULL)"
        )
        .selectExpr(
            "agency", f"posexplode(array(created_at, {ended_at})) AS (is_end, moment)"
        )
        .filter("moment IS NOT NULL")
        .groupBy(
            *exprs(
                "agency",
                f"greatest(to_date(moment), {literal(baseline_day)}) AS backlog_date",
            )
        )
        .agg(*exprs("count_if(is_end = 0) AS opened", "count_if(is_end = 1) AS closed"))
    )
    backlog = "sum(opened - closed) OVER (PARTITION BY agency ORDER BY backlog_date) AS backlog"
    return (
        fill_missing_days(
            daily_counts, ["agency"], "backlog_date", baseline_day, last_day
        )
        .selectExpr("*", backlog)
        .filter(f"backlog_date > {literal(baseline_day)}")
    )


def borough_scorecard(staged: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Compute volume, close rate, average resolution time and overdue counts per borough.

    Each request is counted once.
    """
    return (
        staged.filter(
            f"created_at >= {literal(days_before(as_of, days))} AND {HAS_BOROUGH}"
        )
        .groupBy("borough")
        .agg(
            *exprs(
                "count(*) AS total_requests",
                "100 * count_if(status = 'CLOSED') / count(*) AS close_rate_pct",
                f"count_if({is_resolved()}) AS resolved_requests",
                f"avg({HOURS_TO_CLOSE}) FILTER (WHERE {is_resolved()}) AS avg_hours",
                "count_if(status = 'OPEN') AS open_requests",
                f"count_if(status = 'OPEN' AND due_at < {literal(as_of)}) AS overdue_requests",
            )
        )
    )


def due_date_compliance(
    staged: DataFrame, as_of: datetime, start: datetime = HISTORY_START
) -> DataFrame:
    """Count on-time, late and outstanding requests due before `as_of`, per agency and due month."""
    return (
        filter_created_since(staged, start)
        .filter(f"due_at < {literal(as_of)}")
        .groupBy(*exprs("agency", f"{month_start('due_at')} AS due_month"))
        .agg(
            *exprs(
                "count(*) AS due_requests",
                f"count_if({CLOSED_ON_TIME}) AS on_time",
                "count_if(status = 'CLOSED' AND closed_at > due_at) AS closed_late",
            )
        )
        .selectExpr(
            "*",
            "due_requests - on_time - closed_late AS outstanding",
            "100 * on_time / due_requests AS on_time_pct",
        )
    )


def time_to_close_curve(
    staged: DataFrame, as_of: datetime, start: datetime = HISTORY_START
) -> DataFrame:
    """Estimate the unresolved share of each complaint type by age in days (Kaplan-Meier).

    Requests still unresolved at `as_of` are right-censored. Excluding them, as the resolution mart
    must, understates resolution times for slow types.
    """
    cutoff = literal(as_of)
    age = whole_units_between(
        "created_at", f"IF(is_closure, closed_at, {cutoff})", timedelta(days=1)
    )
    counts_by_age = (
        filter_created_since(staged, start)
        .filter(
            f"created_at <= {cutoff} AND IF(status = 'CLOSED', closed_at > created_at, true)"
        )
        .selectExpr("*", f"status = 'CLOSED' AND closed_at <= {cutoff} AS is_closure")
        .groupBy(*exprs("complaint_type", f"{age} AS age_days"))
        .agg(*exprs("count(*) AS requests", "count_if(is_closure) AS closures"))
    )
    at_risk = "sum(requests) OVER (PARTITION BY complaint_type ORDER BY age_days DESC) AS at_risk"
    age_window = Window.partitionBy("complaint_type").orderBy("age_days")
    return (
        counts_by_age.selectExpr("complaint_type", "age_days", at_risk, "closures")
        .filter("closures > 0")
        .withColumn(
            "unresolved_share",
            F.product(F.expr("1 - closures / at_risk")).over(age_window),
        )
    )


def resolution_percentiles(
    staged: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of hours to close per type and borough, per type, and citywide."""
    group_cols = ("scope", "complaint_type", "borough")
    histogram = (
        resolved_requests(staged)
        .groupBy("complaint_type", "borough", "hours")
        .agg(F.expr("count(*) AS frequency"))
        .selectExpr("*", "explode(array('type_borough', 'type', 'city')) AS scope")
        .groupBy(
            *exprs(
                "scope",
                "IF(scope = 'city', NULL, complaint_type) AS complaint_type",
                "IF(scope = 'type_borough', borough, NULL) AS borough",
                "hours",
            )
        )
        .agg(F.expr("sum(frequency) AS frequency"))
    )
    percentile_exprs = (
        f"{nearest_rank_sql('hours', pct)} AS p{pct}_hours" for pct in percentiles
    )
    return (
        add_cumulative_counts(histogram, group_cols, "hours")
        .groupBy(*group_cols)
        .agg(*exprs("sum(frequency) AS resolved_requests", *percentile_exprs))
    )


def repeat_requests(
    staged: DataFrame, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Find requests created within `max_gap` after a closure of the same type at the same lot.

    `staged` must include `bbl`. An as-of join matches each request to only its latest preceding
    closure, so the cost stays linear even for the highest-volume lot.
    """
    join_keys = ["bbl", "complaint_type"]
    valid_rows = staged.dropna(subset=[*join_keys, "created_at"])
    requests = valid_rows.selectExpr("row_id", "unique_key", *join_keys, "created_at")
    closures = valid_rows.filter(
        "status = 'CLOSED' AND closed_at > created_at"
    ).selectExpr(*join_keys, "closed_at", "row_id", "unique_key")
    order_cols = ["closed_at", "row_id"]
    skewed_keys = detect_skewed_keys(valid_rows, join_keys)
    return (
        asof_join(
            requests, "created_at", closures, order_cols, join_keys, crowded=skewed_keys
        )
        .filter(
            f"{micros_between('previous.closed_at', 'created_at')} <= {to_micros(max_gap)}"
        )
        .selectExpr(
            "row_id",
            "unique_key",
            *join_keys,
            "previous.row_id AS previous_row_id",
            "previous.unique_key AS previous_key",
            f"{hours_between('previous.closed_at', 'created_at')} AS hours_since_closed",
        )
    )
