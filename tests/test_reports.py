"""Boundary condition tests for the reports."""

from datetime import date

from civicline.operators import marts, reports
from civicline.queries import reports as report_queries
from civicline.queries.catalog import get_query_sql
from tests.builders import (
    AS_OF,
    HOUR,
    DEFAULT_REQUEST,
    parse_utc,
    make_staged_df,
    collect_tuples,
)
from tests.comparison import assert_matches_sql


def make_daily_complaints_df(spark, rows):
    return marts.complaints_daily(make_staged_df(spark, rows))


def make_closed_request(hours, **fields):
    closed_date = DEFAULT_REQUEST["created_date"] + hours * HOUR
    return {"status": "Closed", "closed_date": closed_date, **fields}


def test_30_day_window_includes_start_date_and_has_no_upper_bound(spark):
    timestamps = ("2025-05-31 23:59", "2025-06-01 00:00", "2025-08-01 00:00")
    daily_df = make_daily_complaints_df(
        spark, [{"created_date": parse_utc(ts)} for ts in timestamps]
    )
    assert collect_tuples(reports.daily_totals(daily_df, AS_OF)) == [
        (date(2025, 6, 1), 1, 0, 1),
        (date(2025, 8, 1), 1, 0, 1),
    ]


def test_top_complaints_breaks_ties_by_name_with_nulls_last(spark):
    daily_df = make_daily_complaints_df(
        spark, [{"complaint_type": name} for name in (None, "b", "z", "z", "", "a")]
    )
    top_df = reports.top_complaints(daily_df, AS_OF, k=4)
    assert collect_tuples(top_df) == [("Z", 2), ("", 1), ("A", 1), ("B", 1)]


def test_close_rate_averages_groups_unless_weighted_by_request_count(spark):
    daily_df = make_daily_complaints_df(
        spark, [{"status": "Closed"}] * 9 + [{"status": "Open"}]
    )
    assert collect_tuples(reports.kpis(daily_df, AS_OF)) == [
        (10, 1, 50.0, date(2025, 6, 30))
    ]
    assert collect_tuples(reports.borough_totals(daily_df, AS_OF, weighted=True)) == [
        ("QUEENS", 10, 90.0)
    ]


def test_kpis_are_null_for_empty_input(spark):
    assert collect_tuples(reports.kpis(make_daily_complaints_df(spark, []), AS_OF)) == [
        (None, None, None, None)
    ]


def test_resolution_by_type_requires_fifty_resolved_requests(spark):
    rows = [make_closed_request(9, complaint_type="rare")] * 49 + [
        make_closed_request(2, complaint_type="common")
    ] * 50
    resolution_df = marts.resolution_time(make_staged_df(spark, rows))
    assert collect_tuples(reports.resolution_by_type(resolution_df, AS_OF)) == [
        ("COMMON", 2.0, 2.0, 2.0, 50)
    ]


def test_average_hours_can_be_weighted_by_request_count(spark):
    rows = [make_closed_request(1, agency="a")] * 3 + [
        make_closed_request(9, agency="b"),
        make_closed_request(5, borough=None),
    ]
    resolution_df = marts.resolution_time(make_staged_df(spark, rows))
    assert collect_tuples(reports.resolution_by_borough(resolution_df, AS_OF)) == [
        ("QUEENS", 5.0, 4)
    ]
    weighted_df = reports.resolution_by_borough(resolution_df, AS_OF, weighted=True)
    assert collect_tuples(weighted_df) == [("QUEENS", 3.0, 4)]


def test_slowest_types_match_exact_percentiles_on_sample(spark, sample):
    slowest_df = report_queries.resolution_by_type(spark, sample)
    assert_matches_sql(
        slowest_df, sample, get_query_sql("slowest_types_exact"), ordered=True
    )


def test_anomaly_days_requires_deviation_above_threshold(spark):
    health_df = spark.sql("""SELECT *, 1 AS row_count, 1 AS row_count_7d_avg
           FROM VALUES (DATE '2025-01-01', 30.01D), (DATE '2025-06-30', 30.00D)
               AS days (complaint_date, deviation_from_avg_pct)""")
    assert collect_tuples(reports.anomaly_days(health_df), "complaint_date") == [
        (date(2025, 1, 1),)
    ]
