"""Tests for the staging view and marts, using boundary cases with hand-computed expected values."""

import math
import random
from datetime import date

import pytest

from civicline.operators import marts
from civicline.queries import marts as mart_queries
from civicline.queries.catalog import get_query_sql
from tests.builders import (
    AS_OF,
    HOUR,
    MINUTE,
    SECOND,
    parse_utc,
    collect_multiset,
    collect_as_map,
    make_staged_df,
    collect_tuples,
)
from tests.comparison import assert_matches_sql

CREATED = parse_utc("2025-03-01 10:59")


def make_closed_requests(*durations, created=CREATED):
    return [
        {"status": "Closed", "created_date": created, "closed_date": created + duration}
        for duration in durations
    ]


def test_staging_trims_only_spaces_and_keeps_duplicate_keys(spark):
    rows = [
        {"unique_key": None},
        {
            "unique_key": "a",
            "status": " open ",
            "open_data_channel_type": " Phone ",
            "agency": " ",
        },
        {
            "unique_key": "a",
            "status": "é\t",
            "open_data_channel_type": "x\xa0",
            "agency": None,
        },
    ]
    assert collect_multiset(
        make_staged_df(spark, rows), "unique_key", "status", "channel_type", "agency"
    ) == {
        ("a", "OPEN", "Phone", ""): 1,
        ("a", "É\t", "x\xa0", None): 1,
    }


def test_daily_mart_groups_by_status_and_excludes_rows_before_history_start(spark):
    rows = [{"status": "Closed"}] * 9 + [{"status": "open"}, {"status": None}]
    rows.append({"created_date": parse_utc("2024-12-31 23:59:59")})
    columns = (
        "status",
        "total_requests",
        "closed_requests",
        "open_requests",
        "close_rate_pct",
    )
    assert set(
        collect_tuples(marts.complaints_daily(make_staged_df(spark, rows)), *columns)
    ) == {
        ("CLOSED", 9, 9, 0, 100.0),
        ("OPEN", 1, 0, 1, 0.0),
        (None, 1, 0, 0, 0.0),
    }


def test_resolved_requests_require_closed_status_and_valid_duration(spark):
    rows = make_closed_requests(
        0 * HOUR, -HOUR, 2 * MINUTE, 8760 * HOUR - MINUTE, 8760 * HOUR
    )
    rows += [{"status": "Closed"}, {"status": "Open", "closed_date": AS_OF}]
    assert collect_multiset(
        marts.resolved_requests(make_staged_df(spark, rows)), "hours"
    ) == {(0,): 1, (8759,): 1}


@pytest.mark.parametrize("exact", [False, True])
def test_resolution_time_uses_discrete_percentiles_and_has_no_start_date_filter(
    spark, exact
):
    rows = make_closed_requests(
        HOUR, 2 * HOUR, 10 * HOUR, 20 * HOUR, created=parse_utc("2024-12-31")
    )
    assert collect_tuples(
        marts.resolution_time(make_staged_df(spark, rows), exact=exact)
    ) == [("NOISE", "QUEENS", "CPW", date(2024, 12, 31), 4, 8.3, 2.0, 20.0, 1, 20)]


def test_approximate_percentiles_have_rank_error_within_one_percent(spark):
    rng = random.Random(5)
    group_sizes = [*range(1, 130), 499, 500, 501, 999, 1000, 1001, 2500, 20_000]
    hours_by_agency = {
        str(size): sorted(rng.randrange(1, 8760) for _ in range(size))
        for size in group_sizes
    }
    rows = [
        {**row, "agency": agency}
        for agency, values in hours_by_agency.items()
        for row in make_closed_requests(*(value * HOUR for value in values))
    ]
    staged = make_staged_df(spark, rng.sample(rows, len(rows)))
    result = collect_tuples(
        marts.resolution_time(staged),
        "agency",
        "median_hours_to_close",
        "p90_hours_to_close",
    )

    def exact_percentile(agency, percent):
        return hours_by_agency[agency][
            math.ceil(percent * len(hours_by_agency[agency]) / 100) - 1
        ]

    assert len(result) == len(group_sizes)
    for agency, median, p90 in result:
        assert exact_percentile(agency, 49) <= median <= exact_percentile(agency, 51)
        assert exact_percentile(agency, 89) <= p90 <= exact_percentile(agency, 91)


def test_approximate_percentiles_are_exact_for_small_sample_groups(spark, sample):
    approximate = mart_queries.resolution_time(spark, sample)
    assert_matches_sql(approximate, sample, get_query_sql("resolution_time_exact"))


def test_age_bucket_upper_bounds_are_exclusive(spark):
    ages = (-1, 23, 24, 71, 72, 168, 720, 2159, 2160)
    staged = make_staged_df(
        spark, [{"created_date": AS_OF - age * HOUR} for age in ages]
    )
    assert collect_as_map(
        marts.open_requests(staged, AS_OF), "age_hours", "age_bucket"
    ) == {
        -1: "< 1 day",
        23: "< 1 day",
        24: "1–3 days",
        71: "1–3 days",
        72: "3–7 days",
        168: "1–4 weeks",
        720: "1–3 months",
        2159: "1–3 months",
        2160: "3+ months",
    }


def test_only_open_requests_strictly_past_due_date_are_overdue(spark):
    rows = [
        {},
        {"due_date": AS_OF},
        {"due_date": AS_OF - SECOND},
        {"status": "Pending"},
    ]
    backlog = marts.open_requests(make_staged_df(spark, rows), AS_OF)
    assert collect_as_map(backlog, "unique_key", "is_overdue") == {
        "k0": False,
        "k1": False,
        "k2": True,
    }


def test_rolling_mean_skips_days_without_requests(spark):
    first_day_row = {"created_date": parse_utc("2025-03-01")}
    third_day_row = {"created_date": parse_utc("2025-03-03")}
    rows = [first_day_row] * 10 + [third_day_row] * 28
    rows.append(
        {**third_day_row, "borough": None, "latitude": None, "complaint_type": None}
    )
    rows.append({**third_day_row, "borough": "Unspecified", "complaint_type": "Rats"})
    assert collect_tuples(
        marts.daily_health(make_staged_df(spark, rows)).orderBy("complaint_date")
    ) == [
        (date(2025, 3, 1), 10, None, 10.0, 1, 0, 0, 0.0, 0.0),
        (date(2025, 3, 3), 30, 10, 20.0, 2, 1, 2, 3.33, 50.0),
    ]
