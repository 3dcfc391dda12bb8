"""Test SQL expression helpers and Spark session setup."""

import time
from datetime import date, datetime

import pytest

from civicline.functions.rounding import rounded_mean, rounded_percent, rounded_ratio
from civicline.functions.sql import collect_aggregates, literal
from civicline.functions.times import hours_between, time_slot, week_start
from civicline.session import run_concurrently
from tests.builders import HOUR, SimulatedFailure, parse_utc, collect_tuples


def evaluate(spark, *expressions):
    return list(collect_tuples(spark.range(1), *expressions)[0])


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "1–3 days\n",
        1e-7,
        -5,
        date(2025, 1, 2),
        None,
    ]
    values.append(parse_utc("2025-03-09 02:30:00.000001"))
    assert evaluate(spark, *map(literal, values)) == values


def test_naive_datetime_is_treated_as_utc(spark):
    assert evaluate(spark, literal(datetime(2025, 7, 1, 5))) == [
        parse_utc("2025-07-01 05:00")
    ]


def test_collect_aggregates_ignores_process_timezone(spark):
    ambiguous_dst_time = parse_utc("2025-11-02 06:30")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setenv("TZ", "EST5EDT,M3.2.0,M11.1.0")
            time.tzset()
            actual = collect_aggregates(
                spark.range(1), f"max({literal(ambiguous_dst_time)}) AS latest"
            )
    finally:
        time.tzset()
    assert actual == {"latest": ambiguous_dst_time}


def test_ratios_round_half_up(spark):
    assert evaluate(
        spark,
        rounded_ratio("1005", "1000", 2),
        rounded_ratio("33", "4", 1),
        rounded_ratio("5", "2", 0),
        rounded_percent("1", "3", 2),
        rounded_percent("999999999999L", "1000000000000L", 2),
        rounded_ratio("1", "0", 1),
    ) == [1.01, 8.3, 3.0, 33.33, 100.0, None]


def test_rounded_mean_avoids_floating_point_error(spark):
    values_df = spark.range(1).selectExpr("explode(array(0.1D, 4.6D, NULL)) AS x")
    assert collect_tuples(values_df, rounded_mean("x", 1)) == [(2.4,)]


def test_hours_between_truncates_elapsed_time_toward_zero(spark):
    start = literal(parse_utc("2025-01-01 10:59"))
    ends = ("2025-01-01 11:01", "2025-01-01 11:59", "2025-01-01 09:00")
    assert evaluate(
        spark, *(hours_between(start, literal(parse_utc(end))) for end in ends)
    ) == [0, 1, -1]


def test_weeks_start_on_sunday(spark):
    weeks = evaluate(
        spark, week_start("DATE '2025-01-04'"), week_start("DATE '2025-01-05'")
    )
    assert weeks == [date(2024, 12, 29), date(2025, 1, 5)]


def test_time_slots_are_distinct_across_unix_epoch(spark):
    timestamps = ("1969-12-31 23:59", "1970-01-01 00:00", "1970-01-01 01:00")
    assert evaluate(
        spark, *(time_slot(literal(parse_utc(ts)), HOUR) for ts in timestamps)
    ) == [-1, 0, 1]


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []

    def fail():
        raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        run_concurrently(spark, fail, lambda: results.append(spark.range(3).count()))
    assert results == [3]
