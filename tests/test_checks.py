"""Test passing and failing cases for data quality checks, freshness and anomaly scoring."""

import math
import statistics

import pytest

from civicline.operators.anomalies import score_daily_volume
from civicline.operators.checks import (
    AcceptedValues,
    Between,
    NotNull,
    RowCount,
    Unique,
    evaluate_checks,
    failing_rows,
    source_freshness,
)
from civicline.plans.suite import MONITORS, build_default_suite
from tests.builders import (
    AS_OF,
    DAY,
    HOUR,
    SECOND,
    collect_multiset,
    make_raw_df,
    collect_records,
    make_staged_df,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("check", "values", "failures", "holders", "status"),
    [
        (NotNull("city"), ["", " "], 0, 0, "pass"),
        (NotNull("city"), ["a", None, None], 2, 2, "fail"),
        (Unique("city"), ["a", "A", None, None], 0, 0, "pass"),
        (Unique("city"), ["a", "a", "a", None, None], 1, 3, "fail"),
        (Unique("city"), [], 0, 0, "pass"),
        (AcceptedValues("city", ("a", "it's")), ["a", "it's", None], 0, 0, "pass"),
        (AcceptedValues("city", ("a",)), ["A", "A", "", "a"], 2, 3, "fail"),
        (
            Between("latitude", 1, 2, mostly=0.9),
            [1, 2] * 4 + [1.5, 3, None],
            1,
            1,
            "pass",
        ),
        (Between("latitude", 1, 2, mostly=0.9), [1, 2] * 4 + [0, 3], 2, 2, "fail"),
        (Between("latitude", 1, 2), [math.nan], 1, 1, "fail"),
        (Between("latitude", low=1), [math.nan, math.inf], 1, 1, "fail"),
        (Between("latitude", 1, 2), [None], 0, 0, "pass"),
        (RowCount(1, 2), [None, None], 0, 0, "pass"),
        (RowCount(1, 2), [None] * 3, 1, 0, "fail"),
        (RowCount(1), [], 1, 0, "fail"),
    ],
)
def test_check_reports_failure_counts_and_status(
    spark, check, values, failures, holders, status
):
    raw_df = make_raw_df(spark, [{check.column: value} for value in values])
    result_df = evaluate_checks(raw_df, [check])
    assert collect_tuples(result_df, "failures", "failing_rows", "status") == [
        (failures, holders, status)
    ]


def test_failing_row_is_listed_once_per_failed_check(spark):
    rows = [
        {"unique_key": "a", "latitude": 0},
        {"unique_key": "a"},
        {"unique_key": None},
        {},
    ]
    checks = [
        NotNull("unique_key"),
        Unique("unique_key"),
        Between("latitude", 40, 41),
        RowCount(9),
    ]
    assert collect_multiset(
        failing_rows(make_raw_df(spark, rows), checks), "row_id", "test_name"
    ) == {
        ("r0000", "unique_unique_key"): 1,
        ("r0000", "between_latitude"): 1,
        ("r0001", "unique_unique_key"): 1,
        ("r0002", "not_null_unique_key"): 1,
    }


def test_default_suite_has_35_checks():
    assert sum(map(len, build_default_suite(AS_OF).values())) + len(MONITORS) == 35


def test_freshness_thresholds_are_inclusive(spark):
    ages = (-SECOND, 25 * HOUR, 25 * HOUR + SECOND, 48 * HOUR, 48 * HOUR + SECOND)
    raw_df = make_raw_df(
        spark, [{"updated_date": AS_OF, "unique_key": None}, {"updated_date": None}]
    )
    statuses = collect_tuples(
        source_freshness(raw_df, [AS_OF + age for age in ages]), "status"
    )
    assert [status for (status,) in statuses] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_freshness_reports_error_for_empty_source(spark):
    assert collect_tuples(source_freshness(make_raw_df(spark, []), [AS_OF])) == [
        (AS_OF, None, None, "error")
    ]


def test_each_series_is_scored_against_its_own_history(spark):
    series = {
        "SPIKE": [10] * 13 + [50],
        "FLAT": [4] * 14,
        None: [6] * 13 + [0],
        "ON THE LIMIT": [3, 2, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 7],
    }
    rows = [
        {"complaint_type": name, "created_date": AS_OF - (14 - day) * DAY}
        for name, counts in series.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    rows.append({"complaint_type": "only today", "created_date": AS_OF})

    scored_df = score_daily_volume(
        make_staged_df(spark, rows), "created_at", AS_OF, ["complaint_type"]
    )

    daily_scores = collect_records(scored_df.orderBy("bucket_date"))
    assert len(daily_scores) == 14 * len(series)
    for name, counts in series.items():
        first, *_, last = [row for row in daily_scores if row["complaint_type"] == name]
        stddev = statistics.stdev(counts)
        z_score = (counts[-1] - statistics.mean(counts)) / stddev if stddev else 0
        assert (first["stddev_count"], first["z_score"]) == (None, 0)
        assert (last["stddev_count"], last["z_score"]) == pytest.approx(
            (stddev, z_score)
        )
    assert z_score == pytest.approx(3)
    assert {row["complaint_type"] for row in daily_scores if row["is_anomaly"]} == {
        "SPIKE",
        None,
    }


def test_empty_table_produces_zero_filled_series(spark):
    scored_df = score_daily_volume(make_staged_df(spark, []), "created_at", AS_OF)
    assert collect_multiset(scored_df, "row_count", "is_anomaly") == {(0, False): 14}
