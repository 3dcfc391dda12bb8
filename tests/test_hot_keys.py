"""Analytics results stay complete and exact when a skewed key holds at least a third of the rows."""

import pytest

from civicline.analytics.incidents import cluster_incidents
from civicline.analytics.lifecycle import request_history
from civicline.analytics.profiles import find_check_failure_streaks
from civicline.analytics.service_levels import repeat_requests
from civicline.functions.sql import collect_aggregates
from civicline.operators.sequences import NO_KEY, detect_skewed_keys
from tests.builders import collect_multiset

HOT_ROWS = 60_000
OTHER_ROWS = 2 * HOT_ROWS


@pytest.fixture
def events(spark):
    """Return one event per second. The first third share a hot key; the rest have unique keys."""
    events = spark.range(HOT_ROWS + OTHER_ROWS).selectExpr(
        "id",
        f"IF(id < {HOT_ROWS}, 'hot', string(id)) AS key",
        "timestamp_seconds(1740000000 + id) AS time",
    )
    assert detect_skewed_keys(events, ["key"]) != NO_KEY
    return events


def test_request_history_handles_skewed_request_key(events):
    feed = events.selectExpr(
        "id AS delivery_id",
        "key AS unique_key",
        "time AS updated_date",
        "IF(id div 16 % 2 = 0, 'Open', 'Closed') AS status",
        *(f"'same' AS {name}" for name in ("complaint_type", "agency", "borough")),
    )
    has_expected_start = (
        "unix_seconds(valid_from) = 1740000000 + 16 * (interval_no - 1)"
    )
    history = request_history(feed)
    assert collect_multiset(
        history, "unique_key = 'hot'", "versions", has_expected_start, "is_current"
    ) == {
        (True, 16, True, False): HOT_ROWS // 16 - 1,
        (True, 16, True, True): 1,
        (False, 1, False, True): OTHER_ROWS,
    }


@pytest.mark.parametrize("seconds_apart", [1, 0])
def test_failure_streak_is_not_split_for_skewed_check(events, seconds_apart):
    history = events.selectExpr(
        "id AS result_id",
        "key AS test_name",
        "string(NULL) AS model_unique_id",
        f"IF(id BETWEEN 1 AND {HOT_ROWS - 2}, 'fail', 'pass') AS status",
        "id AS failures",
        f"timestamp_seconds(1740000000 + id * {seconds_apart}) AS detected_at",
    )
    recovery_seconds = "unix_seconds(recovered_at) - unix_seconds(last_seen_at)"
    metrics = ("first_result_id", "results", "max_failures", recovery_seconds)
    streaks = collect_multiset(find_check_failure_streaks(history), *metrics)
    assert streaks == {(1, HOT_ROWS - 2, HOT_ROWS - 2, seconds_apart): 1}


def test_finds_all_repeat_requests_for_skewed_tax_lot(events):
    staged = events.selectExpr(
        "string(id) AS row_id",
        "string(id) AS unique_key",
        "key AS bbl",
        "'NOISE' AS complaint_type",
        "'CLOSED' AS status",
        "time AS created_at",
        "time + INTERVAL 5 SECONDS AS closed_at",
    )
    lag_counts = collect_multiset(
        repeat_requests(staged), "int(row_id) - int(previous_row_id)"
    )
    assert lag_counts == {(6,): HOT_ROWS - 6}


def test_dense_simultaneous_requests_cluster_into_one_incident(events):
    staged = events.filter("key = 'hot'").selectExpr(
        "string(id) AS row_id",
        "key AS unique_key",
        "'NOISE' AS complaint_type",
        "TIMESTAMP '2025-07-04 21:00:00' AS created_at",
        "40.7D + id % 300 / 111200 AS latitude",
        "-73.9D + id div 300 / 84300 AS longitude",
    )
    result = collect_aggregates(
        cluster_incidents(staged), "count(*) AS rows", "min(incident_size) AS size"
    )
    assert result == {"rows": HOT_ROWS, "size": HOT_ROWS}


def test_dense_clusters_just_beyond_distance_threshold_are_not_merged(events):
    north_offset = "id div 2 / 150"
    east_offset = "id div 2 / 150 + id % 2 * sqrt(2) * 102"
    staged = events.filter("key = 'hot'").selectExpr(
        "string(id) AS row_id",
        "key AS unique_key",
        "'NOISE' AS complaint_type",
        "TIMESTAMP '2025-07-04 21:00:00' AS created_at",
        f"40.7D + ({north_offset}) / 111200 AS latitude",
        f"-73.9D + ({east_offset}) / 84300 AS longitude",
    )
    result = collect_multiset(
        cluster_incidents(staged), "int(row_id) % 2", "incident_id"
    )
    assert result == {(0, "0"): HOT_ROWS // 2, (1, "1"): HOT_ROWS // 2}
