"""Query tests on small boundary-case inputs with hand-calculated expected results."""

from collections import Counter
from datetime import date

import pytest

from civicline.queries.catalog import get_all_queries
from civicline.queries.dataset import SCHEMAS
from tests.awkward_data import write_parquet
from tests.builders import (
    AS_OF,
    DAY,
    HOUR,
    MINUTE,
    DEFAULT_REQUEST,
    SECOND,
    parse_utc,
    make_feed_rows,
    page_rows,
    make_raw_rows,
    collect_tuples,
)

CREATED = DEFAULT_REQUEST["created_date"]
NOON = parse_utc("2025-06-10 12:00")


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes rows as a dataset with its cursor at NOON and queries it."""

    def run_query(name, requests=(), feed=(), pages=()):
        tables = {
            "requests": make_raw_rows(requests),
            "request_feed": make_feed_rows(feed),
            "feed_pages": page_rows(pages),
            "load_log": [
                {
                    "load_mode": "incremental",
                    "status": "completed",
                    "cursor_value": NOON,
                }
            ],
        }
        for table, rows in tables.items():
            write_parquet(tmp_path / f"{table}.parquet", rows, SCHEMAS[table])
        return collect_tuples(get_all_queries()[name](spark, str(tmp_path)))

    return run_query


def make_created_request(created_at, **fields):
    return {"created_date": parse_utc(created_at), **fields}


def make_closed_request(after, **fields):
    closed_date = fields.get("created_date", CREATED) + after
    return {"status": "Closed", "closed_date": closed_date, **fields}


def make_request_version(key, updated_at, **fields):
    return {"unique_key": key, "updated_date": updated_at, **fields}


def assert_same_rows(actual, *expected):
    assert Counter(actual) == Counter(expected)


def test_weekly_trend(run):
    days = ("04-01 23:59:59", "04-02", "04-05 23:59:59", "04-06", "07-06")
    rows = [make_created_request(f"2025-{day}") for day in days]
    rows += [
        make_created_request("2025-04-06", complaint_type=None),
        make_created_request("2025-04-06", unique_key=None),
    ]
    assert_same_rows(
        run("weekly_trend", rows),
        (date(2025, 3, 30), "NOISE", 2),
        (date(2025, 4, 6), "NOISE", 1),
        (date(2025, 4, 6), None, 1),
        (date(2025, 7, 6), "NOISE", 1),
    )


def test_open_by_age(run):
    rows = [
        {"created_date": AS_OF + 2 * HOUR, "due_date": AS_OF - SECOND},
        {"created_date": AS_OF - DAY + SECOND, "due_date": AS_OF},
        {"created_date": AS_OF - DAY, "borough": None},
        {"created_date": AS_OF - DAY, "borough": " bronx"},
        {"created_date": AS_OF - 90 * DAY + SECOND},
        {"created_date": AS_OF - 90 * DAY},
        make_created_request("2024-12-31 23:59:59"),
        {"status": "Pending"},
    ]
    assert run("open_by_age", rows) == [
        ("< 1 day", 2, 1, "QUEENS"),
        ("1–3 days", 1, 0, "BRONX"),
        ("1–3 days", 1, 0, None),
        ("1–3 months", 1, 0, "QUEENS"),
        ("3+ months", 1, 0, "QUEENS"),
    ]


def test_channel_mix(run):
    channels = ["PHONE"] * 9 + [" PHONE "] + ["phone"] * 3 + [""] * 2 + [None]
    rows = [
        make_created_request("2025-06-01", open_data_channel_type=channel)
        for channel in channels
    ]
    assert run("channel_mix", [*rows, make_created_request("2025-05-31 23:59:59")]) == [
        ("PHONE", 10, 62.5),
        ("phone", 3, 18.8),
        ("", 2, 12.5),
        (None, 1, 6.3),
    ]


def test_health_30d_and_health_latest(run):
    start_date = parse_utc("2025-01-01")
    rows = [{"created_date": start_date + 2 * n * DAY} for n in [0, 0, *range(30)]]
    rows += [
        make_created_request("2025-06-30", latitude=None, borough=None),
        make_created_request("2025-06-30", complaint_type=None, borough="Unspecified"),
        make_created_request("2025-06-30", complaint_type=" noise"),
    ]
    health_rows = run("health_30d", rows)
    assert len(health_rows) == 30
    assert health_rows[0] == (date(2025, 6, 30), 3, 1.0, 133.33, 33.33, 1, 2)
    assert health_rows[-1] == (date(2025, 1, 3), 1, 2.0, 50.0, 0.0, 1, 0)
    assert run("health_latest", rows) == [(date(2025, 6, 30), 3, 1.0, 133.33, 33.33, 1)]


def test_rebuild_from_feed(run):
    feed = [
        make_request_version(
            "a", NOON, **make_created_request("2025-06-08", borough="BRONX")
        ),
        make_request_version(
            "a", NOON, **make_created_request("2025-06-09", borough="Unspecified")
        ),
        make_request_version(
            "b", NOON, **make_created_request("2025-06-08", complaint_type=None)
        ),
        make_request_version("c", NOON, **make_created_request("2025-06-07 23:59:59")),
        make_request_version("d", parse_utc("2025-01-01")),
    ]
    assert_same_rows(
        run("rebuild_from_feed", feed=feed),
        *(("daily_totals", "2025-06-08", 1), ("daily_totals", "2025-06-09", 1)),
        *(("top_complaints", "NOISE", 1), ("top_complaints", None, 1)),
        *(("borough_totals", "QUEENS", 1), ("channel_mix", "PHONE", 2)),
    )


def test_late_row_audit(run):
    second_load = [
        make_request_version("a", NOON),
        *[make_request_version("b", NOON, delivery_id=50)] * 2,
        make_request_version("b", NOON),
        make_request_version("c", NOON - DAY),
        make_request_version("d", NOON + SECOND),
        make_request_version(None, NOON),
    ]
    assert_same_rows(
        run(
            "late_row_audit",
            feed=[
                make_request_version("a", NOON, received_at=AS_OF - DAY),
                *second_load,
            ],
        ),
        (date(2025, 6, 30), parse_utc("2025-01-01"), 1, 0, 0, 0),
        (date(2025, 7, 1), NOON, 5, 4, 2, 1),
    )


def test_raw_reconciliation(run):
    earlier = NOON - HOUR
    feed = [
        *(make_request_version(key, earlier) for key in "abcde"),
        make_request_version("f", NOON + SECOND),
    ]
    stored_versions = [
        ("b", None),
        ("c", NOON),
        ("d", earlier),
        ("d", None),
        ("e", earlier),
        ("f", NOON),
    ]
    assert_same_rows(
        run(
            "raw_reconciliation",
            [make_request_version(*row) for row in stored_versions],
            feed,
        ),
        ("a", "missing", earlier, None, 0),
        ("b", "stale", earlier, None, 1),
        ("c", "ahead", earlier, NOON, 1),
        ("d", "duplicated", earlier, earlier, 2),
        ("f", "orphan", None, NOON, 1),
    )


def test_merge_audit(run):
    pending_rows = [
        make_request_version("a", NOON),
        make_request_version("b", None),
        make_request_version("c", NOON),
    ]
    pending_rows.append(make_request_version("d", NOON, status="OPEN", city=""))
    feed = [
        *(row | {"received_at": parse_utc("2025-07-02")} for row in pending_rows),
        make_request_version("e", NOON),
    ]
    assert_same_rows(
        run("merge_audit", [make_request_version(key, NOON) for key in "bcd"], feed),
        ("a", "insert", "", NOON, None),
        ("b", "stale", "", None, NOON),
        ("c", "unchanged", "", NOON, NOON),
        ("d", "update", "city,status", NOON, NOON),
    )


def test_mart_restatement(run):
    before_cutoff = {"received_at": parse_utc("2025-05-31 23:59")}
    at_cutoff = {"received_at": parse_utc("2025-06-01")}
    feed = [
        make_request_version(
            "a", None, **make_created_request("2025-05-01"), **before_cutoff
        ),
        make_request_version(
            "a",
            NOON,
            **make_created_request("2025-05-02", status="Closed"),
            **at_cutoff,
        ),
        make_request_version(
            "b",
            NOON,
            **make_created_request("2025-05-02", status="Closed"),
            **before_cutoff,
        ),
        make_request_version(
            "b", NOON - DAY, **make_created_request("2025-05-03"), **at_cutoff
        ),
        make_request_version(
            "c", NOON, **make_created_request("2025-06-01"), **at_cutoff
        ),
    ]
    assert_same_rows(
        run("mart_restatement", feed=feed),
        (date(2025, 5, 1), 1, 0, 0, 0, 0, 1),
        (date(2025, 5, 2), 1, 2, 1, 2, 1, 0),
    )


def test_field_arrivals(run):
    pages = [
        {
            "body": [
                {"crew": {"size": 2}, "fee": None},
                {"crew": {"size": 3}, "city": "declared"},
            ]
        },
        {
            "body": [{"crew": {"size": 1}, "fee": 0}],
            "load_id": "next",
            "fetched_at": AS_OF + DAY,
        },
        {"body": [{"never": 1}], "http_status": 500},
    ]
    assert_same_rows(
        run("field_arrivals", pages=pages),
        ("crew__size", AS_OF, AS_OF + DAY, 2, 3),
        ("fee", AS_OF + DAY, AS_OF + DAY, 1, 1),
    )


def test_field_revisions(run):
    feed = [
        *(make_request_version("a", NOON, city=city) for city in (None, "x", "y")),
        *(
            make_request_version("b", NOON, city=city, status=city)
            for city in (None, "x")
        ),
        make_request_version(None, NOON, status="Lost"),
    ]
    actual = run("field_revisions", feed=feed)
    assert len(actual) == 25
    assert_same_rows(
        [row for row in actual if any(row[2:])], ("city", 2, 1, 2), ("status", 2, 0, 1)
    )


def test_frequent_lots(run):
    lots = ["busy"] * 1997 + ["at the limit"] * 2 + ["below"] + [None] * 9
    actual = run("frequent_lots", feed=[{"bbl": lot} for lot in lots])
    assert_same_rows(actual, ("busy", 1997, 2000), ("at the limit", 2, 2000))


def test_status_transitions(run):
    status_updates = [(0, "Open"), (60, " open"), (179, "Lost"), (179, "Closed")]
    status_updates += [(180, "Open"), (480, "Closed")]
    feed = [
        make_request_version("a", NOON + minutes * MINUTE, status=status)
        for minutes, status in status_updates
    ]
    feed += [
        make_request_version("b", NOON, status=None),
        make_request_version("b", NOON + DAY, agency="new"),
    ]
    assert_same_rows(
        run("status_transitions", feed=feed),
        ("CPW", "OPEN", "CLOSED", 2, 1, 3.5, 5),
        ("CPW", "CLOSED", "OPEN", 1, 1, 0.0, 0),
        ("NEW", None, "OPEN", 1, 1, 24.0, 24),
    )


@pytest.mark.parametrize(
    ("name", "field"),
    [("agency_handoffs", "agency"), ("type_reclassifications", "complaint_type")],
)
def test_handoffs(run, name, field):
    values_by_hour = {0: "x", 1: " ", 2: "X", 4: "y", 5: "x", 6: None, 7: "y"}
    feed = [
        make_request_version("a", NOON + hours * HOUR, **{field: value})
        for hours, value in values_by_hour.items()
    ]
    assert_same_rows(run(name, feed=feed), ("X", "Y", 2, 1, 3.0), ("Y", "X", 1, 1, 1.0))


def test_backlog_by_day(run):
    rows = [
        make_created_request("2024-03-01", status=None),
        make_closed_request(2 * DAY, **make_created_request("2024-12-31")),
        make_closed_request(-9 * DAY, **make_created_request("2025-01-03")),
        make_created_request("2025-01-01", status="Closed"),
        make_created_request("2025-06-30 23:59:59"),
    ]
    daily_backlog = sorted(run("backlog_by_day", rows))
    assert len(daily_backlog) == 181
    assert [*daily_backlog[:3], daily_backlog[-1]] == [
        ("CPW", date(2025, 1, 1), 0, 0, 2),
        ("CPW", date(2025, 1, 2), 0, 1, 1),
        ("CPW", date(2025, 1, 3), 1, 1, 1),
        ("CPW", date(2025, 6, 30), 1, 0, 2),
    ]


def test_borough_scorecard(run):
    rows = [
        make_closed_request(duration)
        for duration in (SECOND, 8760 * HOUR - SECOND, 8760 * HOUR)
    ]
    rows += [{"due_date": AS_OF - SECOND}, {"due_date": AS_OF, "borough": "bronx"}]
    rows += [{"borough": "Unspecified"}, make_created_request("2025-04-01 23:59:59")]
    assert_same_rows(
        run("borough_scorecard", rows),
        ("QUEENS", 4, 75.0, 2, 4379.5, 1, 1),
        ("BRONX", 1, 0.0, 0, None, 1, 0),
    )


def test_due_date_compliance(run):
    outcomes = [
        make_closed_request(HOUR),
        make_closed_request(HOUR + SECOND),
        {"status": "Closed"},
        {"closed_date": CREATED},
    ]
    rows = [
        *(row | {"due_date": CREATED + HOUR} for row in outcomes),
        {"due_date": AS_OF},
        {},
    ]
    assert_same_rows(
        run(
            "due_date_compliance", [*rows, {"due_date": AS_OF - SECOND, "agency": None}]
        ),
        ("CPW", date(2025, 6, 1), 4, 1, 1, 2, 25.0),
        (None, date(2025, 7, 1), 1, 0, 0, 1, 0.0),
    )


def test_time_to_close_curve(run):
    durations = (DAY - SECOND, 2 * DAY, 99 * DAY, 0 * DAY)
    rows = [
        *(
            make_closed_request(duration, **make_created_request("2025-06-01"))
            for duration in durations
        ),
        {"created_date": AS_OF},
    ]
    survival_curve = run("time_to_close_curve", rows)
    assert_same_rows(
        survival_curve, ("NOISE", 0, 4, 1, 0.75), ("NOISE", 2, 2, 1, 0.375)
    )


def test_resolution_percentiles(run):
    rows = [make_closed_request(hours * HOUR) for hours in range(1, 11)]
    rows += [
        make_closed_request(50 * HOUR, borough=None),
        make_closed_request(8760 * HOUR),
        make_closed_request(0 * HOUR),
    ]
    assert_same_rows(
        run("resolution_percentiles", rows),
        ("type_borough", "NOISE", "QUEENS", 10, 5.0, 9.0, 10.0),
        ("type_borough", "NOISE", None, 1, 50.0, 50.0, 50.0),
        ("type", "NOISE", None, 11, 6.0, 10.0, 50.0),
        ("city", None, None, 11, 6.0, 10.0, 50.0),
    )


def test_top_types_by_zip(run):
    types_by_zip = {
        "007": ["d", "d", "d", "d", "c", "c", "b", "a", "", None],
        "7": ["d"] * 8,
        " ": ["a"],
    }
    rows = [
        {"incident_zip": zip_code, "complaint_type": complaint_type}
        for zip_code in types_by_zip
        for complaint_type in types_by_zip[zip_code]
    ]
    assert sorted(run("top_types_by_zip", rows)) == [
        ("007", 1, "D", 4, 0.5, pytest.approx(2 / 3)),
        ("007", 2, "C", 2, 0.25, 2.0),
        ("007", 3, "A", 1, 0.125, 2.0),
        ("7", 1, "D", 8, 1.0, pytest.approx(4 / 3)),
    ]


def test_trending_types(run):
    days_by_type = {
        "up": ["06-16 23:59:59", "06-17", "06-24", "06-25", "06-30 23:59:59", "07-01"],
        "flat": ["06-23 23:59:59", "06-24"],
        **dict.fromkeys([None, "a", "b", "c", "d"], ["06-24"]),
    }
    rows = [
        make_created_request(f"2025-{day}", complaint_type=complaint_type)
        for complaint_type in days_by_type
        for day in days_by_type[complaint_type]
    ]
    assert_same_rows(
        run("trending_types", rows),
        ("QUEENS", 1, "UP", 3, 1, 2, 200.0),
        *(
            ("QUEENS", rank, complaint_type, 1, 0, 1, None)
            for rank, complaint_type in enumerate("ABCD", start=2)
        ),
    )


def test_volume_rollup(run):
    june = date(2025, 6, 1)
    rows = [
        {"bbl": "1"},
        {"bbl": None},
        make_closed_request(HOUR, bbl="1", borough=None),
        make_created_request("2024-12-31"),
    ]
    assert_same_rows(
        run("volume_rollup", rows),
        *((0, june, "QUEENS", "CPW", 2, 0, 1), (0, june, None, "CPW", 1, 1, 1)),
        *((1, june, "QUEENS", None, 2, 0, 1), (1, june, None, None, 1, 1, 1)),
        *((2, june, None, "CPW", 3, 1, 1), (3, june, None, None, 3, 1, 1)),
        *((4, None, "QUEENS", "CPW", 2, 0, 1), (4, None, None, "CPW", 1, 1, 1)),
        *((5, None, "QUEENS", None, 2, 0, 1), (5, None, None, None, 1, 1, 1)),
        *((6, None, None, "CPW", 3, 1, 1), (7, None, None, None, 3, 1, 1)),
    )


def test_monitor_backtest(run):
    backdated_fields = {
        "received_at": AS_OF + DAY,
        **make_created_request("2025-01-01"),
    }
    feed = [
        make_request_version("a", AS_OF - 3 * HOUR),
        make_request_version("a", AS_OF - HOUR, **backdated_fields),
    ]
    # One request on the last of n days has a z-score of (n - 1) / sqrt(n): 2.85, 3.47 and 5.10.
    assert_same_rows(
        run("monitor_backtest", feed=feed),
        (date(2025, 7, 1), "short", AS_OF, 10_800, "warn", 1, 1),
        (date(2025, 7, 1), "default", AS_OF, 10_800, "pass", 1, 1),
        (date(2025, 7, 1), "long", AS_OF, 10_800, "pass", 1, 1),
        (date(2025, 7, 2), "short", AS_OF + DAY, 90_000, "error", 0, 0),
        (date(2025, 7, 2), "default", AS_OF + DAY, 90_000, "pass", 0, 0),
        (date(2025, 7, 2), "long", AS_OF + DAY, 90_000, "pass", 0, 0),
    )
