"""Test the daily pipeline and the jobs downstream of the load."""

from dataclasses import astuple
from datetime import date

import pytest

from civicline.operators.marts import complaints_daily
from civicline.operators.staging import stage_requests
from civicline.plans import daily, loads, quality, suite, transform
from civicline.plans.publish import Publication, Report
from civicline.plans.warehouse import MARTS
from civicline.queries import quality as quality_queries
from civicline.queries import reports as report_queries
from civicline.queries.catalog import get_query_sql
from tests.builders import (
    AS_OF,
    DAY,
    HOUR,
    SimulatedFailure,
    parse_utc,
    collect_multiset,
    make_feed_df,
    json_record,
    collect_as_map,
    measured,
    make_pages_df,
    make_raw_df,
    stopped_before_commit,
    collect_tuples,
)
from tests.comparison import connect


@pytest.fixture
def pages(spark):
    closed = {"status": "Closed", "closed_date": parse_utc("2025-06-30 13:00")}
    records = [
        json_record("a", "2025-07-01 04:00"),
        json_record("b", "2025-07-01 03:00", **closed),
    ]
    return make_pages_df(spark, [{"body": records}])


def get_publication(warehouse):
    return Publication(warehouse.spark, warehouse.publication_folder)


def test_successful_run_publishes_and_retry_is_idempotent(warehouse, pages):
    with stopped_before_commit("publication"):
        daily.run_daily_pipeline(warehouse, pages, AS_OF)
    assert get_publication(warehouse).read() == {}

    report = daily.run_daily_pipeline(warehouse, pages, AS_OF)

    assert not report.failed
    assert list(map(astuple, report.steps)) == [
        (1, "incremental_load", "ok", 2),
        (2, "source_freshness", "ok", 3600),
        (3, "complaints_daily", "ok", 2),
        (4, "resolution_time", "ok", 1),
        (5, "open_requests", "ok", 1),
        (6, "daily_health", "ok", 1),
        (7, "check_suite", "ok", 0),
        (8, "anomaly_monitor", "warn", 3),
        (9, "publish_reports", "ok", 13),
    ]
    assert collect_multiset(warehouse.check_results.read(), "status") == {
        ("pass",): 32,
        ("warn",): 3,
    }
    assert collect_multiset(warehouse.alerts.read(), "direction") == {("spike",): 3}
    publication = get_publication(warehouse)
    counts = collect_as_map(publication.row_counts(), "report", "row_count")
    assert (counts["recent_check_results"], counts["anomaly_days"]) == (35, 0)
    assert collect_tuples(publication.read()["kpis"].rows) == [
        (2, 1, 50.0, date(2025, 6, 30))
    ]

    models = suite.assemble_models(
        warehouse.raw.read(), transform.read_marts(warehouse)
    )
    checks = suite.build_default_suite(AS_OF)
    health_df = quality.evaluate_health(
        models, checks, warehouse.load_log.read(), AS_OF
    )
    assert collect_multiset(health_df, "passed") == {(True,): 5}


def test_monitor_failure_does_not_block_publishing(warehouse, pages, monkeypatch):
    def failing_monitor(*_):
        raise SimulatedFailure

    monkeypatch.setattr(daily, "run_monitor", failing_monitor)
    *_, monitor_step, publish_step = daily.run_daily_pipeline(
        warehouse, pages, AS_OF, suite={}
    ).steps
    assert (monitor_step.status, monitor_step.amount, publish_step.status) == (
        "warn",
        None,
        "ok",
    )


def test_stale_source_aborts_run_before_building_marts(warehouse, pages):
    report = daily.run_daily_pipeline(warehouse, pages, AS_OF + 2 * DAY)
    assert report.failed
    step_results = [(step.status, step.amount) for step in report.steps]
    assert step_results == [("ok", 2), ("failed", 49 * 3600), *[("skipped", None)] * 7]
    assert not warehouse.mart("complaints_daily").exists()
    assert not warehouse.check_results.exists()


def test_run_uses_custom_thresholds(warehouse, pages):
    thresholds = suite.MonitorThresholds(
        warn_hours=0.5, error_hours=1, days_back=5, sensitivity=2
    )
    report = daily.run_daily_pipeline(
        warehouse, pages, AS_OF, suite={}, limits=thresholds
    )
    statuses = {step.step: step.status for step in report.steps}
    assert (statuses["source_freshness"], statuses["anomaly_monitor"]) == ("warn", "ok")


def test_check_suite_scans_raw_four_times_excluding_marts(spark, sample):
    raw_df = spark.read.parquet(f"{sample}/requests.parquet")
    models = suite.derive_models(raw_df, AS_OF)
    mart_row_count = sum(models[name].count() for name in MARTS)
    with measured(spark) as metrics:
        quality_queries.check_suite(spark, sample)
    assert metrics["rows_read"] < 8 * raw_df.count() + 3 * mart_row_count


def test_failed_check_keeps_marts_and_blocks_publishing(spark, warehouse):
    pages_df = make_pages_df(
        spark, [{"body": [json_record("a", "2025-07-01 04:00", status="Lost")]}]
    )
    report = daily.run_daily_pipeline(warehouse, pages_df, AS_OF + 30 * HOUR)
    statuses = [step.status for step in report.steps]
    assert statuses == ["ok", "warn", *["ok"] * 4, "failed", "skipped", "skipped"]
    failures = collect_tuples(
        warehouse.failures("staging").read(), "test_name", "status"
    )
    assert failures == [("accepted_values_status", "LOST")]
    assert warehouse.mart("complaints_daily").read().count() == 1
    assert not warehouse.alerts.exists()
    assert get_publication(warehouse).read() == {}


def test_run_on_sample_data_matches_reference_sql(spark, sample):
    with connect(sample) as connection:
        connection.sql(f"CREATE TABLE merged AS {get_query_sql('incremental_load')}")
        connection.sql(
            "CREATE OR REPLACE VIEW requests AS SELECT 0 AS row_id, * FROM merged"
        )

        def query_scalar(expression, query_name):
            next_week_sql = get_query_sql(query_name).replace(
                "2025-07-01 05:00", "2025-07-08 05:00"
            )
            return connection.sql(
                f"SELECT {expression} FROM ({next_week_sql})"
            ).fetchall()[0][0]

        marts = (
            "complaints_daily",
            "resolution_time_exact",
            "open_requests",
            "daily_health",
        )
        expected = [
            ("ok", query_scalar("count(*)", "stage_requests")),
            ("ok", query_scalar("max(age_seconds)", "source_freshness")),
            *(("ok", query_scalar("count(*)", mart)) for mart in marts),
            (
                "failed",
                query_scalar("count(*) FILTER (status = 'fail')", "check_suite"),
            ),
            *[("skipped", None)] * 2,
        ]
    assert (
        collect_tuples(report_queries.daily_run(spark, sample), "status", "amount")
        == expected
    )


def test_overwrites_failing_rows_from_previous_run(spark, warehouse):
    checks = {"raw": suite.build_default_suite(AS_OF)["raw"]}
    for borough, expected_failures in (("Atlantis", 1), ("BRONX", 0)):
        models = suite.derive_models(make_raw_df(spark, [{"borough": borough}]), AS_OF)
        quality.run_checks(warehouse, models, checks, AS_OF)
        assert warehouse.failures("raw").read().count() == expected_failures
    assert warehouse.check_results.read().filter("status = 'fail'").isEmpty()


def test_publish_replaces_all_reports_atomically(spark, warehouse):
    publication = get_publication(warehouse)
    publication.publish(
        [Report("page", name, spark.range(1)) for name in ("one", "dropped")]
    )
    with stopped_before_commit("publication"):
        publication.publish([Report("page", "one", spark.range(2))])
    assert collect_as_map(publication.row_counts(), "report", "row_count") == {
        "one": 1,
        "dropped": 1,
    }
    publication.publish([Report("page", "one", spark.range(3))])
    assert collect_as_map(publication.row_counts(), "report", "row_count") == {"one": 3}
    assert spark.read.parquet(f"{publication.location()}/page/one").count() == 3
    assert len(warehouse.superseded()) == 2


def test_refresh_rewrites_only_affected_date_partitions(spark, warehouse):
    def make_request(key, day, updated_at):
        return {
            "unique_key": key,
            "created_date": parse_utc(f"2025-06-{day}"),
            "updated_date": updated_at,
        }

    initial_rows = [
        make_request("a", 10, AS_OF),
        make_request("b", 11, AS_OF),
        make_request("c", 12, AS_OF),
    ]
    feed_df = make_feed_df(
        spark,
        [
            *initial_rows,
            make_request("b", 10, AS_OF + HOUR),
            make_request("b", 12, AS_OF + DAY),
        ],
    )
    loads.load_feed(warehouse, make_feed_df(spark, initial_rows), AS_OF)
    mart = warehouse.mart("complaints_daily")
    transform.store_mart(mart, complaints_daily(stage_requests(warehouse.raw.read())))
    (unchanged_file,) = [
        file for file in mart.read().inputFiles() if "2025-06-10" in file
    ]

    with stopped_before_commit("raw/requests"):
        transform.load_and_refresh_daily(warehouse, feed_df, AS_OF + DAY)
    rewritten_dates = transform.load_and_refresh_daily(warehouse, feed_df, AS_OF + DAY)

    assert rewritten_dates == [date(2025, 6, 11), date(2025, 6, 12)]
    assert transform.load_and_refresh_daily(warehouse, feed_df, AS_OF + DAY) == []
    assert collect_as_map(mart.read(), "day(complaint_date)", "total_requests") == {
        10: 1,
        12: 2,
    }
    assert unchanged_file in mart.read().inputFiles()
