"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from civicline.operators import reports
from civicline.operators.checks import Unique, evaluate_checks
from civicline.operators.marts import complaints_daily
from civicline.operators.merge import get_latest_per_key
from civicline.plans.suite import build_default_suite
from civicline.plans.transform import store_mart
from civicline.queries.catalog import get_all_queries
from civicline.queries.dataset import Dataset
from civicline.schema import FEED_PRECEDENCE, KEY
from tests.builders import (
    AS_OF,
    DAY,
    get_executed_plan,
    make_raw_df,
    make_staged_df,
    collect_tuples,
)

QUERIES = get_all_queries()


@pytest.fixture
def plan(spark, sample):
    return lambda name: get_executed_plan(QUERIES[name](spark, sample))


@pytest.mark.parametrize("name", ["stage_requests", "open_requests"])
def test_narrow_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name", ["complaints_daily", "resolution_time", "raw_reconciliation"]
)
def test_aggregations_shuffle_once_after_partial_aggregation(plan, name):
    _, pre_shuffle_plan = plan(name).split("Exchange hashpartitioning")
    assert "partial_" in pre_shuffle_plan


@pytest.mark.parametrize(
    "name",
    [
        *("typed_ingest", "load_summary", "incremental_extract", "dimension_anomalies"),
        *("backlog_by_day", "repeat_requests", "top_types_by_zip", "frequent_lots"),
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan, name):
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|NestedLoopJoin", plan(name)
    )


@pytest.mark.parametrize("name", ["typed_ingest", "load_summary"])
def test_json_body_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


def test_cursor_filter_is_pushed_down(plan):
    assert "GreaterThan(updated_date,2025-07-01" in plan("incremental_extract")


def test_report_pushes_down_date_filter_and_prunes_columns(plan):
    scan = plan("top_complaints").split("FileScan parquet")[1]
    assert "GreaterThanOrEqual(created_date,2025-06-01" in scan
    assert "resolution_description" not in scan


def test_latest_per_key_applies_partial_window_limit_before_shuffle(spark, sample):
    feed_df = Dataset(spark, sample).read("request_feed")
    _, pre_shuffle_plan = get_executed_plan(
        get_latest_per_key(feed_df, [KEY], FEED_PRECEDENCE)
    ).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_staging_checks_use_two_scans(spark, sample):
    results_df = evaluate_checks(
        Dataset(spark, sample).staged(), build_default_suite(AS_OF)["staging"]
    )
    assert get_executed_plan(results_df).count("FileScan") == 2


def test_raw_table_uniqueness_check_does_not_shuffle_by_key(spark, warehouse):
    warehouse.raw.replace(make_raw_df(spark, [{}, {}]))
    assert "hashpartitioning" not in get_executed_plan(
        evaluate_checks(warehouse.raw.read(), [Unique(KEY)])
    )


def test_stored_mart_is_pruned_by_date_and_sorted_within_partitions(spark, warehouse):
    rows = [
        {"borough": b, "complaint_type": t} for t in "zay" for b in ("QUEENS", "BRONX")
    ]
    rows.append({"created_date": AS_OF - 99 * DAY})
    mart = warehouse.mart("complaints_daily")
    store_mart(mart, complaints_daily(make_staged_df(spark, rows)))

    _, latest_file = sorted(mart.read().inputFiles())
    stored_rows = collect_tuples(
        spark.read.parquet(latest_file), "borough", "complaint_type"
    )
    assert stored_rows == sorted(stored_rows) and len(stored_rows) == 6
    report_plan = get_executed_plan(reports.daily_totals(mart.read(), AS_OF))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-06-01", report_plan)
