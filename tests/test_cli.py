"""End-to-end CLI tests that run command sequences against a warehouse."""

import pytest

from civicline.cli import main
from civicline.plans.warehouse import get_raw_table
from civicline.schema import FEED_PAGES, REQUEST_FEED, REQUESTS
from tests.awkward_data import write_parquet
from tests.builders import (
    AS_OF,
    DAY,
    HOUR,
    DEFAULT_REQUEST,
    make_feed_rows,
    json_record,
    collect_as_map,
    page_rows,
    make_raw_rows,
    collect_records,
    collect_tuples,
)

TODAY = ("--as-of", "2025-07-01T05:00")
TOMORROW = ("--as-of", "2025-07-02T01:00-04:00")


def make_cli_runner(warehouse):
    return lambda command, *args: main([command, warehouse.root, *map(str, args)])


def test_commands_share_warehouse_and_exit_nonzero_on_failure(
    spark, warehouse, tmp_path, capsys
):
    legacy_dir, pages_dir, feed_dir = (
        tmp_path / name for name in ("legacy", "pages", "feed")
    )
    write_parquet(
        legacy_dir / "0.parquet", make_raw_rows([{"unique_key": "a"}]), REQUESTS
    )
    page = {"body": [json_record("b", "2025-07-01 04:00")]}
    write_parquet(pages_dir / "0.parquet", page_rows([page]), FEED_PAGES)
    invalid_update = {
        "unique_key": "a",
        "status": "Lost",
        "updated_date": AS_OF,
        "received_at": AS_OF + DAY,
    }
    write_parquet(
        feed_dir / "0.parquet", make_feed_rows([invalid_update]), REQUEST_FEED
    )
    run = make_cli_runner(warehouse)

    assert run("build") == 1
    assert run("adopt", "--requests", legacy_dir) == 0
    assert run("run", "--pages", pages_dir, *TODAY) == 0
    assert run("health", *TODAY, "--max-requests", 1) == 1
    assert run("freshness", "--as-of", "2025-07-09") == 1
    assert run("freshness", "--as-of", "2025-07-09", "--error-hours", 200) == 0

    assert run("catch-up", feed_dir, "2025-07-01") == 0
    assert run("build", *TOMORROW) == 0
    assert run("check", *TOMORROW) == 1
    assert "fail  staging.accepted_values_status: 1" in capsys.readouterr().out
    assert collect_as_map(warehouse.raw.read(), "unique_key", "status") == {
        "a": "Lost",
        "b": "Open",
    }

    assert run("recover", legacy_dir, tmp_path / "recovered") == 0
    assert run("archive", feed_dir) == 0
    assert run("restore", "2025-07-02", tmp_path / "restored", *TOMORROW) == 0
    restored_df = get_raw_table(spark, str(tmp_path / "restored")).read()
    assert collect_as_map(restored_df, "unique_key", "load_id") == {
        "a": "fed",
        "b": "paged",
    }
    assert run("stream-feed", feed_dir, "overdue-requests", *TOMORROW) == 0


def test_load_exits_nonzero_when_page_fetch_failed(warehouse, tmp_path):
    valid_page = {"body": [json_record("a", "2025-07-01 04:00")]}
    failed_page = {"page_offset": 2, "http_status": 500, "body": None}
    write_parquet(
        tmp_path / "pages/0.parquet", page_rows([valid_page, failed_page]), FEED_PAGES
    )
    assert (
        make_cli_runner(warehouse)("load", "--pages", tmp_path / "pages", *TODAY) == 1
    )
    assert collect_tuples(warehouse.raw.read(), "unique_key") == [("a",)]


def test_backtest_evaluates_custom_thresholds_alongside_presets(spark, tmp_path):
    write_parquet(tmp_path / "feed/0.parquet", make_feed_rows([{}]), REQUEST_FEED)
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "runs")
    assert main(["backtest", feed_dir, output_dir, "--warn-hours", "16"]) == 0
    freshness = collect_as_map(spark.read.parquet(output_dir), "setting", "freshness")
    assert freshness == {
        "short": "error",
        "default": "pass",
        "long": "pass",
        "given": "warn",
    }


def test_saved_models_score_subsequent_load(warehouse, tmp_path):
    created_at = DEFAULT_REQUEST["created_date"]
    quick, slow = (
        {"complaint_type": kind, "due_date": created_at + 5 * HOUR} for kind in "QS"
    )
    closed_requests = [
        {**quick, "status": "Closed", "closed_date": created_at + HOUR},
        {**slow, "status": "Closed", "closed_date": created_at + 15 * HOUR},
    ]
    write_parquet(
        tmp_path / "legacy/0.parquet", make_raw_rows(closed_requests * 10), REQUESTS
    )
    new_requests = [
        {**quick, "unique_key": "a"},
        {**slow, "unique_key": "b"},
        {"unique_key": "c"},
    ]
    write_parquet(
        tmp_path / "feed/0.parquet", make_feed_rows(new_requests), REQUEST_FEED
    )
    run = make_cli_runner(warehouse)

    assert run("adopt", "--requests", tmp_path / "legacy") == 0
    assert run("score") == 1
    assert run("build", *TODAY) == run("train", *TODAY) == 0
    assert run("refresh", tmp_path / "feed", *TOMORROW) == run("score") == 0

    assert collect_tuples(
        warehouse.mart("complaints_daily").read(), "sum(total_requests)"
    ) == [(23,)]
    a, b, c = collect_records(warehouse.predictions.read().orderBy("unique_key"))
    assert a["predicted_hours"] < c["predicted_hours"] < b["predicted_hours"]
    assert a["risk"] < 0.5 < b["risk"] and c["risk"] is None


def test_query_writes_results_to_output_directory(spark, sample, tmp_path):
    assert (
        main(["query", "top_complaints", sample, "--output", str(tmp_path / "top")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


@pytest.mark.parametrize(
    "arguments", [[], ["run", "w"], ["load", "w", "--pages=p", "--feed=f"]]
)
def test_load_requires_exactly_one_source(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "anomaly_days\n    The latest ten days whose volume" in capsys.readouterr().out
    )
