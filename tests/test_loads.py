"""Tests for loads: stored data, cursor updates and recovery from interrupted runs."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from civicline.operators.extract import (
    extract_increment,
    extract_window,
    add_delivery_lineage,
)
from civicline.plans import archive, loads
from civicline.plans.load_log import IncompleteExtractError, LoadLogEntry, LoadScope
from civicline.plans.warehouse import Warehouse
from tests.builders import (
    AS_OF,
    DAY,
    HOUR,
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

CURSOR = parse_utc("2025-06-30 12:00")


def make_request_version(key, updated_at, city, **fields):
    return {"unique_key": key, "updated_date": updated_at, "city": city, **fields}


def get_cities_by_key(warehouse):
    return collect_as_map(warehouse.raw.read(), "unique_key", "city")


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    """Return a warehouse seeded with two requests and its cursor set to CURSOR."""
    seed_rows = [
        make_request_version("a", CURSOR, "stored"),
        make_request_version("b", CURSOR - 9 * DAY, "stored"),
    ]
    warehouse.raw.replace(make_raw_df(spark, seed_rows))
    previous_load = LoadLogEntry(
        "incremental", AS_OF - DAY, CURSOR - DAY, cursor_value=CURSOR
    )
    warehouse.load_log.record(previous_load, "completed")
    return warehouse


@pytest.fixture
def pages(spark):
    records = [
        json_record("a", "2025-06-30 12:00", city="at the cursor"),
        json_record("b", "2025-07-01 01:00", city="first of a tie"),
        json_record("b", "2025-07-01 01:00", city="revised", crew={"size": 2}),
        json_record("c", "2025-07-01 02:00", city="new", latitude="x"),
        json_record(None, "2025-07-01 03:00"),
    ]
    return make_pages_df(
        spark, [{"body": records}, {"body": "<html>", "http_status": 503}]
    )


def test_extract_window_excludes_start_and_includes_end(spark):
    timestamps = (None, CURSOR, CURSOR + HOUR, CURSOR + 2 * HOUR)
    feed = make_feed_df(
        spark, [{"updated_date": timestamp} for timestamp in timestamps]
    )
    duplicated_feed = feed.union(feed)
    assert collect_tuples(
        extract_window(duplicated_feed, CURSOR, CURSOR + HOUR), "delivery_id"
    ) == [(2,)]
    cursors = collect_as_map(
        extract_increment(duplicated_feed, CURSOR), "delivery_id", "next_cursor"
    )
    assert cursors == {2: timestamps[3], 3: timestamps[3]}


def test_row_ids_are_unique_and_independent_of_row_order(spark):
    feed = make_feed_df(spark, [{"unique_key": "same"}] * 12)
    ids = collect_as_map(add_delivery_lineage(feed, AS_OF), "row_id", "landing_id")
    assert len(ids) == 12
    assert (
        collect_as_map(
            add_delivery_lineage(feed.repartition(5), AS_OF), "row_id", "landing_id"
        )
        == ids
    )


def test_daily_load_is_atomic_and_idempotent(loaded, pages):
    with stopped_before_commit("raw/requests"):
        loads.load_pages(loaded, pages, AS_OF)
    assert get_cities_by_key(loaded) == {"a": "stored", "b": "stored"}
    assert collect_multiset(loaded.load_log.read(), "status") == {
        ("completed",): 1,
        ("failed",): 1,
    }

    with stopped_before_commit("raw/load_log"):
        loads.load_pages(loaded, pages, AS_OF)
    assert loaded.load_log.cursor() == CURSOR
    assert get_cities_by_key(loaded) == {"a": "stored", "b": "stored"}
    assert not loaded.archive.exists()

    load = loads.load_pages(loaded, pages, AS_OF)
    assert (load.rows_taken, load.rows_without_key, load.unreadable_pages) == (3, 1, 1)
    log_before_rerun = collect_multiset(loaded.load_log.read())

    loads.load_pages(loaded, pages, AS_OF)

    assert collect_multiset(loaded.load_log.read()) == log_before_rerun
    assert collect_multiset(loaded.load_log.read(), "status") == {("completed",): 2}
    assert loaded.load_log.cursor() == parse_utc("2025-07-01 02:00")
    assert collect_multiset(
        loaded.raw.read(), "unique_key", "city", "crew__size", "load_id", "row_id"
    ) == {
        ("a", "stored", None, "old", "r0000"): 1,
        ("b", "revised", "2", "paged", "paged/0/2"): 1,
        ("c", "new", None, "paged", "paged/0/3"): 1,
    }
    assert collect_multiset(loaded.archive.read(), "load_date") == {
        (date(2025, 7, 1),): 4
    }
    reasons = collect_multiset(loaded.rejects.read(), "reason")
    assert reasons == {("http_error",): 1, ("malformed",): 1, ("null_key",): 1}


def test_incomplete_load_is_merged_but_cursor_advances_only_after_gap_is_filled(
    spark, loaded, pages
):
    attempts = [
        {"page_id": 7, "http_status": 500, "body": None},
        {"page_id": 8, "body": []},
    ]
    pages_with_retry = pages.union(
        make_pages_df(spark, [attempt | {"page_offset": 2} for attempt in attempts])
    )

    load = loads.load_pages(loaded, pages_with_retry.filter("page_id != 8"), AS_OF)
    assert (load.status, load.gaps, loaded.load_log.cursor()) == (
        "incomplete",
        1,
        CURSOR,
    )
    assert get_cities_by_key(loaded) == {"a": "stored", "b": "revised", "c": "new"}
    assert (
        collect_multiset(loaded.load_log.read(), "status", "gaps")["incomplete", 1] == 1
    )

    load = loads.load_pages(loaded, pages_with_retry, AS_OF)
    assert (load.status, loaded.load_log.cursor()) == (
        "completed",
        parse_utc("2025-07-01 02:00"),
    )


def test_incomplete_full_refresh_leaves_table_and_cursor_unchanged(spark, loaded):
    failed_pages = make_pages_df(spark, [{"http_status": 500, "body": None}])
    with pytest.raises(IncompleteExtractError):
        loads.load_pages(loaded, failed_pages, AS_OF, LoadScope(full_refresh=True))
    assert (get_cities_by_key(loaded), loaded.load_log.cursor()) == (
        {"a": "stored", "b": "stored"},
        CURSOR,
    )
    assert collect_multiset(loaded.load_log.read(), "status") == {
        ("completed",): 1,
        ("failed",): 1,
    }


def test_transaction_is_isolated_until_commit_and_persists_in_warehouse_copy(
    spark, loaded, tmp_path
):
    with loaded.transaction() as txn:
        txn.raw.upsert(make_raw_df(spark, [make_request_version("c", CURSOR, "new")]))
        assert "c" in get_cities_by_key(txn) and "c" not in get_cities_by_key(loaded)
        assert loaded.superseded() == []
    copy_path = shutil.copytree(loaded.root, tmp_path / "copy")
    assert "c" in get_cities_by_key(Warehouse(spark, str(copy_path)))


def test_empty_batch_leaves_cursor_unchanged(spark, loaded):
    load = loads.load_feed(loaded, make_feed_df(spark, []), AS_OF)
    assert (load.rows_taken, load.cursor_value, loaded.load_log.cursor()) == (
        0,
        CURSOR,
        CURSOR,
    )


def test_lookback_loads_late_arriving_rows_without_rewinding_cursor(spark, loaded):
    feed = make_feed_df(
        spark,
        [
            make_request_version("b", CURSOR - HOUR, "late"),
            make_request_version("c", CURSOR - DAY, "lost"),
        ],
    )
    load = loads.load_feed(loaded, feed, AS_OF, LoadScope(lookback=DAY))
    assert get_cities_by_key(loaded) == {"a": "stored", "b": "late"}
    assert load.cursor_value == CURSOR


def test_backfill_preserves_newer_rows_and_cursor(spark, loaded):
    end = CURSOR + HOUR
    rows = [
        make_request_version("a", CURSOR - DAY, "older"),
        make_request_version("b", CURSOR - DAY, "filled in"),
        make_request_version("c", end, "at the end"),
        make_request_version("d", end + HOUR, "beyond"),
        make_request_version(None, end, "no key"),
    ]
    load = loads.load_feed(
        loaded, make_feed_df(spark, rows), AS_OF, LoadScope(CURSOR - 2 * DAY, end)
    )
    assert (load.load_mode, load.rows_taken, load.rows_without_key) == (
        "backfill",
        3,
        1,
    )
    assert get_cities_by_key(loaded) == {
        "a": "stored",
        "b": "filled in",
        "c": "at the end",
    }
    assert collect_tuples(loaded.keyless.read(), "city") == [("no key",)]
    assert loaded.load_log.cursor() == CURSOR


def test_load_scope_rejects_empty_window_and_negative_lookback():
    with pytest.raises(ValueError, match="empty"):
        LoadScope(start=CURSOR, end=CURSOR)
    with pytest.raises(ValueError, match="negative"):
        LoadScope(lookback=-HOUR)


def test_full_refresh_overwrites_table_and_can_rewind_cursor(spark, loaded):
    rows = [
        make_request_version("c", CURSOR - DAY, "fresh"),
        make_request_version("d", parse_utc("2025-01-01"), "too early"),
    ]
    loads.load_feed(
        loaded, make_feed_df(spark, rows), AS_OF, LoadScope(full_refresh=True)
    )
    assert get_cities_by_key(loaded) == {"c": "fresh"}
    assert loaded.load_log.cursor() == CURSOR - DAY


def test_catch_up_resumes_after_interruption(spark, loaded):
    rows = [
        make_request_version("c", AS_OF + HOUR, "day 2", received_at=AS_OF + DAY),
        make_request_version("a", AS_OF + HOUR, "late", received_at=AS_OF + 2 * DAY),
        make_request_version("d", AS_OF + DAY, "day 3", received_at=AS_OF + 2 * DAY),
        make_request_version(
            None, AS_OF + 3 * DAY, "no key", received_at=AS_OF + 4 * DAY
        ),
    ]
    feed = make_feed_df(spark, rows)
    with stopped_before_commit("raw/load_log", after=1):
        loads.catch_up(loaded, feed, after=AS_OF.date())

    assert len(loads.catch_up(loaded, feed, after=AS_OF.date())) == 2
    assert loads.catch_up(loaded, feed, after=AS_OF.date()) == []

    log = loaded.load_log.read().filter("load_date IS NOT NULL").orderBy("load_date")
    columns = (
        "day(load_date)",
        "cursor_before",
        "rows_taken",
        "rows_skipped",
        "table_rows",
    )
    assert collect_tuples(log, *columns) == [
        (2, CURSOR, 1, 0, 3),
        (3, AS_OF + HOUR, 1, 1, 4),
        (5, AS_OF + DAY, 0, 1, 4),
    ]
    assert get_cities_by_key(loaded) == {
        "a": "stored",
        "b": "stored",
        "c": "day 2",
        "d": "day 3",
    }
    assert collect_tuples(loaded.keyless.read(), "city") == [("no key",)]


def test_catch_up_does_not_rescan_feed_for_each_day(spark, loaded, tmp_path):
    recent_rows = [
        make_request_version(f"k{n}", AS_OF + n * DAY, "", received_at=AS_OF + n * DAY)
        for n in (1, 2, 3)
    ]
    make_feed_df(spark, [{}] * 3000 + recent_rows).coalesce(1).write.parquet(
        str(tmp_path / "feed")
    )
    feed = spark.read.parquet(str(tmp_path / "feed"))
    with measured(spark) as metrics:
        assert len(loads.catch_up(loaded, feed, after=AS_OF.date())) == 3
    assert 3000 < metrics["rows_read"] < 2.1 * 3000


def test_recovery_from_backup_and_archive_covers_all_load_types(
    spark, loaded, pages, tmp_path
):
    backup = loaded.raw.read()
    tied_timestamp = parse_utc("2025-07-01 02:00")
    catch_up_row = make_request_version(
        "c", tied_timestamp, "loses to a page", delivery_id=99, received_at=AS_OF + DAY
    )
    feed = make_feed_df(
        spark, [make_request_version("d", CURSOR - DAY, "backfilled"), catch_up_row]
    )
    loads.load_feed(loaded, feed, AS_OF, LoadScope(CURSOR - 2 * DAY, CURSOR))
    loads.catch_up(loaded, feed, after=AS_OF.date())
    loads.load_pages(loaded, pages, AS_OF, LoadScope(lookback=HOUR))

    recovered = archive.recover(
        backup, loaded.archive, str(tmp_path / "recovered")
    ).read()
    assert get_cities_by_key(loaded) == {
        "a": "stored",
        "b": "stored",
        "c": "new",
        "d": "backfilled",
    }
    assert loaded.archive.read().count() == 4
    assert archive.find_mismatched_keys(recovered, loaded.raw.read()).isEmpty()
    assert collect_multiset(archive.find_mismatched_keys(recovered, backup)) == {
        ("c",): 1,
        ("d",): 1,
    }


def test_archive_deduplicates_deliveries_and_supports_point_in_time_restore(
    spark, warehouse, tmp_path
):
    today = AS_OF.date()
    rows = [
        make_request_version("a", CURSOR, "expired", received_at=AS_OF - 90 * DAY),
        make_request_version("a", None, "retained", received_at=AS_OF - 89 * DAY),
        make_request_version("a", CURSOR, "not yet known", received_at=AS_OF),
    ]
    archive.archive_feed(warehouse.archive, make_feed_df(spark, rows[:2]))
    archive.archive_feed(warehouse.archive, make_feed_df(spark, rows))
    assert warehouse.archive.read().count() == 3
    assert archive.read_retained_loads(warehouse.archive, today).count() == 2

    target_path = str(tmp_path / "restored")
    restored = archive.restore(warehouse.archive, target_path, today - DAY, today)
    assert collect_tuples(restored.read(), "city") == [("retained",)]
    with pytest.raises(FileExistsError):
        archive.restore(warehouse.archive, target_path, today, today)


def test_expired_load_is_listed_for_deletion_and_excluded_from_reads(spark, warehouse):
    rows = [
        make_request_version("a", CURSOR, "old", received_at=AS_OF - 90 * DAY),
        make_request_version("b", CURSOR, "new"),
    ]
    archive.archive_feed(warehouse.archive, make_feed_df(spark, rows[:1]))
    (old_file,) = warehouse.archive.read().inputFiles()
    archive.archive_feed(warehouse.archive, make_feed_df(spark, rows))
    assert warehouse.superseded() == []

    archive.expire_loads(warehouse.archive, AS_OF.date())

    (expired_dir,) = warehouse.superseded()
    assert expired_dir.rpartition("/")[2] in old_file
    assert collect_tuples(warehouse.archive.read(), "city") == [("new",)]
    assert spark.read.parquet(old_file).count() == 1


def test_archiving_shuffles_each_delivery_once(spark, warehouse):
    # All rows share a delivery ID, so counting IDs adds negligible shuffle volume.
    feed = make_feed_df(
        spark, [{"delivery_id": 1, "unique_key": f"k{n % 500}"} for n in range(520)]
    )
    with measured(spark) as baseline_metrics:
        warehouse.raw.replace(add_delivery_lineage(feed).drop("load_date"))
    with measured(spark) as metrics_with_archive:
        loads.store_batch(
            warehouse, add_delivery_lineage(feed), full_refresh=True, has_copies=True
        )
    assert (
        metrics_with_archive["rows_shuffled"] - baseline_metrics["rows_shuffled"]
        < 1.1 * 520
    )
    assert collect_multiset(warehouse.archive.read()) == collect_multiset(
        add_delivery_lineage(feed).distinct()
    )


@pytest.mark.parametrize("copies", [2, 150])
def test_large_date_partition_is_archived_in_multiple_files(
    spark, warehouse, monkeypatch, copies
):
    monkeypatch.setattr(archive, "FILE_ROWS", 100)
    duplicates = [{"delivery_id": 0, "unique_key": "k0"}] * copies
    feed = make_feed_df(
        spark, [{}] * 600 + duplicates + [{"received_at": AS_OF - DAY}] * 20
    )
    for _ in range(2):
        loads.merge_feed(warehouse, feed)
    archived = warehouse.archive.read()
    assert collect_multiset(archived) == collect_multiset(
        add_delivery_lineage(feed).distinct()
    )
    assert sum("2025-07-01" in file for file in archived.inputFiles()) > 3
    assert sum("2025-06-30" in file for file in archived.inputFiles()) == 1


def test_full_refresh_archives_batch_with_zstd_compression(spark, warehouse, tmp_path):
    loads.load_feed(
        warehouse, make_feed_df(spark, [{}, {}]), AS_OF, LoadScope(full_refresh=True)
    )
    (file,) = tmp_path.glob("warehouse/raw/archive/**/*.parquet")
    metadata = pq.read_metadata(file)
    assert (metadata.num_rows, metadata.row_group(0).column(0).compression) == (
        2,
        "ZSTD",
    )
