"""Streaming results must not depend on arrival order, micro-batch boundaries or restarts."""

import random
from functools import partial

import pytest

from civicline.queries.catalog import get_query_sql
from civicline.queries.dataset import FEED_AS_OF, Dataset
from civicline.schema import FEED_PAGES, REQUEST_FEED
from civicline.sources.pages import select_typed_records
from civicline.sources.tables import KeyedTable
from civicline.streaming import ingest, signals, views
from civicline.streaming.runner import read_landed_stream
from tests.awkward_data import write_edge_case_data, write_parquet
from tests.builders import (
    AS_OF,
    DAY,
    HOUR,
    SECOND,
    collect_multiset,
    make_feed_rows,
    collect_as_map,
    measured,
    collect_records,
    stopped_before_commit,
    collect_tuples,
)
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return Dataset(
        spark, write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=11)
    )


class LandingZone:
    """A landing directory with a stream that reads one file per micro-batch."""

    def __init__(self, spark, base_dir, schema=REQUEST_FEED):
        self.folder = base_dir / "landing"
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_landed_stream(
            spark, str(self.folder), schema, max_files_per_batch=1
        )

    def land(self, rows):
        file_count = len(list(self.folder.iterdir()))
        write_parquet(self.folder / f"{file_count}.parquet", rows, self.schema)


def split_into_three_batches(df):
    rows = collect_records(df)
    random.Random(2).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


def delete_last_commit(base_dir):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    last_batch_id = max(
        int(path.name) for path in (base_dir / "checkpoint/commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (base_dir / "checkpoint/commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "job", "last_table"),
    [
        ("stream_dedup_versions", ingest.distinct_versions, None),
        ("stream_load_quality", ingest.load_quality, "counts"),
        ("stream_complaints_daily", views.complaints_daily, "counted_versions"),
        (
            "stream_overdue_requests",
            partial(views.overdue_requests, as_of=FEED_AS_OF),
            "worklist",
        ),
        ("stream_update_volume", signals.update_volume, "update_volume"),
        ("stream_lot_bursts", signals.lot_bursts, "bursts"),
        ("stream_reopen_alerts", signals.reopen_alerts, "alerts"),
    ],
)
def test_stream_matches_sql_after_reordering_restarts_and_replay(
    spark, awkward, tmp_path, monkeypatch, name, job, last_table
):
    # Defer compaction: tables this small would compact on every batch, as in the other tests.
    monkeypatch.setattr(KeyedTable, "MAX_PENDING_SHARE", 100)
    first_batch, second_batch, third_batch = split_into_three_batches(
        awkward.read("request_feed")
    )
    landing = LandingZone(spark, tmp_path)
    landing.land(first_batch)
    landing.land(second_batch)
    if last_table:
        with stopped_before_commit(last_table, after=1):
            job(landing.stream, str(tmp_path))
    job(landing.stream, str(tmp_path))
    delete_last_commit(tmp_path)
    landing.land(third_batch)
    landing.land(first_batch)

    assert_matches_sql(
        job(landing.stream, str(tmp_path)), awkward.folder, get_query_sql(name)
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.distinct_versions,
        ingest.load_quality,
        views.complaints_daily,
        partial(views.overdue_requests, as_of=FEED_AS_OF),
        signals.update_volume,
        signals.lot_bursts,
        signals.reopen_alerts,
    ],
)
def test_stream_output_is_empty_until_first_file_arrives(spark, tmp_path, job):
    landing = LandingZone(spark, tmp_path)
    before_df = job(landing.stream, str(tmp_path))
    assert before_df.isEmpty()
    open_version = {
        "unique_key": "a",
        "bbl": "1",
        "due_date": AS_OF,
        "updated_date": AS_OF,
    }
    landing.land(
        make_feed_rows(
            [{"unique_key": "a", "status": "Closed"}, open_version, {"bbl": "1"}]
        )
    )
    after_df = job(landing.stream, str(tmp_path))
    assert after_df.dtypes == before_df.dtypes and not after_df.isEmpty()


def test_ingesting_no_pages_returns_empty_raw_table(spark, warehouse, tmp_path):
    assert ingest.ingest_pages(
        LandingZone(spark, tmp_path, FEED_PAGES).stream, warehouse
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [views.complaints_daily, signals.lot_bursts, signals.reopen_alerts]
)
def test_small_batch_avoids_full_history_scan(spark, tmp_path, job):
    history = make_feed_rows(
        {"bbl": str(n), "created_date": AS_OF - n % 9 * DAY} for n in range(50_000)
    )
    landing = LandingZone(spark, tmp_path)
    landing.land(history)
    initial_files = set(job(landing.stream, str(tmp_path)).inputFiles())
    late_closure = {
        "delivery_id": -1,
        "status": "Closed",
        "updated_date": AS_OF - 9 * DAY,
    }
    revision = {"updated_date": AS_OF, "agency": "NEW", "bbl": "17"}
    landing.land([history[7] | late_closure, history[8] | revision])
    with measured(spark) as metrics:
        result_df = job(landing.stream, str(tmp_path))
    assert metrics["rows_read"] < len(history) / 5
    assert len(initial_files - set(result_df.inputFiles())) <= 1


def test_invalid_delivery_is_stored_once_with_failed_checks(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    rows = make_feed_rows([{}, {"unique_key": None, "borough": "queens"}])
    landing.land(rows)
    landing.land(rows)
    counts_df = ingest.load_quality(landing.stream, str(tmp_path))
    assert collect_tuples(counts_df) == [("fed", 2, 1, 0, 0, 0, 1, 1)]
    failed_df = ingest.get_failed_deliveries_table(spark, str(tmp_path)).read()
    assert collect_tuples(failed_df, "delivery_id", "borough", "broken_checks") == [
        (1, "queens", ["not_null_unique_key", "accepted_values_borough"])
    ]


def test_request_becomes_overdue_without_update_and_stays_excluded_once_closed(
    spark, tmp_path
):
    base_request = {"unique_key": "a", "due_date": AS_OF + HOUR}
    open_version, closed_version = make_feed_rows(
        [base_request, {**base_request, "status": "Closed", "updated_date": AS_OF}]
    )
    landing = LandingZone(spark, tmp_path)

    def get_hours_overdue(as_of):
        overdue_df = views.overdue_requests(landing.stream, str(tmp_path), as_of)
        return collect_as_map(overdue_df, "unique_key", "hours_overdue")

    landing.land([open_version])
    assert get_hours_overdue(AS_OF) == {}
    assert get_hours_overdue(AS_OF + DAY) == {"a": 23}
    landing.land([closed_version])
    landing.land([{**open_version, "delivery_id": 99}])
    assert get_hours_overdue(AS_OF + DAY) == {}


def test_late_arriving_request_merges_two_bursts(spark, tmp_path):
    offsets = [0 * HOUR, HOUR, 3 * HOUR, 4 * HOUR, 5 * HOUR + SECOND, 2 * HOUR]
    *initial_rows, late_row = make_feed_rows(
        [{"bbl": "1", "created_date": AS_OF + offset} for offset in offsets]
    )
    landing = LandingZone(spark, tmp_path)
    landing.land(initial_rows)
    assert collect_multiset(
        signals.lot_bursts(landing.stream, str(tmp_path)), "reports"
    ) == {(2,): 2}
    landing.land([late_row])
    merged_df = signals.lot_bursts(landing.stream, str(tmp_path))
    assert collect_tuples(merged_df) == [("1", AS_OF, AS_OF + 4 * HOUR, 5)]
