"""Test helpers for building small DataFrames, inspecting results and injecting failures."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from typing import Any

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from civicline import schema
from civicline.files import VersionedFolder
from civicline.functions.sql import create_small_dataframe
from civicline.operators.staging import stage_requests

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)

Record = dict[str, Any]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


AS_OF = parse_utc("2025-07-01 05:00")

# A request that passes every check at AS_OF.
DEFAULT_REQUEST = {
    "created_date": parse_utc("2025-06-30 10:00"),
    "updated_date": parse_utc("2025-06-30 12:00"),
    "complaint_type": "Noise",
    "agency": "CPW",
    "status": "Open",
    "borough": "QUEENS",
    "open_data_channel_type": "PHONE",
    "latitude": 40.7,
    "longitude": -73.9,
}


def make_raw_rows(overrides: Iterable[Record]) -> list[Record]:
    return [
        {
            "row_id": f"r{n:04}",
            "load_id": "old",
            "unique_key": f"k{n}",
            **DEFAULT_REQUEST,
            **fields,
        }
        for n, fields in enumerate(overrides)
    ]


def make_feed_rows(overrides: Iterable[Record]) -> list[Record]:
    defaults = {"load_id": "fed", "received_at": AS_OF, **DEFAULT_REQUEST}
    return [
        {"delivery_id": n, "unique_key": f"k{n}", **defaults, **fields}
        for n, fields in enumerate(overrides)
    ]


def page_rows(pages: Iterable[Record]) -> list[Record]:
    """Build page rows with sequential IDs, serializing any list-valued `body` to JSON."""
    defaults = {
        "fetch_id": 1,
        "load_id": "paged",
        "fetched_at": AS_OF,
        "http_status": 200,
    }
    rows = [
        {"page_id": n, "page_offset": 0, "page_limit": 2, **defaults, **page}
        for n, page in enumerate(pages)
    ]
    return [
        (
            {**row, "body": json.dumps(row["body"])}
            if isinstance(row["body"], list)
            else row
        )
        for row in rows
    ]


def json_record(key: str | None, updated_at: str, **fields: Any) -> Record:
    """Return `DEFAULT_REQUEST` with the given overrides, in the source's JSON format."""
    record = {
        **DEFAULT_REQUEST,
        "unique_key": key,
        "updated_date": parse_utc(updated_at),
        **fields,
    }
    return {
        name: f"{value:%Y-%m-%dT%H:%M:%S}.000" if isinstance(value, datetime) else value
        for name, value in record.items()
    }


def make_raw_df(spark: SparkSession, overrides: Iterable[Record]) -> DataFrame:
    return create_small_dataframe(spark, make_raw_rows(overrides), schema.REQUESTS)


def make_staged_df(spark: SparkSession, overrides: Iterable[Record]) -> DataFrame:
    return stage_requests(make_raw_df(spark, overrides), keep=["bbl"])


def make_feed_df(spark: SparkSession, overrides: Iterable[Record]) -> DataFrame:
    return create_small_dataframe(spark, make_feed_rows(overrides), schema.REQUEST_FEED)


def make_pages_df(spark: SparkSession, pages: Iterable[Record]) -> DataFrame:
    return create_small_dataframe(spark, page_rows(pages), schema.FEED_PAGES)


def collect_records(df: DataFrame) -> list[Record]:
    """Collect all rows as dicts, preserving order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions (default: all columns) as tuples, in row order."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Like `collect_tuples`, but return a multiset for order-insensitive comparison."""
    return Counter(collect_tuples(df, *columns))


def collect_as_map(df: DataFrame, key: str, value: str) -> dict:
    """Collect a dict mapping `key` to `value`, asserting that the keys are unique."""
    pairs = collect_tuples(df, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics populated on exit: `rows_read` (from files or caches) and `rows_shuffled`."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        attempt = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=attempt.inputRecords(),
            rows_shuffled=attempt.shuffleWriteRecords(),
        )


class SimulatedFailure(Exception):
    """An injected error that simulates a job failure."""


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Allow `after` commits to the folder whose path ends in `table`, then fail the next one."""
    original_commit = VersionedFolder.commit
    commit_counts = Counter()

    def failing_commit(folder: VersionedFolder, version: int, **content: Any) -> None:
        commit_counts[folder.path] += 1
        if folder.path.endswith(table) and commit_counts[folder.path] == after + 1:
            raise SimulatedFailure("power cut")
        original_commit(folder, version, **content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "commit", failing_commit)
        with pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="power cut"
        ):
            yield
